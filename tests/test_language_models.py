"""Tests for prompt rendering and batch inference. The models, responses, chat turns and API key are fake."""

import io
import json
import urllib.request
import uuid
from collections import Counter

from tallyloom.operators.generation import ChatEndpoint, GenerationConfig, generate
from tallyloom.plans import assistant, knowledge
from tallyloom.plans.knowledge.answering import NO_ANSWER
from tests.awkward_tables import DST_GAP_TIME, make_edge_case_tables, write_tables
from tests.comparison import collect_sorted_tuples

REQUEST_SCHEMA = (
    "id int, system_text string, prompt string, temperature double, max_tokens int"
)


def scripted(respond):
    class StubModel:
        name = "scripted"

        def complete(self, system_text, prompt, temperature, max_tokens):
            return respond(prompt)

    return StubModel()


def test_rendered_requests_contain_instructions_examples_and_input(spark, awkward_data):
    expected = {}
    for call_id, _, _, task, _, text, title, bullets, *_ in make_edge_case_tables()[
        "model_calls"
    ]:
        text = (text or "").strip()
        title = (title or "").strip()
        input_blocks = {
            "sentiment": text and f'Review: "{text}"',
            "sentiment_json": text and f'Review: "{text}"',
            "rewrite": "\n".join(
                f"- {bullet.strip()}"
                for bullet in bullets or []
                if (bullet or "").strip()
            ),
            "cover_letter": text and title and f"Role: {title}\nBackground: {text}",
            "reasoning": text and f"Problem:\n{text}",
            "steps": text and f"```{text}```",
        }
        if input_blocks.get(task):
            settings = {"rewrite": (0.8, 400), "cover_letter": (0.7, 400)}.get(
                task, (0, None)
            )
            expected[call_id] = (input_blocks[task], *settings)

    requests = assistant.prompt_requests_render(spark, awkward_data).collect()
    assert len(requests) == len(expected)
    for row in requests:
        assert (row.input_block, row.temperature, row.max_tokens) == expected[
            row.call_id
        ]
        assert row.input_block in row.prompt and row.prompt.count("Example ") == min(
            max(row.shots, 0), 3
        )


def test_builds_requests_from_coach_sessions(either_session, tmp_path):
    sessions = [
        [
            "fix my resume",
            " Led a team ",
            "",
            "quit",
            "DONE",
            "hello",
            "bullets",
            "done",
        ]
        * 3,
        [
            "cover letter",
            "Baker",
            "Ran a shop",
            "cover letter",
            " ",
            "Ran a shop",
            "cover letter",
            "Baker",
        ],
    ]
    messages = [
        (
            100 * session_id + seq,
            session_id,
            1,
            "coach",
            seq,
            DST_GAP_TIME,
            "user",
            line,
            False,
            None,
            None,
        )
        for session_id, lines in enumerate(sessions)
        for seq, line in enumerate(lines)
    ]
    requests = assistant.coach_task_requests(
        either_session, write_tables(tmp_path, {"chat_messages": messages * 2})
    )
    rewrites = [
        [(start, "ready", "- Led a team\n- quit"), (start + 6, "missing_input", None)]
        for start in (0, 8, 16)
    ]
    assert collect_sorted_tuples(requests, "message_id", "status", "input_block") == [
        *sum(rewrites, []),
        (100, "ready", "Role: Baker\nBackground: Ran a shop"),
        (103, "missing_input", None),
        (106, "abandoned", None),
    ]


def test_only_unanswered_requests_are_sent(table, tmp_path):
    request_log_dir = tmp_path / "sent"
    request_log_dir.mkdir()

    def make_model(failing_prompt):
        def respond(prompt):
            (request_log_dir / uuid.uuid4().hex).write_text(prompt)
            if prompt == failing_prompt:
                raise TimeoutError("busy")
            return prompt.upper()

        return scripted(respond)

    prompts = [
        ("same", 0.0),
        ("same", 0.0),
        ("varied", 0.7),
        ("varied", 0.7),
        ("hard", 0.0),
    ]
    requests = table(
        [(i, "", *prompt, None) for i, prompt in enumerate(prompts)], REQUEST_SCHEMA
    )
    config = GenerationConfig(wave_requests=2, retries=1, first_pause_seconds=0)
    cache_dir = str(tmp_path / "replies")

    first = collect_sorted_tuples(
        generate(requests, "id", make_model("hard"), cache_dir, config),
        "id",
        "reply",
        "error",
    )
    assert first[0] == (0, "SAME", None) and first[4] == (4, None, "TimeoutError: busy")
    second = collect_sorted_tuples(
        generate(requests, "id", make_model(None), cache_dir, config),
        "id",
        "reply",
        "error",
    )
    assert second == [*first[:4], (4, "HARD", None)]
    assert Counter(entry.read_text() for entry in request_log_dir.iterdir()) == {
        "same": 1,
        "varied": 2,
        "hard": 3,
    }


def test_endpoint_uses_chat_completions_format(monkeypatch):
    def fake_urlopen(request, timeout):
        content = json.dumps(
            [request.get_header("Authorization"), json.loads(request.data)]
        )
        return io.StringIO(json.dumps({"choices": [{"message": {"content": content}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MADE_UP_KEY", "not-a-key")
    header, body = json.loads(
        ChatEndpoint("https://models.invalid", "m", "MADE_UP_KEY").complete(
            "s", "p", 0.5, 9
        )
    )
    assert header == "Bearer not-a-key"
    assert [message["content"] for message in body["messages"]] == ["s", "p"] and body[
        "max_tokens"
    ] == 9


def test_batch_generation_completes_pending_calls(spark, tiny_data):
    result = assistant.batch_text_generation(
        spark, tiny_data, scripted(lambda prompt: prompt[::-1])
    )
    pending = assistant.completion_choices(spark, tiny_data).where("status = 'pending'")
    requests = collect_sorted_tuples(
        assistant.prompt_requests_render(spark, tiny_data).join(pending, "call_id"),
        "call_id",
        "prompt",
    )
    assert requests and collect_sorted_tuples(result, "call_id", "reply") == [
        (call_id, prompt[::-1]) for call_id, prompt in requests
    ]


def test_grounded_answers_are_generated_and_judged(spark, tmp_path):
    embedding = [1.0] * 32
    tables = {
        "kb_documents": [
            (
                1,
                1,
                "hours.txt",
                DST_GAP_TIME,
                "Dogs are welcome. We open at nine on Sunday.",
                embedding,
            )
        ],
        "kb_questions": [
            (1, 1, DST_GAP_TIME, "Open on Sunday?", None, None),
            (2, 1, DST_GAP_TIME, None, None, None),
            (3, 1, DST_GAP_TIME, "Pets?", embedding, "Dogs"),
            (4, 2, DST_GAP_TIME, "Dogs?", embedding, "Dogs"),
            (5, 1, DST_GAP_TIME, "Pets?", embedding, "Cats"),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    extracted = knowledge.grounded_answer_generation(spark, data_dir)
    assert collect_sorted_tuples(
        extracted, "question_id", "source_files", "answer"
    ) == [
        (1, ["hours.txt"], "We open at nine on Sunday."),
        (2, [], NO_ANSWER),
    ]
    generator = scripted(lambda prompt: str("nine" in prompt))
    generated = knowledge.grounded_answer_generation(spark, data_dir, model=generator)
    assert collect_sorted_tuples(generated, "question_id", "answer") == [
        (1, "True"),
        (2, NO_ANSWER),
    ]

    for model, expected in [
        (scripted(lambda _: None), (None, "The model gave no reply.")),
        (generator, ("True", None)),
    ]:
        retried = knowledge.grounded_answer_generation(
            spark, data_dir, str(tmp_path / "out"), model
        )
        assert collect_sorted_tuples(
            retried.where("question_id = 1"), "answer", "error"
        ) == [expected]

    judge = scripted(
        lambda prompt: (
            "Not sure"
            if "Cats" in prompt
            else ["no.", " Yes"][prompt.count("Dogs") > 1]
        )
    )
    verdicts = collect_sorted_tuples(
        knowledge.model_judged_answers(spark, data_dir, judge),
        "question_id",
        "faithful",
        "relevant",
    )
    assert verdicts == [(3, True, False), (4, False, True), (5, None, None)]
