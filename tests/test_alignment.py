"""Tests for supporting spans against a brute-force alignment over every source span. The texts are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators.alignment import align, find_supporting_spans
from tests.comparison import collect_sorted_tuples


def reference_alignment(sentence, source):
    """Return the best (score, first, last) source span, running a dynamic program from every start position."""
    results = []
    for first in range(len(source)):
        column = [0] * (len(sentence) + 1)
        for last in range(first, len(source)):
            prev, column = column, [column[0] - 1]
            for i, word in enumerate(sentence):
                column.append(
                    max(
                        prev[i] + (2 if word == source[last] else -1),
                        prev[i + 1] - 1,
                        column[i] - 1,
                    )
                )
            results.append((max(column), -last, first))
    score, last, first = max(results)
    return score, first, -last


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.text("abcd", min_size=1, max_size=9),
    st.lists(st.sampled_from([*"abcx", "x" * 9]), max_size=14).map("".join),
)
def test_align_matches_reference_implementation(sentence, source):
    occurrences = {
        i: [j for j, token in enumerate(source) if token == word]
        for i, word in enumerate(sentence)
    }
    if matches := {
        i: positions[::-1] for i, positions in occurrences.items() if positions
    }:
        assert align(matches) == reference_alignment(sentence, source)


def test_finds_spans_for_many_answers_in_one_long_document(cramped):
    documents = cramped.sql(
        "SELECT 1L AS document_id, repeat('open or shut ', 30000) || 'we open on a sunday' AS text"
    )
    questions = cramped.range(200).selectExpr(
        "id as question_id", "'We open on Sunday' as reply"
    )
    sources = questions.selectExpr("question_id", "1 as rank", "1L as document_id")
    spans = find_supporting_spans(questions, "reply", sources, documents)
    assert (
        collect_sorted_tuples(spans, "score", "first_word", "span")
        == [(7, 90_000, "we open on a sunday")] * 200
    )
