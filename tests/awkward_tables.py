"""Small edge-case input tables with nulls, ties, duplicates, skewed keys and malformed text.

All data here, including the chat turns, model responses and corrupted files, is synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.plans.weather.archive import MEASURES
from tallyloom.sources.tables import SCHEMAS

EMAIL_FEATURES = [
    "word_freq_free",
    "word_freq_telex",
    "char_freq_exclaim",
    "capital_run_length_total",
]
ALL_SCHEMAS = SCHEMAS | {
    "email_features": "email_id bigint, "
    + ", ".join(f"{name} double" for name in EMAIL_FEATURES)
}
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
# A local time that does not exist in New York because it falls in the spring DST gap.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30, 0, 999_999)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file using the given table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every edge-case table, keyed by table name."""
    builders = [
        csv_files,
        happiness_panel,
        student_grades,
        email_features,
        email_labels,
        digit_images,
    ]
    builders += [
        weather_payloads,
        weather_forecasts,
        kb_documents,
        kb_questions,
        chat_messages,
        model_calls,
    ]
    return {builder.__name__: builder(Random(builder.__name__)) for builder in builders}


def _random_number(
    draw: Random, low: float, high: float, decimals: int = 1
) -> float | None:
    return (
        draw.choice(NON_FINITE_VALUES)
        if draw.random() < 0.08
        else round(draw.uniform(low, high), decimals)
    )


def _ids(draw: Random, count: int) -> list[int]:
    return draw.sample([*range(-5, 3 * count), 2**40, 2**53 + 1], count)


def _add_duplicates(draw: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + draw.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 2)
    return draw.sample(rows, len(rows))


def csv_files(draw: Random) -> list[tuple]:
    header = " Country name ;REGIONAL indicator;Ladder score;Happiness Score;Ranking;Logged GDP per capita;Freedom"
    edge_case_lines = [
        '"Semi;colon";"The ""North""";7,5;1;1;9,25;0.5',
        f"Second;South;;{NBSP}6.25 ;+2;8,;nan",
        "Huge;South;1e3;;99999999999;1d;-0,0",
        'Stray"quote;South;1;1;1;1;1',
        '"Unclosed;South;1;1;1;1;1',
        '"After"text;South;1;1;1;1;1',
        "Short;line",
        "",
        " ",
        '"";"""";5;;2,0;,5;n/a',
        "Carriage\rreturn;North;4;;3;7;0,1",
    ]

    def make_yearly_csv(num_rows: int) -> str:
        rows = [
            (draw.choice("ABCDEF"), draw.choice("NSEW"), draw.randint(30, 79))
            for _ in range(num_rows)
        ]
        lines = [
            f"{c};{r};{s // 10},{s % 10};;{s};{s + draw.randint(0, 9)};0,5"
            for c, r, s in rows
        ]
        return "\n".join([header, *lines])

    rides_header = "avg_speed_kmh,avg_traffic_density,avg_speed_kmh\n"
    files = [
        (
            1,
            "yearly",
            "happiness_2019.csv",
            BOM + "\r\n".join([header, *edge_case_lines, edge_case_lines[0], ""]),
        ),
        (1, "yearly", "happiness_2020.csv", make_yearly_csv(5_000)),
        (1, "yearly", "happiness_2014.csv", make_yearly_csv(3)),
        (1, "yearly", "HAPPINESS_2021.CSV", make_yearly_csv(3)),
        (1, "yearly", "happiness_20211231235959.csv", make_yearly_csv(3)),
        (1, "yearly", "latest.csv", "Year;Country;Region\n2017;A;N\nsoon;B;S\n"),
        (2, "outputs", "merged_happiness.csv", ""),
        (2, "yearly", "happiness_2019.csv", make_yearly_csv(9)),
        (2, "yearly", "happiness_2022.csv", header),
        (2, "yearly", "happiness_2023.csv", '"Country;Freedom\nA;1\n'),
        (2, "yearly", "happiness_2024.csv", "\n" + make_yearly_csv(2)),
        (3, "yearly", "notes.txt", "nothing here"),
        (3, "archive", "happiness_2019.csv", make_yearly_csv(20)),
        (3, "resources", "happiness.csv", "Country,Happiness Score\nA,5\n"),
        (
            4,
            "resources",
            "My Happiness 20 20.CSV",
            'Country,Happiness Score,GDP per Capita\nA,"5,5",1\nB,6,2\nC,6.5,3',
        ),
        (4, "resources", "line.csv", rides_header + "1,2,x\n2,4,x\n3,6,x\n,8,4\n4\n"),
        (4, "resources", "flat.csv", rides_header + "0.1,2,\n0.1,4,\n0.1,7,\n"),
        (
            4,
            "resources",
            "noisy.CSV",
            rides_header + "25.5,0.1,\n 22 ,0.35,\n23.5,0.4,\n15,0.9,\n",
        ),
        (4, "resources", "bare.csv", rides_header),
        (4, "resources", "padded.csv", "avg_speed_kmh ,avg_traffic_density\n1,2\n"),
        (
            5,
            "outputs",
            "merged_happiness.csv",
            "country,year,happiness_score\nA,2020,5\nB,,6\n,2020,7\n",
        ),
        (
            6,
            "grades",
            "a.csv",
            'SEX; G3 ;g3;age;extra\nF; 12;1;+16;x\n m;;2;16.0;x\n"M";2147483648;3;-0;x\nF;1\n',
        ),
        (6, "grades", "b.txt", "g1\n\n7\n"),
        (6, "grades", "blank.csv", "\n"),
    ]
    return [(100 + i, *file[:3], DST_GAP_TIME, file[3]) for i, file in enumerate(files)]


def happiness_panel(draw: Random) -> list[tuple]:
    edge_case_names = [
        None,
        "",
        " ",
        f"{NBSP}Île\t",
        "île",
        'Say "hi", \\',
        "Two\nlines",
        "CR\r\nLF",
        "a\rb",
        "#x",
        '""',
    ]
    countries = [*"ABCDEFGHIJ", *edge_case_names]
    regions = ["Velmoria"] * 6 + [
        "velmoria",
        "Outer Velmoria",
        " Velmoria",
        "😀",
        "ﬁ",
        None,
    ]
    rows = [
        (
            row_id,
            draw.choice(countries),
            draw.choice(regions),
            draw.choice([2020] * 4 + [2014, 2019, 2023, None]),
            draw.choice([1, 2, None]),
            _random_number(draw, 3, 8),
            *(_random_number(draw, 0, 1, decimals) for decimals in (15, 1, 2, 2)),
            0.1,
            None,
            DST_GAP_TIME + timedelta(days=draw.randrange(3)),
        )
        for row_id in _ids(draw, 200)
    ]
    zero_variance_rows = [
        (900 + i, "K", f"Flat {i // 3}", 2016, 1, 0.1, *[None] * 6, DST_GAP_TIME)
        for i in range(4)
    ]
    return rows + zero_variance_rows


def student_grades(draw: Random) -> list[tuple]:
    def random_nullable_int(low: int, high: int) -> int | None:
        return None if draw.random() < 0.03 else draw.randint(low, high)

    return [
        (
            student_id,
            draw.choice([1] * 20 + [None, *range(2, 40)]),
            draw.choice(["M", "F", "m", None]),
            None,
            *(random_nullable_int(0, 3) for _ in range(4)),
            draw.choice([0, 0, 0, 1, 3, None]),
            *(draw.choice(["yes", "no", "YES", " no", None]) for _ in range(3)),
            None,
            random_nullable_int(0, 12),
            random_nullable_int(1, 5),
            3,
            random_nullable_int(1, 5),
            random_nullable_int(8, 12),
            random_nullable_int(9, 11),
            draw.choice(
                [
                    0,
                    -1,
                    21,
                    22,
                    18,
                    18,
                    random_nullable_int(1, 20),
                    random_nullable_int(1, 20),
                ]
            ),
        )
        for student_id in _ids(draw, 160)
    ]


def email_features(draw: Random) -> list[tuple]:
    def random_features() -> tuple:
        return (
            draw.choice([0.0, -0.0, _random_number(draw, 0, 5)]),
            0.1,
            _random_number(draw, 0, 1),
            1e6 + draw.expovariate(0.1),
        )

    duplicate = (0.0, 0.1, 0.5, 1e6)
    return [
        (email_id, *(duplicate if draw.random() < 0.33 else random_features()))
        for email_id in range(5, 150)
    ]


def email_labels(draw: Random) -> list[tuple]:
    rows = []
    for email_id in range(140):
        gateway = draw.choice(["a", "a", "A", "ham", "low", None])
        label = draw.choice([0, 0, 0, 1, 1, 2, None])
        score = draw.choice(
            [_random_number(draw, 0, 1), _random_number(draw, -0.2, 1.2, 3), 333 / 999]
        )
        rows.append(
            (
                email_id,
                0 if gateway == "ham" else label,
                gateway,
                -1.0 if gateway == "low" else score,
            )
        )
    return rows


def digit_images(draw: Random) -> list[tuple]:
    def random_pixels(label: int | None) -> list | None:
        edge_cases = [
            None,
            [],
            [1, 2, None],
            [None] + [0] * 63,
            [0] * 65,
            *[[0] * 64] * 10,
        ]
        valid_pixels = [3 * (label or 0) + draw.randint(0, 3) for _ in range(3)] + [
            0
        ] * 61
        return draw.choice(edge_cases) if draw.random() < 0.45 else valid_pixels

    labels = [7] + [draw.choice([0, 1, 2, None]) for _ in range(139)]
    return [
        (image_id, label, random_pixels(label))
        for image_id, label in zip(_ids(draw, 140), labels)
    ]


def weather_payloads(draw: Random) -> list[tuple]:
    malformed_dates = [
        "2023-02-30",
        "2023-3-01",
        "2023-03-01T00:00",
        " 2023-03-01",
        None,
        20230301,
    ]
    edge_case_values = [None, "5", "NaN", True, [1], {"a": 1}, 1e2, -3]

    def make_daily(num_days: int) -> dict:
        dates = [
            draw.choice([*(f"2023-03-0{day}" for day in range(1, 8)), *malformed_dates])
            for _ in range(num_days)
        ]
        measurements = [
            [draw.choice([*edge_case_values, *range(20)]) for _ in dates]
            for _ in MEASURES
        ]
        return {"time": dates, **dict(zip(MEASURES, measurements))}

    bodies = [
        json.dumps({"latitude": draw.choice([1.5, "1.5", 2]), "daily": make_daily(8)})
        for _ in range(14)
    ]
    daily_edge_cases = [
        make_daily(0),
        make_daily(3) | {"time": ["2023-03-01"]},
        make_daily(1) | {"time": "2023-03-01"},
        {"time": []},
        [],
        5,
    ]
    bodies += [json.dumps({"daily": daily}) for daily in daily_edge_cases]
    bodies += [
        None,
        "",
        bodies[0][:-1],
        bodies[0] + " x",
        f"[{bodies[0]}]",
        bodies[0].replace('"', "'"),
    ]
    return [
        (
            i,
            draw.choice([1, 1, 2]),
            None,
            DST_GAP_TIME + timedelta(draw.randrange(2)),
            500 if i == 3 else 200,
            body,
        )
        for i, body in enumerate(bodies)
    ]


def weather_forecasts(draw: Random) -> list[tuple]:
    boundary_values = [
        [7.0, 26.0, 26.1],
        [0.0, -0.0, -0.1],
        [0.0, 2.9, 3.0],
        [29.9, 30.0],
    ]
    rows = [
        (
            forecast_id,
            draw.choice([1, 1, 2, 3]),
            date(2023, 3, draw.randint(1, 4)),
            DST_GAP_TIME - timedelta(draw.choice([0, 12])),
            DST_GAP_TIME,
            *(
                draw.choice(
                    [*values, _random_number(draw, 0, 30), _random_number(draw, 0, 30)]
                )
                for values in boundary_values
            ),
        )
        for forecast_id in _ids(draw, 90)
    ]
    return _add_duplicates(
        draw,
        rows
        + [
            (
                999,
                9,
                date(2023, 4, 1),
                DST_GAP_TIME,
                DST_GAP_TIME,
                1.0,
                None,
                None,
                None,
            )
        ],
    )


def _random_text(draw: Random, num_words: int) -> str:
    words = [
        "Tea",
        "tea,",
        "the",
        "the,",
        "-",
        "café",
        "cafe",
        "ДОМ",
        "7:30",
        "🙂",
        *(f"w{n}" for n in range(25)),
    ]
    return "".join(
        draw.choice(words) + draw.choice([" ", " ", "\r\n", NBSP, " \t"])
        for _ in range(num_words)
    )


def _random_embedding(draw: Random) -> list | None:
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31,
        [math.nan] * 32,
        [None] + [1.0] * 31,
        [math.inf] + [1.0] * 31,
    ]
    parallel = [draw.choice([1.0, 3.0])] * 32
    noise = [draw.gauss(0, 1) for _ in range(4)] * 8
    return (
        draw.choice(invalid_vectors)
        if draw.random() < 0.15
        else draw.choice([parallel, noise, noise])
    )


def kb_documents(draw: Random) -> list[tuple]:
    def random_document_text() -> str | None:
        num_words = draw.choice([1, 5, 8, 20, 21, 80, 100, 101, 180, 181])
        return draw.choice(
            [None, "", " \n", *["Tea w1 w2"] * 4, *[_random_text(draw, num_words)] * 8]
        )

    file_names = [f"{letter}.txt" for letter in "abcdefghijklmnop"]
    file_names += ["A.txt", "_é ?%+:.md", ".x/y", "😀", "ﬁ", "", "*", "é" * 90]
    return [
        (
            document_id,
            draw.choice([1, 1, 1, 1, 2, 3]),
            draw.choice(file_names),
            DST_GAP_TIME + timedelta(draw.randrange(2)),
            random_document_text(),
            _random_embedding(draw),
        )
        for document_id in _ids(draw, 100)
    ]


def kb_questions(draw: Random) -> list[tuple]:
    def sample_text() -> str | None:
        return draw.choice(
            [
                None,
                " ",
                "the of",
                "?",
                "unheard",
                "tea",
                _random_text(draw, 150),
                *[_random_text(draw, 4)] * 9,
            ]
        )

    return [
        (
            question_id,
            draw.choice([1, 1, 1, 2, 4]),
            DST_GAP_TIME,
            sample_text(),
            _random_embedding(draw),
            sample_text(),
        )
        for question_id in _ids(draw, 70)
    ]


def chat_messages(draw: Random) -> list[tuple]:
    message_texts = [
        None,
        NBSP,
        "hi",
        "my RESUMEs",
        "résumé",
        "cover letter",
        "cover  letter",
        " Done\n",
        "done",
        "quit now",
    ]
    tool_results = [
        None,
        "Error: no",
        " Error:",
        '{"error": null}',
        '{"a": {"error": 1}}',
        '{"error": 1} x',
        '["error"]',
    ]
    tool_arguments = [
        None,
        "",
        " ",
        "{}",
        '{"a": 1, "a": 2}',
        "[]",
        "{'a': 1}",
        "{} {}",
    ]

    def random_tool_call() -> dict | None:
        function = {
            "name": draw.choice(["load_csv", "Load_csv", None]),
            "arguments": draw.choice(tool_arguments),
        }
        return draw.choice(
            [
                None,
                *[{"id": draw.choice(["a", "b", "c", None]), "function": function}] * 9,
            ]
        )

    rows = []
    for message_id in _ids(draw, 420):
        conversation_id = draw.choice([1, 1, 1, 2, 2, 2, 3, 4, 5, 6])
        is_coach = conversation_id in (1, 3, 5)
        role = draw.choice(
            ["system", "User", "user"]
            + (["user"] * 9 if is_coach else ["assistant", "tool"] * 7)
        )
        content = draw.choice(
            tool_results
            if role == "tool"
            else message_texts + [" EXIT"] * (conversation_id == 5)
        )
        start_time = draw.choice([DST_GAP_TIME, datetime(2023, 1, 4, 23, 50)])
        rows.append(
            (
                message_id,
                conversation_id,
                conversation_id // 4,
                "coach" if is_coach else "analyst",
                draw.randrange(40),
                start_time
                + timedelta(
                    minutes=draw.randrange(0, 50, 5),
                    microseconds=draw.choice([0, 0, 1, 1999]),
                ),
                role,
                content,
                draw.choice([None, False, False, False, True]),
                draw.choice(["a", "b", "z", None]),
                draw.choice(
                    [
                        None,
                        [],
                        *[[random_tool_call() for _ in range(draw.randint(1, 3))]] * 12,
                    ]
                ),
            )
        )
    return _add_duplicates(draw, rows)


def model_calls(draw: Random) -> list[tuple]:
    pair = '{"original": "b", "improved": "c"}'
    json_edge_cases = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        "{} []",
        "[],[]",
        f"```json\n{pair}\n```",
        "{'a': 1}",
    ]
    replies_by_task = {
        "sentiment": [
            None,
            f" POSITIVE{NBSP}",
            "negative",
            "negative.",
            "mixed",
            "positive",
        ],
        "sentiment_json": [
            *json_edge_cases,
            f'{NBSP}{{"sentiment": "a", "sentiment": "~b", "confidence": 3, "reason": "say \\"x\\" \\\\"}}\n',
            '{"sentiment": 1, "confidence": "0.5", "Reason": "r", "reason": {"a": 1, "a": 2}}',
            '{"sentiment": "", "confidence": -1.5e-1, "reason": "true"}',
        ],
        "rewrite": [
            *json_edge_cases,
            f"[{pair}]\n",
            f"{NBSP}[{pair}]",
            f"[1, null, [{pair}], {json.dumps(pair)}, {pair}]",
        ],
        "cover_letter": [" Dear all \n"],
        "reasoning": ["42"],
        "steps": ["1."],
        "poem": ["Roses"],
    }

    def make_response(reply: str | None) -> str:
        choice = {
            "message": {"content": reply},
            "finish_reason": draw.choice(["stop", "length", None]),
        }
        usage = draw.choice(
            [{"usage": {"total_tokens": 9}}, {"usage": {"total_tokens": None}}, {}]
        )
        choices = draw.choice([[choice], [choice, None, {}, choice]])
        return json.dumps(
            {"model": draw.choice(["m", "M", None]), "choices": choices, **usage}
        )

    malformed_responses = [
        None,
        "",
        "[]",
        "{}",
        '{"model": "m", "choices": []}',
        '{"choices": "x"}',
        make_response("x") + "!",
    ]
    cases = [
        (task, make_response(reply))
        for task, replies in replies_by_task.items()
        for reply in replies * 3
    ]
    cases += [
        (task, response) for task in replies_by_task for response in malformed_responses
    ]
    input_texts = [None, " ", " 100% good\n", "%s {0}"]
    rows = [
        (
            call_id,
            1,
            DST_GAP_TIME + timedelta(minutes=draw.randrange(90)),
            task,
            draw.choice([-1, 0, 1, 3, 5]),
            draw.choice(input_texts),
            draw.choice(input_texts),
            draw.choice([None, [], [None, " "], [" a ", None, "b"], ["b"]]),
            draw.choice(["positive", "positive", "negative", "mixed", "Mixed", None]),
            response,
        )
        for call_id, (task, response) in enumerate(cases)
    ]
    return _add_duplicates(draw, rows)
