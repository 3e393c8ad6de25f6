"""Test URL filtering against brute-force matching of every rule to every URL. The URLs are synthetic."""

import runpy
from random import Random

from tallyloom.frames import small_table
from tallyloom.llm.queries import URL_RULES, url_verdicts
from tallyloom.llm.url_filter import RULE_SCHEMA, drop_blocked, classify_urls
from tests.comparison import assert_matches_sql
from tests.llm.corpus import sort_rows, collect_sorted_rows, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/en/" + "x/" * 50_000
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a.net/": ("", "", None, "allow"),
    "http://A.NET": ("a.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://É.Example.NET/en/?q=/de/": (
        "É.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/#x": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://example.com?/de/": ("example.com", "", None, "allow"),
    "a://example.com/de/\nb://c.org/fr/": (
        "example.com",
        "/de/\nb://c.org/fr/",
        "example.com/de/",
        "block",
    ),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
}


def test_query_matches_sql_without_python_udfs_or_nested_loop_joins(spark, small_data):
    verdicts = url_verdicts(spark, small_data)
    assert_matches_sql(verdicts, "url_verdicts", small_data)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_cli_writes_verdicts(spark, tiny_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["", "url_verdicts", "--data-dir", tiny_data, "--output-dir", str(tmp_path)],
    )
    runpy.run_module("tallyloom.llm", run_name="__main__")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "url_verdicts", tiny_data
    )


def test_edge_case_urls_and_duplicate_rows(table):
    pages = add_conflicting_columns(
        table([*enumerate(EDGE_CASE_URLS)] * 2 + [(None, "a://b.net/")], PAGE_SCHEMA)
    )
    rules = table(
        [*URL_RULES, (None, "/", "block"), ("com", "/", None), ("com", "/", "maybe")],
        RULE_SCHEMA,
    )
    expected = [
        (i, *classification) for i, classification in enumerate(EDGE_CASE_URLS.values())
    ] + [(None, "b.net", "/", "net/", "block")]
    assert collect_sorted_rows(classify_urls(pages, rules)) == sort_rows(expected)
    allowed = drop_blocked(pages, rules)
    assert allowed.columns == pages.columns
    assert collect_sorted_rows(allowed, "page_id") == sort_rows(
        [row[:1] for row in expected if row[-1] == "allow"] * 2
    )


def test_large_rule_set_with_colliding_prefixes_and_skewed_host(cramped):
    rng = Random(0)

    def make_host_and_path(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts)))

    rules = [
        (*make_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(150)
    ] + [("c.c", "", "allow")]
    urls = [("a.b", "/x") if i % 3 == 0 else make_host_and_path(6) for i in range(600)]
    expected = []
    for i, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((i, *max(matching_rules, default=(0, "block", None))[1:]))
    pages = small_table(
        cramped,
        [(i, f"https://{host}{path}") for i, (host, path) in enumerate(urls)],
        PAGE_SCHEMA,
    )
    verdicts = classify_urls(
        pages, small_table(cramped, rules, RULE_SCHEMA), default="block", prefix_bytes=1
    )
    assert collect_sorted_rows(verdicts, "page_id", "verdict", "rule") == sort_rows(
        expected
    )


def test_empty_pages_or_rules(table):
    assert classify_urls(
        table([], PAGE_SCHEMA), table(URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    default_verdicts = classify_urls(
        table([(1, "a://b.net/")], PAGE_SCHEMA), table([], RULE_SCHEMA)
    )
    assert collect_sorted_rows(default_verdicts) == [(1, "b.net", "/", None, "allow")]


def test_drop_blocked_removes_all_rows_with_blocked_id_and_handles_empty_input(table):
    rules = table([("net", "/", "block")], RULE_SCHEMA)
    pages = [
        (1, "http://a.net/"),
        (1, "http://a.org/"),
        (None, "http://b.net/"),
        (None, ""),
        (2, None),
        (2, None),
    ]
    assert (
        collect_sorted_rows(drop_blocked(table(pages, PAGE_SCHEMA), rules))
        == [(2, None)] * 2
    )
    assert drop_blocked(table([], PAGE_SCHEMA), rules).isEmpty()
