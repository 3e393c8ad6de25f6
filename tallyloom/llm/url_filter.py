"""URL allowlist and blocklist filtering using hashed host-suffix and path-prefix lookup keys.

Each URL is expanded into every lookup key that could match a rule. The keys are equi-joined to the
rules on a SHA-256 prefix, matches are verified against the full digest, and the longest rule takes
precedence. Only built-in functions are used, and there is no limit on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tallyloom.frames import ColumnLike, column
from tallyloom.llm.documents import (
    prepare_for_text_join,
    text_or_empty,
    unique_column_name,
)
from tallyloom.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match wins; ties prefer block rules, then the lexicographically greatest rule. If no rule
    matches, the rule is null and the verdict is ``default``. ``prefix_bytes`` only affects how many false
    positives the full digest comparison has to reject.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs are never
    truncated. Rows are deduplicated by id, host and path, and other columns are ignored.
    Rules without a host or a known verdict are ignored, and a null rule path matches every path. Either
    DataFrame may be empty.
    """
    valid_rules = _prepare_rules(rules)
    # Safe to collect: rules totalling n characters have fewer than sqrt(2n) distinct lengths.
    depths, lengths = valid_rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    precedence = struct(length("rule").alias("length"), "verdict", "rule").alias("hit")
    hashed_rules = (
        valid_rules.groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .select(_digest(col("rule")).alias("rule_digest"), precedence)
        .withColumn("prefix", substring("rule_digest", 1, prefix_bytes))
    )

    url_parts = pages.select(
        column(id_column), url_host(url_column), url_path(url_column)
    ).toDF("id", "host", "path")
    digests = transform(_url_lookup_keys(sorted(depths), sorted(lengths)), _digest)
    probes = url_parts.withColumn("digest", explode_outer(digests))
    probes = probes.withColumn("prefix", substring("digest", 1, prefix_bytes))
    verified_match = when(col("digest") == col("rule_digest"), col("hit"))
    best_matches = (
        lookup_join(probes, hashed_rules, ["prefix"], spread_by="id", how="left")
        .groupBy("id", "host", "path")
        .agg(F.max(verified_match).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        col("id").alias(id_column), "host", "path", "best.rule", verdict
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Drop pages whose id is blocked by :func:`classify_urls`, preserving all columns.

    Rows that share an id, including a null id, are all dropped if any is blocked. A null or empty URL gets the
    ``default`` verdict. Supports URLs of any length and empty input, and avoids column name collisions.
    """
    join_key = unique_column_name(pages, "blocked_id")
    classified = classify_urls(pages, rules, id_column, url_column, default)
    blocked_ids = classified.where(col("verdict") == BLOCK).select(
        column(id_column).alias(join_key)
    )
    return pages.join(
        prepare_for_text_join(blocked_ids),
        column(id_column).eqNullSafe(col(join_key)),
        "left_anti",
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = text_or_empty("path")
    is_valid = (host != "") & ((path == "") | path.startswith("/"))
    return rules.where(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("depth"),
        length(path).alias("path_length"),
    )


def _url_lookup_keys(depths: list[int], lengths: list[int]) -> Column:
    """Combine every host suffix with every path prefix, at the depths and lengths used by the rules."""

    def distinct_substrings(sizes: list[int], extract) -> Column:
        return array_distinct(transform(lit(sizes).cast("array<int>"), extract))

    suffixes = distinct_substrings(
        depths, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    prefixes = distinct_substrings(lengths, lambda n: left("path", n))
    return flatten(
        transform(
            suffixes,
            lambda suffix: transform(prefixes, lambda path: concat(suffix, path)),
        )
    )


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
