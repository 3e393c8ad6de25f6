"""Synthetic PII training examples for an unlabelled corpus.

Random values in PII formats, and hard negatives such as order numbers and checksums,
are inserted into passages from the corpus. This lets a model learn from the corpus's own
vocabulary without being trained on real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.documents import sample_by_id_hash, select_id_and_valid_text
from tallyloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    CANDIDATE_KINDS,
)
from tallyloom.llm.pii_rules import Span, extract_digits, iban_remainder, luhn_remainder

# Template placeholders: # is a digit, % a hex digit, * a letter or digit, and ~ a word. A trailing L is a Luhn
# check digit, and ?? the check digits of an IBAN.
# Templates that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "account": (
        "###############L",
        "#### #### #### ###L",
        "####.####.####.###L",
        "####/####/####/###L",
        "#### ###### ####L",
        "DE?? #### #### #### #### ##",
        "FR??#######################",
        "ES?? #### #### #### #### ####",
        "NL??BANK##########",
    ),
    "telephone": (
        "(###) ###-####",
        "+# (###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
        "+## ### ######",
        "(0##) #### ####",
    ),
    "identity": ("###-##-####",),
    "network": (
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%::%%%%:%%",
        "fe80::%%%%:%%%%:%%%:%%%%",
        "%%:%%:%%:%%:%%:%%",
        "%%-%%-%%-%%-%%-%%",
        "1##[.]##[.]1##[.]#",
        "##.1##.##[.]##",
    ),
    "mailbox": (
        "~ [at] ~ [dot] com",
        "~.~ (at) ~.org",
        "~ at ~ dot net",
        "~.~ @ ~.com",
        "~##[at]~.de",
        "~ AT ~ DOT co DOT uk",
    ),
    "secret": ("sk_" + "*" * 32, "ghp_" + "*" * 36, "*" * 40),
}
# Templates that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "account": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "############",
    ),
    "telephone": (
        "###-####",
        "##########",
        "### ### ###",
        "0### #######",
        "###.###.####",
        "### ### ####",
        "0##/#######",
    ),
    "identity": ("#########", "### ## ####"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "~##",
        "~*#!",
        "*" * 10,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
}
# Templates that are never PII.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.19##",
    "1#:3#:0#",
    "19##-20##",
    "# ### ###",
    "##.###.###",
    "#.########",
    "978-#-###-#####-#",
    "## ## ### #### ##",
    "20##-0#-1# 1#:3#:0#",
    "##.#.####.###",
    "#.3##.#.9##",
    "~ at ~.com",
    "~: ~",
    "~ = ~",
    "https://~.org/~/####",
    "~_~_~_v#",
    "~-~-~-20##",
    "AB## #### #### ####",
    "19## 19## 20## 20##",
)
_SEPARATORS = (" ", ": ", " no. ", " number ", " is ", " ~ ", " = ")
_SECRET_SEPARATORS = (": ", "=", " = ", ' = "', ": '")
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]{1,15}[.,!]?(?!\S)")
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)
_ANNOTATED_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})


def generate_synthetic_examples(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 500,
    examples_per_document: int = 24,
) -> DataFrame:
    """Deterministically generate ``max_documents * examples_per_document`` rows of ``text`` and ``spans``.

    Surrounding text is sampled from at most ``max_documents`` documents. A smaller corpus is padded with random words.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, text in zip(batch["seed"].to_pylist(), batch["text"].to_pylist()):
                rng, words = random.Random(seed), _PLAIN_WORD.findall(text)
                yield pa.RecordBatch.from_pylist(
                    [
                        _generate_example(rng, words)
                        for _ in range(examples_per_document)
                    ],
                    _ANNOTATED_SCHEMA,
                )

    texts = select_id_and_valid_text(docs, id_column, text_column)
    sampled = sample_by_id_hash(texts, texts.select("id"), max_documents).select(
        xxhash64("id").alias("seed"), "text"
    )
    padding = docs.sparkSession.range(max_documents).select(
        col("id").alias("seed"), lit("").alias("text")
    )
    source_docs = (
        sampled.distinct()
        .union(padding)
        .orderBy(col("text") == "", "seed", "text")
        .limit(max_documents)
    )
    return source_docs.mapInArrow(
        generate_batches, from_arrow_schema(_ANNOTATED_SCHEMA)
    )


def _generate_example(rng: random.Random, words: list[str]) -> dict:
    def sample_passage() -> str:
        start = rng.randrange(len(words) or 1)
        length = rng.randrange(8)
        return (
            " ".join(words[start : start + length])
            if words
            else _fill_template(" ".join("~" * length), rng)
        )

    text, spans = sample_passage(), []
    for is_first in [True] + [False] * (rng.random() < 0.15):
        prefix, value, kind = _generate_phrase(rng, may_have_cue=is_first)
        text = f"{text} {prefix}".lstrip()
        if kind:
            spans.append(Span(len(text), len(text) + len(value), kind)._asdict())
        text += value + (prefix[-1] if prefix.endswith(('"', "'")) else "")
    return {
        "text": f"{text}{rng.choice(('', '', '.', ','))} {sample_passage()}".rstrip(),
        "spans": spans,
    }


def _generate_phrase(
    rng: random.Random, may_have_cue: bool
) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)``, where ``kind`` is None if the value is not PII in that context."""
    kind = rng.choice(CANDIDATE_KINDS)
    keywords = (
        rng.choice((CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS, ""))
        if may_have_cue
        else ""
    )
    templates = rng.choice(
        (
            _UNAMBIGUOUS_TEMPLATES[kind],
            _AMBIGUOUS_TEMPLATES.get(kind, _UNAMBIGUOUS_TEMPLATES[kind]),
            _NON_PII_TEMPLATES,
        )
    )
    if (
        templates is _UNAMBIGUOUS_TEMPLATES[kind]
        and keywords == NON_PII_KEYWORDS
        or templates is _NON_PII_TEMPLATES
        and keywords == CONTEXT_KEYWORDS[kind]
    ):
        keywords = ""
    prefix = keywords and rng.choice(keywords.split()) + rng.choice(
        _SECRET_SEPARATORS if kind == "secret" else _SEPARATORS
    )
    is_pii = (
        templates is _UNAMBIGUOUS_TEMPLATES[kind] or keywords == CONTEXT_KEYWORDS[kind]
    )
    return (
        _fill_template(prefix, rng),
        _with_check_digits(rng.choice(templates), rng),
        kind if is_pii else None,
    )


def _with_check_digits(template: str, rng: random.Random) -> str:
    value = _fill_template(template, rng)
    if template.endswith("L"):
        return value[:-1] + str(-luhn_remainder(extract_digits(value) + "0") % 10)
    if "??" in template:
        return value.replace(
            "??",
            f"{98 - iban_remainder(value.replace('??', '00').replace(' ', '')):02d}",
        )
    return value


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))
