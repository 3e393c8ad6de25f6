"""Column expressions for stripping, splitting and tokenising text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
)

from tallyloom.frames import ColumnLike, column

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Common English words that keyword search ignores.
STOP_WORDS = tuple(
    "a an the and or in on of for to is are was were by with at from that this as be it its "
    "their they we you our your".split()
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(column(text), lit(WHITE_SPACE))


def strip_to_null(text: ColumnLike) -> Column:
    """Strip the text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def normalize_text(text: ColumnLike) -> Column:
    """Strip and lowercase the text, treating null as an empty string."""
    return lower(strip(null_to_empty(text)))


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def snippet(text: ColumnLike, length: int = 200) -> Column:
    """Return a one-line preview: the first ``length`` code points of the stripped text, with line feeds as spaces."""
    return replace(substring(strip(text), 1, length), lit("\n"), lit(" "))


def words(text: ColumnLike) -> Column:
    """Split on Unicode whitespace and drop empty tokens. Null text yields an empty array."""
    return array_remove(split(null_to_empty(text), r"(?U)\s+"), "")


def terms(text: ColumnLike) -> Column:
    """Extract lowercase alphanumeric tokens, keeping duplicates."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)


def unigrams_and_bigrams(text: ColumnLike) -> Column:
    """Return the :func:`terms` followed by their space-joined bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda term, i: concat(term, lit(" "), get(unigrams, i + 1))
        )
        return concat(unigrams, array_compact(bigrams))

    # Bind the terms in the outer lambda so the text is not tokenised again for every bigram.
    return transform(array(terms(text)), append_bigrams)[0]


def sentence_terms(text: ColumnLike) -> Column:
    """Return the :func:`terms` of each sentence that has any. Sentences end at ``.``, ``!`` or ``?`` before whitespace."""
    sentences = split(null_to_empty(text), f"(?<=[.!?])[{WHITE_SPACE}]")
    return F.filter(transform(sentences, terms), lambda tokens: array_size(tokens) > 0)


def keyword_tokens(text: ColumnLike, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the distinct lowercase words, with stop words and ASCII punctuation removed.

    Stop words are removed first, so ``the,`` is kept as ``the`` and a standalone dash yields an empty token.
    """
    stop_word_array = split(lit(" ".join(stop_words)), " ")
    keywords = array_except(words(lower(column(text))), stop_word_array)
    # A single regexp_replace over the joined words is much cheaper than one per word.
    joined = nullif(array_join(keywords, " "), lit(""))
    tokens = array_distinct(split(regexp_replace(joined, r"\p{Punct}+", ""), " "))
    return coalesce(tokens, array().cast("array<string>"))
