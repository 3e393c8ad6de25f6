"""Find the source span that supports a sentence using word-level local alignment.

Joining sentence words to their positions in the source documents finds every match that can raise an alignment's
score. Only those positions are passed to the dynamic programming step (Smith and Waterman, 1981), so document text
is not duplicated per sentence, and sentence-source pairs with no words in common are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    posexplode,
    sort_array,
    struct,
)

from tallyloom.functions.text import sentence_terms, terms
from tallyloom.operators.joins import salted_join
from tallyloom.operators.ranking import first_per_group
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import checkpoint

# Score for a matching pair of words. Mismatches and gaps each carry a penalty of 1 per word.
MATCH_SCORE = 2

_SENTENCE_KEY = ["question_id", "sentence_no"]
_ALIGNMENT_SCHEMA = "struct<score: int, first_word: int, last_word: int>"


def find_supporting_spans(
    questions: DataFrame,
    answer_col: str,
    sources: DataFrame,
    documents: DataFrame,
    min_support: float = 0.5,
) -> DataFrame:
    """Return one row per sentence in ``answer_col``, with its best alignment to any of the question's sources.

    ``sources`` has a few rows of ``rank`` and ``document_id`` per ``question_id``. ``support`` is the alignment
    ``score`` divided by the maximum possible score, and ``span`` holds the document's words from ``first_word`` to
    ``last_word``. Ties are broken by best rank, then earliest end, then shortest span. A sentence with no words in
    common with any source gets a score of 0 and a null document and span.
    """
    exploded_sentences = posexplode(sentence_terms(answer_col)).alias(
        "sentence_no", "said"
    )
    sentences = checkpoint(questions.select("question_id", exploded_sentences))
    sources = checkpoint(sources)
    source_docs = documents.join(
        sources.select("document_id").distinct(), "document_id"
    )
    source_docs = checkpoint(
        source_docs.select("document_id", terms("text").alias("words"))
    )

    doc_words = source_docs.select(
        "document_id", posexplode("words").alias("position", "word")
    )
    positions = doc_words.groupBy("document_id", "word").agg(
        collect_list("position").alias("positions")
    )
    exploded_words = posexplode("said").alias("place", "word")
    answer_words = sentences.join(sources, "question_id").select(
        *_SENTENCE_KEY, "rank", "document_id", exploded_words
    )
    matches = salted_join(
        answer_words, positions, ["document_id", "word"], "question_id"
    )
    repartitioned = matches.repartition(
        get_shuffle_partitions(questions.sparkSession), *_SENTENCE_KEY
    )
    grouped_matches = repartitioned.groupBy(*_SENTENCE_KEY, "rank", "document_id").agg(
        sort_array(collect_list(struct("place", "positions"))).alias("matches")
    )
    aligned = grouped_matches.withColumn(
        "best", arrow_udf(_align_batch, _ALIGNMENT_SCHEMA)("matches")
    )
    aligned = aligned.select(*_SENTENCE_KEY, "rank", "document_id", "best.*")
    best = checkpoint(first_per_group(aligned, _SENTENCE_KEY, [desc("score"), "rank"]))

    span = expr(
        "array_join(slice(words, first_word + 1, last_word - first_word + 1), ' ')"
    )
    best_spans = (
        salted_join(best, source_docs, ["document_id"], "question_id")
        .withColumn("span", span)
        .drop("words")
    )
    support = col("score") / (MATCH_SCORE * array_size("said"))
    return (
        sentences.join(best_spans, _SENTENCE_KEY, "left")
        .fillna({"score": 0})
        .select(
            *_SENTENCE_KEY,
            array_size("said").alias("n_words"),
            "score",
            support.alias("support"),
            (support >= min_support).alias("supported"),
            *("document_id", "first_word", "last_word", "span"),
        )
    )


def align(matches: dict[int, list[int]]) -> tuple[int, int, int]:
    """Return the score and the first and last document positions of the best local alignment.

    ``matches`` maps sentence word indices to document positions. Ties are broken by earliest end, then latest start.
    """
    positions = np.unique(np.concatenate(list(matches.values())))
    # Cap gap lengths at the maximum possible score, since no optimal alignment can span a longer gap.
    columns = np.minimum(
        np.diff(positions, prepend=positions[0]), MATCH_SCORE * len(matches) + 1
    ).cumsum()
    width = columns[-1] + 1
    # Each cell encodes score * width + start, so max breaks ties by latest start. A new alignment scores 0.
    offsets = np.arange(width)
    row, best = np.zeros((2, width), np.int64)
    for word_idx in range(min(matches), max(matches) + 1):
        diagonal = np.maximum(np.append(0, row[:-1]), offsets) - width
        diagonal[columns[np.searchsorted(positions, matches.get(word_idx, ()))]] += (
            MATCH_SCORE + 1
        ) * width
        row = (
            np.maximum.accumulate(np.maximum(diagonal, row - width) + offsets * width)
            - offsets * width
        )
        best = np.maximum(best, row)
    end = (best // width).argmax()
    score, start = divmod(best[end], width)
    return int(score), *positions[np.searchsorted(columns, [start, end])].tolist()


def _align_batch(pairs: pa.Array) -> pa.Array:
    alignments = [
        align({match["place"]: match["positions"] for match in pair.as_py()})
        for pair in pairs
    ]
    return pa.array(
        alignments,
        pa.struct(dict.fromkeys(("score", "first_word", "last_word"), pa.int32())),
    )
