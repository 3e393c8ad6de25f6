"""A text encoder distilled from precomputed language model embeddings.

Each term's vector is the mean normalised embedding of the texts that contain it, so words used in
similar contexts get similar vectors. A new text is embedded as the sum of its term vectors. All data
stays in DataFrames: the vocabulary is never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, explode, expr, struct

from tallyloom.functions.arrays import is_nonzero_vector, l2_normalize
from tallyloom.functions.text import terms
from tallyloom.operators.joins import salted_join
from tallyloom.storage import checkpoint

# Pseudo-count that shrinks each term's mean towards zero, which keeps rare terms from dominating.
_SMOOTHING_TEXTS = 2


def _distinct_terms() -> Column:
    return explode(array_distinct(terms("text"))).alias("term")


def learn_term_vectors(texts: DataFrame, dimensions: int) -> DataFrame:
    """Compute one ``vector`` per ``term`` from the rows whose ``text`` has a valid ``embedding``.

    The global mean embedding is subtracted, so very common words carry little weight.
    """
    valid_df = texts.where(is_nonzero_vector("embedding", dimensions))
    normalized_df = checkpoint(
        valid_df.select("text", l2_normalize("embedding").alias("direction"))
    )
    global_mean = normalized_df.agg(
        *(expr(f"avg(direction[{i}])") for i in range(dimensions))
    ).first()
    mean_exprs = (
        f"sum(direction[{i}] - {mean or 0.0!r}D) / (count(*) + {_SMOOTHING_TEXTS})"
        for i, mean in enumerate(global_mean)
    )
    occurrences = normalized_df.select("direction", _distinct_terms())
    return occurrences.groupBy("term").agg(
        expr(f"array({', '.join(mean_exprs)}) as vector")
    )


def embed_texts(
    texts: DataFrame, key: Sequence[str], term_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return the ``key`` columns and ``embedding`` of every ``text`` with at least one in-vocabulary term."""
    sums_sql = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
    matched_terms = salted_join(
        texts.select(*key, _distinct_terms()), term_vectors, ["term"], struct(*key)
    )
    return matched_terms.groupBy(*key).agg(expr(f"array({sums_sql}) as embedding"))
