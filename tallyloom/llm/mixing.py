"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many complete epochs as fit in its target. The remainder is a weighted sample
without replacement: each document gets an exponential random key divided by its quality, and documents are
selected in key order until their cumulative size reaches the remaining budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.frames import ColumnLike, column, repartition_if_small
from tallyloom.llm.documents import (
    prepare_for_text_join,
    text_or_empty,
    unique_column_name,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.running import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from tallyloom.session import get_setting, get_shuffle_partitions
from tallyloom.storage import checkpoint

MIN_QUALITY = 1e-6

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[!#$%&*+<=>@^_`{|}~]"
_UNIFORM_BITS = 52


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(_WORD_PATTERN)).cast("bigint")


def prose_quality(text: ColumnLike) -> Column:
    """Return a quality weight: 1 for plain prose, and 0.5 when one byte in twenty is a symbol such as ``#``."""
    content = text_or_empty(text)
    return 1 / (
        1
        + 20.0
        * regexp_count(content, lit(_SYMBOL_PATTERN))
        / greatest(octet_length(content), lit(1))
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: list[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with null last."""
    sources = checkpoint(docs.select(column(source_column).alias("source")).distinct())
    numbered = with_row_number(sources, [col("source").isNull(), "source"])
    weight = get(lit(cycle), ((col("position") - 1) % len(cycle)).cast("int"))
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnLike,
    quality: ColumnLike | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    A ``share`` of the total size is allocated to the sources by ``weights`` (columns ``source`` and ``weight``).
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half a document. The random draws depend only on
    ids and ``seed``.

    Null is treated as a regular source, and a source without a positive weight or size contributes nothing. Null and
    negative sizes count as 0. Null or non-finite qualities default to 1, and all are clamped to at least
    ``MIN_QUALITY``. Duplicate rows are separate documents with the same sampling key, as are rows with a null
    id. Empty input returns no rows, and other columns are ignored.
    """
    keyed = _with_sampling_key(
        repartition_if_small(docs),
        column(size).alias("size"),
        quality,
        id_column,
        source_column,
        seed,
    )
    copies = col("epochs") + col("is_drawn").cast("bigint")
    return _draw(keyed, weights, share, max_epochs).select(
        col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnLike,
    quality: ColumnLike | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the dataset that :func:`plan_mix` describes: each row, with all its columns, once per sampled copy.

    A row is sampled if its key is at most the largest sampled key of its source. The join therefore needs only
    one row per source, and the texts are not shuffled unless there are too many sources to broadcast.

    Edge cases are handled as in :func:`plan_mix`, except that rows of a source with equal keys, such as duplicate
    rows, are sampled together.
    """
    keyed_sizes = _with_sampling_key(
        repartition_if_small(docs),
        column(size).alias("size"),
        quality,
        id_column,
        source_column,
        seed,
    )
    last_key = F.max(when(col("is_drawn"), col("key"))).alias("last_key")
    cutoffs = (
        _draw(keyed_sizes, weights, share, max_epochs)
        .groupBy("origin", "epochs")
        .agg(last_key)
    )
    keyed_docs = _with_sampling_key(
        docs, struct("*").alias("row"), quality, id_column, source_column, seed
    )
    copies = col("epochs").cast("int") + when(
        col("key") <= col("last_key"), 1
    ).otherwise(0)
    exploded_copies = explode(array_repeat(lit(0), copies))
    return (
        lookup_join(keyed_docs, cutoffs, ["origin"], "id")
        .select("row", exploded_copies)
        .select("row.*")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Replicate or drop each row of ``docs`` according to a stored :func:`plan_mix` result, keeping all columns.

    Rows with the same id, including null, all get the maximum copy count planned for that id.
    """
    join_key, copies, copy_number = (
        unique_column_name(docs, name) for name in ("id", "copies", "turn")
    )
    counts = plan.groupBy(column(id_column).alias(join_key)).agg(
        F.max("copies").cast("int").alias(copies)
    )
    joined = docs.join(
        prepare_for_text_join(counts.where(col(copies) > 0)),
        column(id_column).eqNullSafe(col(join_key)),
    )
    return joined.withColumn(copy_number, explode(sequence(lit(1), copies))).drop(
        join_key, copies, copy_number
    )


def _null_safe_source_key(source_column: str) -> Column:
    """Wrap the source in a struct so that null sources match in joins."""
    return struct(column(source_column).alias("source")).alias("origin")


def _with_sampling_key(
    docs: DataFrame,
    payload: Column,
    quality: ColumnLike | None,
    id_column: str,
    source_column: str,
    seed: int,
) -> DataFrame:
    """Return each row's ``id``, ``origin``, ``payload`` column, sanitised ``quality`` and exponential ``key``."""
    raw_quality = lit(1.0) if quality is None else column(quality).cast("double")
    projected = docs.select(
        column(id_column).alias("id"),
        _null_safe_source_key(source_column),
        payload,
        raw_quality.alias("quality"),
    )
    clean_quality = when(
        F.abs("quality") < math.inf, greatest("quality", lit(MIN_QUALITY))
    ).otherwise(1.0)
    uniform = (
        shiftrightunsigned(xxhash64("id", lit(seed)), 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS
    return projected.withColumn("quality", clean_quality).withColumn(
        "key", -log(uniform) / col("quality")
    )


def _draw(
    keyed: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's target and complete ``epochs``, and flag rows sampled for the remainder as ``is_drawn``."""
    doc_sizes = checkpoint(
        keyed.withColumn("size", greatest(col("size").cast("bigint"), lit(0)))
    )
    with_targets = lookup_join(
        doc_sizes,
        _compute_source_targets(doc_sizes, weights, share, max_epochs),
        ["origin"],
        "id",
    )
    order_by = ["key", "id", "size"]
    cumulative = with_running_aggregates(
        with_targets,
        ["origin"],
        order_by,
        _sampling_key_bucket(doc_sizes),
        through=RunningAggregate("sum", "size"),
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    return cumulative.withColumns(
        {"epochs": epochs, "is_drawn": col("through") - col("size") / 2 < remainder}
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("source_rows"),
        avg("quality").alias("mean_quality"),
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    valid_weights = weights.where((weight > 0) & (weight < math.inf)).groupBy(
        _null_safe_source_key("source")
    )
    valid_weights = valid_weights.agg(F.max(weight).cast("double").alias("weight"))
    sources = checkpoint(
        totals.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    )

    # Water-filling: increase the size allocated per unit of weight until no further source reaches its cap.
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _sampling_key_bucket(doc_sizes: DataFrame) -> Column:
    """Split each source's key range into buckets of similar row counts, using the keys' known distribution."""
    spark = doc_sizes.sparkSession
    slice_rows = min(
        get_setting(spark, "sliceRows"),
        doc_sizes.count() // (4 * get_shuffle_partitions(spark)) + 1,
    )
    return floor(
        -expm1(-col("key") * col("mean_quality")) * col("source_rows") / slice_rows
    )
