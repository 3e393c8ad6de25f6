"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. To handle skew, this module range-partitions
large groups into *slices* by sort key. Windows run within each slice, and one summary row per slice
propagates state between slices, so even a dominant group is distributed across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tallyloom.frames import (
    ColumnLike,
    column,
    repartition_by_group,
    with_columns_computed_once,
)
from tallyloom.session import get_setting

SLICE_KEY = "_part"
SORT_KEY = "_place"
IS_SPLIT = "_split"

_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Slices:
    """Rows labelled with their slice.

    ``SLICE_KEY`` is a struct of the row's ``group`` and ``slice`` number, ``SORT_KEY`` is its sort key,
    and ``IS_SPLIT`` flags groups that may span multiple slices. ``any_split`` is false when no group
    does, so no cross-slice merge is needed. ``n_rows`` is 0 unless the rows were counted.
    """

    rows: DataFrame
    any_split: bool
    n_rows: int = 0

    @staticmethod
    def across() -> WindowSpec:
        """Return a window over slice summaries, partitioned by group and ordered by slice number."""
        return Window.partitionBy(f"{SLICE_KEY}.group").orderBy(f"{SLICE_KEY}.slice")


def split_into_slices(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    slice_by: Column | None = None,
    most_rows: float = math.inf,
) -> Slices:
    """Cut large groups into slices of about ``spark.tallyloom.sliceRows`` consecutive rows.

    ``order`` sorts ascending with nulls first. The cuts come from a bounded sample of sort keys;
    they decide the balance of the work and never the result. A caller who knows an evenly spread
    expression that rises with the order passes it as ``slice_by`` and saves the sampling. One whose
    work grows faster than its rows asks for shorter slices with ``most_rows``.
    """
    keyed = rows.withColumns(
        {"_group": _key_struct(group), SORT_KEY: _key_struct(order)}
    )
    if slice_by is not None:
        return _label_slices(keyed, slice_by, lit(True), any_split=True)

    keyed, n_rows = keyed.withColumn("_key", struct("_group", SORT_KEY)), keyed.count()
    boundaries = _sample_slice_boundaries(
        keyed,
        n_rows,
        min(most_rows, get_setting(rows.sparkSession, "sliceRows")),
        grouped=bool(group),
    )
    if not boundaries:
        return _label_slices(keyed, lit(0), lit(False), any_split=False, n_rows=n_rows)
    keys_type = ArrayType(keyed.schema["_key"].dataType)
    slice_id = col("_slice")

    def to_array_literal(keys: list[str]) -> Column:
        return from_json(lit(f"[{','.join(keys)}]"), keys_type, _LOSSLESS_JSON_OPTIONS)

    # Binary search the boundaries, resolving one bit of the slice number per iteration.
    keyed = keyed.withColumn("_slice", lit(0))
    for stride in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        in_upper_half = col("_key") >= get(
            to_array_literal(boundaries[stride - 1 :: 2 * stride]), slice_id
        )
        keyed = keyed.withColumn(
            "_slice", 2 * slice_id + when(in_upper_half, 1).otherwise(0)
        )
    boundary_groups = to_array_literal(boundaries)["_group"]
    spans_lower, spans_upper = (
        get(boundary_groups, index).eqNullSafe(col("_group"))
        for index in (slice_id - 1, slice_id)
    )
    return _label_slices(
        with_columns_computed_once(keyed, _slice=slice_id),
        slice_id,
        spans_lower | spans_upper,
        any_split=True,
        n_rows=n_rows,
    )


def _key_struct(values: Sequence[ColumnLike]) -> Column:
    fields = [column(value) for value in values] or [lit(0)]
    return struct(*(field.alias(f"k{index}") for index, field in enumerate(fields)))


def _label_slices(
    keyed: DataFrame,
    slice_id: Column,
    is_split: Column,
    any_split: bool,
    n_rows: int = 0,
) -> Slices:
    slice_key = struct(col("_group").alias("group"), slice_id.alias("slice"))
    labelled = keyed.withColumns({SLICE_KEY: slice_key, IS_SPLIT: is_split}).drop(
        "_group", "_key", "_slice"
    )
    return Slices(labelled, any_split, n_rows)


def _sample_slice_boundaries(
    keyed: DataFrame, n_rows: int, rows_per_slice: float, grouped: bool
) -> list[str]:
    """Return the sorted slice boundaries (inclusive start keys) as JSON strings."""
    n_slices = min(math.ceil(n_rows / rows_per_slice), _MAX_SLICES)
    if not grouped:
        n_slices = min(
            max(n_slices, keyed.sparkSession.sparkContext.defaultParallelism), n_rows
        )
    if n_slices <= 1:
        return []

    step = min(_SAMPLES_PER_SLICE, max(n_rows // n_slices, 1))
    sample = keyed.select("_key").sample(min(1.0, n_slices * step / n_rows), seed=0)
    keys = col("keys")

    def is_boundary(key: Column, index: Column) -> Column:
        inside_large_group = (
            get(keys, index - math.ceil(step / 2))["_group"] == key["_group"]
        )
        return (pmod(index, lit(step)) == 0) & inside_large_group

    sorted_sample = sample.agg(sort_array(collect_list("_key")).alias("keys"))
    return sorted_sample.select(
        transform(
            F.filter(keys, is_boundary),
            lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS),
        )
    ).first()[0]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window frame within each row's group.

    The ``through`` frame covers rows up to and including the current row, ``after`` covers the
    following rows, and ``whole`` covers the entire group. The sum of an empty frame is 0.
    """

    function: Literal["sum", "min", "max"]
    value: ColumnLike
    frame: Literal["through", "after", "whole"] = "through"

    def aggregate(self, value: ColumnLike) -> Column:
        """Apply the aggregate function."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.function](column(value))

    def within_slice(self) -> Column:
        """Aggregate over the part of the frame within the current row's slice."""
        return self.within([SLICE_KEY], SORT_KEY)

    def within(self, group: Sequence[str], order: ColumnLike) -> Column:
        """Aggregate over a standard window, for groups that fit in a single task."""
        window = self._framed(
            Window.partitionBy(*map(column, group)),
            column(order),
            last=Window.currentRow,
        )
        local_agg = self.aggregate(self.value).over(window)
        return coalesce(local_agg, lit(0)) if self.function == "sum" else local_agg

    def across_slices(self, summary_col: str) -> Column:
        """Aggregate the summaries of the slices fully covered by the frame."""
        window = self._framed(Slices.across(), col(f"{SLICE_KEY}.slice"), last=-1)
        return self.aggregate(summary_col).over(window)

    def merge(self, local_agg: Column, cross_slice_agg: Column) -> Column:
        """Merge the within-slice and cross-slice aggregates."""
        if self.frame == "whole":
            return coalesce(cross_slice_agg, local_agg)
        if self.function == "sum":
            return local_agg + coalesce(cross_slice_agg, lit(0))
        return (least if self.function == "min" else greatest)(
            local_agg, cross_slice_agg
        )

    def _framed(self, window: WindowSpec, order: Column, last: int) -> WindowSpec:
        if self.frame == "after":
            # Spark recomputes a shrinking frame for every row, so reverse the sort and use a growing frame.
            return window.orderBy(order.desc()).rowsBetween(
                Window.unboundedPreceding, -1
            )
        end = Window.unboundedFollowing if self.frame == "whole" else last
        return window.orderBy(order).rowsBetween(Window.unboundedPreceding, end)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    slice_by: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named :class:`RunningAggregate`.

    ``order`` should be unique within a group. ``rows`` is read more than once, so checkpoint it
    first if it is expensive to compute.
    """
    slices = split_into_slices(rows, group, order, slice_by)
    partitioned = repartition_by_group(slices.rows, [SLICE_KEY], slices.n_rows)
    result = partitioned.withColumns(
        {name: spec.within_slice() for name, spec in aggregates.items()}
    )
    if slices.any_split:
        summaries = (
            slices.rows.where(IS_SPLIT)
            .groupBy(SLICE_KEY)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        cross_slice_aggs = struct(
            *(spec.across_slices(name).alias(name) for name, spec in aggregates.items())
        )
        result = result.join(
            summaries.select(SLICE_KEY, cross_slice_aggs.alias("_carried")),
            SLICE_KEY,
            "left",
        )
        result = result.withColumns(
            {
                name: spec.merge(column(name), col("_carried")[name])
                for name, spec in aggregates.items()
            }
        )
    return result.drop(SLICE_KEY, SORT_KEY, IS_SPLIT, "_carried")


def with_row_number(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole DataFrame."""
    return with_running_aggregates(
        rows, group, order, **{name: RunningAggregate("sum", lit(1))}
    )


def descending(value: ColumnLike) -> list[Column]:
    """Return ``order`` keys that sort a numeric column descending with nulls last."""
    numeric_col = column(value)
    return [numeric_col.isNull(), lit(0).cast("bigint") - numeric_col]
