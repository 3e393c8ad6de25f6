"""DataFrame helpers shared across the library."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.session import get_setting
from tallyloom.storage import checkpoint

ColumnLike = Column | str

_SAMPLES_PER_LARGE_GROUP = 32


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def require_columns(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise ``ValueError``, listing the available columns, if any required column is missing."""
    available = df.columns
    missing = [name for name in col_names if name not in available]
    if missing:
        raise ValueError(
            f"Unknown columns {missing}; the available columns are {available}."
        )


def small_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as parameters or model results, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def repartition_if_small(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition a small DataFrame to one partition per core before expensive per-row work.

    If the scan has more partitions than there are cores, ``df`` is returned without a shuffle. Pass
    the scan as ``scan_df`` when ``df`` already contains a join or an aggregation.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df if n_partitions > n_cores else df.repartition(n_cores)


def repartition_by_group(
    df: DataFrame, group_cols: Sequence[str], n_rows: float
) -> DataFrame:
    """Bring each group's rows together, with one task for every ``spark.tallyloom.taskRows`` of about ``n_rows``.

    Spark's own number of tasks does not grow with a table, so their sorts and hash tables would. No group may be huge.
    """
    spark = df.sparkSession
    if (n_tasks := math.ceil(n_rows / get_setting(spark, "taskRows"))) <= 1:
        return df
    return df.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), *map(column, group_cols)
    )


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], row_weight: int = 1
) -> list[DataFrame]:
    """Split ``df`` into regular groups (after :func:`repartition_by_group`), followed by skewed groups if any exist.

    A group is skewed above roughly ``spark.tallyloom.sliceRows`` rows. Sizes are estimated from a sample, which affects
    only load balancing, never the result: a group is never split across outputs. Each row counts as ``row_weight``
    rows when sizing tasks. ``df`` is scanned more than once.
    """
    max_rows = get_setting(df.sparkSession, "sliceRows")
    group_key = F.struct(*map(column, group_cols))
    fraction = min(_SAMPLES_PER_LARGE_GROUP / max_rows, 1.0)
    sample_df = df.select(*map(column, group_cols)).sample(fraction, seed=0)
    sizes_df = checkpoint(
        sample_df.groupBy(group_key.alias("_group")).agg(
            (count("*") / fraction).alias("n")
        )
    )
    n_rows, largest_size = sizes_df.agg(F.sum("n"), F.max("n")).fillna(0).first()
    if largest_size <= max_rows:
        return [repartition_by_group(df, group_cols, row_weight * n_rows)]
    hot_keys_df = broadcast_if_small(
        sizes_df.where(col("n") > max_rows).select("_group")
    )
    regular_df, skewed_df = (
        df.join(hot_keys_df, group_key == col("_group"), how)
        for how in ("left_anti", "left_semi")
    )
    return [
        repartition_by_group(regular_df, group_cols, row_weight * n_rows),
        skewed_df,
    ]


def with_columns_computed_once(input_df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimiser inlines a regular column's expression into every filter that references it, but
    does not inline the output of a generator.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    passthrough_cols = (quoted(name) for name in input_df.columns if name not in exprs)
    return input_df.select(*passthrough_cols, inline(array(struct_col)))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is within the size limits.

    Above ``spark.tallyloom.broadcastRows`` or ``broadcastBytes`` it is checkpointed instead, giving
    a regular shuffle join whose skewed keys adaptive query execution can split.
    """
    spark = lookup_df.sparkSession
    max_rows = get_setting(spark, "broadcastRows")
    collected = lookup_df.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows or collected.nbytes > get_setting(
        spark, "broadcastBytes"
    ):
        return checkpoint(lookup_df)
    return broadcast(spark.createDataFrame(collected, lookup_df.schema))
