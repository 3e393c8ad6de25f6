"""Incremental ingestion: find source rows that have not yet been merged into a target table.

Each run first records its new ids and a plan for splitting them into batches. This keeps batch names
and contents stable as the source grows, and also picks up late-arriving rows with low ids.
Only the id column is re-read for previously ingested rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.sinks import write_table
from tallyloom.storage import checkpoint, glob, publish_text, read_text

_BATCH_PLAN_FILE = "_batches.json"


def iter_unmerged_batches(
    table: KeyedTable, df: DataFrame, id_col: str, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield pending batches from an interrupted run, then new rows in up to ``max_batches`` ascending id ranges.

    ``id_col`` must hold unique integers. Upsert each batch under its yielded name before requesting the next.
    """
    spark = table.spark
    arrivals_root = f"{table.path}/arrivals"
    previous_dirs = [
        plan_path.rpartition("/")[0]
        for plan_path in glob(spark, f"{arrivals_root}/*/{_BATCH_PLAN_FILE}")
    ]
    ids_df = df.select(id_col)
    if previous_dirs:
        yield from _iter_planned_batches(table, df, id_col, previous_dirs[-1])
        ids_df = ids_df.join(
            spark.read.schema(ids_df.schema).parquet(*previous_dirs),
            id_col,
            "left_anti",
        )

    arrival_dir = f"{arrivals_root}/{len(previous_dirs) + 1:09d}"
    new_ids_df = write_table(ids_df, arrival_dir)
    min_id, max_id = new_ids_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is not None:
        batch_index = expr(
            f"(cast({id_col} as decimal(20)) - ({min_id})) div {(max_id - min_id) // max_batches + 1}"
        )
        ranges_df = new_ids_df.groupBy(batch_index).agg(
            F.min(id_col), F.max(id_col), count("*")
        )
        publish_text(
            spark,
            f"{arrival_dir}/{_BATCH_PLAN_FILE}",
            json.dumps(sorted(row[1:] for row in ranges_df.collect())),
        )
        yield from _iter_planned_batches(
            table, df, id_col, arrival_dir, is_everything=not previous_dirs
        )


def _iter_planned_batches(
    table: KeyedTable,
    df: DataFrame,
    id_col: str,
    arrival_dir: str,
    is_everything: bool = False,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the uncommitted batches of the plan in ``arrival_dir``.

    ``is_everything`` means the plan covers all of ``df``. Otherwise, a batch's id range may contain
    rows outside the plan, which are filtered out.
    """
    for batch_number, (min_id, max_id, row_count) in enumerate(
        json.loads(read_text(table.spark, f"{arrival_dir}/{_BATCH_PLAN_FILE}")), start=1
    ):
        batch_name = f"arrival{int(arrival_dir.rpartition('/')[2])}_{batch_number}"
        if not table.has_batch(batch_name):
            batch_df = df.where(col(id_col).between(min_id, max_id))
            if not is_everything and batch_df.count() != row_count:
                batch_df = checkpoint(
                    batch_df.join(
                        table.spark.read.parquet(arrival_dir), id_col, "left_semi"
                    )
                )
            yield batch_name, batch_df
