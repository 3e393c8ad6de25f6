"""Parquet tables for a saved index, hash-partitioned so that key lookups avoid a full scan."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyloom.frames import ColumnLike
from tallyloom.operators.joins import salted_join
from tallyloom.session import get_setting
from tallyloom.storage import exists, read_text, write_text

_MANIFEST_FILE = "index.json"
_BUCKET, _HASH = "bucket", "key_hash"
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536
# Maximum number of keys pushed down as a scan filter, which Parquet uses to skip pages.
_MAX_FILTER_KEYS = 1_000


@dataclass(frozen=True)
class IndexTable:
    """A Parquet table partitioned by a hash of ``key`` and sorted by a combined hash of ``key`` and ``within``."""

    stored: DataFrame
    name: str
    key: list[str]
    within: list[str]
    buckets: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: str,
        name: str,
        key: Sequence[str],
        estimated_entries: int,
        within: Sequence[str] = (),
    ) -> IndexTable:
        """Write a table sized for ``estimated_entries`` to a new folder, so readers of earlier builds are unaffected."""
        spark = df.sparkSession
        name = f"{name}/{uuid.uuid4().hex[:12]}"
        num_buckets = min(
            max(
                math.ceil(estimated_entries / get_setting(spark, "bucketRows")),
                _FEWEST_BUCKETS,
            ),
            _MOST_BUCKETS,
        )
        layout = {
            "name": name,
            "key": list(key),
            "within": list(within),
            "buckets": num_buckets,
        }
        bucketed_df = df.withColumns(cls(df, **layout)._places())
        bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, _HASH
        ).write.parquet(f"{folder}/{name}", partitionBy=_BUCKET)
        return cls.open(spark, folder, bucketed_df.schema.toDDL(), **layout)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, schema: str, name: str, **layout
    ) -> IndexTable:
        """Open a table from the metadata returned by :meth:`description`."""
        return cls(
            spark.read.schema(schema).parquet(f"{folder}/{name}"), name, **layout
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, without the internal bucket and hash columns."""
        return self.stored.drop(_BUCKET, _HASH)

    def description(self) -> dict:
        """Return the schema and layout metadata needed to reopen the table."""
        return {"schema": self.stored.schema.toDDL()} | {
            attr: value for attr, value in vars(self).items() if attr != "stored"
        }

    def rows_for(self, query_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys in ``query_df``.

        Only the partitions for those keys are scanned. If the number of keys is within the broadcast limit,
        rows in those partitions are also filtered by key hash during the scan.
        """
        return self._fetch(query_df)[0]

    def attach_to(
        self, query_df: DataFrame, salt_by: ColumnLike, how: str = "inner"
    ) -> DataFrame:
        """Join ``query_df`` to its :meth:`rows_for` result, salting hot keys. ``query_df`` is evaluated more than once."""
        (candidates_df, max_key_frequency), join_keys = self._fetch(query_df), [
            *self.key,
            *self.within,
        ]
        if max_key_frequency > get_setting(query_df.sparkSession, "tileRows"):
            return salted_join(query_df, candidates_df, join_keys, salt_by, how)
        return query_df.join(candidates_df, join_keys, how)

    def _fetch(self, query_df: DataFrame) -> tuple[DataFrame, float]:
        """Return the candidate rows and an upper bound on the frequency of any key in ``query_df``."""
        spark = query_df.sparkSession
        layout_cols = self._places()
        key_counts_df = query_df.groupBy(
            *(expr.alias(name) for name, expr in layout_cols.items())
        ).count()
        probe_keys = key_counts_df.limit(
            get_setting(spark, "broadcastRows") + 1
        ).toArrow()
        if probe_keys.num_rows > get_setting(spark, "broadcastRows"):
            pruned_df = self.stored.where(
                _is_in(_BUCKET, key_counts_df.select(_BUCKET).distinct().toArrow())
            )
            return pruned_df.drop(*layout_cols), math.inf

        pruned_df = self.stored.where(_is_in(_BUCKET, probe_keys))
        if probe_keys.num_rows <= _MAX_FILTER_KEYS:
            candidates_df = pruned_df.where(_is_in(_HASH, probe_keys))
        else:
            candidates_df = pruned_df.join(
                broadcast(spark.createDataFrame(probe_keys.select([_HASH]))),
                _HASH,
                "left_semi",
            )
        return (
            candidates_df.drop(*layout_cols),
            pc.max(probe_keys["count"]).as_py() or 0,
        )

    def _places(self) -> dict[str, Column]:
        def hash_columns(names: list[str]) -> Column:
            return xxhash64(
                *(col(name).cast(self.stored.schema[name].dataType) for name in names)
            )

        bucket = pmod(hash_columns(self.key), lit(self.buckets)).cast("int")
        return {_BUCKET: bucket, _HASH: hash_columns([*self.key, *self.within])}


def save_index(spark: SparkSession, folder: str, **components) -> None:
    """Commit an index by writing its manifest. ``components`` are tables already written under ``folder`` and JSON settings."""
    tables = {
        name: value.description()
        for name, value in components.items()
        if isinstance(value, IndexTable)
    }
    settings = {name: value for name, value in components.items() if name not in tables}
    write_text(
        spark,
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps({"tables": tables, "settings": settings}),
    )


def is_saved_index(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a valid index manifest and all the tables it references."""
    return _read_manifest(spark, folder) is not None


def load_index(spark: SparkSession, folder: str, description: str) -> dict:
    """Load the tables and settings saved by :func:`save_index`."""
    manifest = _read_manifest(spark, folder)
    if manifest is None:
        raise FileNotFoundError(
            f"The {description} at {folder} is missing or incomplete. Build the index first."
        )
    tables = {
        name: IndexTable.open(spark, folder, **metadata)
        for name, metadata in manifest["tables"].items()
    }
    return manifest["settings"] | tables


def _read_manifest(spark: SparkSession, folder: str) -> dict | None:
    if not exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        return None
    try:
        manifest = json.loads(read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        table_names = [metadata["name"] for metadata in manifest["tables"].values()]
    except (json.JSONDecodeError, KeyError):
        return None
    return (
        manifest
        if all(exists(spark, f"{folder}/{name}") for name in table_names)
        else None
    )


def _is_in(col_name: str, values: pa.Table) -> Column:
    in_list = ", ".join(map(str, pc.unique(values[col_name]).to_pylist()))
    return F.expr(f"{col_name} IN ({in_list})" if in_list else "false")
