"""Save a fitted model with its metadata and load it for scoring in a later run."""

from __future__ import annotations

import json
import platform
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from tallyloom import __version__
from tallyloom.frames import require_columns, with_columns_computed_once
from tallyloom.functions.arrays import is_finite_vector, to_double_array
from tallyloom.sources.sinks import write_json
from tallyloom.storage import read_text, require_path, write_text

_STAGES_DIR = "stages"
_METADATA_FILE = "metadata.json"


@dataclass(frozen=True)
class SavedModel:
    """A fitted model with metadata listing its ``features`` in order.

    Artifacts that grow with the data belong in ``tables``. Spark writes them as JSON in the model
    directory, and the metadata records each one's ``path`` and ``schema`` under ``tables``.
    """

    model: Model
    metadata: dict
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: Model,
        features: Sequence[str],
        **extra_metadata,
    ) -> SavedModel:
        """Bundle a model with its feature names, software versions and JSON-serialisable ``extra_metadata``."""
        versions = {
            "python": platform.python_version(),
            "spark": spark.version,
            "tallyloom": __version__,
        }
        return cls(
            model, {"versions": versions, "features": list(features), **extra_metadata}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model stages, then the tables, then the metadata, overwriting any existing model."""
        self.model.write().overwrite().save(f"{folder}/{_STAGES_DIR}")
        manifest = {
            name: {"path": f"{name}.json", "schema": df.schema.toDDL()}
            for name, df in self.tables.items()
        }
        for name, df in self.tables.items():
            write_json(df, f"{folder}/{manifest[name]['path']}")
        write_text(
            spark,
            f"{folder}/{_METADATA_FILE}",
            json.dumps(self.metadata | {"tables": manifest}, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SavedModel:
        """Load a saved model, failing with a clear error if its stages or metadata are missing."""
        require_path(
            spark,
            f"{folder}/{_STAGES_DIR}",
            "saved model",
            "Run the training job first.",
        )
        require_path(
            spark,
            f"{folder}/{_METADATA_FILE}",
            "model metadata",
            "Run the training job first.",
        )
        metadata = json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
        manifest = metadata.pop("tables", {})
        tables = {
            name: spark.read.json(f"{folder}/{spec['path']}", spec["schema"])
            for name, spec in manifest.items()
        }
        return cls(
            DefaultParamsReader.loadParamsInstance(f"{folder}/{_STAGES_DIR}", spark),
            metadata,
            tables,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``probability`` and ``predicted`` columns to a batch or streaming DataFrame.

        Features are selected by name, so column order does not matter. A row with a missing or
        infinite feature is not scorable and gets null predictions.
        """
        features = self.metadata["features"]
        require_columns(df, features)
        assembled_df = with_columns_computed_once(
            df, features=to_double_array(features)
        )
        assembled_df = assembled_df.withColumn(
            "scorable", is_finite_vector("features", len(features))
        )
        is_scorable = col("scorable")
        zero_vector = array_repeat(lit(0.0), len(features))
        filled_df = assembled_df.withColumn(
            "features", when(is_scorable, col("features")).otherwise(zero_vector)
        )
        output_cols = {
            name: when(is_scorable, col(name)) for name in ("probability", "predicted")
        }
        return self.model.transform(filled_df).withColumns(output_cols).drop("features")
