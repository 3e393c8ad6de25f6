"""Parse stored JSON API responses that hold a daily time series as parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode_outer,
    when,
)

from tallyloom.frames import quoted, require_columns, with_columns_computed_once
from tallyloom.functions.dates import parse_iso_date
from tallyloom.functions.strict_json import parse_json

HTTP_OK = 200


def parse_daily_series(
    responses_df: DataFrame,
    measures: Sequence[str],
    attributes: Sequence[str] = (),
    series_field: str = "daily",
    date_field: str = "time",
) -> DataFrame:
    """Explode each response's ``body`` into one row per array ``position``, with ``day`` and measures.

    ``attributes`` are top-level numeric fields repeated on each row. Invalid data is flagged rather than
    dropped: a failed or malformed response produces one row with a rejection ``reason``, and positions
    without a valid date also get a ``reason``.
    """
    require_columns(responses_df, ["http_status", "body"])
    array_fields = [
        f"{quoted(date_field)}: array<string>",
        *(f"{quoted(m)}: array<double>" for m in measures),
    ]
    attribute_fields = [f"{quoted(name)} double" for name in attributes]
    schema = ", ".join(
        [*attribute_fields, f"{quoted(series_field)} struct<{', '.join(array_fields)}>"]
    )
    parsed_df = with_columns_computed_once(
        responses_df, body=parse_json("body", schema)
    )

    array_cols = [
        col("body")[series_field][name].alias(name) for name in (date_field, *measures)
    ]
    lengths = array(
        *(coalesce(array_size(array_col), lit(-1)) for array_col in array_cols)
    )
    response_error = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "failed request")
        .when(col("body").isNull(), "malformed body")
        .when(array_min(lengths) < 0, "missing array")
        .when(array_min(lengths) < array_max(lengths), "unequal arrays")
    )
    readings = when(col("reason").isNull(), arrays_zip(*array_cols))
    exploded_df = (
        parsed_df.withColumns(
            {
                "reason": response_error,
                **{name: col("body")[name] for name in attributes},
            }
        )
        .select("*", posexplode_outer(readings).alias("position", "reading"))
        .where("position is not null or reason is not null")
        .withColumn("day", parse_iso_date(col("reading")[date_field]))
    )
    reason = coalesce("reason", when(col("day").isNull(), "undated position"))
    measure_cols = {name: col("reading")[name] for name in measures}
    return exploded_df.withColumns({"reason": reason, **measure_cols}).drop(
        "body", "reading"
    )
