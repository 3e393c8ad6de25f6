"""Parallel reader for CSV files whose quoted fields contain line breaks.

A line starts a record exactly when an even number of quotes precedes it in its file. Spark's text reader splits files
without regard to record boundaries, so each task groups its lines into chunks (the ``piece`` column) and stores each
chunk's quote count and its number of record starts for both even and odd quote parity. Running sums over these counts
give every chunk its actual parity and its offset in the file. Records are then assembled within each chunk; only
those that cross a chunk boundary are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    char_length,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    left,
    lit,
    make_valid_utf8,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.frames import column, with_columns_computed_once
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import collect_ordered_list
from tallyloom.operators.running import RunningAggregate, with_running_aggregates
from tallyloom.sources.folders import raise_on_invalid_files
from tallyloom.sources.sinks import write_table
from tallyloom.storage import checkpoint, resolve_output_folder, require_path

POSITION_COLUMNS = ["path", "row_no", "first_line"]

_CHUNK_KEY = ["path", "split", "piece"]
_CHUNK_SCHEMA = """
    path string, split bigint, piece bigint, lines array<binary>, n_lines bigint, n_quotes bigint,
    starts_if_even bigint, starts_if_odd bigint"""
_RECORD_SCHEMA = "path string, record_no bigint, first_line bigint, record binary"
_SLICE_BYTES = 1 << 34
# Candidate column types in order of precedence, each with the pattern that all values must match.
_TYPE_INFERENCE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"(?i)[+-]?([\d.]+(e[+-]?\d+)?|nan|inf|infinity)",
    "boolean": "(?i)(true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d.*",
}


def read_quoted_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of files sharing a header, as :data:`POSITION_COLUMNS` and a ``fields`` struct.

    ``row_no`` is the 0-based data record index within a file, and ``first_line`` is the 1-based line number. Records
    end in LF or CRLF, and empty lines between them are skipped. A field is either fully quoted, with embedded quotes
    doubled, or contains no quotes; backslash is not an escape character. Empty and missing fields become null, and all
    others are unchanged. ``schema`` is applied by position; without it, names come from the header and types are
    inferred.

    A file that ends inside a quoted field is rejected immediately. A record with a stray quote or too many fields
    fails the job when it is read. If ``quarantine_path`` is set, such records, and those with a field that cannot be
    cast to ``schema``, are written to that table with their position, text and ``reason``. Valid records keep their
    original row numbers.
    """
    require_path(spark, path, "CSV file")
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name as path",
        "_metadata.file_block_start as split",
        "binary(value) as line",
    )
    # Materialize the chunks so they stay stable even if a rescan with fewer executors would split the files differently.
    chunks = write_table(
        lines.mapInArrow(_group_lines_into_chunks, _CHUNK_SCHEMA),
        resolve_output_folder(spark, None, "csv_pieces"),
    )
    offsets = _places(chunks.drop("lines"))
    raise_on_invalid_files(
        offsets.where("all_quotes % 2 = 1"), f"at {path} end inside a quoted field"
    )
    chunks_with_offsets = lookup_join(
        chunks.select(*_CHUNK_KEY, "lines"), offsets, _CHUNK_KEY, "piece"
    )

    header_filter = "records_before <= int(is_inside)"
    header_chunks = chunks_with_offsets.where(header_filter).where(
        col("split") <= offsets.where(header_filter).agg(F.max("split")).first()[0]
    )
    headers = (
        _split_into_cells(
            _build_records(header_chunks).where("record_no = 0"), separator
        )
        .select("cells")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"The files at {path} have different headers: {headers[0].cells} and {headers[1].cells}."
        )
    header = [
        name or f"_c{i}" for i, name in enumerate(headers[0].cells if headers else [])
    ]
    records = _build_records(chunks_with_offsets).where("record_no > 0")
    parsed_df = _split_into_cells(
        records, separator, most_cells=len(header), keep_flawed=bool(quarantine_path)
    )
    parsed_df = parsed_df.withColumn("row_no", col("record_no") - 1)
    if quarantine_path:
        parsed_df = _quarantine_malformed_records(
            parsed_df,
            StructType.fromDDL(schema) if schema else StructType(),
            quarantine_path,
        )
    if schema is None:
        column_names = [
            name if header.count(name) == 1 else f"{name}{i}"
            for i, name in enumerate(header)
        ]
        column_types = zip(column_names, _infer_column_types(parsed_df, len(header)))
    else:
        column_types = (
            (field.name, field.dataType) for field in StructType.fromDDL(schema)
        )
    fields = struct(
        *(
            get("cells", i).cast(data_type).alias(name)
            for i, (name, data_type) in enumerate(column_types)
        )
    )
    return parsed_df.select(*POSITION_COLUMNS, fields.alias("fields"))


def _quarantine_malformed_records(
    df: DataFrame, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Write malformed records to the quarantine table, each with its first error, and return the valid records."""
    cells = ((field, get("cells", i)) for i, field in enumerate(schema))
    cast_errors = (
        when(
            cell.isNotNull() & cell.try_cast(field.dataType).isNull(),
            f"bad_value: {field.name}",
        )
        for field, cell in cells
    )
    validated_df = df.withColumn("reason", coalesce("reason", *cast_errors))
    write_table(
        validated_df.where("reason IS NOT NULL").select(
            *POSITION_COLUMNS, "record", "reason"
        ),
        quarantine_path,
    )
    return validated_df.where("reason IS NULL")


def _group_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_ids = count()
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("path", "split")
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(pc.or_(*key_changes)) + 1, batch.num_rows]
        ):
            lines = batch["line"][start:end]
            quotes_before, has_text = _compute_line_stats(lines)
            starts_if_even, starts_if_odd = np.bincount(
                quotes_before[:-1][has_text] % 2, minlength=2
            )
            chunk = {name: batch[name][start : start + 1] for name in ("path", "split")}
            chunk |= {
                "piece": [next(chunk_ids)],
                "lines": pa.ListArray.from_arrays([0, len(lines)], lines),
            }
            chunk |= {"n_lines": [len(lines)], "n_quotes": quotes_before[-1:]}
            yield pa.record_batch(
                chunk
                | {"starts_if_even": [starts_if_even], "starts_if_odd": [starts_if_odd]}
            )


def _compute_line_stats(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative quote count before each line and after the last, and a mask of non-empty lines."""
    quote_counts = pc.count_substring(lines, '"').to_numpy()
    is_empty = pc.is_in(lines, pa.array([b"", b"\r"]))
    return np.append(0, quote_counts.cumsum(dtype=np.int64)), ~is_empty.to_numpy(
        zero_copy_only=False
    )


def _places(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's line and record offsets within its file, and whether it starts inside a quoted field."""

    def add_running_sums(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return checkpoint(
            with_running_aggregates(
                df,
                ["path"],
                _CHUNK_KEY[1:],
                expr(f"split div {_SLICE_BYTES}"),
                **aggregates,
            )
        )

    quote_sums = {
        "quotes": RunningAggregate("sum", "n_quotes"),
        "all_quotes": RunningAggregate("sum", "n_quotes", "whole"),
    }
    parity_df = add_running_sums(chunks, **quote_sums).withColumn(
        "is_inside", expr("(quotes - n_quotes) % 2 = 1")
    )
    record_starts = expr("if(is_inside, starts_if_odd, starts_if_even)")
    return add_running_sums(
        parity_df,
        records=RunningAggregate("sum", record_starts),
        lines=RunningAggregate("sum", "n_lines"),
    ).select(
        *(*_CHUNK_KEY, "is_inside", "all_quotes"),
        (col("records") - record_starts).alias("records_before"),
        (col("lines") - col("n_lines")).alias("lines_before"),
    )


def _build_records(chunks: DataFrame) -> DataFrame:
    complete_df, fragments_df = (
        chunks.mapInArrow(
            partial(_assemble_record_batches, whole=is_complete), _RECORD_SCHEMA
        )
        for is_complete in (True, False)
    )
    ordered_fragments = collect_ordered_list(
        col("record").cast("string"), rank="first_line"
    )
    reassembled_df = fragments_df.groupBy("path", "record_no").agg(
        F.min("first_line"), array_join(ordered_fragments, "\n")
    )
    return complete_df.withColumn("record", col("record").cast("string")).union(
        reassembled_df
    )


def _assemble_record_batches(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete records if ``whole`` is true, otherwise its fragments of records that span chunks."""
    for batch in batches:
        for chunk, chunk_lines in zip(
            batch.drop_columns("lines").to_pylist(), batch["lines"]
        ):
            quotes_before, has_text = _compute_line_stats(chunk_lines.values)
            outside_quotes = (quotes_before + chunk["is_inside"]) % 2 == 0
            boundaries = np.union1d(np.flatnonzero(outside_quotes), [0, len(has_text)])
            starts, ends = boundaries[:-1], boundaries[1:]
            is_record_start = outside_quotes[starts] & has_text[starts]
            mask = (is_record_start | ~outside_quotes[starts]) & (
                (outside_quotes[starts] & outside_quotes[ends]) == whole
            )
            lines = pa.ListArray.from_arrays(boundaries, chunk_lines.values).filter(
                mask
            )
            yield pa.record_batch(
                {
                    "path": pa.repeat(chunk["path"], len(lines)),
                    "record_no": (
                        chunk["records_before"] + is_record_start.cumsum() - 1
                    )[mask],
                    "first_line": chunk["lines_before"] + starts[mask] + 1,
                    "record": pc.binary_join(lines, b"\n"),
                }
            )


def _split_into_cells(
    records: DataFrame,
    separator: str,
    most_cells: float = float("inf"),
    keep_flawed: bool = False,
) -> DataFrame:
    """Split each record into ``cells``. Malformed records raise an error, or get a ``reason`` if ``keep_flawed`` is set."""
    record = col("record")
    escaped_separator = re.escape(separator)
    stripped_record = when(
        record.endswith("\r"), left(record, char_length(record) - 1)
    ).otherwise(record)
    terminated_df = with_columns_computed_once(
        records, record=concat(make_valid_utf8(stripped_record), lit(separator))
    )
    field_pattern = (
        rf'\G("(?:[^"]++|"")*+"|[^"{escaped_separator}]*+){escaped_separator}'
    )
    tokenized_df = with_columns_computed_once(
        terminated_df, written=regexp_extract_all(record, lit(field_pattern), 1)
    )

    def unquote(raw_field: Column) -> Column:
        unescaped = replace(
            raw_field.substr(lit(2), char_length(raw_field) - 2), lit('""'), lit('"')
        )
        return (
            when(raw_field.isin("", '""'), None)
            .when(raw_field.startswith('"'), unescaped)
            .otherwise(raw_field)
        )

    rejoined = concat(array_join("written", separator), lit(separator))
    is_valid = (rejoined == record) & (array_size("written") <= most_cells)
    error_message = format_string(
        "The record at line %d of %s has a stray quote or too many fields.",
        "first_line",
        "path",
    )
    cells = when(is_valid, transform(column("written"), unquote))
    if not keep_flawed:
        return with_columns_computed_once(
            tokenized_df, cells=cells.otherwise(raise_error(error_message))
        ).drop("record", "written")
    reason = when(rejoined != record, "stray_quote").when(~is_valid, "too_many_fields")
    raw_record = left(record, char_length(record) - len(separator))
    return with_columns_computed_once(
        tokenized_df, cells=cells, reason=reason, record=raw_record
    ).drop("written")


def _infer_column_types(df: DataFrame, num_columns: int) -> list[str]:
    cell = col("cell")
    type_candidates = (
        when(
            bool_and(
                cell.rlike(rf"\A(?:{pattern})\z") & cell.try_cast(data_type).isNotNull()
            ),
            data_type,
        )
        for data_type, pattern in _TYPE_INFERENCE_PATTERNS.items()
    )
    cells = df.select(posexplode("cells").alias("at", "cell")).dropna()
    inferred_types = dict(cells.groupBy("at").agg(coalesce(*type_candidates)).collect())
    return [inferred_types.get(i) or "string" for i in range(num_columns)]
