"""Schemas and readers for the input tables. Each table is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.storage import require_path

SCHEMAS = {
    "csv_files": """
        file_id bigint, workspace_id bigint, folder string, file_name string,
        delivered_at timestamp_ntz, content string""",
    "happiness_panel": """
        row_id bigint, country string, regional_indicator string, year int, ranking int,
        happiness_score double, gdp_per_capita double, social_support double,
        life_expectancy double, freedom double, generosity double, corruption double,
        published_at timestamp_ntz""",
    "student_grades": """
        student_id bigint, school_id bigint, sex string, age int, medu int, fedu int,
        traveltime int, studytime int, failures int, schoolsup string, internet string,
        higher string, activities string, absences int, freetime int, goout int, walc int,
        g1 int, g2 int, g3 int""",
    "email_labels": "email_id bigint, label int, gateway string, gateway_score double",
    "digit_images": "image_id bigint, label int, pixels array<int>",
    "weather_payloads": """
        payload_id bigint, location_id bigint, city string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "weather_forecasts": """
        forecast_id bigint, location_id bigint, forecast_date date, issued_at timestamp_ntz,
        received_at timestamp_ntz, temperature_2m_max double, temperature_2m_min double,
        precipitation_sum double, wind_speed_10m_max double""",
    "kb_documents": """
        document_id bigint, collection_id bigint, file_name string, modified_at timestamp_ntz,
        text string, embedding array<float>""",
    "kb_questions": """
        question_id bigint, collection_id bigint, asked_at timestamp_ntz, text string,
        embedding array<float>, logged_reply string""",
    "chat_messages": """
        message_id bigint, conversation_id bigint, account_id bigint, app string, seq int,
        sent_at timestamp_ntz, role string, content string, flagged boolean, tool_call_id string,
        tool_calls array<struct<id: string, function: struct<name: string, arguments: string>>>""",
    "model_calls": """
        call_id bigint, account_id bigint, called_at timestamp_ntz, task string, shots int,
        input_text string, job_title string, bullets array<string>, human_label string,
        response string""",
}
# Process a backlog in bounded micro-batches. By default, Spark skips files over a week older than the newest file.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from the file if none is declared."""
    path = f"{data_dir}/{name}.parquet"
    require_path(spark, path, f"table {name}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream that ingests each file once, as it arrives."""
    require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    # The file stream source requires a directory unless the path is a glob, which can also match a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
