"""Run batch inference against a language model, skipping requests that have a cached reply."""

from __future__ import annotations

import json
import math
import os
import time
import urllib.request
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, struct, to_json, when

from tallyloom.frames import require_columns, small_table
from tallyloom.storage import checkpoint, glob, write_text

REQUEST_COLUMNS = ["system_text", "prompt", "temperature", "max_tokens"]
_REPLY_SCHEMA = "fingerprint string, reply string, error string"
_COMPLETE = "_COMPLETE"


class LanguageModel(Protocol):
    """A picklable model client that has a ``name`` and handles one request per call."""

    name: str

    def complete(
        self, system_text: str, prompt: str, temperature: float, max_tokens: int | None
    ) -> str:
        """Return the reply, or raise an exception on failure."""


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for the model ``name`` served at a chat completions ``url``.

    ``key_variable`` names the executor environment variable that holds the API key, so the
    key itself is never serialized with a job.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0

    def complete(
        self, system_text: str, prompt: str, temperature: float, max_tokens: int | None
    ) -> str:
        """Post one request and return the text of the response's first choice."""
        messages = [
            {"role": "system", "content": system_text},
            {"role": "user", "content": prompt},
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class GenerationConfig:
    """Inference settings: requests per persisted batch, threads per task, and retries with exponential backoff."""

    wave_requests: int = 100_000
    threads_per_task: int = 4
    retries: int = 3
    first_pause_seconds: float = 1.0


def generate(
    requests_df: DataFrame,
    key: str,
    model: LanguageModel,
    folder: str,
    pace: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Add the ``model`` name and its ``reply``, or the final ``error``, to each request.

    Replies are cached under ``folder`` one batch at a time. A rerun sends only requests without a cached
    reply, which both resumes an interrupted run and retries failures. Identical requests at temperature 0
    are deduplicated; at other temperatures each ``key`` gets its own reply.
    """
    require_columns(requests_df, [key, *REQUEST_COLUMNS])
    spark = requests_df.sparkSession
    cache_key = struct(
        "model", *REQUEST_COLUMNS, when(col("temperature") != 0, col(key))
    )
    with_model_df = requests_df.withColumn("model", lit(model.name))
    requests_df = checkpoint(
        with_model_df.withColumn("fingerprint", sha2(to_json(cache_key), 256))
    )

    def read_cache() -> DataFrame:
        paths = [
            marker.rpartition("/")[0]
            for marker in glob(spark, f"{folder}/*/{_COMPLETE}")
        ]
        return (
            spark.read.schema(_REPLY_SCHEMA).parquet(*paths)
            if paths
            else small_table(spark, [], _REPLY_SCHEMA)
        )

    distinct_df = requests_df.select("fingerprint", *REQUEST_COLUMNS).distinct()
    pending_df = checkpoint(
        distinct_df.join(
            read_cache().where("reply is not null"), "fingerprint", "left_anti"
        )
    )
    n_batches = math.ceil(pending_df.count() / pace.wave_requests)
    for batch_index in range(n_batches):
        batch_df = pending_df.where(
            pmod(F.hash("fingerprint"), lit(n_batches)) == batch_index
        )
        repartitioned_df = batch_df.repartition(spark.sparkContext.defaultParallelism)
        path = f"{folder}/{uuid.uuid4().hex}"
        repartitioned_df.mapInArrow(
            partial(_send_requests, model=model, pace=pace), _REPLY_SCHEMA
        ).write.parquet(path)
        write_text(spark, f"{path}/{_COMPLETE}")

    best_outcome = F.min(struct(col("reply").isNull(), "error", "reply")).alias(
        "outcome"
    )
    outcomes_df = read_cache().groupBy("fingerprint").agg(best_outcome)
    results_df = requests_df.join(outcomes_df, "fingerprint")
    return results_df.select("*", "outcome.reply", "outcome.error").drop(
        "fingerprint", "outcome"
    )


def _send_requests(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, pace: GenerationConfig
) -> Iterator[pa.RecordBatch]:
    def send_with_retries(request: dict) -> tuple[str | None, str | None]:
        for attempt in range(pace.retries + 1):
            if attempt:
                time.sleep(pace.first_pause_seconds * 2 ** (attempt - 1))
            try:
                if (reply := model.complete(**request)) is not None:
                    return reply, None
                error = "The model gave no reply."
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return None, error

    with ThreadPoolExecutor(pace.threads_per_task) as pool:
        for batch in batches:
            outcomes = list(
                pool.map(send_with_retries, batch.select(REQUEST_COLUMNS).to_pylist())
            )
            replies, errors = (pa.array(texts, pa.string()) for texts in zip(*outcomes))
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "reply": replies, "error": errors}
            )
