"""Generate SQL statements with a language model, calling it once per prompt."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from registrail.functions.statements import extract_statement
from registrail.operators.keyed import absent_from, broadcast_size, stack
from registrail.operators.upsert import with_outcome
from registrail.schemas import ATTEMPT_KEY, REPLIES, TEXT, columns, combine_schemas
from registrail.sources.files import read_folders, write_with_metrics
from registrail.sources.scratch import materialize
from registrail.sources.tables import StagedRevision, Table

TEMPERATURE = 0.0
CALL_KEY = [*ATTEMPT_KEY, "prompt_id"]


class Model(Protocol):
    """Interface for models that generate replies for a DataFrame of requests."""

    def complete(self, requests: DataFrame) -> DataFrame:
        """Add ``reply`` and ``call_error`` to each request; the reply is null if the call failed.

        A request has session_id, turn, attempt, table_name, ``messages`` and ``temperature``.
        """


class ChatClient(Protocol):
    """A client for a chat model."""

    def __call__(self, messages: list[dict[str, str]], temperature: float) -> str: ...


@dataclass
class ChatModel:
    """Calls a live model from the executors, deduplicating identical requests into one call.

    ``connect`` creates one client per task. Concurrency is capped at ``tasks`` times
    ``calls_per_task``; tune these to stay within a rate limit. A call that raises is retried after
    each delay in ``pauses`` (seconds). If all retries fail, only that call's requests fail.
    """

    connect: Callable[[], ChatClient]
    tasks: int | None = None
    calls_per_task: int = 1
    pauses: Sequence[float] = ()

    def complete(self, requests: DataFrame) -> DataFrame:
        payload = struct("messages", "temperature")
        keyed_requests = requests.withColumn("_call_id", sha2(to_json(payload), 256))
        calls = keyed_requests.select("_call_id", payload.alias("call")).dropDuplicates(
            ["_call_id"]
        )
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        replies = materialize(self._replies(calls.repartition(num_tasks, "_call_id")))
        return keyed_requests.join(replies, "_call_id").drop("_call_id")

    def _replies(self, calls: DataFrame) -> DataFrame:
        connect = self.connect
        num_threads = self.calls_per_task
        retry_delays = self.pauses

        def call_with_retries(
            client: ChatClient, payload: dict
        ) -> tuple[str | None, str | None]:
            for delay in (0, *retry_delays):
                time.sleep(delay)
                try:
                    reply = client(
                        payload["messages"], temperature=payload["temperature"]
                    )
                    return (
                        (reply, None)
                        if isinstance(reply, str)
                        else (None, "No text came back")
                    )
                except Exception as error:
                    last_error = f"{type(error).__name__}: {error}"
            return None, last_error

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = None
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    client = client or connect()
                    results = pool.map(
                        partial(call_with_retries, client), batch["call"].to_pylist()
                    )
                    arrays = [pa.array(column, pa.string()) for column in zip(*results)]
                    yield pa.record_batch(
                        [batch["_call_id"], *arrays], names=schema.names
                    )

        schema = columns(_call_id=TEXT, reply=TEXT, call_error=TEXT)
        return calls.mapInArrow(process_partition, schema)


class RecordedModel:
    """Replays recorded replies by session, turn and attempt. A missing reply is a failed call."""

    def __init__(self, replies: DataFrame):
        self.replies = replies.select(*REPLIES.names).distinct()

    def complete(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.replies, ATTEMPT_KEY, "left")


class CachedModel:
    """Caches a model's replies under ``path`` so that no request is sent twice.

    Failed calls are also served from the cache unless ``retry_failed`` is set.
    """

    def __init__(
        self, spark: SparkSession, model: Model, path: str, retry_failed: bool = False
    ):
        self.model = model
        self.retry_failed = retry_failed
        self.replies = Table(
            spark, path, combine_schemas(REPLIES, columns(prompt_id=TEXT)), CALL_KEY
        )

    def translate(self, requests: DataFrame) -> DataFrame:
        """Replace each request's ``messages`` with reply, call_error, sql_text and outcome.

        The outcome is model_error, no_sql or generated. The result is read back from storage, so
        downstream actions never call the model again.
        """
        table = self.replies
        parent = self.replies.latest()
        requests = requests.withColumn("prompt_id", sha2(to_json("messages"), 256))
        cached = table.read(parent.content)
        if self.retry_failed:
            cached = cached.filter(isnotnull("reply"))
        uncached = absent_from(requests, cached, CALL_KEY)
        new_replies = self.model.complete(
            uncached.withColumn("temperature", lit(TEMPERATURE))
        )
        replies = (
            stack(
                [
                    requests.join(cached, CALL_KEY),
                    new_replies.withColumn("is_new", lit(True)),
                ]
            )
            .withColumn("sql_text", extract_statement("reply"))
            .drop("messages", "temperature")
        )
        path = table.new_folder()
        metric_exprs = {
            "asked": count_if("is_new"),
            "key_bytes": broadcast_size(CALL_KEY),
        }
        metrics = write_with_metrics(
            with_outcome(replies, "unchanged"), path, metric_exprs
        )
        if metrics["asked"]:
            revision = StagedRevision(path, {}, metrics["key_bytes"])
            table.publish(parent, table.revised(parent.content, revision))
        outcome = when(isnull("reply"), "model_error").when(
            isnull("sql_text"), "no_sql"
        )
        stored_replies = read_folders(
            table.spark, [path], replies.drop("is_new", "prompt_id").schema
        )
        return stored_replies.withColumn("outcome", outcome.otherwise("generated"))
