"""Streaming jobs over score requests.

Requests arrive in ``received_at`` order; a resend repeats a request's id
and payload with a later ``received_at``, possibly after a restart.

* ``start_dedupe`` keeps no state: every micro-batch adds one row for each of
  its requests (earliest payload, first and last arrival, copies) to a table,
  and the current row of a request is the sum of its rows there.
* ``start_scoring`` scores a request when it first appears.  The only state is
  the set of request ids seen so far; copies within one micro-batch are
  reduced to the earliest before that.  New requests are scored on the stream
  itself (features, naive Bayes, logistic regression, SVM and vote are all
  per-row expressions) and written once.  Each batch also writes its
  per-hour, per-channel, per-label request counts, so the prediction mix is
  the sum of committed increments and late requests count in their own
  hour however late they arrive.

State lives in the checkpoint (RocksDB keeps it off-heap); sinks are the
exactly-once per-batch tables of ``streaming.sinks``.  The bundle is loaded
by the caller once per query, not per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.plans.scoring import score_frame, with_vote_names
from revsense.sources.bundle import Bundle
from revsense.sources.requests import PAYLOAD, first_arrival_payload
from revsense.streaming.sinks import read_batches, write_batch_once

DEDUPE_SCHEMA = (
    "request_id bigint, sent_at timestamp, channel string, product_id bigint, title string, "
    "review string, first_received_at timestamp, last_received_at timestamp, copies bigint"
)
SCORED_SCHEMA = (
    "request_id bigint, nb_prediction int, lr_prediction int, svm_prediction int, vote int, "
    "label string, display_name string, first_received_at timestamp"
)
MIX_SCHEMA = "window_start timestamp, channel string, label string, requests bigint"

_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _names(schema: str) -> list[str]:
    """Column names of a DDL schema string."""
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed).

    State keyed by request id grows with the number of distinct requests, far
    beyond what the default in-heap store can hold on a large stream.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest arrival of each request in one partition of a micro-batch."""
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held)
        keys = [(c, "ascending") for c in ("received_at", *PAYLOAD)]
        order = pc.sort_indices(rows, sort_keys=keys, null_placement="at_start")
        numbered = pa.table({"request_id": rows["request_id"].take(order), "row": order})
        first = numbered.group_by("request_id", use_threads=False).aggregate([("row", "first")])
        yield from rows.take(first["row_first"]).to_batches()


def _first_seen(stream: DataFrame) -> DataFrame:
    """Each request once, when it first appears; only its id is kept in state."""
    rows = stream.select("request_id", "received_at", *PAYLOAD).repartition("request_id")
    return rows.mapInArrow(_earliest, rows.schema).dropDuplicates(["request_id"])


def _start(df: DataFrame, write, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    use_rocksdb_state(df.sparkSession)
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.queryName(name).start()


def start_dedupe(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One row per request and micro-batch in which it arrived."""

    def write(batch: DataFrame, batch_id: int) -> None:
        per_request = batch.groupBy("request_id").agg(
            *first_arrival_payload(),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        write_batch_once(per_request, f"{out_dir}/dedupe", batch_id)

    return _start(stream, write, checkpoint, available_now, "dedupe_requests")


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row of every request: the rows of all batches that it arrived in, put together."""
    rows = read_batches(spark, f"{out_dir}/dedupe", DEDUPE_SCHEMA)
    arrivals = rows.withColumn("received_at", F.col("first_received_at"))
    return arrivals.groupBy("request_id").agg(
        *first_arrival_payload(),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("copies").alias("copies"),
    )


def start_scoring(
    stream: DataFrame, bundle: Bundle, names: dict, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score each request once, on arrival, and keep the hourly prediction mix."""
    first_seen = _first_seen(stream).withColumnRenamed("received_at", "first_received_at")
    scored = score_frame(first_seen, bundle, keep=("request_id", "sent_at", "channel", "first_received_at"))
    scored = with_vote_names(scored, bundle, names)
    cols = _names(SCORED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table = f"{out_dir}/scored"
        # The mix increment is computed from the committed rows, not by scoring again.
        rows = batch.sparkSession.read.parquet(write_batch_once(batch.select(*cols, "sent_at", "channel"), table, batch_id))
        mix = rows.groupBy(F.window("sent_at", "1 hour").start.alias("window_start"), "channel", "label").agg(
            F.count(F.lit(1)).alias("requests")
        )
        write_batch_once(mix, f"{out_dir}/mix", batch_id)

    return _start(scored, write, checkpoint, available_now, "score_requests")


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """One scored row per request."""
    cols = _names(SCORED_SCHEMA)
    return read_batches(spark, f"{out_dir}/scored", SCORED_SCHEMA).select(*cols)


def read_prediction_mix(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, channel, label, requests): committed per-batch counts summed."""
    inc = read_batches(spark, f"{out_dir}/mix", MIX_SCHEMA)
    return inc.groupBy("window_start", "channel", "label").agg(F.sum("requests").cast("bigint").alias("requests"))
