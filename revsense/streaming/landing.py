"""Incremental ingestion of landing files as they land.

The source is a file stream (the checkpoint tracks which files were
processed, so each file is taken once); every micro-batch parses its CSV
and JSON Lines records with the batch parsers and writes ok records and
quarantined records (with reason and raw body) to two exactly-once
per-batch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revsense.sources.landing import RESULT_COLUMNS, parse_landing
from revsense.sources.tables import LANDING_RECORDS
from revsense.streaming.sinks import read_batches, write_batch_once

_OUT = ["record_id", "format", *RESULT_COLUMNS[1:]]
OK_SCHEMA = (
    "record_id bigint, format string, file_name string, record_no bigint, status string, "
    "reason string, label string, title string, review string"
)
QUARANTINE_SCHEMA = OK_SCHEMA + ", body string"


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landing records from Parquet files under ``path`` (a folder or glob), oldest file first."""
    return (
        spark.readStream.schema(LANDING_RECORDS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start_landing_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landing(batch).persist()
        try:
            write_batch_once(parsed.where("status = 'ok'").select(*_OUT), f"{out_dir}/reviews", batch_id)
            write_batch_once(
                parsed.where("status = 'quarantined'").select(*_OUT, "body"), f"{out_dir}/quarantine", batch_id
            )
        finally:
            parsed.unpersist()

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.queryName("landing_ingest").start()


def read_landing(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union of ingested ok and quarantined records."""
    ok = read_batches(spark, f"{out_dir}/reviews", OK_SCHEMA).select(*_OUT)
    bad = read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).select(*_OUT)
    return ok.unionByName(bad)
