"""Exactly-once table sinks for ``foreachBatch``, with a log of what is in the table.

Each micro-batch is written to a folder of its own and then entered in the log
by one rename, so readers see whole batches only, and a batch replayed after a
restart adds nothing.  Every log entry lists all folders that make up the
table.  When there are ``MERGED`` folders of one size class at its end, they are
merged into one of the next class, up to three times, so the list stays short
and its files grow large however many small batches the stream had.  Nothing
is ever deleted or overwritten.

The log lies in folders of at most a hundred entries; finding the last one
looks at three of them, whatever the age of the stream.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from revsense.session import list_dirs, list_files, path_exists, publish_text, read_text

#: So many folders of one size class are merged; a class is that many times larger than the one before.
MERGED = 32
_LAST_CLASS = 3


def _log_entry(table: str, batch_id: int) -> tuple[str, str]:
    """Folder and name of a batch's log entry."""
    digits = f"{batch_id:012d}"
    return f"{table}/_log/{digits[:8]}/{digits[8:10]}", digits[10:]


def table_parts(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Size class and path (below the table) of each folder that makes up the table."""
    log = f"{table.rstrip('/')}/_log"
    for high in reversed(list_dirs(spark, log)):
        for low in reversed(list_dirs(spark, f"{log}/{high}")):
            # A folder is empty when its first entry was never finished.
            for name in reversed(list_files(spark, f"{log}/{high}/{low}")):
                return [tuple(part) for part in json.loads(read_text(spark, f"{log}/{high}/{low}/{name}"))["parts"]]
    return []


def _merge(df: DataFrame, table: str, parts: list[tuple[int, str]], merged: int) -> list[tuple[int, str]]:
    """Replace full runs of folders at the end of the list by one folder each."""
    while len(parts) >= merged and parts[-1][0] < _LAST_CLASS and len({size for size, _ in parts[-merged:]}) == 1:
        size, path = parts[-1][0] + 1, f"merged/{uuid.uuid4().hex}"
        held = df.sparkSession.read.schema(df.schema).parquet(*[f"{table}/{p}" for _, p in parts[-merged:]])
        held.write.parquet(f"{table}/{path}")
        parts = [*parts[:-merged], (size, path)]
    return parts


def write_batch_once(df: DataFrame, table: str, batch_id: int, merged: int = MERGED) -> str:
    """Write one micro-batch's rows unless that batch is already in the table; returns where they are."""
    spark, table = df.sparkSession, table.rstrip("/")
    folder, name = _log_entry(table, batch_id)
    if not path_exists(spark, f"{folder}/{name}"):
        own = f"batches/{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{table}/{own}")
        parts = _merge(df, table, [*table_parts(spark, table), (0, own)], merged)
        try:
            publish_text(spark, folder, name, json.dumps({"batch": own, "parts": parts}))
        except OSError:
            # Another run of the same stream may have entered this batch meanwhile.
            if not path_exists(spark, f"{folder}/{name}"):
                raise
    return f"{table}/{json.loads(read_text(spark, f'{folder}/{name}'))['batch']}"


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a table in one scan."""
    paths = [f"{table.rstrip('/')}/{path}" for _, path in table_parts(spark, table)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
