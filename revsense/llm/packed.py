"""Send arrays between tasks as one row for each shard instead of one for each value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(shard: np.ndarray, columns: dict[str, np.ndarray], names: Sequence[str] = ()) -> pa.RecordBatch:
    """Rows of (shard, bytes of each column); all arrays are put in order of shard.

    ``names`` lists all columns of a table that holds several kinds of rows;
    those that are not in ``columns`` are null.
    """
    order = np.argsort(shard, kind="stable")
    shard = shard[order].astype(np.int64)
    at = np.flatnonzero(np.diff(shard, prepend=-1))
    ends = [*at[1:], len(shard)]
    packed = dict.fromkeys(names, pa.nulls(len(at), pa.binary()))
    for name, values in columns.items():
        own = values[order]
        packed[name] = pa.array([own[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())
    return pa.record_batch([pa.array(shard[at], pa.int64()), *packed.values()], ["shard", *packed])


def rows_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each shard together; they arrive one shard after another."""
    held: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
            if held and held[0]["shard"] != row["shard"]:
                yield held[0]["shard"], held
                held = []
            held.append(row)
    if held:
        yield held[0]["shard"], held


def joined(rows: list[dict], name: str, dtype: np.dtype | type) -> np.ndarray:
    """One column of a shard's rows as an array; rows of another kind have none of it."""
    return np.frombuffer(b"".join(r[name] for r in rows if r[name] is not None), dtype)


def to_owners(df: DataFrame, shards: int) -> DataFrame:
    """Bring each shard's rows to a task of its own."""
    return df.repartitionById(shards, F.col("shard").cast("int"))
