"""Reading CSV files whose quoted fields hold line breaks, with many tasks for one file.

A line break ends a record only where it is outside quotes, which depends on
everything before it in the file; that is why a plain multi-line reader gives each
file to one task.  Here, files are read as lines, in blocks.  A first pass counts
the quotes of every block.  Added up in file order, the counts tell which blocks
begin inside a quoted field, so the second pass can put the lines of every block
together to records on its own.  Only records that cross the edge of a block
are put together from their pieces afterwards.

Quotes may stand only around fields and, doubled, inside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECES = "file string, block long, first_of_file boolean, begins boolean, ends boolean, text string"


def _lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    rows = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path)
    return rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value")
    )


def _pieces(open_blocks: set):
    """Puts the lines of each block together to records and pieces of records.

    ``open_blocks`` names the blocks that begin inside a quoted field.
    """

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, begins, quotes, first = None, [], True, 0, False
        for batch in batches:
            out = []
            for file, block, line in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (file, block):
                    if held:
                        out.append((*at, first, begins, False, "\n".join(held)))
                    at, held = (file, block), []
                    begins, quotes, first = at not in open_blocks, int(at in open_blocks), block == 0
                held.append(line)
                quotes += line.count('"')
                if quotes % 2 == 0:
                    out.append((*at, first, begins, True, "\n".join(held)))
                    held, begins, quotes, first = [], True, 0, False
            yield _batch(out)
        if held:
            yield _batch([(*at, first, begins, False, "\n".join(held))])

    return put_together


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string()]
    columns = zip(*rows) if rows else [()] * len(types)
    names = [c.split()[0] for c in _PIECES.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def csv_records(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(file, first_of_file, text) of every record of the CSV files at ``path``, empty lines left out.

    A record that is still open where its file ends is returned as it is.
    """
    lines = _lines(spark, path, glob)
    odd = lines.groupBy("file", "block").agg((F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"))
    # One row a block reaches this window, and only blocks that begin inside quotes reach the driver.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = odd.withColumn("opened", F.sum("odd").over(before) % 2 == 1).where("opened").select("file", "block").collect()
    pieces = lines.mapInArrow(_pieces({tuple(r) for r in opened}), _PIECES)
    whole = pieces.where("begins AND ends").select("file", "first_of_file", "text")
    # Each cut record has a first piece; the pieces up to the next first one belong to it.
    cut = pieces.where("NOT (begins AND ends)")
    order = Window.partitionBy("file").orderBy("block", "begins")
    joined = (
        cut.withColumn("record", F.sum(F.col("begins").cast("int")).over(order))
        .groupBy("file", "record")
        .agg(F.bool_or("first_of_file").alias("first_of_file"), F.array_sort(F.collect_list(F.struct("block", "text"))).alias("parts"))
        .select("file", "first_of_file", F.array_join("parts.text", "\n").alias("text"))
    )
    text = F.regexp_replace(F.when(F.col("first_of_file"), F.regexp_replace("text", "^\ufeff", "")).otherwise(F.col("text")), r"\r\z", "")
    return whole.unionByName(joined).withColumn("text", text).where("text <> ''")


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False, glob: str = "*"
) -> DataFrame:
    """Read CSV files with a declared schema; large files are read by many tasks.

    Quoted fields may hold commas, line breaks and doubled quotes, and come back
    unchanged.  An unquoted empty field is null.  With ``header``, the first
    record of each file is left out.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    records = csv_records(spark, path, glob)
    if header:
        records = records.where("NOT first_of_file")
    # The null mark, which no text holds, tells fields that are missing from quoted empty ones.
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "\0missing\0"}
    return records.select(F.from_csv("text", declared, options).alias("r")).select("r.*")
