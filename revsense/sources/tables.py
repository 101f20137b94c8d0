"""Declared schemas of the input tables and schema-checked readers.

Tables live in one folder as ``<name>.parquet``.  Readers never infer types:
a table whose columns are missing or of another type fails the job before
any work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revsense.sources.csv_files import read_csv

LABELLED_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LANDING_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)

LABEL_NAMES = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("display_name", T.StringType())]
)

STOP_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("is_negation", T.BooleanType())]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "labelled_reviews": LABELLED_REVIEWS,
    "landing_records": LANDING_RECORDS,
    "score_requests": SCORE_REQUESTS,
    "label_names": LABEL_NAMES,
    "stop_words": STOP_WORDS,
    "documents": DOCUMENTS,
}


class SchemaMismatch(ValueError):
    """Raised when a table does not carry its declared columns and types."""


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str, glob: str = "*") -> DataFrame:
    """Read JSON Lines files with a declared schema."""
    return spark.read.schema(schema).option("pathGlobFilter", glob).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_any(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    """Read labelled text in one of the supported formats; other names are rejected."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        return read_parquet(spark, path)
    raise ValueError(f"unsupported input format {fmt!r}; use csv, json or parquet")


def name_columns(df: DataFrame, names=("label", "title", "review")) -> DataFrame:
    """Give positional CSV columns (``_c0``, ``_c1``, ...) their names.

    Already named input is returned unchanged.
    """
    mapping = {f"_c{i}": n for i, n in enumerate(names) if f"_c{i}" in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df
