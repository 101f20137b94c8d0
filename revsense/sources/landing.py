"""Parsing raw landing records (one CSV or JSON Lines record each) with quarantine.

CSV records are checked against the declared grammar with JVM regular
expressions: a field is unquoted (no quote, comma or line break) or wrapped
in double quotes, inside which two quotes stand for one and commas and line
breaks are literal; a backslash is ordinary.  The quantifiers are possessive,
so long fields neither backtrack nor recurse.

JSON records must be valid RFC 8259 JSON texts.  Spark's JSON readers are
lenient (single quotes, NaN, trailing content, ``2.0`` read as an integer),
so validation uses Python's standard parser inside an Arrow-batched pandas
UDF: a small per-record helper, vectorised per batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: quoted ("" stands for a quote) or unquoted.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_THREE = rf"^({_FIELD}),({_FIELD}),({_FIELD})\z"
_QUOTED = r'"(?:[^"]++|"")*+"'

RESULT_COLUMNS = ["record_id", "file_name", "record_no", "status", "reason", "label", "title", "review"]


def unquote(field: Column) -> Column:
    """Value of a CSV field: quotes removed and doubled quotes undone."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_csv_records(records: DataFrame, body_col: str = "body") -> DataFrame:
    """Add status, reason, label, title and review to CSV landing records.

    Reasons, checked in order: 'empty', 'bad_quoting', 'field_count' (not
    exactly three fields), 'header' (first field is exactly 'label').  Fields
    of ok records are returned as written, unquoted, untrimmed and untyped.
    """
    body = F.regexp_replace(F.col(body_col), "^\ufeff", "")  # a leading byte-order mark
    seps = F.regexp_replace(body, _QUOTED, "")
    fields = F.length(seps) - F.length(F.replace(seps, F.lit(","), F.lit(""))) + 1
    first = unquote(F.regexp_extract(body, _THREE, 1))
    reason = (
        F.when(body == "", F.lit("empty"))
        .when(~body.rlike(_RECORD), F.lit("bad_quoting"))
        .when(fields != 3, F.lit("field_count"))
        .when(first == "label", F.lit("header"))
    )
    ok = reason.isNull()
    out = records.withColumn("reason", reason)
    out = out.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined"))
    for i, name in enumerate(("label", "title", "review"), start=1):
        out = out.withColumn(name, F.when(ok, unquote(F.regexp_extract(body, _THREE, i))))
    return out


def _json_record_parser():
    """Build the per-record JSON check as a closure, so Spark ships it to workers by value."""
    import json as _json
    import re as _re

    half = _re.compile("[\ud800-\udfff]")

    class Digits(str):
        """An integer as it is written; Python's own integers refuse very long ones."""

    def reject(name: str):
        raise ValueError(f"{name} is not valid JSON")

    def parse(text):
        """(reason, label, title, review) of one JSON Lines record; reason None when ok."""
        if text is None or text.strip(" \t\n\r") == "":
            return ("empty", None, None, None)
        try:
            value = _json.loads(text, parse_constant=reject, parse_int=lambda n: Digits("0" if n == "-0" else n))
        except (ValueError, RecursionError):
            return ("malformed", None, None, None)
        if not isinstance(value, dict):
            return ("not_object", None, None, None)
        label = value.get("label")
        if not (label is None or isinstance(label, str)):
            return ("bad_type", None, None, None)
        title, review = value.get("title"), value.get("review")
        if any(x is not None and type(x) is not str for x in (title, review)):
            return ("bad_type", None, None, None)
        # An escape may name half a character, which no string column can hold.
        fields = (None if label is None else str(label), title, review)
        return (None, *(None if x is None else half.sub("\ufffd", x) for x in fields))

    return parse


parse_json_text = _json_record_parser()


def _json_batch_udf():
    parse = parse_json_text

    @F.pandas_udf("reason string, label string, title string, review string")
    def parse_batch(bodies: pd.Series) -> pd.DataFrame:
        import pandas as pd_

        return pd_.DataFrame([parse(b) for b in bodies], columns=["reason", "label", "title", "review"])

    return parse_batch


def parse_json_records(records: DataFrame, body_col: str = "body") -> DataFrame:
    """Add status, reason, label, title and review to JSON Lines landing records.

    Reasons, checked in order: 'empty' (blank), 'malformed' (not JSON),
    'not_object', 'bad_type' (label not a string, null or integer; title or
    review not a string or null).  An integer label becomes its decimal text,
    and an escaped half of a surrogate pair becomes U+FFFD.
    """
    parsed = records.withColumn("_p", _json_batch_udf()(F.col(body_col)))
    return parsed.select(
        *[c for c in records.columns],
        F.col("_p.reason").alias("reason"),
        F.when(F.col("_p.reason").isNull(), "ok").otherwise("quarantined").alias("status"),
        F.col("_p.label").alias("label"),
        F.col("_p.title").alias("title"),
        F.col("_p.review").alias("review"),
    )


def landing_format(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.endswith(".csv"), F.lit("csv")).when(c.endswith(".jsonl"), F.lit("jsonl"))


def parse_landing(records: DataFrame) -> DataFrame:
    """Parse CSV and JSON Lines records by file extension; adds ``format``."""
    csv = parse_csv_records(records.where(F.col("file_name").endswith(".csv")))
    js = parse_json_records(records.where(F.col("file_name").endswith(".jsonl")))
    cols = [*RESULT_COLUMNS, "body", "landed_at"]
    both = csv.select(*cols).unionByName(js.select(*cols))
    return both.withColumn("format", landing_format("file_name"))


def write_parsed(parsed: DataFrame, reviews_path: str, quarantine_path: str) -> None:
    """Ok records to the reviews table, quarantined ones (with reason and raw body) to the quarantine table."""
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    ok = parsed.where(F.col("status") == "ok").drop("body")
    bad = parsed.where(F.col("status") == "quarantined")
    ok.write.mode("errorifexists").parquet(reviews_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    parsed.unpersist()


def read_parsed(spark, reviews_path: str, quarantine_path: str, with_format: bool = False) -> DataFrame:
    cols = (["record_id", "format", *RESULT_COLUMNS[1:]]) if with_format else RESULT_COLUMNS
    ok = spark.read.parquet(reviews_path).select(*cols)
    bad = spark.read.parquet(quarantine_path).select(*cols)
    return ok.unionByName(bad)
