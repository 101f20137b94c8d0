"""Batch ingestion of landing records: CSV and JSON Lines with quarantine.

Ok records go to a reviews table and quarantined ones, with their reason and
raw body, to a quarantine table; the job returns both tables read back.
Parsing is per record, so the work spreads over all partitions of the
landing table with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import fresh_path
from revsense.sources.landing import (
    RESULT_COLUMNS,
    parse_csv_records,
    parse_json_records,
    read_parsed,
    write_parsed,
)
from revsense.sources.tables import read_table


def _ingest(spark: SparkSession, parsed: DataFrame, kind: str) -> DataFrame:
    out = fresh_path(spark, f"ingest_{kind}")
    write_parsed(parsed.select(*RESULT_COLUMNS, "body", "landed_at"), f"{out}/reviews", f"{out}/quarantine")
    return read_parsed(spark, f"{out}/reviews", f"{out}/quarantine")


def ingest_csv_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every '.csv' landing record into label, title and review, quarantining bad ones."""
    records = read_table(spark, tables_dir, "landing_records").where(F.col("file_name").endswith(".csv"))
    return _ingest(spark, parse_csv_records(records), "csv")


def ingest_json_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every '.jsonl' landing record into label, title and review, quarantining bad ones."""
    records = read_table(spark, tables_dir, "landing_records").where(F.col("file_name").endswith(".jsonl"))
    return _ingest(spark, parse_json_records(records), "json")


# Reference SQL (DuckDB, tables as views) used by the tests to check the CSV job.
_FIELD = '"(?:[^"]|"")*"|[^",\\r\\n]*'
INGEST_CSV_REVIEWS_SQL = f"""
WITH r AS (
  SELECT record_id, file_name, record_no, regexp_replace(body, '^' || chr(65279), '') AS b
  FROM landing_records WHERE file_name LIKE '%.csv'),
p AS (
  SELECT *, regexp_full_match(b, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS well_quoted,
         regexp_replace(b, '"(?:[^"]|"")*"', '', 'g') AS seps,
         regexp_extract(b, '^({_FIELD}),({_FIELD}),({_FIELD})$', ['f1', 'f2', 'f3']) AS f
  FROM r),
u AS (
  SELECT *, length(seps) - length(replace(seps, ',', '')) + 1 AS n_fields,
    CASE WHEN f.f1 LIKE '"%' THEN replace(f.f1[2:-2], '""', '"') ELSE f.f1 END AS v1,
    CASE WHEN f.f2 LIKE '"%' THEN replace(f.f2[2:-2], '""', '"') ELSE f.f2 END AS v2,
    CASE WHEN f.f3 LIKE '"%' THEN replace(f.f3[2:-2], '""', '"') ELSE f.f3 END AS v3
  FROM p),
q AS (
  SELECT *, CASE WHEN b = '' THEN 'empty' WHEN NOT well_quoted THEN 'bad_quoting'
                 WHEN n_fields <> 3 THEN 'field_count' WHEN v1 = 'label' THEN 'header' END AS reason
  FROM u)
SELECT record_id, file_name, record_no,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason,
       CASE WHEN reason IS NULL THEN v1 END AS label,
       CASE WHEN reason IS NULL THEN v2 END AS title,
       CASE WHEN reason IS NULL THEN v3 END AS review
FROM q
"""
