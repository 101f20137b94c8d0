"""Score requests: one row per request id, the earliest arrival.

A resend repeats a request's id with a later ``received_at``.  When copies of
one id disagree, the earliest arrival wins, ties broken by the payload
itself, so batch and stream keep the same row whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = ("sent_at", "channel", "product_id", "title", "review")


def arrival_order() -> Column:
    """Ordering key of copies: arrival time first, then the payload."""
    return F.struct("received_at", *PAYLOAD)


def first_arrival_payload() -> list[Column]:
    """Aggregates giving the earliest arrival's payload, one column each."""
    first = F.min_by(F.struct(*PAYLOAD), arrival_order())
    return [first[c].alias(c) for c in PAYLOAD]


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest arrival's payload and ``received_at``."""
    return requests.groupBy("request_id").agg(
        *first_arrival_payload(), F.min("received_at").alias("received_at")
    )
