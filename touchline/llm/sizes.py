"""When a table may travel to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT_ROWS = 2_000_000  # of a few numbers each


def sent_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored, narrow table for broadcast if its row count allows it; beyond, joins shuffle both sides."""
    return F.broadcast(stored) if stored.count() <= SENT_ROWS else stored
