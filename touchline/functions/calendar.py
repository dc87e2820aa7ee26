"""Kick-off parsing, calendar features and tournament phases.

The league plays two half-season tournaments: Apertura from July, Clausura
from January. A regular season has 17 rounds; later rounds are the playoffs
(liguilla). Thresholds are parameters with those defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KICKOFF_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
REGULAR_ROUNDS = 17
APERTURA_FIRST_MONTH = 7


def parse_kickoff(text: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp.

    Empty, null, impossible dates (30 February) and any other pattern give
    null. Built from the captured fields with ``try_make_timestamp_ntz``, so
    the result does not depend on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(t, KICKOFF_PATTERN, i).cast("int")

    ok = t.rlike(KICKOFF_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                               part(6).cast("decimal(16,6)")))


def tournament(ts: str | Column, first_month: int = APERTURA_FIRST_MONTH) -> Column:
    """'Apertura' when the month is >= ``first_month``, else 'Clausura'; null date -> null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(F.month(c) >= first_month, F.lit("Apertura")).otherwise(F.lit("Clausura"))


def weekday(ts: str | Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def is_weekend(ts: str | Column) -> Column:
    return F.when(weekday(ts) >= 5, F.lit(1)).when(weekday(ts).isNotNull(), F.lit(0))


def phase(matchday: str | Column, regular_rounds: int = REGULAR_ROUNDS) -> Column:
    m = F.col(matchday) if isinstance(matchday, str) else matchday
    return F.when(m > regular_rounds, F.lit("liguilla")).when(m.isNotNull(), F.lit("regular_season"))


def progress(matchday: str | Column, regular_rounds: int = REGULAR_ROUNDS) -> Column:
    m = F.col(matchday) if isinstance(matchday, str) else matchday
    return F.least(m.cast("double") / F.lit(float(regular_rounds)), F.lit(1.0))


def phase_detail(matchday: str | Column, early: int = 6, mid: int = 12,
                 regular_rounds: int = REGULAR_ROUNDS) -> Column:
    m = F.col(matchday) if isinstance(matchday, str) else matchday
    return (F.when(m <= early, F.lit("early")).when(m <= mid, F.lit("mid"))
            .when(m <= regular_rounds, F.lit("late")).when(m.isNotNull(), F.lit("liguilla")))
