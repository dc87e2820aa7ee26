"""Exact quantiles of columns of any size.

A sketch gives two values close to the wanted place. Counting what lies below, between and
above them shows which part holds it, and only that part is looked at again. Each round leaves about one
row in two thousand, so a trillion rows need three; the few that are left are sorted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SORTED_ROWS = 100_000  # that one task sorts at the end
ACCURACY = 10_000      # of the sketch: its places are off by one in so many rows


@dataclass
class _Sought:
    """The value at ``place`` (from 0) among the ``rows`` values of a column between two others, both exclusive."""

    column: str
    place: int
    rows: int
    above: float | None = None
    below: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        v, inside = F.col(self.column), F.col(self.column).isNotNull()
        if self.above is not None:
            inside &= v > F.lit(self.above)
        if self.below is not None:
            inside &= v < F.lit(self.below)
        return F.when(inside, v)

    def narrow(self, low: float, high: float, under: int, at_low: int, between: int, at_high: int) -> None:
        """Go on in the part that holds the place, by the numbers of values below, at, between and at two values."""
        over = self.rows - under - at_low - between - (at_high if high > low else 0)
        parts = [(under, self.above, low, None), (at_low, None, None, low), (between, low, high, None),
                 (at_high if high > low else 0, None, None, high), (over, high, self.below, None)]
        for rows, above, below, value in parts:
            if self.place < rows:
                self.rows, self.above, self.below, self.value = rows, above, below, value
                return
            self.place -= rows


def exact_quantiles(df: DataFrame, columns: list[str], share: float = 0.5, sorted_rows: int = SORTED_ROWS) -> dict[str, float | None]:
    """The quantile of each numeric column over its non-null values, interpolated between neighbours; None without values."""
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    counts = rows.agg(*[F.count(c).alias(c) for c in columns]).first()
    places = {c: share * (counts[c] - 1) for c in columns if counts[c]}
    sought = {(c, k): _Sought(c, k, counts[c]) for c, p in places.items() for k in {math.floor(p), math.ceil(p)}}

    while many := [s for s in sought.values() if s.value is None and s.rows > sorted_rows]:
        ends = rows.agg(*[F.percentile_approx(s.inside(), [max(0.0, s.place / s.rows - 2 / ACCURACY), min(1.0, s.place / s.rows + 2 / ACCURACY)],
                                              ACCURACY).alias(str(i)) for i, s in enumerate(many)]).first()
        found = rows.agg(*[F.struct(F.count_if(v < low), F.count_if(v == low), F.count_if((v > low) & (v < high)), F.count_if(v == high)).alias(str(i))
                           for i, s in enumerate(many) for v in [s.inside()] for low, high in [map(F.lit, ends[i])]]).first()
        for i, s in enumerate(many):
            s.narrow(*ends[i], *found[i])
    few = [s for s in sought.values() if s.value is None]
    if few:
        last = rows.agg(*[F.sort_array(F.collect_list(s.inside()))[s.place].alias(str(i)) for i, s in enumerate(few)]).first()
        for s, value in zip(few, last):
            s.value = value

    def between(c: str) -> float | None:
        if c not in places:
            return None
        low, high = (sought[c, k].value for k in (math.floor(places[c]), math.ceil(places[c])))
        return low if low == high else low + (high - low) * (places[c] - math.floor(places[c]))
    return {c: between(c) for c in columns}
