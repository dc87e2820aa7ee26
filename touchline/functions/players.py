"""Per player-season rates, key-player flag and efficiency score.

Null measures count as zero. Rates are zero unless the player has minutes.
A key player has at least ten appearances or 900 minutes. Efficiency weighs
goals 0.6, assists 0.4 and minutes 0.2 per thousand, per appearance plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_PLAYER_APPEARANCES = 10
KEY_PLAYER_MINUTES = 900
EFFICIENCY_WEIGHTS = {"goals": 0.6, "assists": 0.4, "minutes_per_1000": 0.2}


def zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def with_player_rates(df: DataFrame) -> DataFrame:
    g, a = zero_if_null("goals"), zero_if_null("assists")
    m, apps = zero_if_null("minutes_played"), zero_if_null("appearances")
    has_minutes = m > 0
    contributions = g + a
    return df.select(
        "*",
        contributions.alias("contributions"),
        F.when(has_minutes, g / m).otherwise(F.lit(0.0)).alias("goals_per_minute"),
        F.when(has_minutes, a / m).otherwise(F.lit(0.0)).alias("assists_per_minute"),
        F.when(has_minutes, contributions * 90.0 / m).otherwise(F.lit(0.0)).alias("contributions_per_90"),
        F.when((apps >= KEY_PLAYER_APPEARANCES) | (m >= KEY_PLAYER_MINUTES), F.lit(1))
         .otherwise(F.lit(0)).alias("key_player"),
        ((F.lit(EFFICIENCY_WEIGHTS["goals"]) * g + F.lit(EFFICIENCY_WEIGHTS["assists"]) * a
          + F.lit(EFFICIENCY_WEIGHTS["minutes_per_1000"]) * m / 1000.0) / (apps + 1)).alias("efficiency"),
    )
