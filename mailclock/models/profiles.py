"""Per-user histograms of opens by hour of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.aggregates import hour_histogram
from mailclock.functions.codes import is_open, all_not_null
from mailclock.settings import HOURS

# Sum shares as fixed-point integers, because floating-point sums depend on row order.
SHARE_UNITS = 10**9


def build_hourly_profiles(activity: DataFrame) -> DataFrame:
    """Return total ``opens`` and the hourly histogram ``by_hour`` for each ``userid``."""
    opens = activity.filter(is_open() & all_not_null("userid", "dt")).select(
        "userid", F.hour("dt").alias("hour")
    )
    return opens.groupBy("userid").agg(
        F.count("*").alias("opens"), hour_histogram(F.col("hour")).alias("by_hour")
    )


def sum_hourly_shares() -> Column:
    """Sum normalized profiles into 24 hourly totals, scaled by :data:`SHARE_UNITS`. Users are weighted equally."""
    return F.array(
        *[
            F.expr(f"zeroifnull(sum(bigint(by_hour[{hour}] / opens * {SHARE_UNITS})))")
            for hour in HOURS
        ]
    )
