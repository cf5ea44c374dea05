"""Recommend an hour within the sending window for every user, including cold-start users."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.numbers import argmax
from mailclock.models.profiles import (
    SHARE_UNITS,
    build_hourly_profiles,
    sum_hourly_shares,
)
from mailclock.operators.skew import join_dimension
from mailclock.settings import HOURS, SENDING_HOURS
from mailclock.sources.scratch import checkpoint, materialize

# Smoothing kernel: the weight of an open by its offset in hours from the candidate send hour.
_HOUR_OFFSET_WEIGHTS = {-2: 1, -1: 3, 0: 4, 1: 3, 2: 1}

# Weight of the country prior in a user's profile, as an equivalent number of opens.
_COUNTRY_PRIOR_OPENS = 3.0

# Weight of the global prior in a country's profile, as an equivalent number of users with opens.
_GLOBAL_PRIOR_READERS = 20


def _normalize_histogram(histogram: Column) -> Column:
    total = F.greatest(
        F.aggregate(histogram, F.lit(0.0), lambda acc, x: acc + x), F.lit(1.0)
    )
    return F.transform(histogram, lambda x: x / total)


def _build_country_profiles(user_profiles: DataFrame) -> DataFrame:
    """Return the smoothed average hourly open distribution, ``typical``, for each ``country``."""
    by_country = checkpoint(
        user_profiles.groupBy("country").agg(sum_hourly_shares().alias("day"))
    )
    global_profile = by_country.agg(
        F.array(*[F.sum(F.col("day")[hour]) for hour in HOURS]).alias("day")
    )
    prior_weight = _GLOBAL_PRIOR_READERS * SHARE_UNITS
    return (
        by_country.withColumn(
            "everyone",
            global_profile.select(_normalize_histogram(F.col("day"))).scalar(),
        )
        .withColumn(
            "day",
            F.zip_with(
                "day",
                "everyone",
                lambda observed, prior: observed + prior_weight * prior,
            ),
        )
        .select("country", _normalize_histogram(F.col("day")).alias("typical"))
    )


def _best_hour(window: range) -> Column:
    histogram = [
        F.zeroifnull(F.col("by_hour")[hour])
        + _COUNTRY_PRIOR_OPENS * F.col("typical")[hour]
        for hour in HOURS
    ]

    def score_hour(hour: int) -> Column:
        return reduce(
            add,
            (
                weight * histogram[(hour + offset) % len(HOURS)]
                for offset, weight in _HOUR_OFFSET_WEIGHTS.items()
            ),
        )

    return window[0] + argmax(map(score_hour, window))


def recommend_send_hour(
    users: DataFrame,
    activity: DataFrame,
    locales: DataFrame,
    window: range = SENDING_HOURS,
) -> DataFrame:
    """Return the send hour near which each user is most likely to open.

    Each user's hourly histogram is smoothed with a country prior, and each country's with a global
    prior. Observed opens dominate for users with a long history, while new users fall back to their
    country's profile. Kernel smoothing across nearby hours handles sparse histograms.

    Returns:
        ``userid``, their open count in ``activity`` as ``history_opens``, and the recommended ``hour``.
    """
    countries = locales.groupBy("userid").agg(
        F.min("myscountryid").cast("string").alias("country")
    )
    user_profiles = materialize(
        users.select(F.col("id").alias("userid"))
        .join(build_hourly_profiles(activity), "userid", "left")
        .join(countries, "userid", "left")
        .fillna({"country": "unknown", "opens": 0})
    )
    with_priors = join_dimension(
        user_profiles, checkpoint(_build_country_profiles(user_profiles)), ["country"]
    )
    return with_priors.select(
        "userid",
        F.col("opens").alias("history_opens"),
        _best_hour(window).alias("hour"),
    )
