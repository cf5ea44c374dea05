"""Tests that sketch-based queries match exact results within their error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from mailclock.functions.clock import instant
from mailclock.operators.mails import open_delay_quantiles
from mailclock.operators.reach import daily_reach_summaries, rolling_reach, slot_reach
from mailclock.queries.mails import approx_open_delay_quantiles
from mailclock.queries.reach import approx_rolling_reach, approx_slot_reach
from tests.support import NOW, OPEN, SEND, rows


@pytest.fixture(params=["sample_export", "awkward_export"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_reach_is_close(estimated, exact):
    exact_by_key = {row[:-2]: row[-2:] for row in exact}
    assert len(estimated) == len(exact_by_key)
    for *key, opens, openers in estimated:
        exact_opens, exact_openers = exact_by_key[tuple(key)]
        assert opens == exact_opens
        assert abs(openers - exact_openers) <= max(2, 0.05 * exact_openers)


def assert_quantiles_are_close(estimates, delays):
    def get_delay_at_rank(rank):
        return delays[min(max(rank, 1), len(delays)) - 1]

    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        min_rank = floor((quantile - 0.005) * len(delays))
        max_rank = ceil((quantile + 0.005) * len(delays)) + 1
        assert get_delay_at_rank(min_rank) <= estimate <= get_delay_at_rank(max_rank)


def test_reach_is_accurate_when_cardinality_far_exceeds_register_count(spark):
    day = (F.col("id") % 2).cast("int")
    activity = spark.range(400_000).select(
        F.lit(1).alias("listid"),
        (F.col("id") % 250_001).alias("userid"),
        F.lit(OPEN).alias("probeid"),
        (instant(NOW) + F.make_dt_interval(day)).alias("dt"),
    )
    summaries = daily_reach_summaries(activity)
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    estimated = rows(
        rolling_reach(summaries, [5]).withColumn("day", F.day("end_date")),
        "day",
        "opens",
        "openers",
    )
    assert_reach_is_close(estimated, [(31, 200_000, 200_000), (1, 400_000, 250_001)])


def test_reach_estimate_is_invariant_to_duplicates_and_row_order(spark):
    opens = spark.range(6000, numPartitions=1).select(
        F.lit(1).alias("listid"),
        F.col("id").alias("userid"),
        F.lit(OPEN).alias("probeid"),
        instant(NOW).alias("dt"),
    )
    duplicated_df = opens.union(opens).repartition(7, "userid")
    for estimate_reach in (
        slot_reach,
        lambda activity: rolling_reach(daily_reach_summaries(activity)),
    ):
        assert rows(estimate_reach(duplicated_df), "openers") == rows(
            estimate_reach(opens), "openers"
        )


def test_quantiles_are_accurate_when_campaign_far_exceeds_sketch_size(spark):
    emails = spark.range(60_000, numPartitions=6).select(
        F.col("id").alias("userid"), F.lit(1).alias("campaignid")
    )
    sends = emails.withColumns({"probeid": F.lit(SEND), "dt": instant(NOW)})
    opens = emails.withColumns(
        {
            "probeid": F.lit(OPEN),
            "dt": instant(NOW) + F.col("userid").cast("interval second"),
        }
    )
    ((_, opened_count, *estimates),) = rows(open_delay_quantiles(sends.union(opens)))
    assert opened_count == 60_000
    assert_quantiles_are_close(estimates, range(60_000))
