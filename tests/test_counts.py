"""Tests for open counts: aggregation, merging, rolling updates and ID assignment."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mailclock.operators import counts
from mailclock.operators.activity import filter_campaigns_by_kind, restrict_campaigns
from mailclock.operators.numbering import assign_sequential_ids
from mailclock.plans import history
from mailclock.queries.catalog import discover_queries
from mailclock.sources.export import Export
from mailclock.sources.scratch import materialize
from tests.support import (
    NOW,
    OPEN,
    parse_datetime,
    make_event,
    rows,
    table,
    write_export,
)


def test_excludes_emails_first_opened_before_lookback_window(spark):
    opens = [
        ("2023-10-05 10:00", 1),
        ("2024-01-08 10:00", 1),
        *[("2024-01-09 11:00", 2)] * 2,
        ("2024-01-10", 2),
    ]
    activity = table(
        spark,
        "activity",
        [make_event(1, OPEN, dt, campaignid=campaign) for dt, campaign in opens],
    )
    assert rows(counts.count_first_opens(activity, NOW)) == [(1, 1, 3, 11, 1)]


def test_campaigns_can_be_allowed_or_excluded(spark):
    campaigns = table(
        spark,
        "campaigns",
        [{"id": 1, "kind": " Promo "}, {"id": 2, "kind": "welcome"}, {"id": 3}],
    )
    activity = table(
        spark,
        "activity",
        [
            make_event(1, OPEN, NOW, campaignid=campaign)
            for campaign in (1, 2, 3, 4, None)
        ],
    )
    promos = filter_campaigns_by_kind(campaigns, ["PROMO"])
    assert rows(restrict_campaigns(activity, allowed=promos), "campaignid") == [(1,)]
    assert rows(restrict_campaigns(activity, excluded=promos), "campaignid") == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_rolling_counts_handle_late_events_on_aggregated_and_expiring_days(
    spark, tmp_path
):
    on_time = [
        make_event(1, OPEN, "2023-12-04 09:00"),
        make_event(3, OPEN, "2023-12-05 09:00"),
        make_event(4, OPEN, "2023-10-30"),
    ]
    late = [make_event(user, OPEN, "2023-10-30 09:30") for user in (1, 2)] + [
        make_event(3, OPEN, "2023-12-05 09:10")
    ]
    initial_export = Export(spark, write_export(tmp_path / "before", activity=on_time))
    updated_export = Export(
        spark, write_export(tmp_path / "after", activity=on_time + late)
    )
    output = str(tmp_path / "output")

    tables = history.start_rolling_counts(
        initial_export, output, parse_datetime("2024-01-24")
    )
    initial_partitions = set(tables.locations(history.ROLLING_DAYS))
    changes = history.roll_counts_forward(updated_export, output, NOW)
    assert rows(changes) == [(3, 1, 3, 9, 1, 2, "update"), (4, 1, 2, 0, 1, 0, "delete")]
    assert rows(tables.read(history.ROLLING_COUNTS)) == rows(
        counts.count_cells_as_of(updated_export.read("activity"), NOW)
    )
    (unchanged_partition,) = initial_partitions.intersection(
        tables.locations(history.ROLLING_DAYS)
    )
    assert unchanged_partition.endswith("2023-12-04")


def test_sequential_ids_follow_sort_key_across_partitions(spark):
    shuffled_df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("key")
    )
    result_df = assign_sequential_ids(shuffled_df, after=40, order_by=["key"])
    assert rows(result_df, "key", "id") == [(key, key + 41) for key in range(5000)]


def test_sequential_ids_are_contiguous_with_empty_partitions_and_duplicate_rows(spark):
    range_df = spark.range(0, 1000, numPartitions=10)
    sparse_df = range_df.filter("id BETWEEN 250 AND 399 OR id >= 950").select(
        F.lit(0).alias("key")
    )
    assert rows(assign_sequential_ids(sparse_df), "id") == [
        (row_id,) for row_id in range(1, 201)
    ]


def test_events_are_aggregated_before_joining_audience_with_small_size_estimate(spark):
    activity = table(
        spark,
        "activity",
        [make_event(user, OPEN, NOW) for user in (1, 1, 1, 2, 3, None)],
    )
    taxonomy = table(spark, "taxonomy", [(1, 3), (1, 4), (2, 3), (None, 3)])
    enrolled = spark.createDataFrame([(1,), (1,), (3,), (None,)], "userid long")
    counts_df = counts.count_opens(activity, taxonomy, materialize(enrolled), 1, NOW)
    plan = counts_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")
    assert rows(counts_df) == [(1, 1, 4, 0, 3)]


def test_per_campaign_counts_use_hash_join_and_sum_to_totals(spark):
    activity = table(
        spark,
        "activity",
        [make_event(1, OPEN, NOW, campaignid=campaign) for campaign in (1, 1, 2, None)],
    )
    taxonomy = table(spark, "taxonomy", [(1, 3)])
    enrolled = spark.range(2).toDF("userid")
    campaign_counts = counts.count_opens(
        activity, taxonomy, enrolled, 1, NOW, split_by=["campaignid"]
    )
    assert (
        "ShuffledHashJoin"
        in campaign_counts._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(campaign_counts, "campaignid", "count_opens") == [
        (None, 1),
        (1, 2),
        (2, 1),
    ]
    assert rows(counts.sum_cells(campaign_counts)) == rows(
        counts.count_opens(activity, taxonomy, enrolled, 1, NOW)
    )


@pytest.mark.parametrize(
    "name",
    [
        "classify_send_times",
        "daily_campaign_run",
        "rebuild_with_campaign_lists",
        "resume_classification",
        "weekly_campaign_run",
        "classification_changes",
        "classify_send_times_as_written",
    ],
)
def test_rebuild_does_not_join_raw_events_to_audience(
    spark, sample_export, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def raise_on_activity_scan(writer, *args):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        if "probeid" in plan:
            raise InterruptedError(plan)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", raise_on_activity_scan)
    with pytest.raises(InterruptedError) as exc_info:
        discover_queries()[name].run(spark, sample_export)
    aggregate_input_plan = (
        str(exc_info.value)
        .partition("count(1) AS count_opens")[2]
        .partition("Relation")[0]
    )
    assert "probeid" in aggregate_input_plan and "Join" not in aggregate_input_plan
