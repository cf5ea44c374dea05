"""Tests for trigger generation, validation and auditing."""

import pytest
from pyspark.sql import functions as F

from mailclock.operators import triggers
from mailclock.operators.legacy import compare_legacy_trigger_times
from mailclock.settings import DAILY, WEEKLY, Schedule
from tests.support import NOW, parse_datetime, make_payload, rows, table, trigger


def request(spark, start):
    return table(
        spark,
        "campaign_starts",
        [(5, parse_datetime(start)), (None, parse_datetime(start)), (6, None)],
    )


def test_weekly_schedule_generates_91_triggers_with_matching_weekday_labels(spark):
    trigger_rows = rows(
        triggers.make_triggers(request(spark, "2024-02-27 16:30"), WEEKLY)
    )
    assert len(trigger_rows) == 91
    assert trigger_rows[0] == (
        5,
        parse_datetime("2024-02-27 09:00"),
        1,
        0,
        0,
        make_payload(preferred_weekday=3, preferred_hour=9),
    )
    assert trigger_rows[26][1] == parse_datetime("2024-02-29 09:00")
    assert trigger_rows[-1] == (
        5,
        parse_datetime("2024-03-04 21:00"),
        1,
        0,
        0,
        make_payload(preferred_weekday=2, preferred_hour=21),
    )


def test_daily_schedule_generates_13_triggers(spark):
    assert rows(
        triggers.make_triggers(request(spark, "2025-03-09"), DAILY), "start_dt", "xml"
    ) == [
        (parse_datetime(f"2025-03-09 {hour:02}:00"), make_payload(perfect_hour=hour))
        for hour in range(9, 22)
    ]


def test_custom_day_and_hour_ranges_include_hour_in_dst_gap(spark):
    triggers_df = triggers.make_triggers(
        request(spark, "2024-03-09"), Schedule(hours=(2, 2), days=(2, 3))
    )
    assert rows(triggers_df, "start_dt") == [
        (parse_datetime("2024-03-10 02:00"),),
        (parse_datetime("2024-03-11 02:00"),),
    ]


@pytest.mark.parametrize(
    "schedule",
    [Schedule(hours=(21, 9)), Schedule(days=(7, 1)), Schedule("daily", hours=(10, 9))],
)
def test_reversed_range_generates_no_triggers(spark, schedule):
    assert triggers.make_triggers(request(spark, "2024-03-01"), schedule).isEmpty()


@pytest.mark.parametrize(
    ("start", "weekly_days", "daily_day"),
    [
        ("2016-03-08", [8, 9, 10, 11, 12, 13, 14], 8),
        ("2017-03-08", [7, 8, 9, 10, 11, 12, 13], 7),
        ("2016-02-26", [25, 26, 27, 28, 1, 2, 3], 25),
        ("2016-12-28", [28, 29, 30, 30, 31, 1, 2], 28),
    ],
)
def test_legacy_dates_are_correct_only_after_february_in_leap_years(
    spark, start, weekly_days, daily_day
):
    comparison_df = compare_legacy_trigger_times(request(spark, start))
    morning_triggers = rows(
        comparison_df.filter("hour(start_dt) = 9"), "weekday_label", "start_dt"
    )
    assert [(label, start_dt.day) for label, start_dt in morning_triggers] == [
        (None, daily_day),
        *enumerate(weekly_days, 1),
    ]


def test_rejected_requests_list_failed_checks(spark):
    future_time = parse_datetime("2024-01-31 00:00:01")
    requests_df = table(
        spark,
        "campaign_starts",
        [(1, future_time), (1, NOW), (0, future_time), (9, future_time), (None, None)],
    )
    validated_df = triggers.validate_requests(
        requests_df, table(spark, "campaigns", [(0,), (1,)]), NOW
    )
    assert rows(triggers.accepted_requests(validated_df)) == [(1, future_time)]
    assert rows(
        triggers.rejected_requests(validated_df), "campaignid", "failed_checks"
    ) == [
        (None, ["id_positive", "campaign_exists", "in_future"]),
        (0, ["id_positive"]),
        (1, ["in_future"]),
        (9, ["campaign_exists"]),
    ]


def make_hour_payload(body):
    return (
        f'<NONAME><PARAMS><PARAM NAME="PERFECT_HOUR">{body}</PARAM></PARAMS></NONAME>'
    )


def test_payloads_are_parsed_as_strict_xml(spark):
    # The malformed and edge-case payloads below are synthetic test data.
    valid_xml = make_payload(perfect_hour=9)
    cases = [
        (valid_xml, "9", "ok"),
        (f'<?xml version="1.0"?>{valid_xml}\n', "9", "ok"),
        (make_hour_payload("&#57;<!-- note -->"), "9", "ok"),
        (make_hour_payload('9</PARAM><PARAM NAME="PERFECT_HOUR">10'), "9", "ok"),
        (
            make_payload(
                intro='<PARAM NAME="PERFECT_HOUR">3</PARAM>' + "é" * 30_000,
                perfect_hour=9,
            ),
            "9",
            "ok",
        ),
        (make_payload(preferred_hour=9, preferred_weekday=3), None, "ok"),
        (make_hour_payload(" 9"), " 9", "wrong_hour"),
        (make_hour_payload("09"), "09", "wrong_hour"),
        (make_payload(perfect_hour=9, preferred_weekday=1), "9", "wrong_weekday"),
        (make_hour_payload('</PARAM><PARAM NAME="PERFECT_HOUR">9'), None, "incomplete"),
        (valid_xml.replace("NONAME", "OTHER"), None, "incomplete"),
        (valid_xml.replace("PERFECT_HOUR", "perfect_hour"), None, "incomplete"),
        (make_payload(preferred_hour=9), None, "incomplete"),
        (valid_xml[:-1], None, "unreadable"),
        (valid_xml + "junk", None, "unreadable"),
        (make_hour_payload("&unknown;"), None, "unreadable"),
        (make_hour_payload("9\0"), None, "unreadable"),
        ("", None, "unreadable"),
        (None, None, "unreadable"),
    ]
    trigger_rows = [
        trigger(campaign, "2024-02-06 09:00", xml)
        for campaign, (xml, _, _) in enumerate(cases)
    ]
    audited_df = triggers.audit_triggers(
        table(spark, "stored_triggers", trigger_rows * 2)
    )
    assert rows(audited_df, "campaignid", "perfect_hour", "verdict", "copies") == [
        (campaign, hour, verdict, 2)
        for campaign, (_, hour, verdict) in enumerate(cases)
    ]


def test_malicious_payloads_are_marked_unreadable_without_failing_job(spark):
    # Synthetic payloads: invalid UTF-8, exponential entity expansion (billion laughs) and an external entity (XXE).
    nested_entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    payloads = [
        b"<NONAME>\xff</NONAME>",
        f'<!DOCTYPE NONAME [<!ENTITY e0 "9">{nested_entities}]>{make_hour_payload("&e9;")}'.encode(),
        f'<!DOCTYPE NONAME [<!ENTITY file SYSTEM "file:///etc/hostname">]>{make_hour_payload("&file;")}'.encode(),
    ]
    payloads_df = spark.range(1).select(
        F.explode(F.array(*map(F.lit, payloads))).alias("bytes")
    )
    parsed_df = triggers.with_parameters(
        payloads_df.select(F.col("bytes").cast("string").alias("xml"))
    )
    assert rows(parsed_df, "readable", "perfect_hour") == [(False, None)] * 3
