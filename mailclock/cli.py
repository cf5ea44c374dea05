"""Command-line interface. Run ``python -m mailclock <job> --help`` to see a job's options."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailclock.operators.members import LAST_ACTIVE_STATE, SEGMENT_DAYS
from mailclock.operators.reach import rolling_reach
from mailclock.operators.report_requests import GROUPINGS, ReportRequest
from mailclock.plans import campaigns, history, members
from mailclock.plans.analyses import ANALYSES, HELD_OUT_DAYS, Analyses, publish_analyses
from mailclock.plans.database_sync import sync_campaign_database
from mailclock.plans.ingest import load_activity
from mailclock.plans.rebuild import (
    preview_rebuild,
    rebuild_all_tenants,
    rebuild_send_times,
)
from mailclock.plans.refresh import Refresh
from mailclock.plans.reports import publish_request_results, publish_reports
from mailclock.plans.resumable import STEPS, resumable_rebuild
from mailclock.plans.tenants import list_id_of
from mailclock.queries.catalog import discover_queries
from mailclock.session import LARGE_STATE_SETTINGS, build_session
from mailclock.settings import (
    STANDARD_RULES,
    WEEKLY,
    CampaignList,
    Rules,
    Schedule,
    Tenant,
)
from mailclock.sources import files
from mailclock.sources.catalog import Catalog
from mailclock.sources.database import Database
from mailclock.sources.export import Export
from mailclock.sources.published import LayeredSource, TableSet
from mailclock.sources.schemas import CLASSIFICATION, TRIGGERS, Source
from mailclock.streaming import (
    aggregates,
    dispatch,
    enrolment,
    expiring,
    ingest,
    outcomes,
)
from mailclock.streaming.feed import read_feed

Job = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]

_JOBS: list[tuple[Job, Sequence[Option]]] = []


def _option(flag: str, description: str, **kwargs: object) -> Option:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": description + default_suffix, **kwargs}


def _register_job(*options: Option) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand named after it. Any DataFrame it returns is printed."""

    def register(job: Job) -> Job:
        _JOBS.append((job, options))
        return job

    return register


def _id_or_name(text: str) -> int | str:
    return int(text) if text.isdecimal() else text


_CATALOG_PREFIX = "catalog:"
_INPUT_OPTIONS = (
    _option(
        "--input",
        f"folder of the Parquet export, or {_CATALOG_PREFIX}PREFIX for Spark's catalog",
        required=True,
    ),
    _option(
        "--published",
        "output of an earlier job, whose tables take the place of the export's",
        action="append",
    ),
    _option(
        "--table",
        "read one table from elsewhere",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
    ),
)
_OUTPUT_OPTION = _option(
    "--output", "folder in which tables are published", required=True
)
_NOW_OPTION = _option(
    "--now",
    "run time in UTC, such as 2024-01-31T00:00 (default: the clock)",
    type=datetime.fromisoformat,
)
_LIST_OPTION = _option(
    "--tenant",
    "id of the list, or name of its user table",
    type=_id_or_name,
    required=True,
)
_TENANT_OPTIONS = (
    _LIST_OPTION,
    _option(
        "--country",
        "country codes that the tenant mails to",
        type=int,
        nargs="+",
        required=True,
    ),
)
_COUNTRY_OPTION = _option("--country", "country code", type=int, required=True)
_LOOKBACK_OPTION = _option(
    "--lookback-days",
    "days of activity that count",
    type=int,
    default=STANDARD_RULES.lookback_days,
)
_COUNTING_OPTIONS = (
    _LOOKBACK_OPTION,
    _option("--opens-only", "do not count clicks", action="store_true"),
)
_ENGAGEMENT_OPTION = _option(
    "--viewed-over",
    "viewed mails to exceed",
    type=int,
    default=STANDARD_RULES.viewed_over,
)
_RULE_OPTIONS = (
    *_COUNTING_OPTIONS,
    _ENGAGEMENT_OPTION,
    _option(
        "--pick",
        "ranking direction",
        choices=["strongest", "weakest"],
        default=STANDARD_RULES.pick,
    ),
    _option(
        "--score",
        "score of a weekday or hour",
        choices=["peak", "total"],
        default=STANDARD_RULES.score,
    ),
    _option(
        "--weight",
        "what decides the fallback",
        choices=["cells", "opens"],
        default=STANDARD_RULES.weight,
    ),
)
_CAMPAIGN_LIST_OPTIONS = (
    _option(
        "--allow",
        "count only the campaigns of these kinds or ids",
        type=_id_or_name,
        nargs="*",
    ),
    _option(
        "--deny",
        "count all but the campaigns of these kinds or ids",
        type=_id_or_name,
        nargs="*",
    ),
)
_SCHEDULE_OPTIONS = (
    _option(
        "--schedule",
        "length of the campaigns",
        choices=["weekly", "daily"],
        default=WEEKLY.kind,
    ),
    _option(
        "--hours",
        "firing hours in UTC",
        type=int,
        nargs=2,
        default=WEEKLY.hours,
        metavar=("FIRST", "LAST"),
    ),
    _option(
        "--days",
        "days of a weekly campaign",
        type=int,
        nargs=2,
        default=WEEKLY.days,
        metavar=("FIRST", "LAST"),
    ),
)
_FEED_OPTIONS = (
    _option("--inbox", "folder in which the feed's Parquet files land", required=True),
    _option(
        "--files-per-batch",
        "most files in one batch (default: all that are new)",
        type=int,
    ),
    _option(
        "--every",
        "keep running with this interval, such as '5 minutes' (default: catch up and stop)",
    ),
    _OUTPUT_OPTION,
)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    source_cls = Catalog if args.input.startswith(_CATALOG_PREFIX) else Export
    source: Source = source_cls(
        spark, args.input.removeprefix(_CATALOG_PREFIX), dict(args.table or ())
    )
    for root in args.published or ():
        if not files.exists(spark, root):
            raise FileNotFoundError(root)
        source = LayeredSource(TableSet(spark, root), source)
    return source


def _build_tenant(args: Namespace) -> Tenant:
    return Tenant(args.tenant, tuple(args.country))


def _rules(args: Namespace) -> Rules:
    return Rules(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Rules)
            if field.name in args
        }
    )


def _build_campaign_list(args: Namespace) -> CampaignList | None:
    filters = [
        (rule, entries)
        for rule in ("allow", "deny")
        if (entries := getattr(args, rule)) is not None
    ]
    if len(filters) > 1:
        raise ValueError("give --allow or --deny, not both")
    if not filters:
        return None
    ((rule, entries),) = filters
    kinds, ids = (
        tuple(entry for entry in entries if isinstance(entry, entry_type))
        for entry_type in (str, int)
    )
    return CampaignList(rule, kinds, ids)


def _parse_report_request(settings: Sequence[str], now: datetime) -> ReportRequest:
    raw_values = dict(setting.split("=", 1) for setting in settings)
    parsers = {
        "now": datetime.fromisoformat,
        "group_by": lambda names: tuple(filter(None, names.split(","))),
    }
    return ReportRequest(
        **{
            "now": now,
            **{
                name: parsers.get(name, int)(value)
                for name, value in raw_values.items()
            },
        }
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.schedule, tuple(args.hours), tuple(args.days))


def _feed(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_feed(spark, args.inbox, table, args.files_per_batch)


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
)
def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild one tenant's counts and classification from the raw inputs."""
    source = _build_source(spark, args)
    tables = rebuild_send_times(
        source,
        args.output,
        _build_tenant(args),
        args.now,
        _rules(args),
        _build_campaign_list(args),
    )
    return tables.read(CLASSIFICATION).groupBy("has_default").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
    _option("--only", "list ids to rebuild", type=int, nargs="+"),
)
def rebuild_all(spark: SparkSession, args: Namespace) -> None:
    """Rebuild every tenant in one pass over the inputs."""
    source = _build_source(spark, args)
    tables_by_tenant = rebuild_all_tenants(
        source,
        args.output,
        args.now,
        _rules(args),
        args.only,
        _build_campaign_list(args),
    )
    for list_id, tables in tables_by_tenant.items():
        print(f"list {list_id}: {tables.root}")


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    _option("--run-id", "name that all attempts of this rebuild share", required=True),
    _option("--stop-after", "end this attempt after a step", choices=STEPS),
)
def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a rebuild that checkpoints each completed step."""
    source = _build_source(spark, args)
    tenant = _build_tenant(args)
    journal_df = resumable_rebuild(
        source,
        args.output,
        tenant,
        args.run_id,
        args.now,
        _rules(args),
        args.stop_after,
    )
    return journal_df.drop("settings")


@_register_job(
    *_INPUT_OPTIONS,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
    _option("--output", "folder in which to list the users too"),
)
def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the users that a rebuild would add, remove, reassign or leave unchanged."""
    changes_df = preview_rebuild(
        _build_source(spark, args),
        _build_tenant(args),
        args.now,
        _rules(args),
        _build_campaign_list(args),
    )
    if args.output:
        changes_df = TableSet(spark, args.output).replace(
            "classification_changes", changes_df
        )
    return changes_df.groupBy("outcome").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
)
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update one tenant's counts and classification without truncating the tables."""
    job = Refresh(
        _build_source(spark, args),
        args.output,
        _build_tenant(args),
        args.now,
        _rules(args),
        _build_campaign_list(args),
    )
    return job.run().groupBy("has_default").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
    *_SCHEDULE_OPTIONS,
    _option("--where", "SQL condition that a classification row must also meet"),
    _option(
        "--clamp",
        "mail early and late readers at the first or last hour",
        action="store_true",
    ),
)
def run_campaigns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a tenant, queue the requested campaigns and write their send lists."""
    source = _build_source(spark, args)
    tables = campaigns.run_campaigns(
        source,
        args.output,
        _build_tenant(args),
        source.read("campaign_starts"),
        args.now,
        _build_schedule(args),
        _rules(args),
        further_filter=args.where,
        clamp=args.clamp,
        campaigns=_build_campaign_list(args),
    )
    return _read_rejections_and_mails(tables)


def _read_rejections_and_mails(tables: TableSet) -> DataFrame:
    mail_counts_df = (
        tables.read(campaigns.SEND_LISTS)
        .groupBy("campaignid")
        .count()
        .withColumnRenamed("count", "mails")
    )
    return tables.read(campaigns.REJECTED).unionByName(
        mail_counts_df, allowMissingColumns=True
    )


@_register_job(
    *_INPUT_OPTIONS, _OUTPUT_OPTION, *_TENANT_OPTIONS, _NOW_OPTION, *_SCHEDULE_OPTIONS
)
def run_newsletters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue the requested newsletters and schedule one send per member at a random time."""
    source = _build_source(spark, args)
    tenant = _build_tenant(args)
    requests_df = source.read("campaign_starts")
    tables = campaigns.run_newsletters(
        source, args.output, tenant, requests_df, args.now, _build_schedule(args)
    )
    return _read_rejections_and_mails(tables)


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _NOW_OPTION,
    _option("--gap-hours", "least time between a user's mails", type=float, default=24),
)
def release_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine all queued campaigns into one final send plan."""
    plan_df = campaigns.release_send_plan(
        _build_source(spark, args),
        args.output,
        args.now,
        timedelta(hours=args.gap_hours),
    )
    return plan_df.groupBy("decision").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_SCHEDULE_OPTIONS,
    _option("--only-missing", "skip firings that are queued", action="store_true"),
)
def queue_triggers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the requested campaigns' hourly triggers to the queue."""
    source = _build_source(spark, args)
    requests_df = source.read("campaign_starts")
    queued_df = campaigns.queue_triggers(
        source, args.output, requests_df, _build_schedule(args), args.only_missing
    )
    return queued_df.groupBy("campaignid").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _NOW_OPTION,
    _COUNTRY_OPTION,
    _option("--user", "user whose profile is shown", type=int, required=True),
)
def reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the nine standard reports."""
    return publish_reports(
        _build_source(spark, args), args.output, args.now, args.country, args.user
    )


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _NOW_OPTION,
    _option(
        "--request",
        f"one request's request_id, days and country, and any of now, weekday, hour and group_by={','.join(GROUPINGS)}",
        nargs="+",
        action="append",
        required=True,
        metavar="NAME=VALUE",
    ),
)
def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ad hoc reports on opens, with sent counts and mean run dates."""
    requests = [_parse_report_request(settings, args.now) for settings in args.request]
    return publish_request_results(_build_source(spark, args), args.output, requests)


@_register_job(
    _option(
        "names", "any of: %(choices)s", choices=ANALYSES, nargs="+", metavar="NAME"
    ),
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    _option(
        "--held-out-days",
        "last days on which evaluations are tested",
        type=int,
        default=HELD_OUT_DAYS,
    ),
    _option("--zone", "time zone of the local heatmap", default="UTC"),
)
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Publish audits, backtests or models for the given run time and tenant."""
    holdout_period = timedelta(days=args.held_out_days)
    analyses = Analyses(
        _build_source(spark, args),
        _build_tenant(args),
        args.now,
        _rules(args),
        holdout_period,
        args.zone,
    )
    for name, result_df in publish_analyses(analyses, args.output, args.names).items():
        print(f"{name}: {result_df.count()} rows")


@_register_job(*_INPUT_OPTIONS, _OUTPUT_OPTION, _NOW_OPTION)
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load an event log export into a date-partitioned table and quarantine invalid events."""
    return load_activity(_build_source(spark, args), args.output, args.now).orderBy(
        "event_date", ascending=False
    )


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _NOW_OPTION,
    _COUNTRY_OPTION,
    _option("--weekday", "weekday of the slot; Sunday is 1", type=int, required=True),
    _option("--hour", "hour of the slot in UTC", type=int, required=True),
    _option("--days", "days of activity that count", type=int, default=SEGMENT_DAYS),
)
def segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set every user's segment counter to their recent opens in one slot."""
    source = _build_source(spark, args)
    users_df = members.update_segment(
        source, args.output, args.now, args.weekday, args.hour, args.country, args.days
    )
    return users_df.groupBy("segment1_count").count().orderBy("segment1_count")


@_register_job(
    *_INPUT_OPTIONS, _OUTPUT_OPTION, _NOW_OPTION, _LOOKBACK_OPTION, _ENGAGEMENT_OPTION
)
def taxonomy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the engagement roll-up."""
    comparison_df = members.refresh_taxonomy(
        _build_source(spark, args), args.output, args.now, _rules(args)
    )
    return comparison_df.groupBy("crossed").count()


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _option(
        "--last-active-state",
        "highest state that stays",
        type=int,
        default=LAST_ACTIVE_STATE,
    ),
)
def prune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the user, counts and classification tables with inactive members removed."""
    return members.prune_members(
        _build_source(spark, args), args.output, args.last_active_state
    )


@_register_job(*_INPUT_OPTIONS, _OUTPUT_OPTION, _NOW_OPTION, *_COUNTING_OPTIONS)
def start_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize all users' counts over the full lookback window, as the baseline for roll-counts."""
    tables = history.start_rolling_counts(
        _build_source(spark, args), args.output, args.now, _rules(args)
    )
    return tables.read(history.ROLLING_POSITION)


@_register_job(*_INPUT_OPTIONS, _OUTPUT_OPTION, _NOW_OPTION)
def roll_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Advance the rolling counts, recomputing only new days and days with late-arriving events."""
    return (
        history.roll_counts_forward(_build_source(spark, args), args.output, args.now)
        .groupBy("action")
        .count()
    )


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_COUNTING_OPTIONS,
    _option("run_times", "past times in UTC", type=datetime.fromisoformat, nargs="+"),
)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a snapshot of every user's preferred slot for each past run time."""
    history.backfill_preferences(
        _build_source(spark, args), args.output, args.run_times, _rules(args)
    )
    snapshots_df = history.preference_history(spark, args.output)
    history_df = TableSet(spark, args.output).replace(
        "preference_history", snapshots_df
    )
    return history_df.groupBy("as_of", "changed").count().orderBy("as_of")


@_register_job(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _option(
        "--since",
        "first date to summarize again (default: all)",
        type=date.fromisoformat,
    ),
)
def reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the daily summaries of openers, and publish the rolling reach."""
    summaries_df = history.summarize_reach(
        _build_source(spark, args), args.output, args.since
    )
    reach_df = TableSet(spark, args.output).replace(
        "rolling_reach", rolling_reach(summaries_df)
    )
    return reach_df.orderBy("end_date", ascending=False)


@_register_job(
    _option(
        "--database",
        "JSON file with the url, and any options, tables and connections",
        type=Path,
        required=True,
    ),
    *_TENANT_OPTIONS,
    _NOW_OPTION,
    *_RULE_OPTIONS,
    *_CAMPAIGN_LIST_OPTIONS,
    *_SCHEDULE_OPTIONS,
    _option("--rebuild", "start the tables from nothing", action="store_true"),
    _option(
        "--output", "folder in which the accepted and rejected requests are published"
    ),
)
def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the send times in the live database and queue its missing triggers."""
    database = Database(spark, **json.loads(args.database.read_text()))
    options = {
        "rebuild": args.rebuild,
        "campaigns": _build_campaign_list(args),
        "output": args.output,
    }
    return sync_campaign_database(
        database,
        _build_tenant(args),
        args.now,
        _build_schedule(args),
        _rules(args),
        **options,
    )


@_register_job(_OUTPUT_OPTION)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded releases without deleting them."""
    for directory in TableSet(spark, args.output).superseded():
        print(directory)


@_register_job(*_FEED_OPTIONS)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the event stream and write it to a date-partitioned table."""
    ingest.start_activity_ingest(
        _feed(spark, args, "activity"), args.output, args.every
    ).awaitTermination()


@_register_job(
    *_FEED_OPTIONS,
    *_INPUT_OPTIONS,
    _LIST_OPTION,
    _NOW_OPTION,
    *_COUNTING_OPTIONS,
    _ENGAGEMENT_OPTION,
)
def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Update one tenant's slot counts from the event stream."""
    source = _build_source(spark, args)
    aggregates.start_slot_counts(
        _feed(spark, args, "activity"),
        source.read("taxonomy"),
        source.read(CLASSIFICATION),
        args.output,
        list_id_of(source, args.tenant),
        args.now,
        _rules(args),
        args.every,
    ).awaitTermination()


@_register_job(
    *_FEED_OPTIONS,
    *_INPUT_OPTIONS,
    _LIST_OPTION,
    *_COUNTING_OPTIONS,
    _ENGAGEMENT_OPTION,
    _option(
        "--clock",
        "a fixed time in UTC (default: the running clock)",
        type=datetime.fromisoformat,
    ),
)
def stream_expiring(spark: SparkSession, args: Namespace) -> None:
    """Update one tenant's slot counts, expiring events as they leave the lookback window."""
    clock = (lambda: args.clock) if args.clock else expiring.real_clock
    job = expiring.ExpiringCounts(
        _build_source(spark, args), args.output, args.tenant, _rules(args), clock
    )
    job.run(_feed(spark, args, "activity"), args.every)


@_register_job(*_FEED_OPTIONS, _NOW_OPTION, *_COUNTING_OPTIONS, _ENGAGEMENT_OPTION)
def stream_preferences(spark: SparkSession, args: Namespace) -> None:
    """Update each user's preferred send times from the event stream."""
    events_df = _feed(spark, args, "activity")
    aggregates.start_preferences(
        events_df, args.output, args.now, _rules(args), args.every
    ).awaitTermination()


@_register_job(*_FEED_OPTIONS, *_INPUT_OPTIONS)
def stream_campaigns(spark: SparkSession, args: Namespace) -> None:
    """Update open counts per campaign and hour from the event stream."""
    events_df = _feed(spark, args, "activity")
    campaigns_df = _build_source(spark, args).read("campaigns")
    aggregates.start_campaign_hours(
        events_df, campaigns_df, args.output, args.every
    ).awaitTermination()


@_register_job(
    *_FEED_OPTIONS,
    _option(
        "--campaigns-per-part",
        "campaigns stored together",
        type=int,
        default=outcomes.CAMPAIGNS_PER_PART,
    ),
    _option(
        "--user-buckets",
        "parts into which their users are divided",
        type=int,
        default=outcomes.USER_BUCKETS,
    ),
)
def stream_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Update each email's send time and first open time from the event stream."""
    events_df = _feed(spark, args, "activity")
    partitioning = (args.campaigns_per_part, args.user_buckets)
    outcomes.start_mail_outcomes(
        events_df, args.output, args.every, *partitioning
    ).awaitTermination()


@_register_job(*_FEED_OPTIONS, *_INPUT_OPTIONS, *_TENANT_OPTIONS)
def stream_enrolment(spark: SparkSession, args: Namespace) -> None:
    """Enrol users as their opt-ins arrive."""
    optins_df = _feed(spark, args, "optins")
    source = _build_source(spark, args)
    enrolment.start_enrolment(
        optins_df, source, args.output, _build_tenant(args), every=args.every
    ).awaitTermination()


@_register_job(*_FEED_OPTIONS, *_INPUT_OPTIONS)
def stream_dispatch(spark: SparkSession, args: Namespace) -> None:
    """Convert triggers into outbox rows as they are queued."""
    triggers_df = _feed(spark, args, TRIGGERS)
    classification_df = _build_source(spark, args).read(CLASSIFICATION)
    dispatch.start_dispatch(
        triggers_df, classification_df, args.output, args.every
    ).awaitTermination()


@_register_job(
    _option(
        "name", "one of: %(choices)s", choices=list(discover_queries()), metavar="NAME"
    ),
    _option("--input", "folder of the Parquet export", required=True),
    _option("--save", "new folder to which the whole result is written as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query with its preset parameters."""
    result_df = discover_queries()[args.name].run(spark, args.input)
    if args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="mailclock", description="Work out when to e-mail each recipient."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(now=datetime.now(timezone.utc))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, using the ``spark`` session if provided, and print the first rows of its summary."""
    args = build_parser().parse_args(argv)
    summary_df = args.job(
        spark or build_session(f"mailclock {args.job.__name__}", LARGE_STATE_SETTINGS),
        args,
    )
    if summary_df is not None:
        summary_df.show(50, truncate=80)
