"""Queries for habit, send-hour and open-probability models, and send-time experiments that collect training data."""

from pyspark.sql import DataFrame, SparkSession

from mailclock.models import habits, open_chance, send_hour
from mailclock.operators.activity import (
    filter_campaigns_by_kind,
    filter_time_range,
    filter_lookback,
    restrict_campaigns,
)
from mailclock.operators.experiments import (
    select_exploration_slots,
    assign_random_slots,
)
from mailclock.plans.tenants import read_audience
from mailclock.queries.presets import (
    HOLD_OUT_START,
    LIST_ID,
    MAILING_COUNTRY,
    NOW,
    WEEK,
)
from mailclock.settings import STANDARD_RULES
from mailclock.sources.export import Export
from mailclock.sources.schemas import CLASSIFICATION


def cluster_open_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users with at least five opens in the last 90 days into six daily open patterns."""
    recent_activity = filter_lookback(
        Export(spark, folder).read("activity"), NOW, STANDARD_RULES.lookback_days
    )
    return habits.cluster_open_habits(recent_activity)


def predict_mail_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted open probabilities and actual outcomes for two weeks of emails, training only on earlier data."""
    export = Export(spark, folder)
    return open_chance.predict_opens(
        export.read("activity"), export.read("campaigns"), NOW - 3 * WEEK, NOW - WEEK
    )


def recommend_send_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend an allowed send hour for each user, holding out the last four weeks for evaluation."""
    users, activity, locales = map(
        Export(spark, folder).read, ("mail_users", "activity", "locales")
    )
    return send_hour.recommend_send_hour(
        users, filter_time_range(activity, until=HOLD_OUT_START), locales
    )


def randomize_newsletter_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each audience member a reproducible random slot for each of the next three newsletters."""
    return assign_random_slots(
        read_audience(Export(spark, folder), LIST_ID, [MAILING_COUNTRY]),
        issues=[1, 2, 3],
    )


def adaptive_slot_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Select the least-explored slots for each enrolled user's next three newsletters."""
    export = Export(spark, folder)
    newsletters = filter_campaigns_by_kind(export.read("campaigns"), ["newsletter"])
    newsletter_activity = restrict_campaigns(
        filter_time_range(export.read("activity"), until=NOW), allowed=newsletters
    )
    return select_exploration_slots(export.read(CLASSIFICATION), newsletter_activity)
