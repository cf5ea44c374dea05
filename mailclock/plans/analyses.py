"""Run audits, backtests and models for a given tenant and as-of time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from mailclock.models import habits, open_chance, send_hour
from mailclock.operators import (
    attribution,
    audits,
    evaluation,
    experiments,
    mails,
    open_reports,
    reach,
)
from mailclock.operators.activity import (
    filter_campaigns_by_kind,
    filter_time_range,
    filter_lookback,
    restrict_campaigns,
)
from mailclock.operators.audience import get_customers_by_country
from mailclock.plans.tenants import list_id_of, read_audience
from mailclock.settings import STANDARD_RULES, Rules, Tenant, require_one_of
from mailclock.sources.published import TableSet
from mailclock.sources.schemas import CLASSIFICATION, Source

HELD_OUT_DAYS = 28


@dataclass(frozen=True)
class Analyses:
    """The available analyses, one per public method.

    Attributes:
        held_out: length of the holdout period ending at ``as_of``. Evaluations train on earlier
            activity and test on this period.
        zone: the time zone of the local heatmap.
    """

    source: Source
    tenant: Tenant
    as_of: datetime
    rules: Rules = STANDARD_RULES
    held_out: timedelta = timedelta(days=HELD_OUT_DAYS)
    zone: str = "UTC"

    def audience_funnel(self) -> DataFrame:
        """Count the members of each list who pass each eligibility check for a personalized send time."""
        tables = (
            "mail_lists",
            "mail_users",
            "locales",
            "optins",
            "taxonomy",
            "activity",
        )
        return audits.audience_funnel(
            *map(self.source.read, tables), self.as_of, self.rules
        )

    def local_heatmap(self) -> DataFrame:
        """Build a local-time heatmap of opens in the tenant's countries over the lookback window."""
        slots = open_reports.user_slot_opens(
            self._recent(), self.source.read("campaigns"), self.zone
        )
        return open_reports.heatmap(
            slots,
            get_customers_by_country(
                self.source.read("crm_customers"), self.tenant.countries
            ),
        )

    def country_heatmaps(self) -> DataFrame:
        """Count opens and openers for every country over the lookback window, with subtotals."""
        slots = open_reports.user_slot_opens(
            self._recent(), self.source.read("campaigns")
        )
        return open_reports.heatmap_all_countries(
            slots, self.source.read("crm_customers")
        )

    def slot_reach(self) -> DataFrame:
        """Estimate distinct openers per list and slot over the lookback window."""
        return reach.slot_reach(self._recent())

    def open_rates(self) -> DataFrame:
        """Compute each campaign's open and click rates up to ``as_of``."""
        return mails.campaign_open_rates(self._so_far())

    def open_delays(self) -> DataFrame:
        """Compute the send-to-open delay by send hour."""
        return attribution.open_delay_by_send_hour(self._so_far())

    def scanners(self) -> DataFrame:
        """Detect users whose opens appear to come from an automated scanner."""
        return mails.detect_machine_openers(self._so_far())

    def backtest(self) -> DataFrame:
        """Evaluate the strongest, weakest and default slots on the holdout period."""
        return evaluation.backtest_preferences(
            self._so_far(), self.as_of - self.held_out, self.rules
        )

    def lift(self) -> DataFrame:
        """Compute the open rate of holdout newsletters by distance from the selected send hour."""
        return evaluation.compute_send_time_lift(
            self._so_far(), self._newsletters(), self.as_of - self.held_out, self.rules
        )

    def sensitivity(self) -> DataFrame:
        """Measure how the lookback window and engagement threshold affect the tenant's selected send times."""
        listid = list_id_of(self.source, self.tenant.mail_list)
        audience = read_audience(self.source, listid, self.tenant.countries, self.rules)
        taxonomy = self.source.read("taxonomy")
        activity = self.source.read("activity")
        return evaluation.compute_lookback_sensitivity(
            audience, taxonomy, activity, listid, self.as_of
        )

    def habits(self) -> DataFrame:
        """Cluster regular openers by their daily open pattern."""
        return habits.cluster_open_habits(self._recent())

    def open_chances(self) -> DataFrame:
        """Predict the open probability of each holdout email from earlier activity."""
        activity = self.source.read("activity")
        campaigns = self.source.read("campaigns")
        return open_chance.predict_opens(
            activity, campaigns, self.as_of - self.held_out, self.as_of
        )

    def send_hours(self) -> DataFrame:
        """Train a model to recommend an hour within the sending window for every user."""
        users = self.source.read("mail_users")
        locales = self.source.read("locales")
        return send_hour.recommend_send_hour(users, self._so_far(), locales)

    def exploration(self) -> DataFrame:
        """Select the most informative slots to test for each enrolled user in upcoming newsletters."""
        newsletter_activity = restrict_campaigns(
            self._so_far(), allowed=self._newsletters()
        )
        return experiments.select_exploration_slots(
            self.source.read(CLASSIFICATION), newsletter_activity
        )

    def _so_far(self) -> DataFrame:
        return filter_time_range(self.source.read("activity"), until=self.as_of)

    def _recent(self) -> DataFrame:
        return filter_lookback(
            self.source.read("activity"), self.as_of, self.rules.lookback_days
        )

    def _newsletters(self) -> DataFrame:
        return filter_campaigns_by_kind(self.source.read("campaigns"), ["newsletter"])


ANALYSES = [
    name
    for name, member in vars(Analyses).items()
    if callable(member) and not name.startswith("_")
]


def publish_analyses(
    analyses: Analyses, output: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Publish the full result of each named analysis as a table of the same name and return the tables."""
    for name in names:
        require_one_of("analysis", name, *ANALYSES)
    results = {name: getattr(analyses, name)() for name in names}
    with TableSet(analyses.source.spark, output).publishing() as draft:
        return draft.replace_all(results)
