"""Job configuration: tenant, send-time rules, campaign filter and schedule."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

WEEKDAYS = range(1, 8)
HOURS = range(24)
SENDING_HOURS = range(9, 22)


def require_one_of(name: str, value: object, *allowed: object) -> None:
    """Raise ``ValueError`` unless ``value`` is one of the ``allowed`` settings."""
    if value not in allowed:
        raise ValueError(
            f"{name} must be one of {', '.join(map(repr, allowed))}, not {value!r}"
        )


@dataclass(frozen=True)
class Tenant:
    """A mailing list and its target countries.

    Attributes:
        mail_list: the list's id, or the name of its user table in ``mail_lists``.
        countries: country codes; a member must have a locale in one of them.
    """

    mail_list: int | str
    countries: tuple[int, ...]

    def __post_init__(self) -> None:
        if not self.countries:
            raise ValueError("a tenant needs at least one country")


@dataclass(frozen=True)
class Rules:
    """Rules for deriving send times from user activity.

    Attributes:
        lookback_days: only events strictly after the run time minus this many days are counted.
        viewed_over: a user must have viewed more than this many emails to get personalized send times.
        excluded_preference: the opt-in code that does not qualify a user for email.
        opens_only: count only opens, instead of opens and clicks.
        pick: ``"strongest"`` selects a user's highest-scoring times. ``"weakest"`` is the legacy
            ascending ranking, kept for migration reconciliation.
        score: score a weekday or hour by its maximum cell count (``"peak"``) or by the sum (``"total"``).
        weight: choose the fallback time by number of ``"cells"`` or by number of ``"opens"``.
    """

    lookback_days: int = 90
    viewed_over: int = 2
    excluded_preference: int = 3
    opens_only: bool = False
    pick: Literal["strongest", "weakest"] = "strongest"
    score: Literal["peak", "total"] = "peak"
    weight: Literal["cells", "opens"] = "cells"

    def __post_init__(self) -> None:
        if self.lookback_days <= 0:
            raise ValueError(
                f"lookback_days must be positive, not {self.lookback_days}"
            )
        require_one_of("pick", self.pick, "strongest", "weakest")
        require_one_of("score", self.score, "peak", "total")
        require_one_of("weight", self.weight, "cells", "opens")

    @property
    def by_largest_cell(self) -> bool:
        """Whether a user's send times depend only on their highest-count (weekday, hour) cell."""
        return (self.pick, self.score) == ("strongest", "peak")

    def require_largest_cell(self) -> None:
        """Raise ``ValueError`` unless ranking by largest cell, for jobs that support no other ranking."""
        if not self.by_largest_cell:
            raise ValueError(
                f"only the strongest peak is supported here, not the {self.pick} {self.score}"
            )


@dataclass(frozen=True)
class CampaignList:
    """A campaign allowlist or denylist, used to keep opens of timed promotions from biasing send times.

    Attributes:
        rule: ``"allow"`` counts only the listed campaigns, ``"deny"`` everything else. An event with
            a null or unknown campaign is treated as unlisted unless its campaign id is in ``ids``.
        kinds: campaign kinds to list, ignoring case and leading or trailing spaces.
        ids: additional campaign ids to list.
    """

    rule: Literal["allow", "deny"]
    kinds: tuple[str, ...] = ()
    ids: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        require_one_of("rule", self.rule, "allow", "deny")


@dataclass(frozen=True)
class Schedule:
    """A campaign's trigger schedule. Ranges are inclusive; a reversed range is empty.

    Attributes:
        kind: ``"weekly"`` sends at each user's preferred weekday and hour, ``"daily"`` at their any-day hour.
        hours: the first and last firing hour, in UTC.
        days: the first and last day of a weekly campaign, where 1 is its start date.
    """

    kind: Literal["weekly", "daily"] = "weekly"
    hours: tuple[int, int] = (SENDING_HOURS[0], SENDING_HOURS[-1])
    days: tuple[int, int] = (1, 7)

    def __post_init__(self) -> None:
        require_one_of("kind", self.kind, "weekly", "daily")
        if any(hour not in HOURS for hour in self.hours):
            raise ValueError(f"hours run from 0 to 23, not {self.hours}")
        if any(day not in WEEKDAYS for day in self.days):
            raise ValueError(f"days run from 1 to 7, not {self.days}")


STANDARD_RULES = Rules()
WEEKLY = Schedule("weekly")
DAILY = Schedule("daily")
