"""Predict whether a user will open an email sent at a given time.

The model is a logistic regression on three features: the user's open rate, the campaign kind's
open rate, and the share of the user's opens near the send hour. Training mirrors inference:
features come from before a cutoff date and labels from after it, which prevents target
leakage.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.aggregates import hour_histogram
from mailclock.functions.clock import instant
from mailclock.functions.codes import null_as_false
from mailclock.operators.activity import get_campaign_kinds, filter_time_range
from mailclock.operators.mails import MAIL_KEY, get_first_opens
from mailclock.operators.skew import join_dimension, join_facts
from mailclock.settings import HOURS
from mailclock.sources.scratch import checkpoint, materialize

# Only opens within this window after the send count, so the label is final once it has elapsed.
OPEN_WINDOW = timedelta(days=7)
TRAINING_PERIOD = timedelta(days=21)

_FEATURES = ("user_odds", "kind_odds", "timing")
_NEARBY_HOURS = (-1, 0, 1, 2)

# Smoothing pseudo-counts: the number of average emails or opens added to each feature.
_USER_PRIOR = 2.0
_KIND_PRIOR = 50.0
_TIMING_PRIOR = 4.0

# Total weight of the pseudo-observations that keep a small-sample fit close to the default coefficients.
_WEIGHT_PRIOR = 8.0
_PENALTY = 1e-3
_MAX_ITERATIONS = 1000

# Round for reproducibility: further digits depend on the order in which Spark sums the gradient.
_WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class OpenModel:
    """Logistic regression coefficients. The defaults predict the user's smoothed open rate."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)

    def probability(self) -> Column:
        """Return the predicted open probability for rows from :func:`add_features`."""
        terms = (
            weight * F.col(feature) for weight, feature in zip(self.weights, _FEATURES)
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def label_mails(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Label each email with its campaign ``kind`` and whether it was ``opened`` within the open window."""
    mails = join_dimension(
        get_first_opens(activity), get_campaign_kinds(campaigns), ["campaignid"], "left"
    )
    opened_in_window = null_as_false(
        F.col("first_open_dt") <= F.col("sent_dt") + F.lit(OPEN_WINDOW)
    )
    return mails.withColumns(
        {"opened": opened_in_window, "kind": F.coalesce("kind", F.lit(""))}
    )


def _filter_sent_between(
    mails: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    return mails.filter(
        (F.col("sent_dt") > instant(after)) & (F.col("sent_dt") <= instant(until))
    )


def _smoothed_log_odds(
    opened_col: str, sent_col: str, prior_count: float, base_rate: float
) -> Column:
    rate = (F.zeroifnull(opened_col) + prior_count * base_rate) / (
        F.zeroifnull(sent_col) + prior_count
    )
    return F.log(rate / (1 - rate))


def add_features(mails: DataFrame, history: DataFrame) -> DataFrame:
    """Add features to emails with ``userid``, ``kind`` and ``sent_dt``, using earlier emails with final labels."""
    kind_stats = checkpoint(
        history.groupBy("kind").agg(
            F.count("*").alias("kind_mails"), F.count_if("opened").alias("kind_opened")
        )
    )
    total_opened, total_sent = kind_stats.agg(
        F.zeroifnull(F.sum("kind_opened")), F.zeroifnull(F.sum("kind_mails"))
    ).first()
    base_rate = (total_opened + 1) / (total_sent + 2)
    user_stats = (
        history.select(
            "userid",
            F.when(F.col("opened"), F.hour("first_open_dt")).alias("open_hour"),
        )
        .groupBy("userid")
        .agg(
            F.count("*").alias("user_mails"),
            F.count("open_hour").alias("user_opened"),
            hour_histogram(F.col("open_hour")).alias("by_hour"),
        )
    )

    nearby_hours = [
        F.pmod(F.hour("sent_dt") + offset, F.lit(len(HOURS)))
        for offset in _NEARBY_HOURS
    ]
    nearby_opens = F.zeroifnull(
        reduce(add, (F.col("by_hour")[hour] for hour in nearby_hours))
    )
    uniform_share = len(_NEARBY_HOURS) / len(HOURS)
    return join_dimension(
        join_facts(mails, user_stats, ["userid"]), kind_stats, ["kind"], "left"
    ).select(
        *mails.columns,
        _smoothed_log_odds("user_opened", "user_mails", _USER_PRIOR, base_rate).alias(
            "user_odds"
        ),
        _smoothed_log_odds("kind_opened", "kind_mails", _KIND_PRIOR, base_rate).alias(
            "kind_odds"
        ),
        (
            (nearby_opens + _TIMING_PRIOR * uniform_share)
            / (F.zeroifnull("user_opened") + _TIMING_PRIOR)
        ).alias("timing"),
    )


def _build_prior_grid(spark: SparkSession) -> DataFrame:
    """Build pseudo-observations at the corners of the typical feature range, weighted by the default model."""
    corners = spark.range(1, numPartitions=1)
    for feature, bounds in zip(_FEATURES, ([-1.0, 1.0], [-1.0, 1.0], [0.1, 0.3])):
        corners = corners.withColumn(feature, F.explode(F.lit(bounds)))
    label_prob = F.when(F.col("label") == 1, OpenModel().probability()).otherwise(
        1 - OpenModel().probability()
    )
    weight = (label_prob * _WEIGHT_PRIOR / 2 ** len(_FEATURES)).alias("count")
    labelled = corners.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    return labelled.select(F.array(*_FEATURES).alias("point"), "label", weight)


def fit_open_model(examples: DataFrame) -> OpenModel:
    """Fit the model to any number of rows from :func:`add_features`. Warn if either class is missing.

    Examples are first binned on a feature grid and counted. The regression then iterates over a few
    thousand weighted grid points regardless of input size, and the coefficients do not depend on
    row order.
    """
    bin_widths = {"user_odds": 0.1, "kind_odds": 0.05, "timing": 0.05}
    point = F.array(
        *[
            F.rint(F.col(feature) / bin_widths[feature]) * bin_widths[feature]
            for feature in _FEATURES
        ]
    )
    binned = checkpoint(
        examples.groupBy(
            point.alias("point"), F.col("opened").cast("double").alias("label")
        ).count()
    )
    if binned.select("label").distinct().count() < 2:
        warnings.warn(
            "the training period lacks opened or unopened mails; the weights rest on the prior",
            stacklevel=2,
        )
    grid = checkpoint(
        binned.unionByName(_build_prior_grid(examples.sparkSession)).orderBy(
            "point", "label", "count"
        )
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_PENALTY, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(grid.withColumn("features", array_to_vector("point")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("the regression did not converge")
    intercept, *weights = (
        round(float(value), _WEIGHT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    return OpenModel(intercept, tuple(weights))


def predict_opens(
    activity: DataFrame,
    campaigns: DataFrame,
    cutoff: datetime,
    until: datetime,
    training_period: timedelta = TRAINING_PERIOD,
) -> DataFrame:
    """Score emails sent in ``(cutoff, until]``, using only data available at the cutoff.

    Args:
        training_period: length of the period whose emails form the training set. It ends one open
            window before the cutoff. Training features are computed from earlier emails.

    Returns:
        ``userid, campaignid, sent_dt``, the observed label ``opened`` and the predicted ``probability``.
    """
    mails = materialize(
        label_mails(filter_time_range(activity, until=until + OPEN_WINDOW), campaigns)
    )
    training_end = cutoff - OPEN_WINDOW
    training_start = training_end - training_period

    def get_history(as_of: datetime) -> DataFrame:
        return mails.filter(F.col("sent_dt") <= instant(as_of))

    model = fit_open_model(
        add_features(
            _filter_sent_between(mails, training_start, training_end),
            get_history(training_start),
        )
    )
    features = add_features(
        _filter_sent_between(mails, cutoff, until), get_history(training_end)
    )
    return features.select(
        *MAIL_KEY, "sent_dt", "opened", model.probability().alias("probability")
    )
