"""Data quality checks on the input tables, to review before relying on a rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.codes import all_not_null
from mailclock.operators.audience import get_engaged_users, get_opted_in_users
from mailclock.operators.counts import filter_recent_reactions
from mailclock.operators.skew import join_dimension
from mailclock.settings import STANDARD_RULES, Rules


def audience_funnel(
    lists: DataFrame,
    users: DataFrame,
    locales: DataFrame,
    optins: DataFrame,
    taxonomy: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Count each list's ``members`` and how many remain after each funnel stage.

    The stages are ``in_country``, ``opted_in``, ``engaged`` and ``with_history``. Users who pass all
    four get a personalized send time.
    """
    list_countries = lists.select(
        F.col("id").alias("listid"), F.col("country_id").alias("myscountryid")
    )
    stages = {
        "in_country": locales.select("userid", "myscountryid").distinct(),
        "opted_in": get_opted_in_users(optins, rules),
        "engaged": get_engaged_users(taxonomy, rules),
        "with_history": filter_recent_reactions(activity, None, as_of, rules)
        .select("userid", "listid")
        .distinct(),
    }
    members = join_dimension(
        users.select(F.col("id").alias("userid"), "listid"), list_countries, ["listid"]
    )
    for stage, eligible_users in stages.items():
        members = members.join(
            eligible_users.withColumn(stage, F.lit(True)),
            eligible_users.columns,
            "left",
        )

    conditions = accumulate(map(F.col, stages), and_)
    funnel = members.groupBy("listid").agg(
        F.count("*").alias("members"),
        *[F.count_if(cond).alias(stage) for stage, cond in zip(stages, conditions)],
    )
    return (
        list_countries.select("listid")
        .join(funnel, "listid", "left")
        .fillna(0, ["members", *stages])
    )


def country_source_agreement(
    users: DataFrame, locales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count ``users`` by ``locale_country`` and ``customer_country``; null means the source has no country.

    A user with locales in two countries is counted in two rows.
    """
    locale_countries = locales.filter(all_not_null("userid", "myscountryid")).select(
        F.col("userid").alias("id"), F.col("myscountryid").alias("locale_country")
    )
    return (
        users.select("id")
        .join(locale_countries.distinct(), "id", "left")
        .join(
            customers.select("id", F.col("country_id").alias("customer_country")),
            "id",
            "left",
        )
        .groupBy("locale_country", "customer_country")
        .agg(F.count("*").alias("users"))
    )


def _audit_table(name: str, table: DataFrame, known: DataFrame) -> DataFrame:
    per_user = (
        table.groupBy(*table.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy("userid")
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    row_count = F.col("rows")
    has_userid = all_not_null("userid")
    metrics = {
        "total_rows": F.sum(row_count),
        "repeated_rows": F.sum(row_count - F.col("distinct_rows")),
        "null_user_rows": F.sum(F.when(~has_userid, row_count)),
        "orphan_rows": F.sum(F.when(has_userid & ~all_not_null("known"), row_count)),
        "users": F.count("userid"),
        "largest_user_rows": F.max(F.when(has_userid, row_count)),
    }
    return per_user.join(known, "userid", "left").agg(
        F.lit(name).alias("table_name"),
        *[F.zeroifnull(value).alias(metric) for metric, value in metrics.items()],
    )


def audit_integrity(tables: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Report duplicates, null user ids, orphan rows and maximum rows per user, one row per user-keyed table."""
    known = users.select(F.col("id").alias("userid"), F.lit(True).alias("known"))
    return reduce(
        DataFrame.unionByName,
        (_audit_table(name, table, known) for name, table in tables.items()),
    )
