"""Typing of landed feeds and named data-quality rules.

A rule is a name and a SQL predicate. Drop rules remove failing rows; warn rules keep
them and only count. A predicate that evaluates to NULL counts as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.functions.text import digits_int, plain_decimal, strict_date, strict_timestamp

# Drop rules of the readings feed.
READING_DROP_RULES = {
    "valid_ward": "ward_id IS NOT NULL",
    "valid_date": "reading_date IS NOT NULL",
}
# Warn rules of the readings feed: plausible daily means, 0 to 500 µg/m³ inclusive.
READING_WARN_RULES = {
    "plausible_pm25": "pm25 BETWEEN 0 AND 500",
    "plausible_no2": "no2 BETWEEN 0 AND 500",
}
RESIDENT_DROP_RULES = {"valid_resident": "resident_id IS NOT NULL"}
SUBSCRIPTION_DROP_RULES = {
    "valid_link": "resident_id IS NOT NULL AND ward_id IS NOT NULL",
    # NULL subscription ids would collide in the alert key, so they are refused too.
    "valid_subscription": "subscription_id IS NOT NULL",
}
# Statuses a subscription may carry; anything else is counted.
KNOWN_STATUSES = ("ACTIVE", "PAUSED", "REVOKED")
SUBSCRIPTION_WARN_RULES = {
    "known_status": "opt_in_status IN ('ACTIVE', 'PAUSED', 'REVOKED')",
}


def rule_passes(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def expect_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep only rows passing every rule."""
    for predicate in rules.values():
        df = df.filter(rule_passes(predicate))
    return df


def failure_counts(rules: dict[str, str]) -> list[Column]:
    """One ``count_if`` per rule, named after it, for a single aggregation pass."""
    return [F.count_if(~rule_passes(p)).alias(name) for name, p in rules.items()]


def expect(df: DataFrame, rules: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows unchanged plus a lazy one-row frame of failure counts per rule."""
    return df, df.agg(F.count(F.lit(1)).alias("rows"), *failure_counts(rules))


def type_readings(landed: DataFrame) -> DataFrame:
    """Typed readings: ids as written, strict date, plain-decimal doubles, lineage kept."""
    return landed.select(
        "ward_id", "ward_name",
        strict_date(F.col("reading_date")).alias("reading_date"),
        plain_decimal(F.col("pm25_ugm3")).alias("pm25"),
        plain_decimal(F.col("no2_ugm3")).alias("no2"),
        plain_decimal(F.col("o3_ugm3")).alias("o3"),
        "_source_file", "_line", "_ingested_at")


def type_residents(landed: DataFrame) -> DataFrame:
    """Resident rows as written; the phone keeps its '+'."""
    return landed.select("resident_id", "ward_id", "phone_e164", "preferred_language",
                         "_source_file", "_ingested_at")


def type_subscriptions(landed: DataFrame) -> DataFrame:
    """Typed subscriptions: digit-only threshold, exact yyyy-MM-dd HH:mm:ss opt-in time."""
    return landed.select(
        "subscription_id", "resident_id", "ward_id", "opt_in_status",
        digits_int(F.col("daqi_threshold")).alias("daqi_threshold"),
        strict_timestamp(F.col("opt_in_at")).alias("opt_in_at"),
        "_source_file", "_ingested_at")
