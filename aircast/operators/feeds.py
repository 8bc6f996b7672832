"""Silver tables from the landed feeds, and per-file quality reports.

Readings keep the first arrival per ward and day (later corrections are ignored);
residents and subscriptions keep the latest landed row per id, so a later REVOKED
row replaces an earlier ACTIVE one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.operators.dedupe import first_wins, latest_wins
from aircast.operators.quality import (
    READING_DROP_RULES,
    RESIDENT_DROP_RULES,
    SUBSCRIPTION_DROP_RULES,
    expect_or_drop,
    rule_passes,
    type_readings,
    type_residents,
    type_subscriptions,
)

READING_KEYS = ("ward_id", "reading_date")
ARRIVAL_ORDER = ("_ingested_at", "_source_file", "_line")
READING_VALUES = ("ward_name", "pm25", "no2", "o3")
SILVER_READING_COLUMNS = ("ward_id", "ward_name", "reading_date", "pm25", "no2", "o3",
                          "ingested_at")


def silver_readings(landed: DataFrame) -> DataFrame:
    """One typed row per (ward_id, reading_date): the earliest arrival wins.

    Rows failing valid_ward or valid_date are dropped; the plausibility warn rules
    keep their rows (count them with ``expect``)."""
    typed = expect_or_drop(type_readings(landed), READING_DROP_RULES)
    kept = first_wins(typed, READING_KEYS, ARRIVAL_ORDER, READING_VALUES)
    return kept.select("ward_id", "ward_name", "reading_date", "pm25", "no2", "o3",
                       F.col("_ingested_at").alias("ingested_at"))


def current_residents(landed: DataFrame) -> DataFrame:
    """Latest landed row per resident; ties by file name, then smallest values."""
    kept = latest_wins(expect_or_drop(type_residents(landed), RESIDENT_DROP_RULES),
                       ["resident_id"], ["_ingested_at", "_source_file"],
                       ["ward_id", "phone_e164", "preferred_language"])
    return kept.select("resident_id", "ward_id", "phone_e164", "preferred_language",
                       F.col("_ingested_at").alias("ingested_at"))


SUBSCRIPTION_VALUES = ["resident_id", "ward_id", "opt_in_status", "daqi_threshold", "opt_in_at"]


def kept_subscriptions(landed: DataFrame) -> DataFrame:
    """Typed subscription rows that pass the drop rules, before choosing the current one."""
    return expect_or_drop(type_subscriptions(landed), SUBSCRIPTION_DROP_RULES)


def current_subscriptions(landed: DataFrame) -> DataFrame:
    """Latest landed row per subscription; ties by file name, then smallest values."""
    kept = latest_wins(kept_subscriptions(landed), ["subscription_id"],
                       ["_ingested_at", "_source_file"], SUBSCRIPTION_VALUES)
    return kept.select("subscription_id", *SUBSCRIPTION_VALUES,
                       F.col("_ingested_at").alias("ingested_at"))


def reading_file_quality(landed: DataFrame) -> DataFrame:
    """Per landed file: rows read and rows failing each drop and warn rule, repeats included."""
    typed = type_readings(landed)

    def bad(predicate: str):
        return F.count_if(~rule_passes(predicate))

    return (typed.groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.min("_ingested_at").alias("ingested_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("ward_id").isNull()).alias("null_ward"),
                 F.count_if(F.col("reading_date").isNull()).alias("null_date"),
                 bad("pm25 BETWEEN 0 AND 500").alias("bad_pm25"),
                 bad("no2 BETWEEN 0 AND 500").alias("bad_no2")))


def discarded_corrections(landed: DataFrame) -> DataFrame:
    """Later rows of a ward and day whose values differ from the first-arrival row."""
    typed = expect_or_drop(type_readings(landed), READING_DROP_RULES)
    kept = first_wins(typed, READING_KEYS, ARRIVAL_ORDER, ("pm25", "no2", "o3")).select(
        *READING_KEYS, *[F.col(c).alias(f"kept_{c}") for c in ("pm25", "no2", "o3")],
        *[F.col(c).alias(f"k{c}") for c in ARRIVAL_ORDER])
    same = (F.col("pm25").eqNullSafe(F.col("kept_pm25"))
            & F.col("no2").eqNullSafe(F.col("kept_no2"))
            & F.col("o3").eqNullSafe(F.col("kept_o3")))
    later = typed.join(kept, list(READING_KEYS)).filter(~same)
    return later.select(
        "ward_id", "reading_date", F.col("_source_file").alias("source_file"),
        F.col("_line").alias("line"), F.col("_ingested_at").alias("ingested_at"),
        "pm25", "no2", "o3", "kept_pm25", "kept_no2", "kept_o3").distinct()
