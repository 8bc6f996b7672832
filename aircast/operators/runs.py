"""Tracked runs and registered champion versions, kept as plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.text import model_names
from aircast.operators.forecast import finite_or_inf
from aircast.sources.tables import RUN_COLUMNS

SEARCH_TAGS = ("model", "run_owner", "ward_id", "run_purpose", "branch")


def search_runs(runs: DataFrame, limit: int = 200, **tags: str) -> DataFrame:
    """Runs equal to every given tag value (a NULL never matches), newest first."""
    unknown = set(tags) - set(SEARCH_TAGS)
    if unknown:
        raise ValueError(f"unknown run tags: {sorted(unknown)}")
    for tag, value in tags.items():
        runs = runs.filter(F.col(tag) == F.lit(value))
    order = [F.col("start_time").desc_nulls_last(), F.col("run_id").asc()]
    top = runs.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "run_id", "run_owner", "ward_id", "branch", "smape", "mae", "start_time")


def split_old_runs(runs: DataFrame, as_of, months: int = 6) -> tuple[DataFrame, DataFrame]:
    """(old, kept): runs started before ``as_of`` minus ``months`` calendar months, and the rest."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.make_ym_interval(F.lit(0), F.lit(int(months)))
    old = F.coalesce(F.col("start_time") < cutoff, F.lit(False))
    return runs.filter(old), runs.filter(~old)


def latest_bakeoff(runs: DataFrame) -> DataFrame:
    """Each ward's latest scheduled bake-off: runs on the UTC date of its newest bake-off
    run, one per family (the latest, ties by run id), errors made finite-or-infinite.

    Built from aggregates (map-side combined) rather than windows, so a ward holding a
    large share of all runs is never sorted whole in one task."""
    cand = (runs.filter(F.col("run_purpose") == "bakeoff")
            .withColumn("_day", F.to_date("start_time")))
    last_day = cand.groupBy("ward_id").agg(F.max("_day").alias("_last_day"))
    same_day = cand.join(last_day, "ward_id").filter(F.col("_day") == F.col("_last_day"))
    # Latest start first, then the smallest run id.
    pick = F.min(F.struct(-F.unix_micros("start_time"), F.col("run_id"), F.col("smape"),
                          F.col("mae"), F.col("start_time"))).alias("_r")
    kept = same_day.groupBy("ward_id", "model").agg(pick)
    return kept.select("ward_id", "model", finite_or_inf(F.col("_r.smape")).alias("smape"),
                       finite_or_inf(F.col("_r.mae")).alias("mae"),
                       F.col("_r.run_id").alias("run_id"), F.col("_r.start_time").alias("start_time"))


def champions_from_runs(runs: DataFrame) -> DataFrame:
    """Lowest sMAPE per ward in its latest bake-off, ties by family; flags all-failed wards."""
    kept = latest_bakeoff(runs)
    best = kept.groupBy("ward_id").agg(
        F.min(F.struct("smape", "model", "mae", "run_id")).alias("_b"))
    return best.select("ward_id", F.col("_b.model").alias("model"),
                       F.col("_b.smape").alias("smape_backtest"),
                       F.col("_b.mae").alias("mae_backtest"), F.col("_b.run_id").alias("run_id"),
                       (F.col("_b.smape") == float("inf")).alias("all_failed"))


def bakeoff_leaderboard(runs: DataFrame) -> DataFrame:
    kept = latest_bakeoff(runs)
    rank = F.row_number().over(Window.partitionBy("ward_id").orderBy("smape", "model"))
    return kept.select("ward_id", "model", "smape", "mae", "run_id", rank.cast("int").alias("rank"))


def champion_name(ward_id):
    return model_names(ward_id, F.lit(None))["champion_name"]


def register_champions(champions: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """New version rows: one per champion whose run is not already the name's newest."""
    newest = versions.groupBy("name").agg(
        F.max_by("run_id", "version").alias("_newest_run"), F.max("version").alias("_max_v"))
    champs = (champions.filter(~F.col("all_failed"))
              .select(champion_name(F.col("ward_id")).alias("name"), "model", "smape_backtest",
                      "run_id"))
    j = champs.join(newest, "name", "left")
    new = j.filter(F.col("_newest_run").isNull() | (F.col("_newest_run") != F.col("run_id")))
    return new.select(
        "name", (F.coalesce("_max_v", F.lit(0)) + 1).cast("int").alias("version"),
        F.lit("champion").alias("alias"), F.col("model").alias("model_family"),
        F.col("smape_backtest").cast("string").alias("smape_backtest"), "run_id",
        F.to_timestamp(F.lit(as_of)).alias("created_at"))


def apply_registrations(versions: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The versions table after registering ``new_rows``: aliases move to the new rows."""
    moved = versions.join(new_rows.select("name", F.lit(True).alias("_moved")), "name", "left")
    old = moved.select(*[F.when(F.col("_moved") & (F.col("alias") == "champion"), F.lit(None))
                         .otherwise(F.col("alias")).alias("alias") if c == "alias" else F.col(c)
                         for c in versions.columns])
    return old.unionByName(new_rows.select(*versions.columns))


def current_champions(versions: DataFrame, as_of) -> DataFrame:
    """Per name: the greatest champion-aliased version, else the greatest version."""
    aliased = F.coalesce(F.col("alias") == "champion", F.lit(False))
    pick = F.max(F.struct(aliased.alias("_a"), F.col("version"), F.col("model_family"),
                          F.col("smape_backtest"), F.col("run_id"), F.col("created_at"))).alias("_c")
    return versions.groupBy("name").agg(pick).select(
        "name", "_c.version", "_c.model_family", "_c.smape_backtest", "_c.run_id", "_c.created_at",
        F.to_timestamp(F.lit(as_of)).alias("frozen_at"))


def roster_review(runs: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """Roster families without a win in either of the two complete quarters before ``as_of``."""
    q_now = F.date_trunc("quarter", F.to_timestamp(F.lit(as_of)))
    q_prev = F.add_months(q_now, -3)
    q_start = F.add_months(q_now, -6)
    roster = (runs.filter((F.col("run_purpose") == "bakeoff") & F.col("model").isNotNull())
              .select(F.col("model").alias("family")).distinct())
    wins = versions.select(F.col("model_family").alias("family"),
                           F.to_date("created_at").alias("_d"))
    per = wins.groupBy("family").agg(
        F.count_if((F.col("_d") >= q_start) & (F.col("_d") < q_prev)).alias("_q1"),
        F.count_if((F.col("_d") >= q_prev) & (F.col("_d") < F.to_date(q_now))).alias("_q2"),
        F.count_if(F.col("_d") < q_start).alias("wins_before"))
    out = roster.join(per, "family", "left")
    return (out.filter((F.coalesce("_q1", F.lit(0)) == 0) & (F.coalesce("_q2", F.lit(0)) == 0))
            .select("family", F.coalesce("wins_before", F.lit(0)).alias("wins_before")))


def backtest_run_records(scores: DataFrame, as_of, owner: str, branch: str, commit: str,
                         token: str | None = None, backtest_days: int = 28, purpose: str = "bakeoff") -> DataFrame:
    """Run records of backtest scores: tags, parameters, metrics and any error.

    With ``token``, which tells one run of the job from another, run ids are made; else the scores have them."""
    made = F.sha2(F.concat_ws("|", F.col("ward_id"), F.col("model"), F.lit(str(as_of)), F.lit(token)), 256)
    run_id = F.col("run_id") if token is None else F.substring(made, 1, 32)
    return scores.select(
        run_id.alias("run_id"), model_names(F.col("ward_id"), F.col("model"))["run_name"].alias("run_name"),
        F.to_timestamp(F.lit(as_of)).alias("start_time"), "model", "ward_id",
        F.lit(owner).alias("run_owner"), F.lit(branch).alias("branch"),
        F.lit(commit).alias("git_commit"), F.lit(purpose).alias("run_purpose"),
        F.substring("error", 1, 500).alias("error"), F.col("horizon").cast("int").alias("horizon_days"),
        F.lit(backtest_days).cast("int").alias("backtest_days"), F.col("n_train").cast("int").alias("n_train"),
        F.col("smape_backtest").alias("smape"), F.col("mae_backtest").alias("mae")).select(*RUN_COLUMNS)


def family_accuracy_by_bakeoff(runs: DataFrame) -> DataFrame:
    """Per scheduled bake-off day and family: wards fitted, failed fits, mean finite
    sMAPE and wards won (lowest sMAPE in that bake-off, ties by family)."""
    cand = (runs.filter(F.col("run_purpose") == "bakeoff")
            .withColumn("bakeoff_date", F.to_date("start_time")))
    pick = F.min(F.struct(-F.unix_micros("start_time"), F.col("run_id"), F.col("smape"))).alias("_r")
    kept = (cand.groupBy("ward_id", "bakeoff_date", "model").agg(pick)
            .select("ward_id", "bakeoff_date", "model", finite_or_inf(F.col("_r.smape")).alias("smape")))
    winners = (kept.groupBy("ward_id", "bakeoff_date")
               .agg(F.min(F.struct("smape", "model")).alias("_w"))
               .filter(F.col("_w.smape") < float("inf"))
               .select("ward_id", "bakeoff_date", F.col("_w.model").alias("model"),
                       F.lit(True).alias("_won")))
    ranked = kept.join(winners, ["ward_id", "bakeoff_date", "model"], "left")
    finite = F.col("smape") < float("inf")
    return ranked.groupBy("bakeoff_date", "model").agg(
        F.count(F.lit(1)).alias("n_wards"),
        F.count_if(~finite).alias("n_failed"),
        F.avg(F.when(finite, F.col("smape"))).alias("mean_smape"),
        F.count_if(F.coalesce(F.col("_won"), F.lit(False))).alias("wins"))
