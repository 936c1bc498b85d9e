"""Operators on stored prediction runs: observed outcomes, campaign lists and each user's current score."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.metrics import has_churned
from ebbtide.operators.joins import join_salted
from ebbtide.operators.labels import (
    LABEL_PERIOD,
    fill_churn_labels,
    get_retained_users,
    collect_watch_days,
    with_label_per_watch_day,
)
from ebbtide.operators.ordering import running_totals
from ebbtide.operators.periods import get_latest_before, explode_lookaheads
from ebbtide.sources.scratch import checkpoint
from ebbtide.sources.tables import create_small_table

_RUN_KEY = ("run_id", "watch_day")

# The maximum number of top-risk users whose id hashes (8 bytes each) are broadcast to filter the activity.
_MAX_BROADCAST_IDS = 1_000_000


def with_outcomes(
    scores: DataFrame, activity: DataFrame, period: int = LABEL_PERIOD
) -> DataFrame:
    """Add the observed `label` to each prediction, based on the watch day of its run."""
    return with_label_per_watch_day(
        scores, activity, collect_watch_days(scores), period
    )


def with_outcomes_and_devices(
    scores: DataFrame, activity: DataFrame, period: int = LABEL_PERIOD
) -> DataFrame:
    """Add `label` as in `with_outcomes`, plus the user's latest `platform` and `brand` before the watch day."""
    watch_days = collect_watch_days(scores)
    join_keys = ["tdid", "watch_day"]
    devices = get_latest_before(activity, watch_days, ["platform", "brand"]).drop(
        "log_day"
    )
    users = devices.join(
        get_retained_users(
            explode_lookaheads(activity, watch_days, period), ["watch_day"]
        ),
        join_keys,
        "full",
    )
    return fill_churn_labels(join_salted(scores, users, join_keys))


def filter_multi_run_days(scores: DataFrame) -> DataFrame:
    """Return the scores for watch days that have more than one run."""
    run_counts = scores.groupBy("watch_day").agg(
        F.count_distinct("run_id").alias("runs")
    )
    return scores.filter(
        F.col("watch_day").isin(
            collect_watch_days(run_counts.filter(F.col("runs") > 1))
        )
    )


def get_max_user_scores(scores: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the maximum churn probability per run and user. Columns in `keep` must be constant within each group."""
    return scores.groupBy(*_RUN_KEY, "tdid", *keep).agg(
        F.max("churn_probability").alias("churn_probability")
    )


def with_risk_rank(users: DataFrame) -> DataFrame:
    """Add a 1-based `risk_rank` per run, by descending probability and then id, and the user count `run_users`."""
    ranked = running_totals(
        users.withColumn("user", F.lit(1)),
        ["run_id"],
        _descending_risk_order(),
        ["user"],
    )
    return ranked.withColumnsRenamed(
        {"user_so_far": "risk_rank", "user_total": "run_users"}
    ).drop("user")


def compute_lift_by_decile(labelled_scores: DataFrame) -> DataFrame:
    """Compute churned users, lift over the run's churn rate and cumulative gain per run and risk decile."""
    deciles = (
        with_risk_rank(get_max_user_scores(labelled_scores, keep=["label"]))
        .groupBy("run_id", _decile().alias("decile"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(has_churned()).alias("churned_users"),
        )
    )
    run_window = Window.partitionBy("run_id")
    total_churned = F.sum("churned_users").over(run_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("churned_users") / F.col("users"),
                total_churned / F.sum("users").over(run_window),
            ),
            "captured_share": F.try_divide(
                F.sum("churned_users").over(run_window.orderBy("decile")), total_churned
            ),
        }
    )


def compute_decile_migration(scores: DataFrame) -> DataFrame:
    """Count `users` per risk decile transition between consecutive runs; a decile is null if the user had no score.

    Runs are ordered by watch day and then run id. A ranking that is unstable from week to week is hard to campaign on.
    """
    run_ids = [
        row.run_id
        for row in sorted(scores.select("watch_day", "run_id").distinct().collect())
    ]
    pair_rows = [(run_id, *pair) for pair in pairwise(run_ids) for run_id in pair]
    # Small enough to broadcast: at most two rows per run.
    run_pairs = F.broadcast(
        create_small_table(
            scores.sparkSession,
            pair_rows,
            "run_id bigint, from_run bigint, to_run bigint",
        )
    )

    def decile_for_run(run_col: str) -> Column:
        return F.max(F.when(F.col("run_id") == F.col(run_col), _decile()))

    return (
        with_risk_rank(get_max_user_scores(scores))
        .join(run_pairs, "run_id")
        .groupBy("from_run", "to_run", "tdid")
        .agg(
            decile_for_run("from_run").alias("from_decile"),
            decile_for_run("to_run").alias("to_decile"),
        )
        .groupBy("from_run", "to_run", "from_decile", "to_decile")
        .agg(F.count("*").alias("users"))
    )


def get_top_risk_users(
    scores: DataFrame, activity: DataFrame, limit: int = 1000
) -> DataFrame:
    """Return the `limit` highest-risk users per run, with their last active `log_day` before the watch day."""
    users = get_max_user_scores(scores)
    if limit <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark keeps only each task's top rows before shuffling a run into one partition.
        risk_window = Window.partitionBy("run_id").orderBy(*_descending_risk_order())
        ranked = users.withColumn("risk_rank", F.row_number().over(risk_window))
    else:
        ranked = with_risk_rank(users)
    top_users = checkpoint(ranked.filter(F.col("risk_rank") <= limit))

    counts_by_day = dict(top_users.groupBy("watch_day").count().collect())
    if sum(counts_by_day.values()) <= _MAX_BROADCAST_IDS:
        id_hashes = F.broadcast(top_users.select(F.xxhash64("tdid").alias("listed")))
        activity = activity.join(
            id_hashes, F.xxhash64("tdid") == F.col("listed"), "left_semi"
        )
    last_seen = get_latest_before(activity, list(counts_by_day)).withColumnRenamed(
        "log_day", "last_seen_day"
    )
    return top_users.join(last_seen, ["tdid", "watch_day"], "left").select(
        "run_id",
        F.col("risk_rank").cast("int"),
        "tdid",
        "churn_probability",
        "last_seen_day",
    )


def _decile() -> Column:
    return (
        F.call_function("div", 10 * (F.col("risk_rank") - 1), F.col("run_users")) + 1
    ).cast("int")


def _descending_risk_order() -> list[Column]:
    return [F.desc("churn_probability"), F.asc("tdid")]
