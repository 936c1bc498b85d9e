"""Evaluation reports for the stored prediction runs and the recency baseline."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import evaluation, scores
from ebbtide.plans.scoring import report_runs
from ebbtide.queries import inputs
from ebbtide.queries.sql_parts import (
    IS_MAIN_APP,
    LABELLED_FEATURES,
    LABELLED_SCORES,
    confusion_sql,
)

_RUN_CONFUSION_SQL = confusion_sql("predicted_label = '1.0'")
_RANKED_USERS_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY churn_probability DESC, tdid) AS risk_rank,
           count(*) OVER (PARTITION BY run_id) AS n, sum(label) OVER (PARTITION BY run_id) AS churners
    FROM (SELECT run_id, watch_day, tdid, label, max(churn_probability) AS churn_probability
          FROM {LABELLED_SCORES} GROUP BY ALL))"""


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix, hard-label ROC AUC, precision, recall and F1 for each run."""
    activity_df = inputs.read_main_activity(spark, data_dir)
    return report_runs(
        inputs.past_scores(spark, data_dir), activity_df, inputs.new_output_root(spark)
    )


RUN_QUALITY_SQL = f"SELECT run_id, watch_day, {_RUN_CONFUSION_SQL} FROM {LABELLED_SCORES} GROUP BY run_id, watch_day"


def model_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's metrics by the users' latest platform and brand before the watch day."""
    labelled_df = scores.with_outcomes_and_devices(
        inputs.past_scores(spark, data_dir), inputs.read_main_activity(spark, data_dir)
    )
    return evaluation.confusion_report(labelled_df, ["run_id", "platform", "brand"])


SEGMENT_QUALITY_SQL = f"""
SELECT run_id, platform, brand, {_RUN_CONFUSION_SQL}
FROM {LABELLED_SCORES} s LEFT JOIN LATERAL (
    SELECT platform, brand FROM daily_activity a WHERE a.tdid = s.tdid AND {IS_MAIN_APP} AND log_day < watch_day
    ORDER BY log_day DESC, platform DESC, brand DESC NULLS LAST LIMIT 1) ON true
GROUP BY run_id, platform, brand"""


def recency_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts churn after at least k inactive days, for k from 1 to 14."""
    return evaluation.recency_baseline(
        inputs.load_labelled_features(spark, data_dir), max_silent_days=14
    )


RECENCY_BASELINE_SQL = f"""
SELECT k::INTEGER AS min_silent_days, {confusion_sql("t_near_use_diff >= k")}
FROM range(1, 15) t(k) LEFT JOIN {LABELLED_FEATURES} ON true GROUP BY k"""


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics from each run's probabilities: exact ROC AUC, average precision and KS statistic."""
    return evaluation.ranking_quality(
        inputs.load_scores_with_outcomes(spark, data_dir), ["run_id"]
    )


RANKING_QUALITY_SQL = f"""
WITH ranked AS (
    SELECT run_id, label, sum(label) OVER run AS p, sum(1 - label) OVER run AS n,
           sum(label) OVER above AS tp, sum(1 - label) OVER above AS fp,
           rank() OVER (run ORDER BY churn_probability)
               + (count(*) OVER (PARTITION BY run_id, churn_probability) - 1) / 2 AS mean_rank
    FROM {LABELLED_SCORES}
    WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY churn_probability DESC))
SELECT run_id, count(*) AS row_count, p::BIGINT AS churned_rows,
       if(p * n > 0, (sum(label * mean_rank) - p * (p + 1) / 2) / (p * n), NULL) AS roc_auc,
       if(p * n > 0, sum(label * tp / (tp + fp)) / p, NULL) AS average_precision,
       if(p * n > 0, max(abs(tp / p - fp / n)), NULL) AS ks
FROM ranked GROUP BY run_id, p, n"""


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user predictions between pairs of runs with the same watch day."""
    multi_run_scores_df = scores.filter_multi_run_days(
        inputs.past_scores(spark, data_dir)
    )
    return evaluation.compare_runs(
        scores.with_outcomes(
            multi_run_scores_df, inputs.read_main_activity(spark, data_dir)
        )
    )


RUN_COMPARISON_SQL = f"""
WITH verdicts AS (
    SELECT run_id, tdid, bool_or(predicted_label = '1.0') = (label = 1) AS is_right FROM {LABELLED_SCORES}
    GROUP BY run_id, tdid, label),
runs AS (SELECT DISTINCT run_id, watch_day FROM past_scores),
users AS (
    SELECT x.run_id AS run_a, y.run_id AS run_b, bool_or(is_right) FILTER (v.run_id = x.run_id) AS a,
           bool_or(is_right) FILTER (v.run_id = y.run_id) AS b
    FROM runs x JOIN runs y ON x.watch_day = y.watch_day AND x.run_id < y.run_id
    JOIN verdicts v ON v.run_id IN (x.run_id, y.run_id) GROUP BY x.run_id, y.run_id, tdid)
SELECT run_a, run_b, count(*) FILTER (a AND b) AS both_right, count(*) FILTER (a AND NOT b) AS only_a_right,
       count(*) FILTER (NOT a AND b) AS only_b_right, count(*) FILTER (NOT a AND NOT b) AS both_wrong,
       count(*) FILTER (a IS NULL OR b IS NULL) AS unshared_users,
       (only_b_right - only_a_right) / nullif(sqrt(only_a_right + only_b_right), 0) AS z
FROM users GROUP BY run_a, run_b"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at every probability threshold and flag the threshold with the best F1."""
    return evaluation.threshold_sweep(
        inputs.load_scores_with_outcomes(spark, data_dir), ["run_id"]
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1 AS is_best
FROM (SELECT run_id, threshold_pct, {confusion_sql("churn_probability >= threshold_pct / 100")}
      FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM {LABELLED_SCORES})
      GROUP BY run_id, threshold_pct)"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's lift and cumulative share of churners captured by decile, highest risk first."""
    return scores.compute_lift_by_decile(
        inputs.load_scores_with_outcomes(spark, data_dir)
    )


LIFT_BY_DECILE_SQL = f"""
SELECT run_id, (10 * (risk_rank - 1) // n + 1)::INTEGER AS decile, count(*) AS users,
       sum(label)::BIGINT AS churned_users,
       avg(label) / nullif(churners / n, 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY run_id ORDER BY decile) / nullif(churners, 0) AS captured_share
FROM {_RANKED_USERS_SQL} GROUP BY run_id, decile, n, churners"""


def risk_decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between risk deciles across consecutive runs to measure score stability."""
    return scores.compute_decile_migration(inputs.past_scores(spark, data_dir))


DECILE_MIGRATION_SQL = f"""
WITH deciles AS (SELECT run_id, tdid, (10 * (risk_rank - 1) // n + 1)::INTEGER AS decile FROM {_RANKED_USERS_SQL}),
steps AS (
    SELECT run_id AS from_run, lead(run_id) OVER (ORDER BY watch_day, run_id) AS to_run
    FROM (SELECT DISTINCT watch_day, run_id FROM past_scores) QUALIFY to_run IS NOT NULL)
SELECT from_run, to_run, a.decile AS from_decile, b.decile AS to_decile, count(*) AS users
FROM (FROM deciles JOIN steps ON run_id = from_run) a
FULL JOIN (FROM deciles JOIN steps ON run_id = to_run) b USING (from_run, to_run, tdid) GROUP BY ALL"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates to reveal bias from downsampling the training data."""
    return evaluation.calibration(
        inputs.load_scores_with_outcomes(spark, data_dir), ["run_id"]
    )


CALIBRATION_SQL = f"""
SELECT run_id, least(floor(10 * churn_probability), 9)::INTEGER AS score_bin, count(*) AS row_count,
       avg(churn_probability) AS mean_probability, avg(label) AS churn_rate,
       avg((churn_probability - label) ** 2) AS brier
FROM {LABELLED_SCORES} GROUP BY ALL"""


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 1,000 highest-risk users and their last seen day, for a win-back campaign."""
    return scores.get_top_risk_users(
        inputs.past_scores(spark, data_dir),
        inputs.read_main_activity(spark, data_dir),
        limit=1000,
    )


TOP_RISK_USERS_SQL = f"""
SELECT run_id, risk_rank::INTEGER AS risk_rank, tdid, churn_probability,
       (SELECT max(log_day) FROM daily_activity a
        WHERE a.tdid = u.tdid AND {IS_MAIN_APP} AND log_day < watch_day) AS last_seen_day
FROM {_RANKED_USERS_SQL} u WHERE risk_rank <= 1000"""


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's precision, recall and hard-label ROC AUC."""
    return evaluation.confidence_intervals(
        inputs.load_scores_with_outcomes(spark, data_dir), ["run_id"]
    )
