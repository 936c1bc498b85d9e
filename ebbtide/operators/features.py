"""Usage features for the churn model: recency, frequency, gaps and tenure.

A *record* is a user's total event count for one day, install and device model.
Features aggregate a user's records in the lookback window. Each user has one feature row per install
and device model, and these rows differ only in `standard_model` and `t_alive_time`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.days import Day, day_gaps, distinct_days, parse_day
from ebbtide.operators.daily import aggregate_per_day
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.periods import filter_lookback, explode_lookbacks
from ebbtide.sources.schemas import UNKNOWN_INSTALL_DAY

RECORD_KEY = ("receive_day", "install_day", "standard_model")
_INSTALL_KEY = ("tdid", "install_day", "standard_model")
_SALT_BITS = 9

# Unique key of a feature row within one app and watch day.
ROW_KEY = ("tdid", "standard_model", "t_alive_time")

FEATURE_COLUMNS = (
    "tdid",
    "t_mean",
    "t_max",
    "t_min",
    "t_var",
    "f_mean",
    "f_max",
    "f_min",
    "f_var",
    "f_sum",
    "f_period_active",
    "f_day_active",
    "t_near_use_diff",
    "standard_model",
    "t_alive_time",
)

# These features are saved, but excluded from merging and training.
UNUSED_FEATURES = ("t_min", "f_min")

# Model input columns, in feature vector order.
MODEL_FEATURES = tuple(
    name
    for name in FEATURE_COLUMNS
    if name not in ("tdid", "standard_model", *UNUSED_FEATURES)
)


@dataclass(frozen=True)
class Eligibility:
    """Activity and tenure thresholds for including a user in the model. Both are exclusive lower bounds.

    An unknown install day is stored as 1970-01-01, so it passes the tenure check unless `known_install_only` is set.
    """

    records_above: int = 2
    tenure_above: int = 7
    known_install_only: bool = False

    def is_active(self, record_count: Column) -> Column:
        return record_count > self.records_above

    def is_established(self, last_day: Column, install_day: Column) -> Column:
        return (
            F.datediff(last_day, self.counted_install(install_day)) > self.tenure_above
        )

    def counted_install(self, install_day: Column) -> Column:
        """Return the install day used for tenure, or null if it is unknown and `known_install_only` is set."""
        return (
            F.nullif(install_day, F.lit(UNKNOWN_INSTALL_DAY))
            if self.known_install_only
            else install_day
        )


def usage_features(
    activity: DataFrame,
    watch_day: Day,
    period: int,
    by: Sequence[str] = (),
    eligibility: Eligibility = Eligibility(),
    user_table: DataFrame | None = None,
) -> DataFrame:
    """Compute feature rows as of a watch day from the preceding `period` daily partitions.

    * `t_mean`, `t_max`, `t_min`, `t_var`: days between consecutive records (0 on the same day)
    * `f_mean`, `f_max`, `f_min`, `f_var`, `f_sum`: events per record
    * `f_period_active`: record count; `f_day_active`: events per day of the period
    * `t_near_use_diff`: days from last use to the watch day; `t_alive_time`: days from install to last use

    Variances are population variances. Pass a single app's rows, or `by=["app_key"]` to group by app.
    If given, `user_table` is left-joined to the features and must have at most one row per `tdid` and `by`.
    """
    records = usage_records(activity, watch_day, period, by)
    return _build_features(
        records, F.lit(parse_day(watch_day)), period, by, eligibility, user_table
    )


def feature_snapshots(
    activity: DataFrame,
    watch_days: Sequence[date],
    period: int,
    eligibility: Eligibility = Eligibility(),
    user_table: DataFrame | None = None,
) -> DataFrame:
    """Compute `usage_features` for multiple watch days in one query plan, each using only earlier partitions."""
    watch_day, by = F.col("watch_day"), ["watch_day"]
    records = _aggregate_records(
        explode_lookbacks(activity, watch_days, period), watch_day, period, by
    )
    return _build_features(records, watch_day, period, by, eligibility, user_table)


def usage_records(
    activity: DataFrame, watch_day: Day, period: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sum rows in the lookback window into records, across platforms, OS versions, partitions and duplicate rows."""
    return _aggregate_records(
        filter_lookback(activity, watch_day, period),
        F.lit(parse_day(watch_day)),
        period,
        by,
    )


def user_totals(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the per-user aggregates from which all features are derived.

    Records need not be sorted to derive gaps: they are the gaps between distinct days, plus a zero for each
    additional record on a day. All aggregates therefore combine map-side, even for an ID with millions of records.
    """
    freq = F.col("freq").cast("decimal(19,0)")
    return records.groupBy("tdid", *by).agg(
        F.count("*").alias("records"),
        F.sum("freq").alias("events"),
        F.sum(freq * freq).alias("squared_events"),
        F.min("freq").alias("least_events"),
        F.max("freq").alias("most_events"),
        F.max("receive_day").alias("last_day"),
        distinct_days("receive_day").alias("days"),
        F.collect_set(_install_salt()).alias("salts"),
    )


def eligibility_funnel(
    activity: DataFrame,
    watch_day: Day,
    period: int,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Count the users passing each eligibility threshold and the resulting feature rows, per app."""
    records = usage_records(activity, watch_day, period, ["app_key"])
    is_active = eligibility.is_active(F.col("records"))
    is_established = eligibility.is_established(F.col("last_day"), F.col("install_day"))
    users = (
        _with_installs(user_totals(records, ["app_key"]), records, ["app_key"])
        .groupBy("app_key", "tdid", is_active.alias("active"))
        .agg(F.count_if(is_active & is_established).alias("feature_rows"))
    )
    return users.groupBy("app_key").agg(
        F.count("*").alias("seen_users"),
        F.count_if("active").alias("active_users"),
        F.count_if(F.col("feature_rows") > 0).alias("eligible_users"),
        F.count_if(F.col("feature_rows") > 1).alias("multi_row_users"),
        F.sum("feature_rows").alias("feature_rows"),
    )


def _aggregate_records(
    usage: DataFrame, watch_day: Column, period: int, by: Sequence[str]
) -> DataFrame:
    # Fill nulls so the tenure filter pushes no inferred predicate to the scan; users and installs then share a shuffle.
    filled = usage.withColumn(
        "install_day", F.coalesce("install_day", F.lit(UNKNOWN_INSTALL_DAY))
    )
    return aggregate_per_day(filled, [*_INSTALL_KEY, *by], watch_day, period)


def _build_features(
    records: DataFrame,
    watch_day: Column,
    period: int,
    by: Sequence[str],
    eligibility: Eligibility,
    user_table: DataFrame | None,
) -> DataFrame:
    active_users = user_totals(records, by).filter(
        eligibility.is_active(F.col("records"))
    )
    users = _user_statistics(active_users, watch_day, period, by)
    extra_cols = []
    if user_table is not None:
        # There is still one row per user here, so this join cannot be skewed and reuses the aggregation's partitioning.
        users = users.join(user_table, ["tdid", *by], "left")
        extra_cols = user_table.drop("tdid", *by).columns
    is_established = eligibility.is_established(F.col("last_day"), F.col("install_day"))
    return (
        _with_installs(users, records, by)
        .filter(is_established)
        .select(*by, *FEATURE_COLUMNS, *extra_cols)
    )


def _user_statistics(
    totals: DataFrame, watch_day: Column, period: int, by: Sequence[str]
) -> DataFrame:
    record_count = F.col("records")
    event_count = F.col("events")
    gap_sum = F.datediff("last_day", F.array_min("days"))
    squared_gap_sum = F.aggregate(
        "gaps", F.lit(0).cast("long"), lambda acc, gap: acc + gap.cast("long") * gap
    )
    same_day_gap = F.when(record_count > F.size("days"), 0)
    statistics = {
        "t_mean": F.try_divide(gap_sum, record_count - 1),
        "t_max": F.coalesce(F.array_max("gaps"), same_day_gap),
        "t_min": F.coalesce(same_day_gap, F.array_min("gaps")),
        "t_var": _variance(record_count - 1, gap_sum, squared_gap_sum),
        "f_mean": event_count / record_count,
        "f_max": F.col("most_events"),
        "f_min": F.col("least_events"),
        "f_var": _variance(record_count, event_count, F.col("squared_events")),
        "f_sum": event_count,
        "f_day_active": event_count / period,
        "t_near_use_diff": F.datediff(watch_day, "last_day"),
    }
    feature_cols = [
        expr.cast("double").alias(name) for name, expr in statistics.items()
    ]
    with_gaps = totals.withColumn("gaps", day_gaps("days"))
    return with_gaps.select(
        *by,
        "tdid",
        "salts",
        "last_day",
        record_count.alias("f_period_active"),
        *feature_cols
    )


def _with_installs(
    users: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join users to their distinct installs and device models, and add tenure as of each user's `last_day`."""
    installs = (
        records.select(*_INSTALL_KEY, *by)
        .distinct()
        .withColumn("salt", _install_salt())
    )
    salted_users = users.withColumn("salt", F.explode("salts")).drop("salts")
    joined = join_skewed(installs, salted_users, ["tdid", *by, "salt"], "inner")
    return joined.withColumn(
        "t_alive_time", F.datediff("last_day", "install_day").cast("double")
    )


def _install_salt() -> Column:
    """Return a salt that spreads a shared ID's installs across tasks. Users are replicated only for their own salts."""
    return F.shiftrightunsigned(
        F.hash("install_day", "standard_model"), 32 - _SALT_BITS
    )


def _variance(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the population variance of integers from exact sums, so summation order cannot affect the result."""
    count = count.cast("decimal(19,0)")
    total = total.cast("decimal(19,0)")
    return F.try_divide(
        (count * sum_of_squares - total * total).cast("double"),
        (count * count).cast("double"),
    )
