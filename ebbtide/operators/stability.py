"""Metrics from session and crash reports: session duration, release stability and churn by crash cause.

Reports can be delivered twice, so rows with the same `session_id` or `report_id` are deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import DayBitmap
from ebbtide.functions.days import SECONDS_PER_DAY, Day, DayRange
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.operators.ordering import RANGE_BUCKET, with_hot_key_buckets
from ebbtide.sources.scratch import materialize_to_parquet

STAY_FEATURES = ("t_stay", "f_exception")

_USER_APP_KEY = ("tdid", "app_key")
_RELEASE_KEY = ("app_key", "app_version")
_CRASH_CAUSE_KEY = ("error_kind", "app_frame")


def valid_session_duration() -> Column:
    """Return the session duration in seconds, or null if it is negative or longer than a day."""
    return F.when(
        F.col("stay_seconds").between(0, SECONDS_PER_DAY), F.col("stay_seconds")
    )


def with_stability_features(
    users: DataFrame,
    sessions: DataFrame,
    crashes: DataFrame,
    watch_day: Day,
    period: int,
) -> DataFrame:
    """Add two features from one app's reports in the lookback period to `users`, which has one row per `tdid`.

    * `t_stay`: the user's mean valid session duration in seconds, or 0 if they have none
    * `f_exception`: the user's reported exceptions, fatal or not, per day of the period
    """
    in_lookback = DayRange.before(watch_day, period).covers("log_day")
    durations = (
        sessions.filter(in_lookback)
        .select("tdid", "session_id", valid_session_duration().alias("stay"))
        .distinct()
    )
    exceptions_per_day = (F.count_distinct("report_id") / period).alias("f_exception")
    return (
        users.join(
            durations.groupBy("tdid").agg(F.avg("stay").alias("t_stay")), "tdid", "left"
        )
        .join(
            crashes.filter(in_lookback).groupBy("tdid").agg(exceptions_per_day),
            "tdid",
            "left",
        )
        .fillna(0.0, list(STAY_FEATURES))
    )


def compute_churn_by_crash_cause(
    crashes: DataFrame,
    activity: DataFrame,
    watch_day: Day,
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Compare observed and expected churn among the users affected by each of one app's crash causes.

    A cause is the error kind plus the innermost stack frame in app code. Active users hit more errors and churn less,
    so expected churn is stratified by activity level: the number of lookback log days on which the user appears.
    """
    bitmap = DayBitmap(DayRange.before(watch_day, period))
    users = materialize_to_parquet(
        activity.filter(
            F.col("tdid").isNotNull()
            & DayRange.around(watch_day, period, label_period).covers("log_day")
        )
        .groupBy("tdid")
        .agg(
            bitmap.aggregate("log_day").alias("seen"),
            (F.max("log_day") <= bitmap.days.last).alias("churned"),
        )
        .select(
            "tdid",
            bitmap.count("seen", F.lit(bitmap.days.first), period).alias("level"),
            "churned",
        )
        .filter(F.col("level") > 0),
        "user-levels",
    )
    # Safe to broadcast: one row per activity level, so at most `period` rows.
    churn_rates = F.broadcast(
        users.groupBy("level").agg((F.count_if("churned") / F.count("*")).alias("rate"))
    )

    app_frame = F.get(F.filter("frames", lambda frame: frame.startswith("app.")), 0)
    user_causes = (
        crashes.filter(bitmap.days.covers("log_day"))
        .groupBy(
            "tdid",
            F.col("error.kind").alias("error_kind"),
            app_frame.alias("app_frame"),
        )
        .agg(F.count_distinct("report_id").alias("reports"))
    )
    count_exprs = {
        "reports": F.sum("reports"),
        "users": F.count("*"),
        "churned_users": F.count_if("churned"),
    }
    return (
        join_skewed(user_causes, users, ["tdid"], "inner")
        .groupBy(*_CRASH_CAUSE_KEY, "level")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .join(churn_rates, "level")
        .groupBy(*_CRASH_CAUSE_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.expr("sum(users * rate)").alias("expected_churned"),
        )
        .withColumn("churn_ratio", F.try_divide("churned_users", "expected_churned"))
    )


def compute_release_stability(sessions: DataFrame, crashes: DataFrame) -> DataFrame:
    """Compute total counts, crashed counts and crash-free rates of sessions and users, per app and version."""
    sessions = sessions.filter(F.col("start_time") > 0).dropna(
        subset=list(_USER_APP_KEY)
    )
    per_user = (
        sessions.select(
            *_RELEASE_KEY, "tdid", "session_id", F.lit(False).alias("crashed")
        )
        .unionByName(
            crashed_sessions(sessions, crashes).withColumn("crashed", F.lit(True))
        )
        .groupBy(*_RELEASE_KEY, "tdid", "session_id")
        .agg(F.bool_or("crashed").alias("crashed"))
        .groupBy(*_RELEASE_KEY, "tdid")
        .agg(F.count("*").alias("sessions"), F.count_if("crashed").alias("crashed"))
    )
    releases = per_user.groupBy(*_RELEASE_KEY).agg(
        F.sum("sessions").alias("sessions"),
        F.count("*").alias("users"),
        F.sum("crashed").alias("crashed_sessions"),
        F.count_if(F.col("crashed") > 0).alias("crashed_users"),
    )
    crash_free_counts = {
        unit: F.col(unit) - F.col(f"crashed_{unit}") for unit in ("sessions", "users")
    }
    return releases.withColumns(
        {
            f"crash_free_{unit}": count / F.col(unit)
            for unit, count in crash_free_counts.items()
        }
    )


def crashed_sessions(sessions: DataFrame, crashes: DataFrame) -> DataFrame:
    """Match each fatal crash to the user's most recently started session in the app, if it was still running.

    Ties on start time go to the highest session id. This as-of match uses a union and a window instead of a join.
    A hot key's timeline is split into range buckets, each seeded with the latest session from the preceding buckets.
    """
    session = F.struct(
        "start_time",
        "session_id",
        F.coalesce(valid_session_duration(), F.lit(0)).alias("stay"),
        "app_version",
    )
    fatal_crashes = (
        crashes.filter(F.col("error.fatal"))
        .select(*_USER_APP_KEY, F.col("crash_time").alias("time"))
        .dropna()
    )
    session_starts = sessions.select(
        *_USER_APP_KEY, F.col("start_time").alias("time"), session.alias("session")
    )
    timeline = session_starts.unionByName(
        fatal_crashes, allowMissingColumns=True
    ).withColumn("is_crash", F.col("session").isNull())
    bucketed = with_hot_key_buckets(
        timeline, _USER_APP_KEY, ["time", "is_crash"], timeline.count()
    )

    # One seed row per hot-key bucket. Its time is null after the union, so it sorts first.
    preceding_buckets = (
        Window.partitionBy(*_USER_APP_KEY)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_sessions = (
        bucketed.filter(F.col(RANGE_BUCKET) > 0)
        .groupBy(*_USER_APP_KEY, RANGE_BUCKET)
        .agg(F.max("session").alias("session"))
    )
    seed_rows = last_sessions.withColumn(
        "session", F.max("session").over(preceding_buckets)
    )

    running_window = (
        Window.partitionBy(*_USER_APP_KEY, RANGE_BUCKET)
        .orderBy("time", "is_crash")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("session", F.max("session").over(running_window))
        .filter(
            F.col("is_crash")
            & (
                F.col("time") - F.col("session.start_time")
                <= 1000 * F.col("session.stay")
            )
        )
        .select(*_USER_APP_KEY, "session.app_version", "session.session_id")
    )
