"""Engagement and retention reports: rolling active users, cohorts, weekly lifecycle states and forecasts.

Each report shuffles the activity once, into one row per app and user with a bitmap of active days
in the report's date range. Later steps use aggregated counts whose size depends only on that range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import DayBitmap
from ebbtide.functions.days import Day, DayRange, parse_day
from ebbtide.operators.periods import filter_usage_within

# Weekly activity levels, by active days in the week: 0, 1-2, 3-4 and 5-7.
ACTIVITY_LEVELS = ("silent", "light", "regular", "heavy")
_LEVEL_BY_ACTIVE_DAYS = [0, 1, 1, 2, 2, 3, 3, 3]


def active_days(activity: DataFrame, bitmap: DayBitmap) -> DataFrame:
    """Build a bitmap of active days (`used`) per app and user."""
    grouped = filter_usage_within(activity, bitmap.days).groupBy("app_key", "tdid")
    return grouped.agg(bitmap.aggregate("receive_day").alias("used"))


def return_time_counts(activity: DataFrame, days: DayRange) -> DataFrame:
    """Count active `users` by app, `day` and days until their next activity (`wait`, null if none in the range)."""
    bitmap = DayBitmap(days)
    return (
        active_days(activity, bitmap)
        .withColumn("day", F.explode(days.as_array()))
        .filter(bitmap.has("used", "day"))
        .groupBy("app_key", "day", bitmap.days_to_next("used", "day").alias("wait"))
        .agg(F.count("*").alias("users"))
    )


def rolling_active_users(
    activity: DataFrame, days: DayRange, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct users per app and day over trailing windows, and stickiness (shortest / longest window).

    Only a user's latest visit is counted: it contributes until their next visit or until it falls
    outside the window. This reduces overlapping distinct counts to simple sums.
    """
    age = F.datediff("activity_day", "day")
    is_latest = (age >= 0) & F.coalesce(age < F.col("wait"), F.lit(True))
    counts = [
        F.sum(F.when(is_latest & (age < n), F.col("users")).otherwise(0)).alias(
            f"users_{n}d"
        )
        for n in periods
    ]
    return (
        return_time_counts(activity, days)
        .withColumn("activity_day", F.explode(days.as_array()))
        .groupBy("app_key", "activity_day")
        .agg(*counts)
        .withColumn(
            "stickiness",
            F.try_divide(f"users_{min(periods)}d", f"users_{max(periods)}d"),
        )
    )


def return_time_curve(activity: DataFrame, days: DayRange) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve (`still_away`) of the time to return after an active day, per app.

    Intervals with no return are right-censored on the last day of the range.
    """
    duration = F.coalesce("wait", F.datediff(F.lit(days.last), "day"))
    risk_table = (
        return_time_counts(activity, days)
        .filter(duration >= 1)
        .withColumn("wait_days", F.explode(F.sequence(F.lit(1), duration)))
        .groupBy("app_key", "wait_days")
        .agg(
            F.sum("users").alias("at_risk"),
            F.sum(
                F.when(F.col("wait") == F.col("wait_days"), F.col("users")).otherwise(0)
            ).alias("returned"),
        )
    )
    window = Window.partitionBy("app_key").orderBy("wait_days")
    return risk_table.withColumn(
        "still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(window)
    )


def cohort_retention(
    activity: DataFrame, days: DayRange, day_numbers: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Compute day-N retention for each daily install cohort, omitting days beyond the end of the range."""
    bitmap = DayBitmap(days)
    users = (
        activity.filter(
            F.col("tdid").isNotNull()
            & (days.covers("install_day") | days.covers("receive_day"))
        )
        .groupBy("app_key", "tdid")
        .agg(
            bitmap.aggregate("install_day").alias("installed"),
            bitmap.aggregate("receive_day").alias("used"),
        )
    )
    retention_day = F.date_add("install_day", "day_number")
    return (
        users.filter(F.col("installed").contains("1"))
        .withColumn("install_day", F.explode(days.as_array()))
        .filter(bitmap.has("installed", "install_day"))
        .withColumn("day_number", F.explode(F.lit(list(day_numbers))))
        .filter(retention_day <= days.last)
        .groupBy("app_key", "install_day", "day_number")
        .agg(
            F.count("*").alias("cohort_users"),
            F.count_if(bitmap.has("used", retention_day)).alias("retained_users"),
        )
        .withColumn("retention", F.col("retained_users") / F.col("cohort_users"))
    )


def weekly_moves(activity: DataFrame, first_day: Day, weeks: int) -> DataFrame:
    """Count `users` transitioning from `previous_level` to `level`, per app and zero-based `week`.

    Levels index into `ACTIVITY_LEVELS`. Users are counted from their first active week, where `previous_level` is null.
    """
    bitmap = DayBitmap(DayRange.starting(first_day, 7 * weeks))
    start_day = F.lit(parse_day(first_day))
    first_week = F.col("first_week")
    week = F.col("week")

    def get_level(week_index: Column) -> Column:
        return F.lit(_LEVEL_BY_ACTIVE_DAYS)[
            bitmap.count("used", F.date_add(start_day, 7 * week_index), 7)
        ]

    return (
        active_days(activity, bitmap)
        .withColumn(
            "first_week",
            F.floor(F.datediff(bitmap.first_day("used"), start_day) / 7).cast("int"),
        )
        .withColumn("week", F.explode(F.sequence(first_week, F.lit(weeks - 1))))
        .withColumns(
            {
                "previous_level": F.when(week > first_week, get_level(week - 1)),
                "level": get_level(week),
            }
        )
        .groupBy("app_key", "week", "previous_level", "level")
        .agg(F.count("*").alias("users"))
    )


def weekly_lifecycle(activity: DataFrame, first_day: Day, weeks: int) -> DataFrame:
    """Count active users (split into first seen, retained and resurrected) and lapsed users per app and week."""
    is_active = F.col("level") > 0
    previous_level = F.col("previous_level")
    states = {
        "active_users": is_active,
        "first_seen": previous_level.isNull(),
        "retained": is_active & (previous_level > 0),
        "resurrected": is_active & (previous_level == 0),
        "lapsed": ~is_active & (previous_level > 0),
    }
    in_week = F.col("week") == F.col("report_week")
    return (
        weekly_moves(activity, first_day, weeks)
        .withColumn("report_week", F.explode(F.lit(list(range(weeks)))))
        .groupBy(
            "app_key",
            F.date_add(F.lit(parse_day(first_day)), 7 * F.col("report_week")).alias(
                "week_start"
            ),
        )
        .agg(
            *[
                F.sum(F.when(in_week & cond, F.col("users")).otherwise(0)).alias(name)
                for name, cond in states.items()
            ]
        )
    )


def engagement_forecast(
    activity: DataFrame, first_day: Day, weeks: int, weeks_ahead: int = 12
) -> DataFrame:
    """Forecast each app's users per activity level with a Markov chain fitted to the observed weeks.

    A level with no observed transitions from it is treated as an absorbing state. New users are not modelled.
    """
    levels = range(len(ACTIVITY_LEVELS))

    def count_by_level(condition: Column) -> Column:
        counts = [
            F.when(condition & (F.col("level") == level), F.col("users")).otherwise(0)
            for level in levels
        ]
        return F.array(*[F.sum(count).cast("double") for count in counts])

    def normalize_transitions(counts: Column, from_level: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
        identity_row = F.transform(
            counts, lambda _, to_level: (to_level == from_level).cast("double")
        )
        return F.when(
            total > 0, F.transform(counts, lambda count: count / total)
        ).otherwise(identity_row)

    def append_next_week(history: Column, _: Column) -> Column:
        current = F.element_at(history, -1)
        matrix = F.col("chances")
        return F.array_append(
            history,
            F.transform(
                current, lambda _, j: sum(current[i] * matrix[i][j] for i in levels)
            ),
        )

    app_models = (
        weekly_moves(activity, first_day, weeks)
        .groupBy("app_key")
        .agg(
            count_by_level(F.col("week") == weeks - 1).alias("latest"),
            F.array(
                *[
                    count_by_level(F.col("previous_level") == from_level)
                    for from_level in levels
                ]
            ).alias("moves"),
        )
        .withColumn("chances", F.transform("moves", normalize_transitions))
    )
    initial_state = F.array("latest").cast("array<array<double>>")
    history = F.aggregate(
        F.array_repeat(F.lit(0), weeks_ahead), initial_state, append_next_week
    )
    by_level = F.arrays_zip(
        F.lit(list(ACTIVITY_LEVELS)).alias("state"),
        F.col("users").alias("expected_users"),
    )
    forecast = app_models.select(
        "app_key", F.posexplode(history).alias("weeks_ahead", "users")
    )
    return forecast.select("app_key", "weeks_ahead", F.inline(by_level))
