"""Churn analysis by date, device attributes and label period, at app and device level."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import DAYS_PER_WORD
from ebbtide.functions.days import Day, DayRange, add_days, parse_day
from ebbtide.functions.metrics import has_churned
from ebbtide.operators.daily import aggregate_per_day
from ebbtide.operators.extract import flatten_events, filter_by_apps
from ebbtide.operators.features import Eligibility
from ebbtide.operators.identity import linked_ids
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.labels import LABEL_PERIOD, get_first_return_days
from ebbtide.operators.merge import deduplicate_devices
from ebbtide.operators.periods import filter_lookback
from ebbtide.sources.scratch import checkpoint

_USER_APP_KEY = ("tdid", "app_key")


def daily_churn_rate(
    activity: DataFrame,
    watch_days: DayRange,
    period: int,
    label_period: int = LABEL_PERIOD,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Compute eligible users, churned users and churn rate per app for each watch day in a range.

    Exploding each row to all the watch days it contributes to would multiply the shuffle size by `period`.
    Instead, each row has a bitmask with one bit per watch day, so up to 63 watch days share a query plan.
    """
    chunks = watch_days.chunks(DAYS_PER_WORD)
    chunk_dfs = [
        _daily_counts(activity, days, period, label_period, eligibility)
        for days in chunks
    ]
    return reduce(DataFrame.union, chunk_dfs).withColumn(
        "churn_rate", F.col("churned_users") / F.col("eligible_users")
    )


def _daily_counts(
    activity: DataFrame,
    watch_days: DayRange,
    period: int,
    label_period: int,
    eligibility: Eligibility,
) -> DataFrame:
    log_day = F.col("log_day")
    return_masks = (
        activity.filter(
            DayRange(
                watch_days.first, add_days(watch_days.last, label_period - 1)
            ).covers(log_day)
        )
        .groupBy(*_USER_APP_KEY)
        .agg(
            F.bit_or(
                _watch_day_bitmask(
                    watch_days, F.date_sub(log_day, label_period - 1), log_day
                )
            ).alias("returns")
        )
    )
    return (
        _user_state_by_watch_day(activity, watch_days, period, eligibility)
        .join(return_masks, list(_USER_APP_KEY), "left")
        .select(
            "app_key",
            F.coalesce("returns", F.lit(0)).alias("returns"),
            F.posexplode("days").alias("place", "day"),
        )
        .filter(eligibility.is_active(F.col("day.records")))
        .filter(
            eligibility.is_established(F.col("day.last_day"), F.col("day.install_day"))
        )
        .groupBy(
            "app_key", F.date_add(F.lit(watch_days.first), "place").alias("watch_day")
        )
        .agg(
            F.count("*").alias("eligible_users"),
            F.count_if(F.getbit("returns", "place") == 0).alias("churned_users"),
        )
    )


def _user_state_by_watch_day(
    activity: DataFrame, watch_days: DayRange, period: int, eligibility: Eligibility
) -> DataFrame:
    """Build a `days` array per user with `records`, `last_day` and the earliest `install_day` as of each watch day."""
    log_day = F.col("log_day")
    span = len(watch_days) + period - 1
    mask = _watch_day_bitmask(
        watch_days,
        F.date_add(F.greatest(log_day, "receive_day"), 1),
        F.date_add(log_day, period),
    )
    lookback = filter_lookback(activity, watch_days.last, span).withColumn(
        "counts_on", mask
    )
    install_key = [*_USER_APP_KEY, "install_day", "standard_model"]
    state_sql = ", ".join(
        f"""struct(sum(getbit(counts_on, {offset})) AS records,
                   max(if(getbit(counts_on, {offset}) = 1, receive_day, NULL)) AS last_day,
                   min(if(getbit(counts_on, {offset}) = 1, install_day, NULL)) AS install_day)"""
        for offset in range(len(watch_days))
    )
    return (
        aggregate_per_day(
            lookback, install_key, F.lit(watch_days.last), span, "counts_on", "bit_or"
        )
        .withColumn("install_day", eligibility.counted_install(F.col("install_day")))
        .groupBy(*_USER_APP_KEY)
        .agg(F.expr(f"array({state_sql})").alias("days"))
    )


def _watch_day_bitmask(
    watch_days: DayRange, first_day: Column, last_day: Column
) -> Column:
    """Return a bitmask with bit i set if the i-th watch day is between `first_day` and `last_day`, inclusive."""

    def mask_from(day: Column) -> Column:
        offset = F.least(
            F.greatest(F.datediff(day, F.lit(watch_days.first)), F.lit(0)),
            F.lit(len(watch_days)),
        )
        return F.call_function("shiftleft", F.lit(-1).cast("long"), offset)

    return mask_from(first_day).bitwiseAND(
        F.bitwise_not(mask_from(F.date_add(last_day, 1)))
    )


def churn_by_horizon(
    activity: DataFrame,
    watch_day: Day,
    period: int,
    last_day: Day,
    horizons: Sequence[int] = (1, 3, 7, 14, 28),
) -> DataFrame:
    """Compute churn per app for each label horizon, and count churned users who return by `last_day`."""
    observed_days = DayRange.of(watch_day, last_day)
    days_away = F.datediff("first_return_day", F.lit(parse_day(watch_day))).alias(
        "days_away"
    )
    counts = (
        get_first_return_days(activity, watch_day, period, len(observed_days))
        .groupBy("app_key", days_away)
        .count()
    )
    returned_later = F.col("days_away") >= F.col("horizon_days")
    churned_count = F.sum(
        F.when(returned_later | F.col("days_away").isNull(), F.col("count")).otherwise(
            0
        )
    )
    return (
        counts.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("app_key", "horizon_days")
        .agg(
            F.sum("count").alias("users"),
            churned_count.alias("churned_users"),
            (churned_count / F.sum("count")).alias("churn_rate"),
            F.sum(F.when(returned_later, F.col("count")).otherwise(0)).alias(
                "returned_later"
            ),
        )
    )


def churn_by_device(labelled: DataFrame, device_info: DataFrame) -> DataFrame:
    """Compute churn by device price range and network type, with subtotals for each and a grand total."""
    dimensions = ["price_range", "network_type"]
    enriched = join_skewed(
        labelled, deduplicate_devices(device_info, dimensions), ["standard_model"]
    )
    levels = {
        "both": dimensions,
        "price": dimensions[:1],
        "network": dimensions[1:],
        "total": [],
    }
    user_key = ["tdid", "label"]
    users = enriched.groupingSets(
        [user_key + cols for cols in levels.values()], *user_key, *dimensions
    ).agg(
        F.lit(list(levels))[F.grouping_id()].alias("level"),
        F.count("*").alias("feature_rows"),
    )
    return (
        users.groupBy("level", *dimensions)
        .agg(
            F.sum("feature_rows").alias("feature_rows"),
            F.count("*").alias("users"),
            F.count_if(has_churned()).alias("churned_users"),
        )
        .withColumn("churn_rate", F.col("churned_users") / F.col("users"))
    )


def churn_with_linked_ids(
    raw: DataFrame,
    app_keys: Sequence[str],
    watch_day: Day,
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Compute churn per app, with and without correcting for users who returned under another ID of the same device."""
    activity_flags = _activity_before_and_after(
        filter_by_apps(raw, app_keys), watch_day, period, label_period
    )
    linked_activity = checkpoint(
        join_skewed(activity_flags, linked_ids(raw).drop("group_size"), ["tdid"])
    )
    join_keys = ["group_id", "app_key"]
    returned_devices = (
        linked_activity.filter("after")
        .select(*join_keys, F.lit(True).alias("handset_after"))
        .distinct()
    )
    user_count = F.count("*")
    churned_count = F.count_if(~F.col("after"))
    reset_count = F.count_if(~F.col("after") & F.col("handset_after"))
    return (
        join_skewed(linked_activity.filter("before"), returned_devices, join_keys)
        .groupBy("app_key")
        .agg(
            user_count.alias("users"),
            churned_count.alias("churned_users"),
            reset_count.alias("reset_users"),
            (churned_count / user_count).alias("churn_rate"),
            ((churned_count - reset_count) / user_count).alias("linked_churn_rate"),
        )
    )


def churn_outcomes(
    raw: DataFrame,
    app_keys: Sequence[str],
    watch_day: Day,
    period: int,
    label_period: int = LABEL_PERIOD,
) -> DataFrame:
    """Break down each tracked app's users by their outcome in the label period.

    In order of precedence: 'returned', 'new_app', 'other_apps' (previously used apps), 'device_silent' (no activity).
    """
    activity_flags = _activity_before_and_after(raw, watch_day, period, label_period)
    # The collected list has at most one entry per tracked app.
    tracked_app = F.when(
        F.col("before") & F.col("app_key").isin(*app_keys), F.struct("app_key", "after")
    )
    devices = activity_flags.groupBy("tdid").agg(
        F.collect_list(tracked_app).alias("tracked"),
        F.bool_or(F.col("after") & ~F.col("before")).alias("any_new"),
        F.bool_or("after").alias("any_after"),
    )
    outcome = (
        F.when(F.col("after"), "returned")
        .when(F.col("any_new"), "new_app")
        .when(F.col("any_after"), "other_apps")
        .otherwise("device_silent")
    )
    return (
        devices.select(F.inline("tracked"), "any_new", "any_after")
        .groupBy("app_key", outcome.alias("outcome"))
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share", F.col("users") / F.sum("users").over(Window.partitionBy("app_key"))
        )
    )


def _activity_before_and_after(
    raw: DataFrame, watch_day: Day, period: int, label_period: int
) -> DataFrame:
    """Flag activity per ID and app in the lookback window (`before`) and the label period (`after`)."""
    before = DayRange.before(watch_day, period)
    after = DayRange.starting(watch_day, label_period)
    return (
        flatten_events(raw)
        .filter(F.col("tdid").isNotNull() & (F.col("app_key") != ""))
        .filter(DayRange.around(watch_day, period, label_period).covers("log_day"))
        .groupBy("tdid", "app_key")
        .agg(
            F.bool_or(before.covers("log_day")).alias("before"),
            F.bool_or(after.covers("log_day")).alias("after"),
        )
    )
