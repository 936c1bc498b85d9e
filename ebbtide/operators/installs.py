"""Early usage features and abandonment labels for new installs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.day_marks import DayBitmap
from ebbtide.functions.days import Day, DayRange, add_days, parse_day
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.labels import LABEL_PERIOD
from ebbtide.operators.merge import NUMERIC_DEVICE_COLUMNS, deduplicate_devices

EARLY_DAYS = 2
EARLY_FEATURES = (
    "init_use_freq",
    "first_day_freq",
    "second_day_freq",
    "platform",
    *NUMERIC_DEVICE_COLUMNS,
)

# Sentinel for device attributes missing from the catalogue. It is lower than any valid value.
UNKNOWN_ATTRIBUTE = -1.0


def early_features(
    activity: DataFrame, device_info: DataFrame, install_days: DayRange
) -> DataFrame:
    """Compute `EARLY_FEATURES` per `tdid` and `install_day` for one app.

    Partitions after the install's second day are not used. If an install has multiple devices, or its model
    has duplicate catalogue rows, the maximum of each attribute is taken.
    """
    days_since_install = F.datediff("log_day", "install_day")
    log_days = DayRange(install_days.first, add_days(install_days.last, EARLY_DAYS - 1))
    freq_exprs = {
        "init_use_freq": F.col("freq"),
        "first_day_freq": F.when(days_since_install == 0, F.col("freq")).otherwise(0),
        "second_day_freq": F.when(days_since_install == 1, F.col("freq")).otherwise(0),
    }
    device_usage = (
        activity.filter(
            F.col("tdid").isNotNull()
            & install_days.covers("install_day")
            & log_days.covers("log_day")
        )
        .filter(days_since_install.between(0, EARLY_DAYS - 1))
        .groupBy("tdid", "install_day", "standard_model", "platform")
        .agg(*[F.sum(freq).alias(name) for name, freq in freq_exprs.items()])
    )
    return (
        join_skewed(
            device_usage,
            deduplicate_devices(device_info, NUMERIC_DEVICE_COLUMNS),
            ["standard_model"],
        )
        .groupBy("tdid", "install_day")
        .agg(
            *[F.sum(name).cast("double").alias(name) for name in freq_exprs],
            *[
                F.max(name).alias(name)
                for name in ("platform", *NUMERIC_DEVICE_COLUMNS)
            ],
        )
        .fillna(UNKNOWN_ATTRIBUTE, list(NUMERIC_DEVICE_COLUMNS))
    )


def with_abandonment_label(
    installs: DataFrame,
    activity: DataFrame,
    install_days: DayRange,
    last_log_day: Day,
    period: int = LABEL_PERIOD,
) -> DataFrame:
    """Add `label`: 1.0 if the user has no activity, under any install, in the `period` partitions after the early days.

    The label is null if that window extends past `last_log_day`, even if the user has already returned.
    """
    bitmap = DayBitmap(
        DayRange.starting(
            add_days(install_days.first, EARLY_DAYS), len(install_days) + period - 1
        )
    )
    active_days = (
        activity.filter(bitmap.days.covers("log_day"))
        .groupBy("tdid")
        .agg(bitmap.aggregate("log_day").alias("seen"))
    )
    label_start = F.date_add("install_day", EARLY_DAYS)
    is_abandoned = F.coalesce(bitmap.count("seen", label_start, period), F.lit(0)) == 0
    label = F.when(
        F.date_add(label_start, period - 1) <= parse_day(last_log_day),
        is_abandoned.cast("double"),
    )
    return (
        installs.join(active_days, "tdid", "left")
        .withColumn("label", label)
        .drop("seen")
    )
