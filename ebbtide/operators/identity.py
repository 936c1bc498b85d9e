"""Device identity resolution: ids shared by many devices, devices with multiple ids, and reinstalls."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.operators.components import connected_components
from ebbtide.operators.extract import flatten_events
from ebbtide.operators.joins import join_skewed
from ebbtide.operators.ordering import RANGE_BUCKET, with_hot_key_buckets
from ebbtide.sources.scratch import checkpoint

# An id seen with more device models than this is treated as shared by many devices.
MAX_MODELS_PER_DEVICE = 3

_USER_APP_KEY = ("tdid", "app_key")
_INSTALL_COLUMNS = ("install_time", "standard_model")
_EVENT_ORDER = ("receive_time", *_INSTALL_COLUMNS)


def shared_ids(raw: DataFrame, max_models: int = MAX_MODELS_PER_DEVICE) -> DataFrame:
    """Return ids seen with more than `max_models` models, with install and event counts and the most common model."""
    by_model = ["tdid", "standard_model"]
    by_install = ["tdid", "app_key", "install_time"]
    counts = (
        flatten_events(raw)
        .filter(F.col("tdid").isNotNull())
        .groupingSets(
            [by_model, by_install], "tdid", "standard_model", "app_key", "install_time"
        )
        .agg(
            F.count("*").alias("rows"),
            (F.grouping("standard_model") == 0).alias("per_model"),
        )
    )
    model = F.col("standard_model")
    event_count = F.sum(F.when(F.col("per_model"), F.col("rows")))
    id_stats = counts.groupBy("tdid").agg(
        F.count(model).alias("models"),
        F.count_if(
            F.col("app_key").isNotNull() & F.col("install_time").isNotNull()
        ).alias("installs"),
        event_count.alias("events"),
        F.min(F.when(model.isNotNull(), F.struct(-F.col("rows"), model)))[
            "standard_model"
        ].alias("top_model"),
    )
    event_share = (F.col("events") / raw.select(F.count("*")).scalar()).alias(
        "event_share"
    )
    shared = id_stats.filter(F.col("models") > max_models)
    return shared.select(
        "tdid", "models", "installs", "events", event_share, "top_model"
    )


def linked_ids(raw: DataFrame, max_models: int = MAX_MODELS_PER_DEVICE) -> DataFrame:
    """Group ids that belong to the same device, so that an id reset is not mistaken for churn.

    Two ids are linked if they report the same install: app, install time in milliseconds and model. Shared ids
    are not linked, as they would connect unrelated devices. `group_id` is the smallest id in each group.
    The ids of an install are linked only to its smallest id, never pairwise.
    """
    install_key = ["app_key", *_INSTALL_COLUMNS]
    id_installs = checkpoint(
        flatten_events(raw)
        .filter(F.col("tdid") != "")
        .select("tdid", *install_key)
        .distinct()
    )
    ids = id_installs.groupBy("tdid").agg(
        F.count_distinct("standard_model").alias("models")
    )
    shared = ids.filter(F.col("models") > max_models)

    installs = join_skewed(
        id_installs.dropna().filter(F.col("install_time") > 0),
        shared,
        ["tdid"],
        "left_anti",
    )
    hubs = (
        installs.groupBy(*install_key)
        .agg(F.min("tdid").alias("hub"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = join_skewed(installs, hubs, install_key, "inner").select(
        F.col("tdid").alias("a"), F.col("hub").alias("b")
    )

    members = connected_components(edges).toDF("tdid", "component")
    groups = members.groupBy("component").agg(
        F.min("tdid").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = join_skewed(members, groups, ["component"], "inner")
    return ids.join(grouped, "tdid", "left").select(
        "tdid",
        F.coalesce("group_id", "tdid").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def install_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 install history per user and app.

    Each run of consecutive events with the same install time and model is one numbered `version`, valid from
    its first event until the next version starts. `change_kind` records what changed. The events of a hot key
    are split into range buckets that are processed independently and then merged.
    """
    columns = [*_USER_APP_KEY, *_EVENT_ORDER]
    events = (
        flatten_events(raw)
        .select(columns)
        .filter((F.col("receive_time") > 0) & (F.col("install_time") > 0))
    )
    runs = checkpoint(
        _runs_within_slices(
            with_hot_key_buckets(
                events.dropna(), _USER_APP_KEY, _EVENT_ORDER, raw.count()
            )
        )
    )

    boundary_runs = checkpoint(
        _renumber_boundary_runs(runs.filter(F.col(RANGE_BUCKET) > 0))
    )
    merged_runs = boundary_runs.groupBy(
        *_USER_APP_KEY, "version", *_INSTALL_COLUMNS
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", RANGE_BUCKET).alias("valid_to"),
        F.sum("events").alias("events"),
        F.min_by("change_kind", RANGE_BUCKET).alias("change_kind"),
    )
    # Small enough to broadcast: one row per bucket of a hot key.
    offsets = boundary_runs.groupBy(RANGE_BUCKET, *_USER_APP_KEY).agg(
        F.max(F.col("version") - F.col("run")).alias("offset"),
        F.collect_list("run").alias("edge_runs"),
    )
    interior_runs = (
        runs.join(F.broadcast(offsets), [RANGE_BUCKET, *_USER_APP_KEY], "left")
        .filter(
            F.col("edge_runs").isNull() | ~F.array_contains("edge_runs", F.col("run"))
        )
        .withColumn("version", F.col("run") + F.coalesce("offset", F.lit(0)))
    )
    return merged_runs.union(interior_runs.select(merged_runs.columns))


def _runs_within_slices(events: DataFrame) -> DataFrame:
    """Compute the install history within each range bucket, numbering its runs from 1 as `run`."""
    bucket_window = Window.partitionBy(*_USER_APP_KEY, RANGE_BUCKET).orderBy(
        *_EVENT_ORDER
    )
    # Count the events from the current row onward; a run's length is this count minus that of the next run.
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = (
        F.count("*").over(unbounded_window) - F.row_number().over(bucket_window) + 1
    )
    flagged_events = events.withColumns(
        {"change_kind": _change_type(bucket_window), "remaining": remaining}
    )
    return flagged_events.filter(F.col("change_kind").isNotNull()).select(
        RANGE_BUCKET,
        *_USER_APP_KEY,
        F.row_number().over(bucket_window).alias("run"),
        *_INSTALL_COLUMNS,
        F.col("receive_time").alias("valid_from"),
        F.lead("receive_time").over(bucket_window).alias("valid_to"),
        (F.col("remaining") - F.lead("remaining", default=0).over(bucket_window)).alias(
            "events"
        ),
        "change_kind",
    )


def _renumber_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return each bucket's first and last run, with `version`, `valid_to` and `change_kind` resolved across buckets.

    Only these runs can span a bucket boundary.
    """
    run_number = F.col("run")
    boundary_runs = runs.filter((run_number == 1) | F.col("valid_to").isNull())
    window = Window.partitionBy(*_USER_APP_KEY).orderBy(RANGE_BUCKET, "run")
    boundary_runs = boundary_runs.withColumns(
        {
            "change_kind": F.when(run_number == 1, _change_type(window)).otherwise(
                F.col("change_kind")
            ),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            "first_is_counted": F.lag(RANGE_BUCKET)
            .over(window)
            .eqNullSafe(F.col(RANGE_BUCKET)),
        }
    )
    new_run_count = run_number - (
        F.col("first_is_counted") | F.col("change_kind").isNull()
    ).cast("int")
    return boundary_runs.withColumn("version", F.sum(new_run_count).over(window))


def _change_type(window: WindowSpec) -> Column:
    """Classify the change in install time and model from the previous row; null if both are unchanged."""
    install_changed, model_changed = (
        F.lag(name).over(window) != F.col(name) for name in _INSTALL_COLUMNS
    )
    return (
        F.when(install_changed.isNull(), "first")
        .when(install_changed & model_changed, "both")
        .when(install_changed, "reinstall")
        .when(model_changed, "new_model")
    )
