"""Validation job that runs before the extract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.concurrency import map_concurrently
from ebbtide.functions.days import parse_day
from ebbtide.operators.quality import (
    ACCEPTED,
    validation_verdict,
    compute_verdict_shares,
)
from ebbtide.sources.day_folders import QuarantineFolders, RawLogFolders
from ebbtide.sources.schemas import (
    RAW_EVENT,
    alias_to_declared_names,
    resolve_stored_schema,
    require_columns,
)
from ebbtide.sources.sinks import write_partitioned


def quarantine_raw_log(
    raw: DataFrame, accepted_root: str, quarantine_root: str
) -> DataFrame:
    """Split raw events into accepted events for the extract and quarantined events with a rejection reason.

    Both outputs are overwritten for every input day. They share one scan and one write, so both roots must be on the
    same file system. Returns event counts per day and verdict, computed from the written files without reading column data.
    """
    spark = raw.sparkSession
    require_columns(raw, ["log_day", "sub_dir"], "the raw log")
    event_columns = alias_to_declared_names(
        RAW_EVENT, resolve_stored_schema(RAW_EVENT, raw.schema, "the raw log")
    )
    accepted = RawLogFolders(spark, accepted_root)
    quarantine = QuarantineFolders(spark, quarantine_root)
    sinks = {"accepted": accepted, "quarantine": quarantine}
    for sink in sinks.values():
        sink.finish_pending()

    is_accepted = F.col("verdict") == ACCEPTED
    partition_columns = {
        "side": F.when(is_accepted, "accepted").otherwise("quarantine"),
        "sub_folder": F.when(is_accepted, F.col("sub_dir")).otherwise(F.col("verdict")),
    }
    validated = raw.select(*event_columns, "log_day", "sub_dir").withColumn(
        "verdict", validation_verdict()
    )
    with accepted.files.staging(accepted.root) as staging:
        write_partitioned(
            validated.withColumns(partition_columns).drop("verdict"),
            staging,
            "log_day",
            *partition_columns,
        )
        days = list(map(parse_day, accepted.files.partition_values(staging, "log_day")))

        def publish_day(day: date) -> None:
            for side, sink in sinks.items():
                sink.publish(f"{staging}/log_day={day}/side={side}", day)

        map_concurrently(spark, publish_day, days)

    accepted_verdicts = accepted.scan(days).select(
        "log_day", F.lit(ACCEPTED).alias("verdict")
    )
    return compute_verdict_shares(
        accepted_verdicts.union(quarantine.scan(days).select("log_day", "verdict"))
    )
