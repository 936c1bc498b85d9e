"""Gap-based sessionization into spans of activity: sessions within a day, or runs of active days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def timestamps_to_spans(
    df: DataFrame, keys: Sequence[str], timestamp: Column, max_gap: int
) -> DataFrame:
    """Pre-aggregate timestamps into spans (`start`, `end`, `events`) with no internal gap above `max_gap`.

    Timestamps in the same time bucket of width `max_gap` always share a span, so they are combined
    map-side. Even a hot key produces at most one span per bucket for `merge_spans` to sort.
    """
    return (
        df.groupBy(*keys, F.floor(timestamp / max_gap).alias("cell"))
        .agg(
            F.min(timestamp).alias("start"),
            F.max(timestamp).alias("end"),
            F.count("*").alias("events"),
        )
        .drop("cell")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart. Spans with null timestamps merge into one.

    Each merged span is derived from the running aggregates at its last row. This needs only one sort, whereas
    a group-by would also hold two hash tables of about the same size.
    """
    span_window = Window.partitionBy(*keys).orderBy("start", "end")
    running_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "first_start": F.first("start").over(running_window),
        "reached": F.max("end").over(running_window),
        "events_so_far": F.sum("events").over(running_window),
        "next_start": F.lead("start").over(span_window),
        "next_is_undated": F.lead(F.col("start").isNull(), default=False).over(
            span_window
        ),
    }
    merges_with_next = F.coalesce(
        F.col("next_start") - F.col("reached") <= max_gap, F.col("next_is_undated")
    )
    last_rows = spans.withColumns(window_columns).filter(~merges_with_next)
    return last_rows.select(
        *keys,
        F.coalesce(F.lag("next_start").over(span_window), "first_start").alias("start"),
        F.col("reached").alias("end"),
        (
            F.col("events_so_far") - F.lag("events_so_far", default=0).over(span_window)
        ).alias("events"),
    )
