"""Structured Streaming jobs that update tables incrementally as daily partitions arrive.

State is kept in the output tables rather than a watermarked state store: a watermark drops late events,
and these jobs must count every event regardless of partition arrival order. This also allows map-side
aggregation of each batch, so a hot key never sends all its rows to a single task.

Jobs on raw logs ingest each file exactly once. Jobs on the daily store ingest a day once it is complete, and retract
its previous version if it is re-extracted, so their results always match a full recomputation over the store.
"""
