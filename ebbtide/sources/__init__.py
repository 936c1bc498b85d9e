"""Data sources and sinks: schemas, daily partitions, output files and tables with exactly-once batch commits."""
