"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a warehouse and a streaming DataFrame and returns the running query. By default it
processes all available data and stops; restarting it on the same warehouse resumes where it left
off. Pass a trigger interval as `every`, such as "1 minute", to keep it running. No job uses a
watermark, because late-arriving rows must never be dropped.

A stream's lookup tables are partitioned by key during its first micro-batch. Subsequent
micro-batches read and rewrite only the partitions that contain their keys.
"""
