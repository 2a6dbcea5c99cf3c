"""Structured Streaming jobs that keep the batch results current as files arrive.

Every job reads a folder of Parquet files with a fixed schema, processes what
has arrived (``availableNow``), and records progress in a checkpoint so a
restart neither loses nor repeats input. Results are stored tables updated
per micro-batch with ``foreachBatch``; each update is idempotent, so a batch
replayed after a failure leaves the same table.
"""
