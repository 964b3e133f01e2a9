"""Structured Streaming forms of the ingest jobs and live feeds.

All streams read folders of Parquet files with explicit schemas, keep their
progress in a checkpoint folder (so a restart resumes without loss or double
writes), and bound each micro-batch by file count.  Stateless transformations
(routing, normalisation, event mapping) are the batch operators themselves;
stateful de-duplication runs inside ``foreachBatch`` as the batch job's
anti-join, so late data is never dropped by a watermark.
"""
