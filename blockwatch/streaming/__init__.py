"""Structured Streaming jobs: incremental loads, running counts, request answers and upserts.

Every job reads a stream with a declared schema, keeps its progress in a
checkpoint folder and writes to a sink that is safe to replay:

* appends go to Spark's file sink, whose commit log makes each file visible
  exactly once;
* per-batch results go to ``<out>/epoch=<batch id>`` with overwrite, so a
  batch that is re-run after a failure replaces its own output.

A job restarted with the same checkpoint resumes after the last committed
batch, losing and repeating nothing.
"""
