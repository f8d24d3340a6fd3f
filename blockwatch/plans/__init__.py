"""Named jobs over a folder of tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` (``<root>/<table>.parquet``) and composes operators.  Jobs
that the workflow defines as writing a table (the normalized incidents, the
record snapshot, the per-request reports) write it under the session's shared
folder and return the table read back.
"""
