"""Named queries.  Each takes ``(spark, tables_dir)`` - the folder holding the
input tables as ``<name>.parquet`` - plus keyword parameters, and returns a
DataFrame.  Jobs that also write outputs write below the session's checkpoint
folder and return what they wrote, read back."""
