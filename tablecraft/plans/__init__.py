"""Ready-made jobs.  Each job is a function ``(spark, tables)`` where ``tables`` is the
folder holding the input parquet tables; jobs that persist results also take an
optional ``out_dir`` and otherwise write below the session's shared checkpoint folder.
"""
