"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``. Jobs
that write tables take an optional ``out_dir``; without it they write under
the session's checkpoint folder. Upper-case ``*_SQL`` constants beside a job
state, in DuckDB SQL over the same tables, what the job returns; the test
suite compares the two.
"""
