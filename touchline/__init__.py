"""touchline: league analytics and match prediction on Spark DataFrames.

The package turns landed football data (fixture payloads, team and player
statistics, rosters) into typed tables, engineered features, exploration
profiles and trained models. Every public function either maps DataFrames to
DataFrames or binds a job to a folder of tables; nothing is collected to the
driver except model parameters and small metric rows.

Subpackages:

* ``sources``   – declared schemas, table readers, current-fetch selection, writers
* ``functions`` – column-level helpers (season keys, kick-off parsing, JSON values, text)
* ``operators`` – reusable DataFrame operators (windows, as-of join, profiles, metrics)
* ``plans``     – the jobs: one function ``(spark, data_dir) -> DataFrame`` per query
* ``streaming`` – Structured Streaming jobs over fixture fetches
* ``ml``        – feature preparation, model zoo and evaluation built on MLlib
"""

__version__ = "0.1.0"
