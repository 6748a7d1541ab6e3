"""Ready-to-run queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Run dates and options are preset; see ``settings``. Queries that write use a new store under the
session's ``spark.checkpoint.dir`` and never modify their inputs. To persist the output or use
other dates, call the job in ``motormart.plans`` or ``motormart.streaming`` with your own store.

Each module has a companion ``_sql`` module with equivalent DuckDB queries for the tests.
"""
