"""Job entry points: functions of ``(spark, data_dir)`` over a directory of Parquet input tables.

These functions never modify their inputs. Jobs that write use a new scratch directory and return
the written data, with exact decimals cast to doubles. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference.
"""
