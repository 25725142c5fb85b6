"""Named queries: functions that take ``(spark, data_dir)`` and read a folder of input tables.

Queries never modify their inputs. Those that run a job use a new store in the shared scratch
space. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which the tests
use as a reference implementation.
"""
