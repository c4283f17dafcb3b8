"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each area has a sibling ``<area>_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
