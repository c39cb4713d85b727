"""End-to-end jobs over a directory of recorded datasets, one module per subject area.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables also take an ``output_dir``, which defaults to a new directory under the session's shared
directory. Each module has a ``<subject>_sql`` counterpart with equivalent DuckDB SQL queries, which
the tests use as the reference implementation.
"""
