"""Named, ready-to-run queries over a directory of tables.

Each subpackage's ``queries`` module defines functions that take ``(spark, data_dir)`` and return a DataFrame. Queries
that write output also take a ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Next to
each module, ``NAME.sql`` defines the expected result of query ``NAME`` in DuckDB SQL, and the tests compare the two.
"""
