"""Predefined jobs that run on a data directory containing the service's tables.

Each job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write tables or models also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that can be expressed in
plain SQL have a DuckDB reference query in a ``<JOB>_SQL`` constant, and the tests compare the two results.
"""
