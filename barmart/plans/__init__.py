"""Built-in queries. Each takes ``(spark, data_dir)``, reads input tables from ``data_dir`` and returns a DataFrame.

Queries that run a job write to the shared scratch space and read the output back. Queries that can be expressed
in SQL have a reference implementation of the same name in ``sql/``, and the tests compare the two results.
"""
