"""Predefined reports and job runs. Each takes a SparkSession and a source data directory and returns a DataFrame.

Queries that write tables use a new directory in the cluster's shared scratch space. To keep the tables, call
the jobs in ``meterlake.plans`` and ``meterlake.streaming`` with your own output paths.

Constants ending in ``_SQL`` are reference implementations in plain DuckDB SQL over the source tables. They
share no logic with the Spark code, and the tests compare the results of the two.
"""
