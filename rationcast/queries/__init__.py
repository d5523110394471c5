"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries read the input tables and write any outputs to scratch space, which suits notebooks and
ad hoc runs. Scheduled workloads call the jobs in ``plans`` and ``streaming`` with persistent
paths instead.

Each module has a ``_sql`` counterpart that computes the same results independently in DuckDB SQL.
The tests compare the two implementations.
"""
