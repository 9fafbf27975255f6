"""Predefined queries over a data folder; each is a function of ``(spark, folder)``.

The folder contains the tables defined by :class:`riskframe.sources.inputs.InputTables`. The
``*_sql`` modules provide portable DuckDB SQL equivalents of the queries that have exact results.
"""
