"""Predefined queries that run each job against a folder of raw tables.

Each query is a function ``(spark, sf_dir) -> DataFrame`` with flat columns; lists are joined by
``|``. Jobs that write data use a scratch lake under ``spark.checkpoint.dir``. Each module has a
matching ``<module>_sql`` with an independent reference implementation in DuckDB SQL.
"""
