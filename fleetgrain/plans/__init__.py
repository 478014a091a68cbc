"""Predefined queries over a directory of ping tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds DuckDB reference SQL for the matching query module and is not designed
to scale. The tests compare each query's output against its reference SQL.
"""
