"""End-to-end jobs and named queries.

Every named query is a function ``(spark, tables_dir) -> DataFrame`` that
reads the raw input tables of ``tables_dir`` (or tables a job writes from
them) and returns a lazy DataFrame.
"""
