"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

``data_dir`` contains the tables in ``quarterbook.schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Queries that
write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
