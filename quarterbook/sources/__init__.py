"""Input readers.

Files are represented as rows with a path and ``file_bytes``, whether they come from a table, directory or archive.
Content readers never raise on a malformed file. They return a *scan*: a DataFrame of the parsed rows, with
a null ``problem``, plus one row for each skipped file, sheet or line, with the reason in ``problem``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_parsed_rows(scan: DataFrame) -> DataFrame:
    """Return the successfully parsed rows of a scan, without the ``problem`` column."""
    return scan.filter(col("problem").isNull()).drop("problem")


def skipped(scan: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``id_columns`` and ``problem`` for each file, sheet or line that a scan skipped."""
    return scan.filter(col("problem").isNotNull()).select(*id_columns, "problem")
