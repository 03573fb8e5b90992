"""CSV exports for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quarterbook.schemas import CSV_HEADERS, REGISTRY_COLUMNS, text_schema
from quarterbook.storage.folders import escape_glob

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> int:
    """Write comma-separated files to a new directory using ``CSV_HEADERS``, and return the row count.

    Files are UTF-8 with a byte order mark, which spreadsheets need to display accents. Each file has a header, even
    when there are no rows. Whitespace is preserved, and quotes inside fields are escaped by doubling.
    """
    return _write_delimited(
        rows, [CSV_HEADERS[name] for name in rows.columns], path, ",", compressed
    )


def read_exported_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output as string columns. The files are well-formed and task-sized, so need no splitting."""
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
    reader = spark.read.options(
        header=True, escape='"', charToEscapeQuoteEscaping='"', multiLine=True
    )
    return reader.csv(escape_glob(path), schema=text_schema(*columns))


def write_registry_csv(registry: DataFrame, path: str) -> int:
    """Write the registry as semicolon-separated files in ``row_seq`` order, as the warehouse load expects."""
    sorted_df = registry.orderBy("row_seq").select(*REGISTRY_COLUMNS)
    return _write_delimited(
        sorted_df,
        [name.upper() for name in REGISTRY_COLUMNS],
        path,
        ";",
        compressed=False,
    )


def _write_delimited(
    rows: DataFrame, headers: list[str], path: str, separator: str, compressed: bool
) -> int:
    observation = Observation()
    output_df = rows.toDF(_BYTE_ORDER_MARK + headers[0], *headers[1:])
    output_df.observe(observation, count("*").alias("rows")).write.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression="gzip" if compressed else "none",
    )
    return observation.get["rows"]
