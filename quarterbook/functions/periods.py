"""Quarter and date expressions. A quarter is an ``(ano, trimestre)`` pair, formatted as a tag such as ``3T2025``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    unix_seconds,
)

from quarterbook.functions import ColumnOrName, as_column

QUARTER_TAG_PATTERN = "[1-4][Tt][0-9]{4}"


def extract_quarter_tag(name: ColumnOrName) -> Column:
    """Extract the first quarter tag from a name, or an empty string if there is none."""
    return regexp_extract(name, QUARTER_TAG_PATTERN, 0)


def path_tag(path: ColumnOrName) -> Column:
    """Extract the first quarter tag from the last path segment that has one, or an empty string if none does.

    The deepest segment is the most specific, so a late-arriving file keeps its own quarter even in another
    quarter's directory. Most file names contain a tag, so the full path is searched only as a fallback.
    """
    file_name_tag = regexp_substr(
        substring_index(path, "/", -1), lit(QUARTER_TAG_PATTERN)
    )
    return coalesce(
        file_name_tag,
        regexp_extract(
            concat(lit("/"), path), f"(?s)^.*/[^/]*?({QUARTER_TAG_PATTERN})", 1
        ),
    )


def parse_quarter_tag(tag: ColumnOrName) -> dict[str, Column]:
    """Parse a tag into ``ano`` and ``trimestre`` columns for ``withColumns``. Both are null for an empty tag."""
    return {
        "ano": substring(tag, 3, 4).try_cast("int"),
        "trimestre": substring(tag, 1, 1).try_cast("int"),
    }


def period_label(
    year: ColumnOrName = "ano", quarter: ColumnOrName = "trimestre"
) -> Column:
    """Format a year and quarter as a quarter tag."""
    return concat(
        as_column(quarter).cast("string"), lit("T"), as_column(year).cast("string")
    )


def period_index(
    year: ColumnOrName = "ano", quarter: ColumnOrName = "trimestre"
) -> Column:
    """Return a sequential index that increases by one per calendar quarter, including across year boundaries."""
    return as_column(year) * 4 + as_column(quarter) - 1


def year_from_index(index: ColumnOrName) -> Column:
    """Return the year of a ``period_index``."""
    return floor(as_column(index) / 4).cast("int")


def quarter_from_index(index: ColumnOrName) -> Column:
    """Return the quarter (1 to 4) of a ``period_index``."""
    return as_column(index) % 4 + 1


def quarter_end_date(index: ColumnOrName) -> Column:
    """Return the last day of the quarter with the given ``period_index``."""
    return last_day(
        make_date(year_from_index(index), quarter_from_index(index) * 3, lit(1))
    )


def period_index_from_date(date: ColumnOrName) -> Column:
    """Return the ``period_index`` of the quarter containing a date."""
    return period_index(F.year(date), F.quarter(date))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` or ``DD/MM/YYYY`` format. Return null for anything else."""
    iso_text = regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return regexp_extract(
        iso_text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
