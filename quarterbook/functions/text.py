"""Column expressions for cleaning and matching text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    substring,
    trim,
    when,
)

from quarterbook.functions import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Trim all leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    text = as_column(text)
    # Trimming by a character set is slow, so skip it for the common case: text that starts and ends in visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Convert null to an empty string."""
    return coalesce(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim spaces but no other whitespace, matching the warehouse. Return null if the result is empty."""
    return empty_to_null(trim(text))


def digits_only(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits. Nulls are preserved."""
    return regexp_replace(text, "[^0-9]+", "")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches ``pattern``."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def has_suffix(path: ColumnOrName, *suffixes: str) -> Column:
    """Check whether a file's extension is one of ``suffixes`` (given without the dot), ignoring case."""
    return rlike(path, lit(rf"(?i)\.(?:{'|'.join(suffixes)})\z"))


def normalize_key(text: ColumnOrName) -> Column:
    """Lowercase, apply NFKD normalization and keep only letters and digits: ``Descrição`` becomes ``descricao``.

    Null becomes an empty string. Spark SQL has no Unicode normalization function, so non-ASCII text goes through
    the ICU library bundled with Spark, which keeps the work in the JVM.
    """
    text = null_to_empty(text)
    lower = F.lower(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lower, lit(True)
    )
    is_ascii = octet_length(text) == length(text)
    return regexp_replace(
        when(is_ascii, lower).otherwise(decomposed), r"[^\p{L}\p{N}]+", ""
    )
