"""Helpers for identifying claims-related rows and columns in a statement."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import when

from quarterbook.functions import ColumnOrName, as_column

# A claims line's description contains the expense keyword and at least one claim keyword.
EXPENSE_KEYWORD = "despesa"
CLAIM_KEYWORDS = ("evento", "sinistro")

# Top-level claims and revenue codes in the chart of accounts. Sub-account codes start with these prefixes.
CLAIMS_ACCOUNT_PREFIX = "41"
REVENUE_ACCOUNT_PREFIX = "3"

# Normalized headers of the three required statement columns. The amount header is matched as a substring.
ID_HEADERS = ("regans", "registroans")
DESCRIPTION_HEADER = "descricao"
AMOUNT_HEADER = "vlsaldofinal"

COLUMN_ROLES = ("id", "description", "amount")


def is_claim(description: ColumnOrName = "descricao") -> Column:
    """Check whether a description denotes a claims expense. Case-insensitive, accent-sensitive; null never matches.

    A case-insensitive regex is faster than lowercasing accented text first.
    """
    description = as_column(description)
    return description.rlike(f"(?i){EXPENSE_KEYWORD}") & description.rlike(
        f"(?i){'|'.join(CLAIM_KEYWORDS)}"
    )


def heading_role(normalized: ColumnOrName) -> Column:
    """Map a normalized header to one of ``COLUMN_ROLES``, or to ``ignored``."""
    normalized = as_column(normalized)
    return (
        when(normalized.isin(*ID_HEADERS), "id")
        .when(normalized == DESCRIPTION_HEADER, "description")
        .when(normalized.contains(AMOUNT_HEADER), "amount")
        .otherwise("ignored")
    )


def role_of(heading: str) -> str:
    """Compute ``heading_role`` for a raw header in Python, for tasks that need it before Spark reads the file."""
    decomposed = unicodedata.normalize("NFKD", heading.lower())
    key = "".join(char for char in decomposed if unicodedata.category(char)[0] in "LN")
    role_by_header = dict.fromkeys(ID_HEADERS, "id") | {
        DESCRIPTION_HEADER: "description"
    }
    return role_by_header.get(key, "amount" if AMOUNT_HEADER in key else "ignored")
