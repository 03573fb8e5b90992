"""Deduplicate rows by key and select the latest quarters of a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct

from quarterbook.functions import ColumnOrName
from quarterbook.schemas import PERIOD_COLUMNS

DEFAULT_QUARTERS = 3


class Period(NamedTuple):
    """A calendar quarter. Periods sort chronologically."""

    ano: int
    trimestre: int


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order`` (nulls sort first).

    Uses an aggregation rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def get_latest_periods(
    rows: DataFrame, num_quarters: int = DEFAULT_QUARTERS
) -> list[Period]:
    """Return the latest distinct periods in ``rows``, newest first. They need not be consecutive.

    The periods are collected to the driver because a filter on literals prunes partitions and a join does not.
    """
    if num_quarters < 1:
        raise ValueError(
            f"the number of quarters must be at least 1, not {num_quarters}"
        )
    periods_df = (
        rows.select(*PERIOD_COLUMNS)
        .distinct()
        .orderBy(*PERIOD_COLUMNS, ascending=False)
        .limit(num_quarters)
    )
    return [Period(*row) for row in periods_df.collect()]


def in_periods(periods: Sequence[Period]) -> Column:
    """Build a predicate that is true when a row's ``ano`` and ``trimestre`` match one of ``periods``."""
    predicates = [
        f"(ano = {year:d} AND trimestre = {quarter:d})" for year, quarter in periods
    ]
    return expr(" OR ".join(predicates) or "false")
