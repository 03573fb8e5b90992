"""Derive rejection reasons from named row-level validation rules. A null result counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, when

from quarterbook.functions.text import empty_to_null


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if all pass."""
    return coalesce(*_failures(rules))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules a row fails, in order and joined by ``;``, or null if all pass."""
    return empty_to_null(concat_ws(";", *_failures(rules)))


def _failures(rules: Mapping[str, Column]) -> list[Column]:
    return [when(condition, None).otherwise(name) for name, condition in rules.items()]
