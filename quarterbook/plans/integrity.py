"""Integrity checks for the warehouse's table constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quarterbook.plans.loading import CONSTRAINTS, FORMAT_RULES
from quarterbook.storage.warehouse import KEYS


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and violation count for each table and rule. Each table is scanned once."""
    return reduce(DataFrame.union, (_count_violations(table, tables) for table in KEYS))


def _count_violations(table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    rules = FORMAT_RULES[table] | CONSTRAINTS[table]
    failure_counts = [
        F.expr(f"count_if(({rule}) IS NOT TRUE) AS {name}")
        for name, rule in rules.items()
    ]
    key_stats = (
        tables[table]
        .groupBy(*KEYS[table])
        .agg(count("*").alias("copies"), *failure_counts)
    )
    violation_exprs = {name: name for name in rules} | {
        "key_is_unique": "IF(copies > 1, copies, 0)"
    }
    if table == "expenses":
        key_stats = key_stats.join(
            tables["operators"].selectExpr("cnpj", "true AS known").distinct(),
            "cnpj",
            "left",
        )
        violation_exprs["operator_exists"] = "IF(known, 0, copies)"
    map_entries = ", ".join(
        f"'{name}', coalesce(sum({expr}), 0)" for name, expr in violation_exprs.items()
    )
    return key_stats.selectExpr(
        "coalesce(sum(copies), 0) AS row_count", f"map({map_entries}) AS counts"
    ).selectExpr(
        f"'{table}' AS table_name", "explode(counts) AS (rule, violations)", "row_count"
    )
