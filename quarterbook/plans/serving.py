"""Responses to the operator service's read requests: paginated lists, details and expense histories.

Each has two forms. A single request is a filter pushed down to the scan. A table of requests is a
skew-tolerant join that spreads a hot operator or page across many tasks.
"""

import math
import re
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collate,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from quarterbook.functions import ColumnOrName
from quarterbook.functions.text import digits_only, empty_to_null
from quarterbook.operators.lookup import lookup
from quarterbook.operators.ranking import Ranking, add_global_rank
from quarterbook.schemas import OPERATOR_COLUMNS, PERIOD_COLUMNS

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
LIST_COLUMNS = ("cnpj", "razao_social", "modalidade", "uf")

# Names sort by code point unless the caller passes another Spark collation, such as UNICODE.
DEFAULT_COLLATION = "UTF8_BINARY"

# Pages that end within this many rows use a top-k query instead of a global sort.
SHALLOW_ROWS = 10_000


def get_operator_detail(operators: DataFrame, cnpj: str) -> DataFrame:
    """Return the operator with the given tax id, ignoring punctuation, or an empty DataFrame if not found."""
    return operators.filter(col("cnpj") == re.sub("[^0-9]", "", cnpj)).select(
        *OPERATOR_COLUMNS
    )


def get_expense_history(expenses: DataFrame, cnpj: str) -> DataFrame:
    """Return one operator's quarterly expenses, oldest first. Raises ``ValueError`` if ``cnpj`` has no digits."""
    digits = re.sub("[^0-9]", "", cnpj)
    if not digits:
        raise ValueError(f"not a tax id: {cnpj!r}")
    operator_expenses = expenses.filter(col("cnpj") == digits)
    return operator_expenses.select(
        *PERIOD_COLUMNS, col("valor_despesas").cast("double")
    ).orderBy(*PERIOD_COLUMNS)


def get_operator_page(
    operators: DataFrame,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    collation: str = DEFAULT_COLLATION,
) -> DataFrame:
    """Return a single row with one page of operators in ``data`` and the pagination metadata in ``meta``."""
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"pages count from 1 and hold 1 to {MAX_PAGE_SIZE} operators")
    if page_no * page_size <= SHALLOW_ROWS:
        page_rows = (
            operators.orderBy(*_list_order(collation))
            .offset((page_no - 1) * page_size)
            .limit(page_size)
        )
    else:
        page_rows = build_operator_directory(operators, page_size, collation).filter(
            col("page_no") == page_no
        )
    total = operators.count()
    pagination = {
        "page": page_no,
        "limit": page_size,
        "total": total,
        "total_pages": math.ceil(total / page_size),
    }
    meta = struct(*(lit(value).alias(name) for name, value in pagination.items()))
    return page_rows.agg(_collect_sorted_operators(collation).alias("data")).withColumn(
        "meta", meta
    )


def build_operator_directory(
    operators: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
    collation: str = DEFAULT_COLLATION,
) -> DataFrame:
    """Rank all operators by name and assign page numbers, so deep pagination needs a filter instead of a sort."""
    ranking = _number_operators(operators, collation)
    return ranking.rows.withColumns(
        {
            "page_no": _page_count("row_no", lit(page_size)),
            "total_pages": _page_count(lit(ranking.row_count), lit(page_size)),
        }
    )


def serve_list_requests(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Build responses to the ``list`` requests.

    The ranked list is split into overlapping buckets of twice the maximum page size. Every page fits within
    the bucket it starts in, so each request needs one lookup and a slice, regardless of its offset.
    """
    list_requests = _filter_by_route(requests, "list").select(
        "request_id", "page_no", "page_size"
    )
    list_requests = list_requests.fillna(
        {"page_no": 1, "page_size": DEFAULT_PAGE_SIZE}
    ).selectExpr(
        "*",
        "(page_no - 1L) * page_size AS skip",
        f"skip DIV {MAX_PAGE_SIZE} AS stretch",
    )
    ranking = _number_operators(operators)
    bucket_id = expr(f"(row_no - 1) DIV {MAX_PAGE_SIZE}")
    bucketed = ranking.rows.withColumn(
        "stretch", explode(array(bucket_id, bucket_id - 1))
    )
    buckets = bucketed.groupBy("stretch").agg(
        _collect_sorted_operators().alias("listed")
    )

    is_valid = expr(f"page_no >= 1 AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE}")
    page_entries = expr(
        f"coalesce(slice(listed, int(skip % {MAX_PAGE_SIZE}) + 1, page_size), array())"
    )
    total = lit(ranking.row_count).cast("bigint")
    return lookup(list_requests, buckets, ["stretch"]).select(
        "request_id",
        _http_status(is_valid, HTTPStatus.UNPROCESSABLE_ENTITY),
        "page_no",
        "page_size",
        when(is_valid, total).alias("total"),
        when(is_valid, _page_count(total, "page_size")).alias("total_pages"),
        when(is_valid, page_entries).alias("entries"),
    )


def build_page_payloads(responses: DataFrame) -> DataFrame:
    """Format successful ``serve_list_requests`` responses as client payloads with ``data`` and ``meta``."""
    return responses.filter(col("status") == HTTPStatus.OK.value).selectExpr(
        "request_id",
        "entries AS data",
        "named_struct('page', page_no, 'limit', page_size, 'total', total, 'total_pages', total_pages) AS meta",
    )


def serve_detail_requests(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Build responses to the ``detail`` requests. All operator columns are null if the operator is not found."""
    detail_requests = _filter_by_route(requests, "detail").select(
        "request_id", digits_only("cnpj").alias("wanted")
    )
    joined = lookup(
        detail_requests, operators.withColumn("wanted", col("cnpj")), ["wanted"]
    )
    status = _http_status(col("cnpj").isNotNull(), HTTPStatus.NOT_FOUND)
    return joined.select("request_id", status, *OPERATOR_COLUMNS)


def serve_history_requests(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Build responses to the ``history`` requests. A history has at most one entry per quarter from 2000 to 2100."""
    history_requests = _filter_by_route(requests, "history").select(
        "request_id", empty_to_null(digits_only("cnpj")).alias("cnpj")
    )
    requested_expenses = expenses.join(
        history_requests.select("cnpj").distinct(), "cnpj", "left_semi"
    )
    entry = struct(
        *PERIOD_COLUMNS, col("valor_despesas").cast("double").alias("valor_despesas")
    )
    histories = requested_expenses.groupBy("cnpj").agg(
        sort_array(collect_list(entry)).alias("history")
    )
    has_digits = col("cnpj").isNotNull()
    return lookup(history_requests, histories, ["cnpj"]).select(
        "request_id",
        _http_status(has_digits, HTTPStatus.BAD_REQUEST),
        "cnpj",
        when(has_digits, coalesce("history", array())).alias("history"),
    )


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(col("route") == route)


def _http_status(is_success: Column, error_status: HTTPStatus) -> Column:
    return (
        when(is_success, HTTPStatus.OK.value)
        .otherwise(error_status.value)
        .alias("status")
    )


def _list_order(collation: str) -> list[Column]:
    return [collate("razao_social", collation), col("cnpj")]


def _number_operators(
    operators: DataFrame, collation: str = DEFAULT_COLLATION
) -> Ranking:
    return add_global_rank(
        operators.select(*LIST_COLUMNS), _list_order(collation), "row_no"
    )


def _collect_sorted_operators(collation: str = DEFAULT_COLLATION) -> Column:
    """Collect the operators of one page or bucket into an array sorted by name and tax id."""
    entry = struct(*_list_order(collation), struct(*LIST_COLUMNS).alias("operator"))
    return sort_array(collect_list(entry))["operator"]


def _page_count(rows: ColumnOrName, page_size: ColumnOrName) -> Column:
    return ceil(try_divide(rows, page_size))
