"""Column names, types and table schemas.

Column names are in Portuguese to match the filings and their consumers; see the README for a glossary.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(18, 5)
TOTAL_TYPE = DecimalType(38, 5)
PERCENT_TYPE = DecimalType(38, 2)

PERIOD_COLUMNS = ("ano", "trimestre")
FILING_KEY = ("reg_ans", *PERIOD_COLUMNS)
OPERATOR_KEY = ("cnpj",)
EXPENSE_KEY = ("cnpj", *PERIOD_COLUMNS)
SUMMARY_KEY = ("razao_social", "uf")

# The columns of the regulator's registry file, in file order.
REGISTRY_COLUMNS = (
    "registro_operadora",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cidade",
    "uf",
    "cep",
    "ddd",
    "telefone",
    "fax",
    "endereco_eletronico",
    "representante",
    "cargo_representante",
    "regiao_de_comercializacao",
    "data_registro_ans",
)
OPERATOR_COLUMNS = ("cnpj", *(name for name in REGISTRY_COLUMNS if name != "cnpj"))
EXPENSE_COLUMNS = ("cnpj", "razao_social", "trimestre", "ano", "valor_despesas")
SUMMARY_MEASURES = ("total_despesas", "media_despesas", "desvio_padrao_despesas")
SUMMARY_COLUMNS = (*SUMMARY_KEY, *SUMMARY_MEASURES)


def text_schema(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema of the named columns, using ``StringType`` unless a keyword argument overrides the type."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


def _with_row_seq(schema: StructType) -> StructType:
    return StructType([StructField("row_seq", LongType()), *schema.fields])


OPERATORS_SCHEMA = text_schema(*OPERATOR_COLUMNS, data_registro_ans=DateType())
EXPENSES_SCHEMA = text_schema(
    *EXPENSE_COLUMNS,
    trimestre=IntegerType(),
    ano=IntegerType(),
    valor_despesas=AMOUNT_TYPE,
)
SUMMARIES_SCHEMA = text_schema(
    *SUMMARY_COLUMNS, **dict.fromkeys(SUMMARY_MEASURES, AMOUNT_TYPE)
)

_PERIOD_TYPES = dict.fromkeys(PERIOD_COLUMNS, IntegerType())
LEDGER_SCHEMA = text_schema(
    "file_path",
    *PERIOD_COLUMNS,
    "reg_ans",
    "descricao",
    "valor",
    valor=AMOUNT_TYPE,
    **_PERIOD_TYPES,
)
INGESTED_FILES_SCHEMA = text_schema(
    "file_path",
    *PERIOD_COLUMNS,
    "line_count",
    "amount",
    line_count=LongType(),
    amount=TOTAL_TYPE,
    **_PERIOD_TYPES,
)

TABLE_SCHEMAS = {
    "ledger_lines": text_schema(
        "file_path",
        "reg_ans",
        "data_contabil",
        "cd_conta_contabil",
        "descricao",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "landed_at",
        landed_at=TimestampType(),
    ),
    "ledger_files": text_schema(
        "file_path",
        "landed_at",
        "file_bytes",
        landed_at=TimestampType(),
        file_bytes=BinaryType(),
    ),
    "ledger_archives": text_schema(
        "archive_path",
        "landed_at",
        "file_bytes",
        landed_at=TimestampType(),
        file_bytes=BinaryType(),
    ),
    "listing_pages": text_schema(
        "url", "portal", "fetched_at", "html", fetched_at=TimestampType()
    ),
    "registry_files": text_schema(
        "url",
        "fetched_at",
        "file_bytes",
        fetched_at=TimestampType(),
        file_bytes=BinaryType(),
    ),
    "registry_rows": text_schema("row_seq", *REGISTRY_COLUMNS, row_seq=LongType()),
    "staged_expenses": text_schema("row_seq", *EXPENSE_COLUMNS, row_seq=LongType()),
    "staged_summaries": text_schema("row_seq", *SUMMARY_COLUMNS, row_seq=LongType()),
    "stored_operators": OPERATORS_SCHEMA,
    "stored_expenses": EXPENSES_SCHEMA,
    "stored_summaries": SUMMARIES_SCHEMA,
    "unchecked_operators": _with_row_seq(OPERATORS_SCHEMA),
    "unchecked_expenses": _with_row_seq(EXPENSES_SCHEMA),
    "unchecked_summaries": _with_row_seq(SUMMARIES_SCHEMA),
    "api_requests": text_schema(
        "request_id",
        "requested_at",
        "route",
        "cnpj",
        "page_no",
        "page_size",
        request_id=LongType(),
        requested_at=TimestampType(),
        page_no=IntegerType(),
        page_size=IntegerType(),
    ),
}

# Maps column names to the headers that downstream consumers expect in exported CSV files.
CSV_HEADERS = {
    "cnpj": "CNPJ",
    "razao_social": "RazaoSocial",
    "trimestre": "Trimestre",
    "ano": "Ano",
    "valor_despesas": "ValorDespesas",
    "motivo": "Motivo",
    "registro_ans": "RegistroANS",
    "modalidade": "Modalidade",
    "uf": "UF",
    "data_registro_ans": "DataRegistroANS",
    "total_despesas": "TotalDespesas",
    "media_despesas": "MediaDespesas",
    "desvio_padrao_despesas": "DesvioPadraoDespesas",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: list[str], required: tuple[str, ...], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns that are not in ``columns``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
