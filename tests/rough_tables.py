"""Build dirty copies of the sample tables: nulls, malformed text, duplicates and a hot key on a third of the rows."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.schemas import TABLE_SCHEMAS

# Synthetic bad values that can be injected into any nullable string column.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "0",
    "1\n",
    "\N{ARABIC-INDIC DIGIT THREE}",
    '"',
    "5.",
    "-,5",
)
EDGE_CASE_STRINGS += ("0001-01-01", "31/12/9999", "10/10/1582")

# Table name -> (non-nullable columns, hot key columns).
DIRTY_TABLE_SPECS = {
    "ledger_lines": (("file_path", "landed_at"), ("reg_ans",)),
    "registry_rows": (("row_seq",), ("cnpj",)),
    "staged_expenses": (("row_seq",), ("cnpj", "ano", "trimestre")),
    "staged_summaries": (("row_seq",), ("razao_social", "uf")),
    "api_requests": (("request_id", "route"), ("cnpj",)),
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in DIRTY_TABLE_SPECS:
            table = pa.Table.from_pylist(
                _inject_dirty_data(table, *DIRTY_TABLE_SPECS[name], rng), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet")


def _inject_dirty_data(
    table: pa.Table, non_null_cols: tuple, hot_key_cols: tuple, rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    hot_key = {name: rows[0][name] for name in hot_key_cols}
    rows += [row | hot_key for row in rng.choices(rows, k=len(rows) // 2)]
    text_cols = [
        field.name
        for field in table.schema
        if field.type == pa.string() and field.name not in non_null_cols
    ]
    for row in rng.sample(rows, len(rows) // 8):
        row[rng.choice(text_cols)] = rng.choice(EDGE_CASE_STRINGS)
    rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
    rng.shuffle(rows)
    if pa.types.is_integer(table.schema[0].type):
        for index, row in enumerate(rows):
            row[table.schema[0].name] = 3 * index
    return rows
