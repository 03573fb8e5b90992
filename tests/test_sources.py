"""Tests for the source readers, using synthetic files that include deliberately corrupted ones."""

import csv
import gzip
import io
import random
import tracemalloc
import zipfile
from decimal import Decimal
from itertools import product

import pytest

from quarterbook.functions.delimited import SEPARATORS
from quarterbook.jobs.intake import LedgerTable, extract, list_extracted_files
from quarterbook.plans import discovery, statements
from quarterbook.schemas import EXPENSE_COLUMNS, MissingColumnsError, text_schema
from quarterbook.sinks.delivery import read_exported_csv, write_csv
from quarterbook.sources import pieces, filter_parsed_rows, skipped, workbooks
from quarterbook.sources.archives import unpack_archives
from quarterbook.sources.delimited import BLOCK_RECORDS, scan_delimited
from quarterbook.sources.file_tree import (
    read_archive_tree,
    read_file_tree,
    read_statement_tree,
)
from quarterbook.sources.registry import (
    CONSOLIDATION_COLUMNS,
    read_registry,
    scan_registry_files,
)
from quarterbook.sources.staging import read_csv_by_heading, read_text_csv
from quarterbook.sources.workbooks import BLOCK_ROWS, scan_workbooks, stream_blocks
from tests.made_files import make_sheet_xml, workbook, make_zip
from tests.support import assert_same_rows, physical_plan, table

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n"


def files(spark, contents: dict, path_column: str = "file_path"):
    rows = [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in contents.items()
    ]
    return spark.createDataFrame(rows, f"{path_column} string, file_bytes binary")


def write_tree(root, contents: dict) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


@pytest.fixture(params=["table", "streamed tree"])
def delivered_as(request, spark, tmp_path):
    """Return a factory that loads files as table rows or streams them from a directory in chunks of the given size."""
    if request.param == "table":
        return lambda contents, chunk_bytes: files(spark, contents)
    return lambda contents, chunk_bytes: read_statement_tree(
        spark, write_tree(tmp_path, contents), chunk_bytes
    ).drop("landed_at", "size_bytes")


def test_all_dialects_parse_to_same_rows(delivered_as):
    rng = random.Random(5)
    tokens = ["ação", '"', '""', "\n", "\r\n", "\n\n", "\\", " ", "x", *SEPARATORS]
    lines = [
        (f"0{number}", "".join(rng.choices(tokens, k=5)), "1.000,50")
        for number in range(40)
    ]
    contents = {}
    encodings = ("utf-8", "utf-8-sig", "latin-1")
    quoting = (csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
    for dialect in product(SEPARATORS, encodings, ("\n", "\r\n"), quoting):
        buffer, column_order = io.StringIO(), rng.sample(range(4), 4)
        writer = csv.writer(
            buffer, delimiter=dialect[0], lineterminator=dialect[2], quoting=dialect[3]
        )
        for line in [("Registro ANS", "Descrição", "Vl. Saldo\nFinal (R$)"), *lines]:
            writer.writerow([(*line, "extra")[index] for index in column_order])
        contents[repr(dialect)] = buffer.getvalue().encode(dialect[1])
    scan_df = scan_delimited(delivered_as(contents, 100))
    expected = [
        (path, n, *line, Decimal("1000.5"), None)
        for path in contents
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(scan_df, expected)


def test_handles_ragged_empty_and_malformed_lines(delivered_as):
    body = '1;short\n\r\n2;long;5;more\n3;"never closed;6\n4;5" pipe;N/A\n"5";"a"b;7\n"";"NULL";abc\n \n6;a\rb;8'
    scan_df = scan_delimited(delivered_as({"a.csv": f"\n\r\n{HEADER}{body}"}, 1))
    expected = [
        ("1", "short", 0),
        ("2", "long", 5),
        ("4", '5" pipe', 0),
        (None, None, 0),
        (" ", None, 0),
        ("6", "a\rb", 8),
    ]
    assert_same_rows(
        filter_parsed_rows(scan_df).select("reg_ans", "descricao", "valor"), expected
    )
    assert_same_rows(
        skipped(scan_df, "row_no"), [(3, "broken_quoting"), (5, "broken_quoting")]
    )


def test_reports_skipped_files_and_uses_first_amount_column(delivered_as):
    contents = {
        "empty": "",
        "blank": b"\xef\xbb\xbf\r\n\n",
        "no amount": "REG_ANS;DESCRICAO\n1;x\n",
        "binary": bytes(range(256)),
        "header only": HEADER,
        "two amounts": "vl_saldo_final_a|reg ans|descricao|vl_saldo_final_b\n1|id|x|2\n",
    }
    scan_df = scan_delimited(delivered_as(contents, 1))
    problems = {
        "empty": "empty",
        "blank": "empty",
        "no amount": "missing_columns",
        "binary": "missing_columns",
    }
    assert dict(skipped(scan_df, "file_path").collect()) == problems
    assert filter_parsed_rows(scan_df).select("file_path", "valor").collect() == [
        ("two amounts", 1)
    ]


def test_large_file_with_late_latin1_byte_yields_each_row_once(delivered_as):
    row_count = BLOCK_RECORDS * 30 + 7
    long_field = 'n""\n' * 50_000
    body = "".join(f'{number};"two\nlines";1\n' for number in range(1, row_count - 1))
    content = f'{HEADER}{body}{row_count - 1};"{long_field}";1\n{row_count};é;1'.encode(
        "latin-1"
    )
    scan_df = scan_delimited(delivered_as({"a.csv": content}, 50_000))
    stats_df = scan_df.selectExpr(
        "count_if(row_no = int(reg_ans))",
        "sum(valor)",
        "max(descricao)",
        "max(length(descricao))",
    )
    assert stats_df.first() == (row_count, row_count, "é", 150_000)


def test_parses_all_workbook_cell_types(spark):
    shared_strings = "<si><r><t>Descri</t></r><r><t>ção</t></r><rPh><t>hint</t></rPh></si><si><t> NA </t></si>"
    rows_xml = """
        <row r="1"><c r="B1" t="inlineStr"><is><t>REG_ANS</t></is></c><c t="s"><v>0</v></c>
            <c r="D1" t="str"><v>vl saldo final (old)</v></c><c r="AB1" t="str"><v>VL_SALDO_FINAL</v></c></row>
        <row r="3"><c r="B3"><v>1.01E2</v></c><c r="C3" t="s"><v>1</v></c><c r="D3"><v>9</v></c>
            <c r="AB3"><f>1+1</f><v>1234.560005</v></c></row>
        <row><c r="B4"><v>2.5</v></c><c r="C4" t="b"><v>1</v></c><c r="AB4" t="str"><v>1234.56</v></c></row>
        <row r="7"><c r="B7"><v>3</v></c><c r="C7" t="e"><v>#N/A</v></c><c r="AB7"><v>1E13</v></c></row>
        <row r="8"><c r="B8" s="2"/><c r="C8" t="s"><v>1</v></c></row><row r="9"/>
    """
    no_header_xml = '<row r="2"><c><v>1</v></c></row>'
    sheets = {
        "main": rows_xml,
        "empty": "",
        "notes": make_sheet_xml([["Descrição"], ["x"]]),
        "late": no_header_xml,
    }
    scan_df = scan_workbooks(files(spark, {"a.xlsx": workbook(sheets, shared_strings)}))
    expected = [
        (3, "101", " NA ", Decimal("1234.56001")),
        (4, "2.5", "True", 123456),
        (7, "3", "#N/A", 0),
    ]
    assert_same_rows(
        filter_parsed_rows(scan_df).drop("file_path", "sheet_name"), expected
    )
    problems = {"empty": "empty", "notes": "missing_columns", "late": "empty"}
    assert dict(skipped(scan_df, "sheet_name").collect()) == problems


@pytest.mark.parametrize("held_cells", [0, workbooks.HELD_CELLS])
def test_workbook_read_is_atomic(spark, monkeypatch, held_cells):
    monkeypatch.setattr(workbooks, "HELD_CELLS", held_cells)
    row_count = BLOCK_ROWS * 2 + 1
    valid_sheet = make_sheet_xml(
        [HEADER.strip().split(";"), *(["1", "x", 1] for _ in range(row_count))]
    )
    contents = {
        "good": workbook({"a": valid_sheet}),
        "bad second sheet": workbook({"a": valid_sheet, "b": "<row>"}),
        "cut off": workbook({"a": valid_sheet})[:-30],
        "other zip": make_zip([("a.txt", "x")]),
        "empty": b"",
    }
    scan_df = scan_workbooks(files(spark, contents))
    assert filter_parsed_rows(scan_df).groupBy("file_path").sum("valor").collect() == [
        ("good", row_count)
    ]
    assert_same_rows(
        skipped(scan_df, "file_path"),
        [(path, "unreadable") for path in contents if path != "good"],
    )


def test_memory_is_bounded_for_large_sheet_and_unclosed_quote(monkeypatch):
    monkeypatch.setattr(workbooks, "HELD_CELLS", 1_000)
    monkeypatch.setattr(workbooks, "BLOCK_ROWS", 100)
    xlsx_stream = io.BytesIO(
        workbook(
            {
                "a": make_sheet_xml(
                    [HEADER.split(";"), *(["1", "x" * 900, 1] for _ in range(6_000))]
                )
            }
        )
    )
    csv_stream = io.BytesIO(
        (f'{HEADER}1;"open;1\n' + f"1;{'x' * 900};1\n" * 20_000).encode()
    )
    for chunks in (
        stream_blocks(xlsx_stream),
        pieces.stream_pieces(lambda header: ";", csv_stream, 50_000),
    ):
        tracemalloc.start()
        assert sum(1 for _ in chunks) > 50
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 5_000_000


def test_claims_search_uses_only_first_description_column(spark):
    claim = "Despesas com eventos"
    contents = {
        "a.TXT": f"descricao\n{claim}\n",
        "b.csv": f"descricao;nota\nx;{claim}\n",
        "c.xlsx": workbook(
            {"x": "", "y": make_sheet_xml([["Descrição", "DESCRICAO"], [claim, "x"]])}
        ),
        "d.xlsx": workbook(
            {"y": make_sheet_xml([["Descrição", "DESCRICAO"], ["x", claim]])}
        ),
        "e.pdf": f"descricao\n{claim}\n",
    }
    assert_same_rows(
        statements.find_files_with_claims(files(spark, contents)),
        [("a.TXT",), ("c.xlsx",)],
    )


def test_registry_normalizes_headers_and_uses_last_duplicate_column(spark):
    content = 'uf;Razão Social;CNPJ;registro-operadora;Modalidade;UF\n\nRJ;"A;\nB"; 1 ;N/A;m;SP;extra\nRJ;Ç\n'
    contents = {"a": content.encode("latin-1"), "b": "cnpj;uf\n1;SP\n", "c": ""}
    scan_df = scan_registry_files(files(spark, contents, "url"))
    parsed_df = filter_parsed_rows(scan_df).select(
        "row_no", "registro_operadora", "cnpj", "razao_social", "uf", "cep"
    )
    assert_same_rows(
        parsed_df,
        [(1, None, " 1 ", "A;\nB", "SP", None), (2, None, None, "Ç", None, None)],
    )
    assert dict(skipped(scan_df, "url").collect()) == {
        "b": "missing_columns",
        "c": "empty",
    }


def test_archive_unpacking_is_atomic(spark):
    nested_zip = make_zip([("deep.csv", "x")])
    members = [
        ("d/", ""),
        ("./a.csv", "first"),
        ("../a.csv", "last"),
        ("d//empty", ""),
        ("inner.zip", nested_zip),
    ]
    uncompressed_zip = make_zip(
        [("good", "intact"), ("bad", "payload")], zipfile.ZIP_STORED
    )
    corrupt_zip = uncompressed_zip.replace(b"payload", b"PAYLOAD")
    contents = {
        "p/v1.2.zip": make_zip(members),
        "none.zip": make_zip([]),
        "crc.zip": corrupt_zip,
    }
    expected = [
        ("p/v1.2.zip", "p/v1.2/a.csv", "extracted", b"last"),
        ("p/v1.2.zip", "p/v1.2/d/empty", "extracted", None),
        ("p/v1.2.zip", "p/v1.2/inner.zip", "extracted", None),
        ("crc.zip", None, "unreadable", None),
    ]
    unpacked_df = unpack_archives(files(spark, contents, "archive_path"))
    assert_same_rows(
        unpacked_df.select("archive_path", "file_path", "status", "file_bytes"),
        expected,
    )


def test_large_archive_member_is_streamed_in_chunks(spark, tmp_path):
    member = HEADER + "".join(
        f'{number};"two\nlines";1\n' for number in range(1, 2_001)
    )
    root = write_tree(
        tmp_path,
        {
            "_a.zip": make_zip([("a.csv", member), ("leaflet.pdf", member)]),
            "empty.zip": b"",
        },
    )
    unpacked_df = unpack_archives(read_archive_tree(spark, root), piece_bytes=1_000)
    assert unpacked_df.filter("length(file_bytes) > 1100").isEmpty()
    assert unpacked_df.filter("status = 'unreadable'").select(
        "archive_path"
    ).collect() == [("empty.zip",)]
    assert (
        statements.scan_statements(unpacked_df.drop("status"))
        .filter("row_no = int(reg_ans)")
        .count()
        == 2_000
    )


def test_readers_tolerate_corrupt_files(spark):
    rng = random.Random(11)

    def corrupt_bytes(content: bytes) -> bytes:
        buffer = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            buffer[rng.randrange(len(buffer))] = rng.choice(
                [*b'"\n;<9-', 0, 255, rng.randrange(256)]
            )
        return bytes(buffer)

    rows_xml = make_sheet_xml([HEADER.strip().split(";"), [1, "x", 2.5]])
    contents = {"far.xlsx": workbook({"a": rows_xml + '<row r="99999999999"/>'})}
    for number in range(400):
        contents[f"{number}.csv"] = corrupt_bytes(f'{HEADER}1;"é";2\n'.encode())
        contents[f"{number}.xlsx"] = corrupt_bytes(workbook({"a": rows_xml}))
        contents[f"{number} inside.xlsx"] = workbook(
            {"a": corrupt_bytes(rows_xml.encode()).decode("latin-1")}
        )
    problems = {
        row.problem
        for row in statements.scan_statements(files(spark, contents)).collect()
    }
    assert problems >= {None, "unreadable", "missing_columns", "broken_quoting"}
    statuses = {
        row.status
        for row in unpack_archives(files(spark, contents, "archive_path")).collect()
    }
    assert statuses == {"extracted", "unreadable"}


def test_extraction_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    contents = {
        "../up.zip": make_zip([("/../../x.csv.gz", "x")]),
        "twin.ZIP": make_zip([("a", "upper")]),
        "twin.zip": make_zip([("a", "lower")]),
        "odd.zip": make_zip([("file", "1"), ("file/below", "2")]),
        "long.zip": make_zip([("file", "1"), ("n" * 300, "3")]),
    }
    root = tmp_path / "out 100% [a]"
    for _ in range(2):
        members_df = extract(files(spark, contents, "archive_path"), str(root))
        extracted = {
            str(path.relative_to(root)): path.read_text()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert extracted == {"up/x.csv.gz": "x", "twin/a": "lower"}
        assert sorted(path.name for path in root.iterdir()) == ["twin", "up"]
        unreadable_df = members_df.filter("status = 'unreadable'").select(
            "archive_path", "file_path"
        )
        assert_same_rows(unreadable_df, [("odd.zip", None), ("long.zip", None)])
    assert {
        row.location.path
        for row in list_extracted_files(members_df, str(root)).collect()
    } == set(extracted)
    path_conflict_df = extract(
        files(spark, {"twin/a.zip": make_zip([("b", "")])}, "archive_path"), str(root)
    )
    assert path_conflict_df.select("status").collect() == [("unreadable",)]


def test_file_tree_paths_are_relative_to_root(spark, tmp_path):
    root = tmp_path / "4T2030 a+b [ç]"
    contents = {
        "1T2025/envio final/a+b 100%.csv": b"1",
        "ação.csv": b"2",
        "a/_b/.c/d/e 10:30": b"",
    }
    files_df = read_file_tree(spark, write_tree(root, contents))
    assert dict(files_df.select("file_path", "file_bytes").collect()) == contents
    assert statements.build_file_catalog(files_df).select(
        "ano", "trimestre"
    ).collect() == [(2025, 1)]


def test_large_files_are_split_across_tasks_without_changing_results(spark, tmp_path):
    body = "".join(
        f'{number},5|x|"Despesa ""{number}"" | evento"|0{number}\r\n'
        for number in range(3_000)
    )
    contents = {
        "split [1].csv": f"\r\nVl Saldo Final|x|Descrição|REG_ANS\r\n{body}N/A|x|é".encode(
            "utf-8"
        ),
        "marked.csv": f"Vl Saldo Final|x|Descrição|REG_ANS\r\n{body}".encode(
            "utf-8-sig"
        ),
        "latin.txt": f"vl_saldo_final|x|descricao|reg_ans\r\n{body}1|x|é|1|more".encode(
            "latin-1"
        ),
        "breaks.csv": (HEADER + '1;"a\nb";2\n' * 3_000).encode(),
        "other.csv": body.encode(),
        "small.csv": f"{HEADER}1;x;2".encode(),
        "unclosed quote.csv": HEADER + "1;x;1\n" * 5 + '1;"open;1\n' + "1;x;1\n" * 900,
        "mixed line ends.csv": HEADER + '1;"a\nb";1\n' + "1;x;1\r\n1;x;1\n" * 500,
        "break in header.csv": 'REG_ANS;DESCRICAO;"VL_SALDO\nFINAL"\n'
        + "1;x;1\n" * 700,
        "lone return.csv": HEADER + "1;a\rb;7\n" * 200,
    }
    root = write_tree(tmp_path, contents)
    scan_df = statements.scan_statements(
        read_statement_tree(spark, root, large_bytes=1_000)
    )
    rows = (
        scan_df.drop("landed_at", "size_bytes")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in rows], statements.scan_statements(files(spark, contents))
    )
    assert len({row.task for row in rows if row.file_path == "breaks.csv"}) > 4
    parsed_rows = [row for row in rows if not row.problem]
    totals = [
        sum(row.valor for row in parsed_rows if row.file_path == name)
        for name in list(contents)[-4:]
    ]
    assert totals == [905, 1_001, 700, 1_400]


def test_parsed_records_are_independent_of_chunk_size(spark, monkeypatch):
    rng = random.Random(13)
    tokens = [
        *'"""";;,\n\n\n\rxé1',
        '""',
        "\r\n",
        '";',
        ';"',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    prefixes = [HEADER] * 8 + [
        "",
        '"',
        f'"a\n";{HEADER}',
        "REG_ANS,DESCRICAO,VL_SALDO_FINAL,",
    ]
    contents = {
        str(n): rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 60))
        for n in range(1_500)
    }
    expected = scan_delimited(files(spark, contents)).collect()
    for chunk_bytes in (1, 9):
        monkeypatch.setattr(pieces, "PIECE_BYTES", chunk_bytes)
        assert_same_rows(scan_delimited(files(spark, contents)), expected)


def test_directory_and_table_sources_match_for_hidden_and_empty_files(spark, tmp_path):
    names = (
        "4T2024/a.csv",
        "1T2025/_b.csv",
        "2T2025/.c.csv",
        "_late/2T2025/envio 10:30.csv",
    )
    contents = {
        name: f"{HEADER}1;x;{10**index}\n" for index, name in enumerate(names)
    } | {"3T2025/empty.csv": ""}
    expected = [(name, 10**index, None) for index, name in enumerate(names)][1:] + [
        ("3T2025/empty.csv", 0, "empty")
    ]
    for source_df in (
        files(spark, contents),
        read_statement_tree(spark, write_tree(tmp_path, contents)),
    ):
        scan_df = statements.scan_statements(
            statements.select_recent_statement_files(source_df)
        )
        assert_same_rows(scan_df.select("file_path", "valor", "problem"), expected)


def test_registry_requires_rows_and_only_stage_specific_columns(spark, tmp_path):
    header = "registro_operadora;cnpj;razao_social\n"
    write_tree(
        tmp_path,
        {"empty.csv": "", "header.csv": header, "_three.csv": f"{header}1;2;A\n"},
    )
    assert (
        read_registry(spark, str(tmp_path / "_three.csv"), CONSOLIDATION_COLUMNS)
        .first()
        .razao_social
        == "A"
    )
    with pytest.raises(MissingColumnsError):
        read_registry(spark, str(tmp_path / "_three.csv"))
    for name, message in {
        "empty.csv": "needs the columns",
        "header.csv": "no registry rows",
        "x": "no file",
    }.items():
        with pytest.raises(ValueError, match=message):
            read_registry(spark, str(tmp_path / name), CONSOLIDATION_COLUMNS)


def test_incremental_ingest_adds_only_new_files(spark, tmp_path):
    initial = {
        "1T2025/a.csv": f"{HEADER}1;x;2\n1;x;2\n",
        "1T2025/bad.xlsx": b"x",
        "no period.csv": f"{HEADER}1;x;2\n",
    }
    ledger = LedgerTable(spark, str(tmp_path))
    for contents in (
        initial,
        initial,
        initial | {"2T2025/empty.csv": ""},
        initial | {"2T2025/b.txt": f"{HEADER}1;x;5\n"},
    ):
        ledger.ingest(files(spark, contents))
    expected = {
        "1T2025/a.csv": 4,
        "1T2025/bad.xlsx": 0,
        "2T2025/empty.csv": 0,
        "2T2025/b.txt": 5,
    }
    assert_same_rows(ledger.files().select("file_path", "amount"), expected.items())
    assert_same_rows(
        ledger.lines().select("trimestre", "valor"), [(1, 2), (1, 2), (2, 5)]
    )
    assert len(list(tmp_path.iterdir())) == 3
    q2_df = ledger.lines().filter("trimestre = 2").select("valor")
    (partition_filters,) = (
        line
        for line in physical_plan(q2_df, "formatted").splitlines()
        if "PartitionFilters" in line
    )
    assert "trimestre" in partition_filters
    assert_same_rows(q2_df, [(5,)])


@pytest.mark.parametrize("compressed", [False, True])
def test_exported_csv_round_trips_exactly(spark, tmp_path, compressed):
    rng = random.Random(9)
    tokens = [
        *'",\\\n\r\t #\x00é\N{ZERO WIDTH NO-BREAK SPACE}',
        "\r\n",
        "e\N{COMBINING ACUTE ACCENT}",
        "null",
        "00",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(5))
        for _ in range(3_000)
    ]
    rows += [(None,) * 5, ("CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas")]
    path = str(tmp_path / "out")
    assert write_csv(
        spark.createDataFrame(rows, text_schema(*EXPENSE_COLUMNS)), path, compressed
    ) == len(rows)
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(read_text_csv(spark, path, EXPENSE_COLUMNS), expected)
    assert_same_rows(read_exported_csv(spark, path, EXPENSE_COLUMNS), expected)
    assert_same_rows(
        read_csv_by_heading(spark, path, ["ano", "cnpj"]),
        [(row[3], row[0]) for row in expected],
    )


def test_staged_csv_numbers_rows_in_file_order_and_validates_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cnpj,ANO\r\n1,2025\r\n")
    (tmp_path / "b.csv").write_text("cnpj,ANO\n2,2025\n3,2025\n4,2025\n")
    numbered_df = read_csv_by_heading(spark, str(tmp_path), ["cnpj"], numbered=True)
    assert_same_rows(numbered_df, [(1, "1"), (2, "2"), (3, "3"), (4, "4")])
    with pytest.raises(MissingColumnsError, match="razaosocial"):
        read_csv_by_heading(spark, str(tmp_path), EXPENSE_COLUMNS)


def test_single_staged_file_is_parsed_in_parallel_without_dropping_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 1_000)
    body = "".join(f'{number},"two\nlines"\n' for number in range(1, 2_001))
    content = gzip.compress(f'a,b\n{body}2001,"open\n2002,x'.encode())
    root = write_tree(tmp_path, {"a.csv.gz": content, "_SUCCESS": "a\nb"})
    assert (
        read_text_csv(spark, root, ["a", "b"])
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )
    expected = [(n, str(n), "two\nlines") for n in range(1, 2_001)]
    expected += [(2001, '2001,"open\n', None), (2002, "2002", "x")]
    assert_same_rows(read_text_csv(spark, root, ["a", "b"], numbered=True), expected)


def test_discovery_prefers_newer_folders_and_skips_empty_ones(spark):
    root = "https://portal.example/demonstracoes/"
    links = {
        "": ["../", "2024/", "2025/", "2025/", "docs/"],
        "2025/": "1T2025.zip 1T2025.zip 2t2025/ 2T2025/ 3T2025/ 4T2024_v2.zip 2T2025/a.zip x.zip".split(),
        "2025/2t2025/": ["superseded.zip"],
        "2025/2T2025/": ["../", "a.zip", "1T2020.ZIP"],
        "2025/3T2025/": ["../"],
        "2024/": ["3T2024.zip", "dados_4t2024.zip"],
        "2026/": ["1T2026.zip"],
    }
    pages = [
        {
            "url": root + page,
            "portal": "p",
            "html": "".join(f'<a href="{href}">' for href in hrefs),
        }
        for page, hrefs in links.items()
    ]
    latest_df = discovery.select_latest_archives(
        discovery.find_published_archives(table(spark, "listing_pages", pages))
    )
    expected = [
        (2025, 2, "2T2025/a.zip"),
        (2025, 2, "1T2020.ZIP"),
        (2025, 1, "1T2025.zip"),
        (2024, 4, "4T2024_v2.zip"),
    ]
    assert_same_rows(latest_df.drop("url", "portal"), expected)
