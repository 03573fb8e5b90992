"""Compare file and listing queries, which have no SQL equivalent, with a pure-Python reference on the sample tables."""

import hashlib
from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterbook.queries import discovery, files, loading, quarterly, streams
from quarterbook.queries.loading_sql import WAREHOUSE_LOAD
from quarterbook.schemas import REGISTRY_COLUMNS, TABLE_SCHEMAS
from tests import brute_force as plain
from tests.support import assert_same_rows, run_sql, read_stored_rows


def read_file_contents(
    data_dir: str, table_name: str, path_column: str
) -> dict[str, bytes]:
    return {
        row[path_column]: row["file_bytes"]
        for row in read_stored_rows(data_dir, table_name)
    }


@pytest.fixture(scope="module")
def pages(sample_dir):
    return read_stored_rows(sample_dir, "listing_pages")


@pytest.fixture(scope="module")
def tree(sample_dir):
    return read_file_contents(sample_dir, "ledger_files", "file_path")


@pytest.fixture(scope="module")
def delimited(tree):
    return {
        path: content
        for path, content in tree.items()
        if plain.file_extension(path) in ("csv", "txt")
    }


@pytest.fixture(scope="module")
def workbooks(tree):
    return {
        path: content
        for path, content in tree.items()
        if plain.file_extension(path) == "xlsx"
    }


@pytest.fixture(scope="module")
def unpacked(sample_dir):
    archives = read_file_contents(sample_dir, "ledger_archives", "archive_path")
    return {path: plain.members(path, content) for path, content in archives.items()}


def test_listing_links(spark, sample_dir, pages):
    expected = [
        (page["url"], *link)
        for page in pages
        for link in enumerate(plain.extract_links(page["html"]), 1)
    ]
    assert_same_rows(discovery.listing_links(spark, sample_dir), expected)


def test_archive_manifest(spark, sample_dir, pages):
    assert_same_rows(
        discovery.archive_manifest(spark, sample_dir), plain.build_manifest(pages)
    )


def test_discover_latest_archives(spark, sample_dir, pages):
    assert_same_rows(
        discovery.discover_latest_archives(spark, sample_dir),
        plain.latest_archives(pages),
    )


def test_plan_archive_downloads(spark, sample_dir, pages, unpacked):
    paths = {
        archive: plain.landing_path(*archive[1:])
        for archive in plain.latest_archives(pages)
    }
    expected = [
        (url, ano, quarter, path, path not in unpacked)
        for (url, _, ano, quarter, _), path in paths.items()
    ]
    assert_same_rows(discovery.plan_archive_downloads(spark, sample_dir), expected)


def test_registry_link(spark, sample_dir, pages):
    listings = [page for page in pages if page["url"].endswith("/cadastro/")]
    expected = [
        (page["url"], page["portal"], plain.registry_url(page)) for page in listings
    ]
    assert_same_rows(discovery.registry_link(spark, sample_dir), expected)


def test_listing_crawl_depth(spark, sample_dir, pages):
    targets = {
        page["url"]: {
            href if href.startswith(("http://", "https://")) else page["url"] + href
            for href in plain.extract_links(page["html"])
        }
        for page in pages
    }
    depths, frontier = {}, {
        url for url in targets if url.endswith(("/demonstracoes/", "/cadastro/"))
    }
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {
            target for url in frontier for target in targets[url] if target in targets
        } - set(depths)
    missing_counts = {
        url: sum(
            target.endswith("/")
            for target in linked_urls - set(targets) - {url + "../"}
        )
        for url, linked_urls in targets.items()
    }
    expected = [
        (
            page["url"],
            page["portal"],
            depths.get(page["url"]),
            missing_counts[page["url"]],
        )
        for page in pages
    ]
    assert_same_rows(discovery.listing_crawl_depth(spark, sample_dir), expected)


def test_extract_archives(spark, sample_dir, unpacked, tmp_path):
    expected = [
        (archive, None, "unreadable", None, None)
        for archive, members in unpacked.items()
        if members is None
    ]
    expected_files = {}
    for archive, members in unpacked.items():
        for path, content in (members or {}).items():
            expected.append(
                (
                    archive,
                    path,
                    "extracted",
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
            )
            expected_files[tmp_path / path] = content
    assert_same_rows(files.extract_archives(spark, sample_dir, str(tmp_path)), expected)
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == expected_files


def test_detect_file_dialects(spark, sample_dir, delimited):
    def describe_dialect(content: bytes) -> tuple:
        if dialect := plain.dialect(content):
            return (
                "ok",
                dialect[0],
                *(
                    list(map(plain.role, dialect[1])).index(role) + 1
                    for role in plain.ROLES
                ),
            )
        return (
            "missing_columns" if plain.parse_csv_records(content, ";") else "empty",
            None,
            None,
            None,
            None,
        )

    expected = [
        (path, plain.encoding(content), *describe_dialect(content))
        for path, content in delimited.items()
    ]
    assert_same_rows(files.detect_file_dialects(spark, sample_dir), expected)


def test_header_variants(spark, sample_dir, delimited):
    seen, selected = Counter(), Counter()
    for _, header in filter(None, map(plain.dialect, delimited.values())):
        seen.update(set(header) - {""})
        selected.update(
            header[list(map(plain.role, header)).index(role)] for role in plain.ROLES
        )
    expected = [
        (name, plain.normalized(name), plain.role(name), seen[name], selected[name])
        for name in seen
    ]
    assert_same_rows(files.header_variants(spark, sample_dir), expected)


def test_files_with_claims(spark, sample_dir, delimited, workbooks):
    descriptions = {
        path: [
            line[1] for line in plain.parse_delimited_lines(content, ["description"])
        ]
        for path, content in delimited.items()
    }
    for path, content in workbooks.items():
        for rows in plain.parse_sheets(content).values():
            columns = [
                column
                for column, name in rows.pop(1, {}).items()
                if plain.role(str(name)) == "description"
            ]
            descriptions.setdefault(path, []).extend(
                str(row.get(columns[0])) for row in rows.values() if columns
            )
    expected = [
        (path,)
        for path, values in descriptions.items()
        if any(map(plain.is_claim, values))
    ]
    assert_same_rows(files.files_with_claims(spark, sample_dir), expected)


def test_read_delimited_ledgers(spark, sample_dir, delimited):
    expected = [
        (path, *plain.period(path), *line)
        for path in filter(plain.period, delimited)
        for line in plain.parse_delimited_lines(delimited[path])
    ]
    assert_same_rows(files.read_delimited_ledgers(spark, sample_dir), expected)


def test_read_workbook_ledgers(spark, sample_dir, workbooks):
    expected = [
        (path, *line[:2], *plain.period(path), *line[2:])
        for path in filter(plain.period, workbooks)
        for line in plain.parse_workbook_lines(workbooks[path])
    ]
    assert_same_rows(files.read_workbook_ledgers(spark, sample_dir), expected)


def test_read_registry_files(spark, sample_dir):
    expected = [
        (url, row_no, *row.values())
        for url, content in read_file_contents(
            sample_dir, "registry_files", "url"
        ).items()
        for row_no, row in enumerate(plain.registry_rows(content), 1)
    ]
    assert_same_rows(files.read_registry_files(spark, sample_dir), expected)


def test_ingest_ledger_files(spark, sample_dir, tree):
    lines = {
        path: plain.parse_statement_lines(path, tree[path])
        for path in filter(plain.is_statement, tree)
    }
    expected = [
        (path, *plain.period(path), len(rows), sum(row[2] for row in rows))
        for path, rows in lines.items()
    ]
    assert_same_rows(files.ingest_ledger_files(spark, sample_dir), expected)


def test_consolidate_ledger_files(spark, sample_dir, tree):
    registry = sorted(
        read_stored_rows(sample_dir, "registry_rows"), key=itemgetter("row_seq")
    )
    expected = plain.consolidated(list(tree.items()), registry)
    assert_same_rows(quarterly.consolidate_ledger_files(spark, sample_dir), expected)


def test_consolidate_extracted_archives(spark, sample_dir, unpacked):
    registry = sorted(
        read_stored_rows(sample_dir, "registry_rows"), key=itemgetter("row_seq")
    )
    tree = {
        path: content
        for archive in sorted(unpacked)
        for path, content in (unpacked[archive] or {}).items()
    }
    expected = plain.consolidated(list(tree.items()), registry)
    assert_same_rows(
        quarterly.consolidate_extracted_archives(spark, sample_dir), expected
    )


@pytest.fixture(scope="module")
def whole_run(sample_dir, pages, unpacked):
    """Return the expected registry, consolidated rows and summary of an end-to-end run from the portals."""
    latest_paths = {
        plain.landing_path(*archive[1:]) for archive in plain.latest_archives(pages)
    }
    statements = [
        member for path in latest_paths for member in (unpacked.get(path) or {}).items()
    ]
    downloads = read_file_contents(sample_dir, "registry_files", "url")
    selected_urls = {
        plain.registry_url(page) for page in pages if page["url"].endswith("/cadastro/")
    }
    registry = [
        row
        for url in sorted(selected_urls & set(downloads))
        for row in plain.registry_rows(downloads[url])
    ]
    consolidated = plain.consolidated(statements, registry)
    return registry, consolidated, plain.ranked_summary(consolidated, registry)


def test_quarterly_etl_run(spark, sample_dir, whole_run):
    assert whole_run[2]
    assert_same_rows(quarterly.quarterly_etl_run(spark, sample_dir), whole_run[2])


@pytest.mark.parametrize("as_tree", [False, True], ids=["table", "folder tree"])
def test_run_source_audit(spark, sample_dir, pages, unpacked, tmp_path, as_tree):
    latest_paths = {
        plain.landing_path(*archive[1:]) for archive in plain.latest_archives(pages)
    }
    members = [
        (archive, *member)
        for archive in latest_paths
        for member in (unpacked.get(archive) or {}).items()
    ]
    latest_periods = sorted(
        {plain.period(path) for _, path, _ in members if plain.is_statement(path)}
    )[-3:]

    def audit_file(path: str, content: bytes) -> tuple:
        period = plain.period(path) or (None, None)
        if plain.file_extension(path) not in ("csv", "txt", "xlsx"):
            return "other_format", *period, 0, 0, 0
        if period not in latest_periods:
            return "old_period" if period[0] else "no_period", *period, 0, 0, 0
        lines = plain.parse_statement_lines(path, content)
        claims = [value for _, value in plain.claims(path, content)]
        status = "counted" if claims else "no_claims" if lines else "no_lines"
        return status, *period, len(lines), len(claims), sum(claims)

    expected = [
        (archive, path, *audit_file(path, content))
        for archive, path, content in members
    ]
    for archive in latest_paths - {member[0] for member in members}:
        status = (
            "not_landed"
            if archive not in unpacked
            else "unreadable" if unpacked[archive] is None else "no_files"
        )
        expected.append((archive, None, status, None, None, 0, 0, 0))
    for path, content in read_file_contents(
        sample_dir, "ledger_archives", "archive_path"
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    audit_df = quarterly.run_source_audit(
        spark, sample_dir, archives_dir=str(tmp_path) if as_tree else None
    )
    assert_same_rows(audit_df, expected)
    assert dict(audit_df.dtypes)["claims_amount"] == "decimal(38,5)"


def test_registry_readiness(spark, sample_dir, pages):
    downloads = read_file_contents(sample_dir, "registry_files", "url")

    def check_readiness(url: str | None) -> tuple:
        if not (records := plain.parse_csv_records(downloads.get(url, b""), ";")):
            return (
                "empty" if url in downloads else "not_landed" if url else "no_link",
                False,
                False,
                None,
            )
        missing = [
            name
            for name in REGISTRY_COLUMNS
            if plain.normalized(name) not in map(plain.normalized, records[0])
        ]
        stage_columns = ["razao_social"], ["modalidade", "uf"]
        stage_ready = [
            {"registro_operadora", "cnpj", *columns}.isdisjoint(missing)
            for columns in stage_columns
        ]
        return (
            "ok" if all(stage_ready) else "missing_columns",
            *stage_ready,
            ";".join(missing),
        )

    urls_by_portal, selected_urls = {page["portal"]: set() for page in pages}, set()
    for page in (page for page in pages if page["url"].endswith("/cadastro/")):
        urls_by_portal[page["portal"]] |= {
            page["url"] + href
            for href in plain.extract_links(page["html"])
            if plain.file_extension(href) == "csv"
        }
        selected_urls |= {plain.registry_url(page)} - {None}
    candidates = [
        (portal, url)
        for portal, urls in urls_by_portal.items()
        for url in urls or [None]
    ]
    expected = [
        (portal, url, url in selected_urls, *check_readiness(url))
        for portal, url in candidates
    ]
    assert_same_rows(discovery.registry_readiness(spark, sample_dir), expected)


def test_refresh_warehouse_from_portals(spark, sample_dir, whole_run, tmp_path):
    registry, consolidated, summary = whole_run
    staged = {
        "registry_rows": [row.values() for row in registry],
        "staged_expenses": consolidated,
        "staged_summaries": [
            (*row[:2], *(f"{measure:.5f}" for measure in row[2:5])) for row in summary
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name in staged:
            text_rows = [
                (n, *(None if x is None else str(x) for x in row))
                for n, row in enumerate(staged[name])
            ]
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in text_rows], arrow_table.schema
            )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    expected = run_sql(str(tmp_path), WAREHOUSE_LOAD)[1]
    assert_same_rows(
        loading.refresh_warehouse_from_portals(spark, sample_dir), expected
    )


def test_stream_archive_ingest(spark, sample_dir, unpacked):
    amounts = defaultdict(list)
    sources = defaultdict(set)
    for archive, members in unpacked.items():
        for path in filter(plain.is_statement, members or ()):
            for key, value in plain.claims(path, members[path]):
                amounts[key].append(value)
                sources[key].add(archive)
    expected = [
        (*key, sum(values), len(values), len(sources[key]))
        for key, values in amounts.items()
    ]
    assert_same_rows(streams.stream_archive_ingest(spark, sample_dir), expected)
