"""Standard-library reference implementations of the file and listing rules, used to verify Spark's results."""

import csv
import io
import re
import statistics
import unicodedata
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

from quarterbook.functions.delimited import NULL_TOKENS
from quarterbook.functions.text import WHITESPACE
from quarterbook.schemas import REGISTRY_COLUMNS

QUARTER_PATTERN = re.compile("([1-4])[Tt]([0-9]{4})")
ROLES = ("id", "description", "amount")


def number(text: str | None) -> Decimal | None:
    text = (text or "").strip(WHITESPACE)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        or abs(float(text)) > 1e14
    ):
        return None
    value = (
        Decimal(text).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        if float(text)
        else Decimal(0)
    )
    return value if abs(value) < 10**13 else None


def amount(
    text: str | None, dot_is_thousands_separator: bool = False
) -> Decimal | None:
    if text and (dot_is_thousands_separator or "," in text):
        return number(text.translate({ord("."): None, ord(","): "."}))
    return number(text)


def day(text: str | None) -> date | None:
    for pattern, date_format in (
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
    ):
        if re.fullmatch(pattern, text or ""):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def with_check_digits(base: str) -> str:
    for _ in range(2):
        remainder = (
            sum(
                int(digit) * (2 + index % 8)
                for index, digit in enumerate(reversed(base))
            )
            % 11
        )
        base += str(11 - remainder if remainder > 1 else 0)
    return base


def period(path: str) -> tuple[int, int] | None:
    matches = [match for match in map(QUARTER_PATTERN.search, path.split("/")) if match]
    return (int(matches[-1][2]), int(matches[-1][1])) if matches else None


def normalized(heading: str | None) -> str:
    return "".join(
        filter(str.isalnum, unicodedata.normalize("NFKD", (heading or "").lower()))
    )


def role(heading: str | None) -> str:
    exact_matches = {"regans": "id", "registroans": "id", "descricao": "description"}
    return exact_matches.get(
        normalized(heading),
        "amount" if "vlsaldofinal" in normalized(heading) else "ignored",
    )


def is_claim(wording: str | None) -> bool:
    return bool(
        re.match("(?s)(?=.*despesa)(?=.*(evento|sinistro))", (wording or "").lower())
    )


def file_extension(path: str) -> str:
    return path.rpartition(".")[2].lower()


def encoding(content: bytes) -> str:
    return (
        "UTF-8"
        if content.decode(errors="replace").encode() == content
        else "ISO-8859-1"
    )


def parse_csv_records(content: bytes, delimiter: str) -> list[list[str]]:
    text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding(content))
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if record
    ]


def dialect(
    content: bytes, required: Iterable[str] = ROLES
) -> tuple[str, list[str]] | None:
    for delimiter in ";,\t|:":
        for header in parse_csv_records(content, delimiter)[:1]:
            if set(required) <= set(map(role, header)):
                return delimiter, header
    return None


def cell(record: list[str], index: int | None) -> str | None:
    value = record[index] if index is not None and index < len(record) else ""
    return None if value in NULL_TOKENS else value


def parse_delimited_lines(
    content: bytes, required: Iterable[str] = ROLES
) -> Iterator[tuple]:
    """Yield the ID, description, raw amount and parsed amount of each line."""
    if detected := dialect(content, required):
        roles = list(map(role, detected[1]))
        for record in parse_csv_records(content, detected[0])[1:]:
            values = [
                cell(record, roles.index(name) if name in roles else None)
                for name in ROLES
            ]
            yield *values, amount(values[2]) or 0


def parse_sheets(content: bytes) -> dict[str, dict[int, dict[str, str | Decimal]]]:
    """Return cell values keyed by sheet name, row number and column letter."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parse(workbook.open(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(node: minidom.Element) -> str | Decimal:
        if node.getAttribute("t") == "s":
            return shared_strings[int(get_text(node, "v"))]
        return (
            get_text(node, "t")
            if node.getAttribute("t") == "inlineStr"
            else Decimal(get_text(node, "v"))
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): {
                node.getAttribute("r")[0]: parse_cell(node) for node in row.childNodes
            }
            for row in find_elements(part_paths[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }


def parse_workbook_lines(content: bytes) -> Iterator[tuple]:
    """Yield the sheet name, row number, ID, description and amount of each line."""
    for sheet_name, rows in parse_sheets(content).items():
        columns = {
            role(str(heading)): letter for letter, heading in rows.pop(1, {}).items()
        }
        for row_no, row in rows.items() if set(ROLES) <= set(columns) else ():
            operator_id, description, raw_amount = (
                row.get(columns[role_name]) for role_name in ROLES
            )
            if operator_id is not None and description is not None:
                value = (
                    number(str(raw_amount))
                    if isinstance(raw_amount, Decimal)
                    else amount(raw_amount, True)
                )
                yield sheet_name, row_no, str(operator_id), str(description), value or 0


def is_statement(path: str) -> bool:
    return file_extension(path) in ("csv", "txt", "xlsx") and period(path) is not None


def parse_statement_lines(path: str, content: bytes) -> list[tuple]:
    """Return the ID, description and amount of each line in a delimited or XLSX file."""
    if file_extension(path) == "xlsx":
        return [line[2:] for line in parse_workbook_lines(content)]
    return [
        (operator_id, description, value)
        for operator_id, description, _, value in parse_delimited_lines(content)
    ]


def claims(path: str, content: bytes) -> Iterator[tuple[tuple, Decimal]]:
    for operator_id, description, value in parse_statement_lines(path, content):
        if is_claim(description):
            yield (operator_id and operator_id.strip(WHITESPACE), *period(path)), value


def members(archive_path: str, content: bytes) -> dict[str, bytes] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    folder = archive_path.rpartition(".")[0]
    return {
        "/".join(
            [folder, *(part for part in entry.filename.split("/") if part.strip("."))]
        ): archive.read(entry)
        for entry in archive.infolist()
        if not entry.is_dir()
    }


def registry_rows(content: bytes) -> list[dict]:
    header, *rows = parse_csv_records(content, ";") or [[]]
    column_indexes = {
        normalized(heading): index for index, heading in enumerate(header)
    }
    if not {"registrooperadora", "cnpj", "razaosocial", "modalidade", "uf"} <= set(
        column_indexes
    ):
        return []
    return [
        {
            name: cell(row, column_indexes.get(normalized(name)))
            for name in REGISTRY_COLUMNS
        }
        for row in rows
    ]


def sort_by_registration_date(registry: list[dict]) -> list[dict]:
    return sorted(registry, key=lambda row: day(row["data_registro_ans"]) or date.max)


def consolidated(files: list[tuple[str, bytes]], registry: list[dict]) -> list[tuple]:
    """Return consolidated rows for the three latest quarters. ``registry`` must be in file order."""
    files = [(path, content) for path, content in files if is_statement(path)]
    latest_quarters = sorted({period(path) for path, _ in files})[-3:]
    totals = defaultdict(Decimal)
    for path, content in files:
        for key, value in (
            claims(path, content) if period(path) in latest_quarters else ()
        ):
            totals[key] += value
    name_by_cnpj = {
        row["cnpj"]: row["razao_social"]
        for row in sort_by_registration_date(registry)
        if row["cnpj"] and row["razao_social"]
    }
    operators_by_id = defaultdict(list)
    for row in registry:
        if row["registro_operadora"]:
            name = name_by_cnpj.get(row["cnpj"], row["razao_social"] or None)
            operators_by_id[row["registro_operadora"]].append(
                (row["cnpj"] or None, name)
            )
    return [
        (*operator, trimestre, ano, total)
        for (operator_id, ano, trimestre), total in totals.items()
        for operator in operators_by_id.get(operator_id, [(None, None)])
    ]


def ranked_summary(rows: list[tuple], registry: list[dict]) -> list[tuple]:
    uf_by_cnpj = {
        re.sub("[^0-9]", "", row["cnpj"] or ""): row["uf"] or ""
        for row in sort_by_registration_date(registry)
    }
    groups = defaultdict(list)
    for cnpj, name, _, _, value in rows:
        digits = re.sub("[^0-9]", "", cnpj or "")
        key = (
            (name or "").strip(WHITESPACE),
            uf_by_cnpj.get(digits, "").strip(WHITESPACE),
        )
        if (
            len(set(digits)) > 1
            and with_check_digits(digits[:12].ljust(12, "0")) == digits
            and all(key)
            and value > 0
        ):
            groups[key].append(value)
    ranked = sorted(groups.items(), key=lambda group: (-sum(group[1]), group[0]))
    return [
        (
            *key,
            sum(values),
            float(statistics.mean(values)),
            float(statistics.pstdev(values)),
            rank,
        )
        for rank, (key, values) in enumerate(ranked, 1)
    ]


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a" and dict(attrs).get("href"):
            self.hrefs.append(dict(attrs)["href"])


def extract_links(html: str | None) -> list[str]:
    parser = _LinkParser()
    parser.feed(html or "")
    return parser.hrefs


def build_manifest(pages: list[dict]) -> list[tuple]:
    """Return the URL, portal, year folder, year, quarter and file name of each published archive."""
    hrefs = defaultdict(
        list, {page["url"]: extract_links(page["html"]) for page in pages}
    )
    candidates_by_url = defaultdict(list)
    for root in (page for page in pages if page["url"].endswith("/demonstracoes/")):
        for year in filter(re.compile("[0-9]+/").fullmatch, hrefs[root["url"]]):
            year_url = root["url"] + year
            folders = {
                period(href): href
                for href in hrefs[year_url]
                if QUARTER_PATTERN.fullmatch(href[:-1]) and href[-1] == "/"
            }
            links = [
                (period(href.replace("/", " ")), "", href)
                for href in hrefs[year_url]
                if QUARTER_PATTERN.search(href)
            ]
            links += [
                (quarter, folder, href)
                for quarter, folder in folders.items()
                for href in hrefs[year_url + folder]
            ]
            for quarter, folder, href in links:
                if file_extension(href) == "zip":
                    candidates_by_url[year_url + folder + href].append(
                        (
                            quarter,
                            not folder,
                            (root["portal"], year[:-1], *quarter, href),
                        )
                    )
    return [(url, *max(candidates)[2]) for url, candidates in candidates_by_url.items()]


def latest_archives(pages: list[dict]) -> list[tuple]:
    archives = build_manifest(pages)
    quarters_by_portal = defaultdict(dict)
    for _, portal, folder, ano, trimestre, _ in sorted(
        archives, key=lambda archive: archive[2]
    ):
        quarters_by_portal[portal][ano, trimestre] = (folder, ano, trimestre)
    return [
        (url, portal, ano, trimestre, name)
        for url, portal, folder, ano, trimestre, name in archives
        if (folder, ano, trimestre) in sorted(quarters_by_portal[portal].values())[-3:]
    ]


def landing_path(portal: str, ano: int, trimestre: int, name: str) -> str:
    return f"{portal}/{ano}/{trimestre}T{ano}/{name}"


def registry_url(page: dict) -> str | None:
    csv_links = sorted(
        (href for href in extract_links(page["html"]) if file_extension(href) == "csv"),
        key="Relatorio_cadop.csv".__ne__,
    )
    return page["url"] + csv_links[0] if csv_links else None
