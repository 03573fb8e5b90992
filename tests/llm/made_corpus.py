"""Generators for small test corpora. All text, addresses, numbers and credentials are synthetic."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_LANGUAGES = {
    "en": ("the of and to in is that it".split(), "ta ro mi ne sul ka ven or".split()),
    "de": (
        "der die und den von zu das mit".split(),
        "bü sch eit ä gu pf lich ung".split(),
    ),
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "row_no",
    "size",
    "Score",
    "kept",
    "ids",
    "spans",
    "n_words",
    "words",
    "count",
    "a.b",
)


def prose(seed: int, words: int = 120, language: str = "en") -> str:
    """Generate sentences of synthetic words mixed with about 25% stop words."""
    rng = random.Random(seed)
    stop_words, syllables = _LANGUAGES[language]
    vocabulary = [
        "".join(parts) for size in (2, 3) for parts in product(syllables, repeat=size)
    ]
    sampled_words = (
        rng.choice(stop_words if rng.random() < 0.25 else vocabulary)
        for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [36, 3, 1])[0] for word in sampled_words
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text: symbol spam, a navigation menu, all-caps text or repeated words."""
    words = prose(seed).split()
    return (
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:5] for _ in range(25)),
    )[seed % 4]


def make_edge_case_documents() -> list[dict]:
    """Generate regular documents mixed with duplicates, PII, license notices and other edge cases."""
    texts = [
        prose(seed, 60 + seed * 3, "de" if seed % 3 == 0 else "en")
        for seed in range(40)
    ]
    passage = prose(100, 40)
    long_text = prose(101, 25_000)
    texts += [junk(seed) for seed in range(8)]
    texts += [
        texts[1],
        texts[1],
        texts[2].replace(" ", "\t "),
        texts[38] + " kaka",
        texts[37].replace("the", "The"),
    ]
    texts += [
        f"{prose(seed, 30)} {passage} {prose(seed + 1, 30)}" for seed in (200, 300, 400)
    ]
    texts += [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "two words",
        "a\n\na\n \n \na \n",
    ]
    texts += ["x\x00y\x1f\x85\xa0 İ\N{KELVIN SIGN} 🙂🙂 中文"]
    texts += [
        long_text,
        long_text[60_000:70_000],
        "a" * 70_000,
        "7" * 20_000,
        "é" * 49 + "ü" + "é" * 80,
    ]
    texts += [
        "🙂 Write to a.b@mail.example.org_c@d.example, call +1 (555) 010-0199 or see 10.0.0.256 and 1.2.3.4.5.6.7.008",
        "Pay with 4111 1111 1111 1111, never 4111111111111112 or +4000000000000002 or +30569309025904; pwd=x7Gk29fj3kd",
        "ALL RIGHTS RESERVED. cc cc-by, CC BY-SA; the GNU General\nPublic License; all rights reservedé",
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ("web", "web", "Wiki", "books", "émail", None)[doc_id % 6],
        }
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        rows[5],
        rows[6] | {"text": prose(500)},
        rows[7] | {"doc_id": None},
    ]
    rows += [
        {"doc_id": None, "text": prose(501), "source": "web"},
        {"doc_id": None, "text": None, "source": "none"},
    ]
    return [
        row | {"lang": None, "n_chars": row["text"] and len(row["text"]) or None}
        for row in rows
    ]


def write_tables(output_dir: Path, rows: list[dict], labels: list[tuple]) -> str:
    """Write the ``documents`` table (two part files, with conflicting extra columns) and the ``labels`` table."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    column_types |= {
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
        "tags": pa.map_(pa.string(), pa.int64()),
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine") | {"tags": [("a", 1)]}
    documents_table = pa.Table.from_pylist(
        [row | extra_columns for row in rows], pa.schema(column_types)
    )
    (output_dir / "documents.parquet").mkdir()
    for index, part in enumerate((documents_table[:30], documents_table[30:])):
        pq.write_table(part, output_dir / "documents.parquet" / f"part-{index}.parquet")
    labels_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(labels_schema.names, label)) for label in labels], labels_schema
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    base_columns = {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(base_columns | columns))
