"""Test each corpus query against a reference implementation on edge-case documents, and on empty input.

The documents include nulls in every column, empty and very long texts, ties, duplicate rows and IDs, and extra
columns whose names collide with the operators' internal columns.
"""

import math
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import duckdb
import pytest
import xxhash

from quarterbook.llm import queries
from quarterbook.llm.__main__ import main
from quarterbook.llm.license_templates import PHRASES
from quarterbook.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm import brute_force as plain
from tests.support import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.repeated_passages: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.class_model_scores: (
        "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double"
    ),
    queries.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.personal_data_spans: (
        "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.quality_votes: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.license_notices: (
        "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,score:double"
    ),
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.near_copies: "fingerprint:string,component_id:bigint",
    queries.exact_copies: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
}


@pytest.fixture(scope="module")
def started(spark, odd_dir, no_documents_dir):
    """Yield schema and row futures per query and dataset. Queries run concurrently as each leaves most cores idle."""

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return df.schema, df.collect()

    pool = ThreadPoolExecutor(max_workers=4)
    data_dirs = odd_dir, no_documents_dir
    yield {
        (query, data_dir): pool.submit(run_query, query, data_dir)
        for data_dir in data_dirs
        for query in EXPECTED_SCHEMAS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, odd_dir):
    return lambda query: started[query, odd_dir].result()[1]


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_personal_data_spans(result, odd_rows):
    def compute_expected(text):
        spans = plain.find_high_confidence_spans(text)
        counts = Counter(pii_type for pii_type, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return *(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ), plain.sha256(serialized)

    rows = result(queries.personal_data_spans)
    assert_same_rows(
        [row[:6] for row in rows],
        [(row["doc_id"], *compute_expected(row["text"])) for row in odd_rows],
    )
    pii_types = {
        row.doc_id: [span.partition(":")[0] for span in row.spans.split(",")]
        for row in rows
        if row.spans
    }
    assert pii_types == {
        69: ["email", "email", "phone", "ip", "ip"],
        70: ["card", "card", "phone", "card", "secret"],
    }


def test_quality_votes(result, odd_rows):
    rows = result(queries.quality_votes)
    expected = [
        (row["doc_id"], *plain.quality_signals(row["text"])) for row in odd_rows
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert {row.doc_id for row in rows if row.kept} & set(range(48)) == set(range(40))


def test_class_model_scores(result, odd_rows):
    train_texts = (row["text"] for row in odd_rows if not in_fold(row["doc_id"], 7, 2))
    counts = Counter(token for text in train_texts for token in plain.tokens(text))
    expected = [
        (
            row["doc_id"],
            in_fold(row["doc_id"], 7, 2),
            *plain.unigram_stats(row["text"], counts),
        )
        for row in odd_rows
    ]
    rows = result(queries.class_model_scores)
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_bpe_round_trip(result, odd_rows, tokenizer):
    def compute_expected(text):
        token_ids = tokenizer.encode_ordinary(text)
        return (
            len(token_ids),
            plain.sha256(",".join(map(str, token_ids))),
            plain.sha256(text),
        )

    assert_same_rows(
        result(queries.bpe_round_trip),
        [(row["doc_id"], *compute_expected(row["text"] or "")) for row in odd_rows],
    )


def test_repeated_passages(result, odd_rows):
    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is None,
            doc_id or 0,
            (xxhash.xxh64_intdigest(text, 42) + 2**63) % 2**64,
        )

    all_docs = [(row["doc_id"], (row["text"] or "").encode()) for row in odd_rows]
    distinct_docs = sorted(set(all_docs), key=sort_key)
    ranges = dict(
        zip(
            distinct_docs,
            plain.removed_ranges([text for _, text in distinct_docs], 100),
        )
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(ranges[doc_id, text]),
            plain.sha256(deduplicated),
        )
        for doc_id, text in all_docs
        for deduplicated in [plain.remove_ranges(text, ranges[doc_id, text])]
    ]
    assert_same_rows(result(queries.repeated_passages), expected)


def test_license_notices(result, odd_rows):
    def compute_expected(text):
        words = plain.tokenize_license_text(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        return (
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted({label for _, label in matches})),
        )

    rows = result(queries.license_notices)
    assert_same_rows(
        [row[:6] for row in rows],
        [(row["doc_id"], *compute_expected(row["text"])) for row in odd_rows],
    )
    assert {(row.labels, row.score) for row in rows} == {
        ("", 0),
        ("cc-by,cc-by-sa,gpl,reserved", 1),
    }


def test_quality_scores(result, odd_rows):
    rows = result(queries.quality_scores)
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["doc_id"], in_fold(row["doc_id"], 5, 0)) for row in odd_rows],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scores[1] == scores[48] == scores[49] and scores[56] == scores[58] == scores[59]
    )


def test_near_duplicates(result, odd_rows):
    fingerprints = [(row["doc_id"], plain.fingerprint(row["text"])) for row in odd_rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = plain.connected_components(
        distinct_fingerprints, plain.near_duplicate_pairs(distinct_fingerprints, 3)
    )
    ids_by_component = defaultdict(list)
    for doc_id, value in fingerprints:
        ids_by_component[components[value]].append(doc_id)
    expected = [
        (doc_id, f"{value:016x}", min(set(ids) - {None}, default=None), len(ids))
        for doc_id, value in fingerprints
        for ids in [ids_by_component[components[value]]]
    ]
    assert_same_rows(result(queries.near_copies), expected)


def test_source_mix(result, odd_rows):
    sizes = Counter()
    for row in odd_rows:
        sizes[row["source"]] += len(plain.words(row["text"]))
    targets = plain.mix_targets(sizes, (5, 2, 1), Fraction(3, 2), 2)
    expected = [
        (
            row["doc_id"],
            len(plain.words(row["text"])),
            sizes[row["source"]],
            float(targets[row["source"]]),
        )
        for row in odd_rows
    ]
    rows = result(queries.source_mix)
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )


def test_exact_duplicates(result, odd_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS SELECT doc_id, text FROM '{odd_dir}/documents.parquet/*.parquet'"
    )
    assert_same_rows(
        result(queries.exact_copies), connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    )


def test_cli_publishes_query_result(spark, result, odd_dir, tmp_path, capsys):
    main(["quality_votes", odd_dir, str(tmp_path)], spark)
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.split()[-1]),
        result(queries.quality_votes),
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_same_schema(
    started, odd_dir, no_documents_dir, query
):
    schema, rows = started[query, no_documents_dir].result()
    assert rows == []
    assert schema.simpleString() == started[query, odd_dir].result()[0].simpleString()
    assert schema.simpleString().startswith(
        f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}"
    )
