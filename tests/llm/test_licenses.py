"""Test the containment join against an all-pairs comparison, and the license scan on synthetic notices."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from quarterbook.llm import licenses
from tests.llm.made_corpus import documents, prose
from tests.support import assert_same_rows


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)

    def make_token_sets(count: int, max_size: int) -> list[set[int]]:
        return [
            {int(rng.expovariate(0.15)) for _ in range(rng.randint(1, max_size))}
            for _ in range(count)
        ]

    def make_tokens_df(id_column: str, token_sets: list[set[int]]):
        rows = [
            {id_column: set_id, "token": token}
            for set_id, tokens in enumerate(token_sets)
            for token in tokens
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    blocks = make_token_sets(300, 30)
    templates = [*make_token_sets(25, 15), set(range(10)), {1, 2, 999}]
    expected = [
        (
            block_id,
            template_id,
            len(block_tokens & template_tokens) / len(template_tokens),
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
        if len(block_tokens & template_tokens)
        >= Fraction(threshold) * len(template_tokens)
    ]
    result_df = licenses.containment_join(
        make_tokens_df("block", blocks),
        make_tokens_df("template", templates),
        float(threshold),
    )
    assert_same_rows(result_df, expected)


def test_scan_detects_edited_notice_at_any_offset_and_ignores_scrambled_notice(spark):
    notice = (
        "PERMISSION is hereby granted, free of charge, to any company obtaining a copy of this software and\n"
        '# associated documentation files (the "Software"), to deal in the Software without restriction'
    )
    positives = [
        f"{prose(offset, offset)} {notice} {prose(0, 50)}" for offset in range(70)
    ]
    negatives = [" ".join(sorted(notice.split())), notice[:90], prose(1), None]
    result_df = licenses.scan_licenses(
        documents(
            spark,
            positives + negatives,
            labels=positives + negatives,
            words=positives + negatives,
        )
    )
    labels = [row.labels for row in sorted(result_df.collect())]
    assert labels == [["mit"]] * len(positives) + [[]] * len(negatives)
