"""Licence notice detection using an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

A *token* is a word bigram. A block matches a template if the fraction of the template's tokens it contains meets a
threshold. Blocks are twice as long as the longest template and overlap by half, so every notice falls entirely
within at least one block.

Tokens are sorted by ascending block frequency across the corpus. Three filters then prune candidate pairs with no
false negatives, and the remaining pairs are verified:

* prefix: sets with enough overlap share one of their first few tokens;
* length: a block needs at least as many tokens as the required overlap;
* position: enough tokens must follow the shared one on both sides.

Tokens that appear in no template cannot contribute to an overlap, so they are dropped during the scan and only the
few that remain are shuffled. The templates are a fixed list and are broadcast. Only native column expressions are used.
"""

import string
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from quarterbook.llm.corpus import store, unpack_rows, text_or_empty
from quarterbook.llm.license_templates import PHRASES, TEMPLATES

MIN_CONTAINMENT = 0.8

# A word is a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Detect licences, replacing ``text`` with ``n_words``, ``places``, ``matches``, ``labels`` and ``score``.

    ``places`` holds the zero-based start ``word`` and the ``label`` of each occurrence of ``phrases``. ``matches``
    holds the block's ``first_word``, ``label``, ``template`` index and ``containment`` for each matching block and
    template. ``labels`` is the sorted, distinct labels of both, and ``score`` is the maximum containment, or 0.

    Only ASCII letters are lowercased. Texts with no words get empty results, and duplicate rows are preserved. At
    least one phrase and one template are required, and each template must have at least two words.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    spark = docs.sparkSession
    template_df = _create_template_df(spark, templates).withColumn(
        "tokens", array_distinct(_build_bigrams("words"))
    )
    template_rows = template_df.collect()
    if not all(template.tokens for template in template_rows):
        raise ValueError("a template needs at least two words")
    vocabulary = sorted(
        {token for template in template_rows for token in template.tokens}
    )
    stride = max(len(template.words) for template in template_rows)

    tokenized = docs.select(
        struct("*").dropFields("text").alias("row"),
        _extract_words(text_or_empty()).alias("words"),
    )
    scanned = store(
        tokenized.select(
            "row",
            monotonically_increasing_id().alias("row_no"),
            size("words").cast("long").alias("n_words"),
            _find_phrase_occurrences(
                [
                    (row.label, row.words)
                    for row in _create_template_df(spark, phrases).collect()
                ]
            ).alias("places"),
            _match_vocabulary_tokens(vocabulary).alias("hits"),
        )
    )

    block_index = expr(
        f"explode(sequence(greatest(word DIV {stride} - 1, 0), word DIV {stride})) AS block"
    )
    block_tokens = (
        scanned.select("row_no", inline("hits"))
        .select("row_no", "token", block_index)
        .distinct()
    )
    template_tokens = template_df.select(
        "template", "label", explode("tokens").alias("token")
    )
    pairs = containment_join(store(block_tokens), template_tokens, min_containment)
    match = struct(
        (col("block") * stride).alias("first_word"), "label", "template", "containment"
    )
    matches = pairs.groupBy("row_no").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    joined = scanned.drop("hits").join(matches, "row_no", "left")
    joined = joined.withColumn("matches", coalesce("matches", array()))
    result_cols = {name: col(name) for name in ("n_words", "places", "matches")}
    result_cols["labels"] = sort_array(array_union("places.label", "matches.label"))
    result_cols["score"] = coalesce(array_max("matches.containment"), lit(0.0))
    return unpack_rows(joined, result_cols)


def containment_join(
    blocks: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the block-template pairs whose ``containment`` is at least ``min_containment``.

    Containment is the fraction of the template's tokens found in the block. Each input has one row per distinct
    ``token`` of a set, and its other columns identify the set. ``templates`` must be small enough to broadcast,
    which also bounds the frequency table, as that has at most one row per template token.
    """
    block_keys = blocks.drop("token").columns
    template_keys = templates.drop("token").columns
    relevant_tokens = blocks.join(broadcast(templates), "token", "left_semi")
    frequencies = broadcast(store(relevant_tokens.groupBy("token").count()))

    def collect_by_frequency(
        tokens: DataFrame, group_keys: list[str], how: str, output_col: str
    ) -> DataFrame:
        sort_key = struct(coalesce("count", lit(0)), "token")
        sorted_tokens = sort_array(collect_list(sort_key))["token"]
        return (
            tokens.join(frequencies, "token", how)
            .groupBy(*group_keys)
            .agg(sorted_tokens.alias(output_col))
        )

    min_overlap = ceil(size("wanted") * lit(Decimal(str(min_containment)))).cast("int")
    template_sets = collect_by_frequency(
        templates, template_keys, "left", "wanted"
    ).withColumn("overlap", min_overlap)
    prefix_index = template_sets.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - overlap + 1)) AS (wanted_at, token)",
    )
    probes = collect_by_frequency(blocks, block_keys, "inner", "held").selectExpr(
        "*", "posexplode(held) AS (held_at, token)"
    )

    candidates = (
        probes.join(broadcast(prefix_index), "token")
        .filter("size(held) >= overlap")
        .filter("least(size(held) - held_at, size(wanted) - wanted_at) >= overlap")
        # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
        .filter(
            "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
        )
    )
    verified = candidates.withColumn(
        "shared", size(array_intersect("held", "wanted"))
    ).filter("shared >= overlap")
    return verified.select(
        *block_keys,
        *template_keys,
        (col("shared") / size("wanted")).alias("containment"),
    )


def _extract_words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(LICENSE_WORD_PATTERN), 0)


def _build_bigrams(words_col: str) -> Column:
    return expr(
        f"transform(slice({words_col}, 2, size({words_col})), (word, i) -> concat({words_col}[i], ' ', word))"
    )


def _create_template_df(spark: SparkSession, labeled_texts: LabeledTexts) -> DataFrame:
    """Return one row per labeled text, with its index as ``template``, its ``label`` and its ``words``."""
    labels, texts = (lit(list(column)) for column in zip(*labeled_texts))
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    return indexed.select(
        "template",
        labels[col("template")].alias("label"),
        _extract_words(col("text")).alias("words"),
    )


def _find_start_positions(first_words: set[str]) -> Column:
    """Return the indexes in ``words`` where any of ``first_words`` occurs."""
    indexes = transform(
        "words", lambda word, index: when(word.isin(sorted(first_words)), index)
    )
    return array_compact(indexes)


def _match_vocabulary_tokens(vocabulary: list[str]) -> Column:
    """Return each occurrence of a vocabulary ``token`` in the text, with the index of its first ``word``."""

    def build_token(index: Column) -> Column:
        token = concat(col("words")[index], lit(" "), get("words", index + 1))
        return struct(index.alias("word"), token.alias("token"))

    tokens = transform(
        _find_start_positions({token.partition(" ")[0] for token in vocabulary}),
        build_token,
    )
    return F.filter(tokens, lambda hit: hit["token"].isin(vocabulary))


def _find_phrase_occurrences(phrases: list[tuple[str, list[str]]]) -> Column:
    """Return the start ``word`` index and ``label`` of each phrase occurrence, in text order."""

    def match_phrases_at(index: Column) -> Column:
        label_exprs = (
            when(F.slice("words", index + 1, len(words)) == lit(words), lit(label))
            for label, words in phrases
        )
        labels = array_compact(array(*label_exprs))
        return transform(
            labels, lambda label: struct(index.alias("word"), label.alias("label"))
        )

    return flatten(
        transform(
            _find_start_positions({words[0] for _, words in phrases}), match_phrases_at
        )
    )
