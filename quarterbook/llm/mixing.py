"""Mix data sources to target weights, in blocks with a fixed word count.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. The weights determine each source's target word count, and therefore how many blocks it contributes.
3. Each output shard samples how many of its slots go to each source. The sample is multinomial, conditioned on the
   totals: tickets (one per block to contribute) are drawn without replacement, so even a tiny source meets its target.
4. A source's slots are numbered across shards and mapped to block indexes by a pseudorandom permutation, with a
   new one for each epoch (pass over the source). No block is repeated until every block has been sampled once.
5. Slots and blocks are joined on the block index.

Planning uses only word counts; the texts are joined last. Only native column expressions are used, and every random
choice is a hash of the seed and the data, so results are deterministic across reruns and task retries.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm.corpus import (
    WORD,
    join_by_size,
    join_skewed,
    document_key,
    deduplicate_by_key,
    pack_rows,
    store,
    text_or_empty,
)
from quarterbook.operators.ranking import add_global_rank
from quarterbook.operators.sizing import repartition_across_cores

BLOCK_WORDS = 1024
SHARD_BLOCKS = 8192

_TICKETS_PER_ROW = 256
_SHUFFLE_ROUNDS = 64


class MixPlan(NamedTuple):
    """A sampling plan for mixing ``docs``.

    ``documents`` holds each row's ``key``, ``row_no``, ``size``, ``source_size`` and ``target``. ``passages``
    describes the contents of each ``shard`` and ``slot``: ``n_words`` words of a row starting at ``first_word``,
    placed at ``offset`` in the block and sampled in pass ``epoch`` over their source.
    """

    docs: DataFrame
    documents: DataFrame
    passages: DataFrame

    def taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        totals = self.passages.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "row_no", "left").selectExpr(
            "key.document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "key.source.source",
        )

    def texts(self) -> DataFrame:
        """Return the mix with the schema of ``docs``, one row per document per epoch in which it is sampled.

        Fully sampled documents are unchanged; otherwise the text is trimmed to the sampled words.
        """
        ranges = sort_array(collect_list(struct("first_word", "n_words")))
        doc_epochs = self.passages.groupBy("key", "row_no", "size", "epoch").agg(
            when(F.sum("n_words") < col("size"), ranges).alias("ranges")
        )

        def extract_ranges(words: Column) -> Column:
            parts = transform(
                "ranges",
                lambda part: F.slice(words, part["first_word"] + 1, part["n_words"]),
            )
            return array_join(flatten(parts), "")

        words_with_whitespace = regexp_extract_all(
            "row.text", lit(WORD + r"[\x20\x09-\x0D]*"), 0
        )
        trimmed_row = col("row").withField(
            "text", transform(array(words_with_whitespace), extract_ranges)[0]
        )
        joined = self._with_rows(doc_epochs.select("key", "ranges"))
        output_row = when(col("ranges").isNull(), col("row")).otherwise(trimmed_row)
        return joined.select(inline(array(output_row)))

    def blocks(self) -> DataFrame:
        """Return the mix as ``shard``, ``slot``, ``source`` and ``words``. Only an epoch's last block can be short."""
        placement = struct("shard", "slot", "offset", "first_word", "n_words")
        placements = (
            self.passages.groupBy("key", "row_no")
            .agg(collect_list(placement).alias("places"))
            .drop("row_no")
        )
        tokenized = self._with_rows(placements).withColumn(
            "words", regexp_extract_all("row.text", lit(WORD), 0)
        )
        parts = tokenized.select(
            "key.source.source", "words", inline("places")
        ).selectExpr(
            "shard",
            "slot",
            "source",
            "struct(offset, slice(words, first_word + 1, n_words) AS words) AS part",
        )
        ordered_words = flatten(sort_array(collect_list("part"))["words"])
        return parts.groupBy("shard", "slot", "source").agg(
            ordered_words.alias("words")
        )

    def _with_rows(self, df: DataFrame) -> DataFrame:
        return join_by_size(
            deduplicate_by_key(
                pack_rows(self.docs, _source_document_key()), self.documents
            ),
            store(df),
            "key",
            "inner",
        )


def cycle_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to the sources in round-robin order."""
    return lit([float(weight) for weight in weights])[
        ((col("source_no") - 1) % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_passes: int = 1,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``share`` times the word count of ``docs``, which must have a ``source`` column.

    ``weight`` is an expression over ``source`` and ``source_no``, its one-based rank in code point order; null is a
    separate source and sorts last. Each target is capped at ``max_passes`` times its source's size. The excess is
    redistributed by weight, and if every source is capped the mix is smaller than requested. Each source meets its
    target to the nearest word, and no document is sampled more than ``max_passes`` times.

    Texts with no words, and sources with a null or non-positive weight, contribute nothing. Duplicate rows are
    treated as separate documents.
    """
    if share < 0 or min(max_passes, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and max_passes, block_words and shard_blocks must be positive"
        )
    doc_offsets = _assign_word_offsets(docs, seed)
    sources, num_tickets = _compute_quotas(
        doc_offsets, weight, share, max_passes, block_words
    )
    documents = join_skewed(doc_offsets, sources, "source", "inner").selectExpr(
        "key",
        "row_no",
        "size",
        "source_no",
        "source_size",
        "target",
        "start - origin AS start",
    )
    spanned_blocks = expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    doc_blocks = documents.filter("size > 0").withColumn("block", spanned_blocks)
    slots = _assign_blocks_to_slots(
        _count_slots_per_source(sources, num_tickets, shard_blocks, seed),
        block_words,
        seed,
    )

    block_start = col("block") * block_words
    passage_start = greatest("start", block_start)
    passage_end = least(col("start") + col("size"), block_start + col("length"))
    # Force a sort-merge join: the optimizer estimates the slots from the small sources table and would broadcast them.
    passages = (
        slots.hint("merge")
        .join(doc_blocks, ["source_no", "block"])
        .select(
            *("shard", "slot", "epoch", "key", "row_no", "size"),
            (passage_start - block_start).cast("int").alias("offset"),
            (passage_start - col("start")).cast("int").alias("first_word"),
            (passage_end - passage_start).cast("int").alias("n_words"),
        )
    )
    return MixPlan(docs, documents, passages.filter("n_words > 0"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size and computes each index
    independently. Each round pairs up the indexes, and a hash bit shared by the pair decides whether they swap.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), apply_round
    )


def _source_document_key() -> Column:
    source = struct(col("source").isNull().alias("no_source"), "source")
    return struct(source.alias("source"), document_key().alias("document")).alias("key")


def _assign_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's global ``start`` word offset, ordered by source. Range partitioning splits skewed sources."""
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes = store(
        docs.select(
            _source_document_key(),
            word_count.alias("size"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    sort_keys = [
        "key.source.no_source",
        "key.source.source",
        xxhash64(lit(seed), "key"),
        "key",
        "copy",
    ]
    ranked = add_global_rank(doc_sizes, sort_keys, "row_no", running="size").rows
    return store(
        ranked.selectExpr(
            "key",
            "key.source",
            "row_no",
            "size",
            "bigint(running_total) - size AS start",
        )
    )


def _compute_quotas(
    doc_offsets: DataFrame,
    weight: Column,
    share: float,
    max_passes: int,
    block_words: int,
) -> tuple[DataFrame, int]:
    """Return one row per source with its ``target`` and ticket range, plus the total ticket count."""
    source_sizes = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("origin")
    )
    ranked = add_global_rank(source_sizes, ["source"], "source_no").rows.select(
        struct("*").alias("row"), "source.*", "source_no"
    )
    weighted = ranked.select(
        "row.*", greatest(weight.cast("double"), lit(0.0)).alias("weight")
    )
    weighted = weighted.withColumn("most", col("source_size") * max_passes)

    target = least(
        col("weight") * _solve_words_per_weight(weighted, share),
        col("most").cast("double"),
    )
    quotas = weighted.withColumns(
        {"target": target, "goal": F.round(target).cast("long")}
    ).selectExpr(
        "*",
        f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        f"""IF(goal = 0, 0, goal DIV source_size * blocks + (goal % source_size + {block_words - 1}) DIV {block_words})
            AS tickets""",
    )
    cumulative = add_global_rank(quotas, ["source_no"], running="tickets")
    return store(
        cumulative.rows.selectExpr(
            "*", "bigint(running_total) - tickets AS first_ticket"
        )
    ), int(cumulative.total)


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight that reach the mix size, with each source capped at ``most``."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > col("most")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _count_slots_per_source(
    sources: DataFrame, num_tickets: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``count`` of slots allocated to each source in each ``shard``."""
    quota = struct("source_no", "source_size", "blocks", "goal").alias("quota")
    last_ticket = (col("first_ticket") + col("tickets") - 1).alias("last")
    range_starts = explode(
        sequence("first_ticket", last_ticket, lit(_TICKETS_PER_ROW))
    ).alias("first")
    # Explode in two stages with a repartition between them, so a skewed source's tickets are spread across tasks.
    ticket_ranges = repartition_across_cores(
        sources.filter("tickets > 0").select(quota, last_ticket, range_starts), "first"
    )
    tickets = ticket_ranges.selectExpr(
        "quota",
        f"explode(sequence(first, least(last, first + {_TICKETS_PER_ROW - 1}))) AS ticket",
    )
    permuted = tickets.withColumn(
        "place", permute(col("ticket"), lit(num_tickets), lit(seed))
    )
    return permuted.groupBy(
        "quota", expr(f"place DIV {shard_blocks}").alias("shard")
    ).count()


def _assign_blocks_to_slots(
    slot_counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source ``block`` and the ``length`` in words to read from it."""
    running_count = F.sum("count").over(Window.partitionBy("quota").orderBy("shard"))
    draws = repartition_across_cores(
        slot_counts.withColumn("so_far", running_count), "shard"
    ).selectExpr(
        "shard", "quota.*", "explode(sequence(so_far - count, so_far - 1)) AS draw"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    slots = draws.withColumn("slot", row_number().over(shard_window) - 1).selectExpr(
        "*",
        "draw DIV blocks AS epoch",
        "draw % blocks AS place",
        f"source_size DIV {block_words} AS full_blocks",
        f"least({block_words}, least(source_size, goal - epoch * source_size) - place * {block_words}) AS length",
    )
    # A source's trailing partial block stays last in every epoch, so the word count before any slot is known.
    permuted_block = permute(
        col("place"), col("full_blocks"), xxhash64(lit(seed), "source_no", "epoch")
    )
    block = when(col("place") < col("full_blocks"), permuted_block).otherwise(
        col("place")
    )
    return slots.select(
        "shard", "slot", "source_no", "epoch", "length", block.alias("block")
    )
