"""Weighted mixing of data sources in fixed-length word blocks, using only DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into numbered blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot is mapped to a block through a per-epoch pseudorandom permutation of its block numbers.
4. Slots and blocks are joined on the block number.

Planning uses word counts; text is shuffled only to build the output. Large sources are spread across buckets and blocks
to avoid skew, and only the table with one row per source goes through an unpartitioned window. All randomness is
hash-based, so results are deterministic across reruns and task retries.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.tables import (
    COPIES_AT_ONCE,
    with_copy_number,
    row_key,
    deduplicate_by_key,
)
from tickloom.operators.keyed import materialize_lookup
from tickloom.workspace import materialize

# Matches a word and its trailing whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# Word offsets use a two-level prefix sum: within buckets of about this many documents, then across buckets.
DOCUMENTS_PER_BUCKET = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in `corpus`.

    `placed` has one row per input row, with its `key`, its `copy_no` among duplicates and the `position` of its first
    word within its source. Each row of `pieces` maps a span of an input row (`length` words from word `start`) to an
    `offset` in the block at (`shard`, `slot`), for a given `epoch` of its source.
    """

    corpus: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        sampled_counts = self.pieces.groupBy("key", "position").agg(
            F.sum("length").alias("taken")
        )
        return self.placed.join(sampled_counts, ["key", "position"], "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "key.source",
        )

    def blocks(self) -> DataFrame:
        """Return each block's `shard` and `slot` (its training order), `source` and space-joined words as `text`."""
        span_sql = r"regexp_replace(array_join(slice(words, p.start + 1, p.length), ' '), r'[\x20\x09-\x0D]+', ' ')"
        return (
            self._with_rows("shard", "slot", "offset")
            .withColumn("words", regexp_extract_all("row.text", lit(_WORD_PATTERN), 0))
            .withColumn(
                "excerpts",
                expr(
                    f"transform(pieces, p -> (p.shard, p.slot, p.offset, {span_sql} AS text))"
                ),
            )
            .filter("size(words) > 0")
            .select("row.source", inline("excerpts"))
            .groupBy("shard", "slot", "source")
            .agg(
                expr(
                    "array_join(array_sort(collect_list((offset, rtrim(text) AS text))).text, ' ') AS text"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with `text` reduced to the sampled words.

        Fully sampled texts are returned unchanged. Only a source's final, partial epoch can produce partial texts.
        """
        words_sql = f"regexp_extract_all(row.text, r'{_WORD_PATTERN}', 0)"
        spans_sql = "words -> array_join(flatten(transform(pieces, p -> slice(words, p.start + 1, p.length))), '')"
        text_sql = (
            "IF(aggregate(pieces, 0L, (n, p) -> n + p.length) = pieces[0].size, row.text, "
            f"transform(array({words_sql}), {spans_sql})[0])"
        )
        return (
            self._with_rows("size")
            .select(col("row").withField("text", expr(text_sql)).alias("row"))
            .select("row.*")
        )

    def _with_rows(self, *extra_cols: str) -> DataFrame:
        """Join each input `row` to its `pieces` per epoch, salting the join key for heavily duplicated rows."""
        pieces = array_sort(collect_list(struct("start", "length", *extra_cols))).alias(
            "pieces"
        )
        epoch_pieces = self.pieces.groupBy("key", "copy_no", "epoch").agg(pieces)
        rows = deduplicate_by_key(self.corpus, row_key("source"))
        if self.placed.filter(col("copy_no") >= COPIES_AT_ONCE).isEmpty():
            return rows.join(epoch_pieces, "key")
        salt = expr(f"copy_no div {COPIES_AT_ONCE} AS lot")
        return rows.join(self.placed.select("key", salt).distinct(), "key").join(
            epoch_pieces.select("*", salt), ["key", "lot"]
        )


def cyclic_weights(*weights: float) -> Column:
    """Build a `weight` column for `plan_mix` that cycles through `weights` in source order."""
    return lit(list(weights))[col("source_no") % len(weights)]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    sampling_ratio: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 1024,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `sampling_ratio` times the word count of `documents`, using each word at most `max_epochs` times.

    `weight` is evaluated per source and may reference `source`, `source_size` and `source_no` (the zero-based source
    index in code point order, nulls last). A source's target is capped at `max_epochs` times its size, and the excess
    is redistributed to the others by weight. Each source contributes exactly its target, rounded to a whole word.

    The plan depends only on `doc_id`, `source` and `text`. Null is treated as a regular source and a null weight as 0.
    Null, empty and blank texts have size 0 and are never sampled. Long texts span multiple blocks of `block_size`
    words. Duplicate rows and rows with null or duplicate ids are counted separately. Empty input yields an empty mix.
    """
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    doc_sizes = materialize(
        with_copy_number(
            documents.select(row_key("source").alias("key"), size.alias("size"))
        )
    )
    sources = materialize_lookup(
        _with_quotas(
            _compute_source_targets(doc_sizes, weight, sampling_ratio, max_epochs),
            block_size,
        )
    )
    doc_offsets = materialize(_assign_word_offsets(doc_sizes, sources, seed))
    slots = _assign_blocks_to_slots(
        _assign_slots_to_sources(sources, blocks_per_shard, seed).join(
            sources, "source_no"
        ),
        block_size,
        seed,
    )
    spanned_blocks = (
        f"sequence(position div {block_size}, (position + size - 1) div {block_size})"
    )
    pieces = (
        doc_offsets.filter("size > 0")
        .selectExpr(
            "key",
            "copy_no",
            "source_no",
            "position",
            "size",
            f"explode({spanned_blocks}) AS block",
        )
        .join(slots, ["source_no", "block"])
        .withColumn("first", expr(f"greatest(position, block * {block_size})"))
        .selectExpr(
            *("shard", "slot", "epoch", "block", "key", "copy_no", "position", "size"),
            f"first - block * {block_size} AS offset",
            "int(first - position) AS start",
            f"int(least(position + size, block * {block_size} + block_length) - first) AS length",
        )
        .filter("length > 0")
    )
    return MixPlan(documents, doc_offsets, pieces)


def _exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, sampling_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of cap / weight, so redistributing the excess needs no iteration: the number of words per
    unit of weight is the maximum of remaining words / remaining weight over all prefixes of capped sources.
    """
    saturation_window = Window.orderBy(try_divide("cap", "weight"), "source_no")
    global_window = Window.partitionBy()
    remaining_words = sampling_ratio * F.sum("source_size").over(
        global_window
    ) - _exclusive_prefix_sum("cap", saturation_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_prefix_sum(
        "weight", saturation_window
    )
    return (
        doc_sizes.groupBy("key.source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_documents"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", expr(f"IF(weight > 0, {max_epochs} * source_size, 0)"))
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(global_window))
        )
        .select("source", "source_no", "source_size", "n_documents", "target")
    )


def _with_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's word quota, its slot `quota` and the start offset of its range among all slots."""
    slot_count_sql = (
        f"quota_words div source_size * ceil(source_size / {block_size}) "
        f"+ ceil(quota_words % source_size / {block_size})"
    )
    return (
        sources.withColumn("quota_words", F.round("target").cast("bigint"))
        .withColumn("quota", expr(f"IF(source_size > 0, {slot_count_sql}, 0)"))
        .withColumn(
            "first_ticket", _exclusive_prefix_sum("quota", Window.orderBy("source_no"))
        )
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add `position`, the offset of each row's first word within its source."""
    bucket_keys = ["source_no", "bucket"]
    bucketed_df = (
        doc_sizes.join(sources, col("key.source").eqNullSafe(col("source")))
        .withColumn("luck", xxhash64(lit(seed), "key", "copy_no"))
        .withColumn(
            "bucket", expr(f"pmod(luck, ceil(n_documents / {DOCUMENTS_PER_BUCKET}))")
        )
    )
    bucket_starts = (
        bucketed_df.groupBy(bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            _exclusive_prefix_sum(
                "size", Window.partitionBy("source_no").orderBy("bucket")
            ).alias("bucket_start"),
        )
    )
    return (
        bucketed_df.withColumn(
            "within",
            _exclusive_prefix_sum(
                "size", Window.partitionBy(bucket_keys).orderBy("luck", "key")
            ),
        )
        .join(bucket_starts, bucket_keys)
        .selectExpr(
            "key",
            "copy_no",
            "size",
            "source_no",
            "source_size",
            "target",
            "bucket_start + within AS position",
        )
    )


def _assign_slots_to_sources(
    sources: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return one row per slot with its `shard`, `source_no` and per-source sample index (`draw`).

    Each slot samples a uniform `ticket` in [0, n_slots), and each source owns a ticket range the size of its quota, so
    per-shard counts are multinomial. To keep quotas exact, samples over quota are dropped, which shortens the last
    shards, and any shortfall is filled in extra trailing shards.
    """
    n_sources, n_slots = sources.selectExpr(
        "greatest(count(*), 1)", "greatest(sum(quota), 1)"
    ).first()
    # Bin the tickets so the ticket-to-source range join runs as an equi-join; few sources overlap each bin.
    bin_size = math.ceil(n_slots / n_sources)
    active_sources = sources.filter("quota > 0").select(
        "source_no", "first_ticket", "quota"
    )
    source_bins = active_sources.withColumn(
        "cell",
        expr(
            f"explode(sequence(first_ticket div {bin_size}, (first_ticket + quota - 1) div {bin_size}))"
        ),
    )
    counts = materialize(
        sources.sparkSession.range(n_slots)
        .selectExpr(
            f"id div {blocks_per_shard} AS shard",
            f"pmod(xxhash64({seed}, id), {n_slots}) AS ticket",
        )
        .join(
            source_bins,
            expr(
                f"ticket div {bin_size} = cell AND ticket >= first_ticket AND ticket < first_ticket + quota"
            ),
        )
        .groupBy("shard", "source_no", "quota")
        .agg(count("*").alias("n"))
        .withColumn(
            "earlier",
            _exclusive_prefix_sum(
                "n", Window.partitionBy("source_no").orderBy("shard")
            ),
        )
    )
    # Each count explodes into many rows to permute, so repartition explicitly to stop AQE coalescing small partitions.
    sampled_slots = (
        counts.filter("earlier < quota")
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "shard", "source_no"
        )
        .selectExpr(
            "shard",
            "source_no",
            "explode(sequence(earlier, least(earlier + n, quota) - 1)) AS draw",
        )
    )
    trailing_shard = f"{math.ceil(n_slots / blocks_per_shard)} + (draw - n) div ceil(quota * {blocks_per_shard} / {n_slots})"
    shortfall_slots = (
        active_sources.join(
            counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left"
        )
        .fillna(0, "n")
        .filter("n < quota")
        .withColumn("draw", expr("explode(sequence(n, quota - 1))"))
        .selectExpr(f"{trailing_shard} AS shard", "source_no", "draw")
    )
    return sampled_slots.unionByName(shortfall_slots)


def permute_index(
    index: Column, size: Column, key: Column, n_rounds: int = 64
) -> Column:
    """Map `index` through a keyed permutation of [0, `size`) (swap-or-not; Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - current, size)
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    round_keys = transform(
        sequence(lit(1), lit(n_rounds)), lambda round_no: xxhash64(key, round_no)
    )
    return aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _assign_blocks_to_slots(slots: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a `block` to each slot.

    A source's partial block comes last in each epoch, and its final sampled block is truncated to the word quota.
    """
    n_full_blocks = expr(f"source_size div {block_size}")
    permuted_block = permute_index(
        col("turn"), n_full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    draw_keys = ["source_no", "draw"]
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), *draw_keys), *draw_keys
    )
    return (
        slots.withColumn("epoch", expr(f"draw div ceil(source_size / {block_size})"))
        .withColumn("turn", expr(f"draw % ceil(source_size / {block_size})"))
        .withColumn(
            "epoch_words", expr("least(source_size, quota_words - epoch * source_size)")
        )
        .select(
            *("shard", "source_no", "epoch"),
            (row_number().over(shard_window) - 1).alias("slot"),
            when(col("turn") < n_full_blocks, permuted_block)
            .otherwise(col("turn"))
            .alias("block"),
            expr(
                f"least({block_size}, epoch_words - turn * {block_size}) AS block_length"
            ),
        )
    )
