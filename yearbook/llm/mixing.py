"""Mix sources according to target weights, producing shuffled shards of fixed-size word blocks.

Each source's documents are concatenated in seeded order into a stream, which is split into blocks.
A source is sampled for a number of full epochs plus one partial epoch, so it meets its target word
count exactly. A splitting tree allocates the resulting block quotas to the shards; each shard reads
its own range of each source's permuted blocks and shuffles them locally. Planning uses only word
counts, and the text is joined in at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.documents import (
    WORD_PATTERN,
    document_key,
    let,
    deduplicate_by_document_key,
    stage,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    with_text,
    word_count,
)
from yearbook.llm.splitting_tree import permute_indices, iter_shard_quotas
from yearbook.operators.balance import get_shuffle_partitions
from yearbook.sources.literals import literal_table

# Sources are listed in the mix config, and one row per source is collected and broadcast.
MAX_SOURCES = 100_000
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "position", "stream", "epoch", "block", "block_end"], pa.int64()
    )
)

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a
    callable that computes the weights from the source names sorted by code point, nulls last. The
    mix targets ``share`` times the corpus word count, and each source contributes at most
    ``max_epochs`` times its own word count.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: float = 3
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each row's stream offset (``layout``) and shard assignments (``pieces``)."""

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        join_keys = ["stream", "start", "size"]
        words_taken = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(words_taken, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the mixed corpus, with each shard in one partition and sorted in reading order.

        Each row has its document's columns, with ``text`` sliced to ``n_words`` words starting at
        ``first_word``. ``shard``, ``position`` and ``offset`` give its shard, its block's position
        in that shard and its offset in that block. ``epoch`` is the epoch it was sampled in.
        """
        key_col = unique_column_name(self.docs, "doc_key")
        pieces_col = unique_column_name(self.docs, "pieces")
        piece_struct = struct(
            "source", "shard", "position", "offset", "epoch", "first_word", "n_words"
        )
        pieces_by_doc = self.pieces.groupBy(
            col("doc_key").alias(key_col), "stream", "start"
        ).agg(collect_list(piece_struct).alias(pieces_col))

        def add_text_to_pieces(doc_words: Column) -> Column:
            def add_text(piece: Column) -> Column:
                piece_words = F.slice(doc_words, piece.first_word + 1, piece.n_words)
                return piece.withField("text", array_join(piece_words, ""))

            return transform(pieces_col, add_text)

        joined = deduplicate_by_document_key(self.docs, key_col).join(
            pieces_by_doc.select(key_col, pieces_col), key_col
        )
        words_with_whitespace = regexp_extract_all(
            null_to_empty(), lit(rf"{WORD_PATTERN}\s*"), 0
        )
        exploded = joined.withColumn(
            pieces_col, explode(let(words_with_whitespace, add_text_to_pieces))
        )
        mixed = with_text(
            with_struct_fields(exploded, col(pieces_col)).drop(key_col, pieces_col),
            col("text"),
        )
        return mixed.repartition("shard").sortWithinPartitions(
            "shard", "position", "offset"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents by their ``source``; the plan depends only on the rows and config.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and are never
    sampled. Duplicate rows count separately, a long text spans as many blocks as it needs, and an
    empty input gives an empty mix. Output columns overwrite input columns with the same names.
    """
    spark = docs.sparkSession
    doc_sizes = stage(
        docs.select(
            document_key().alias("doc_key"),
            "doc_id",
            "source",
            word_count(null_to_empty()).alias("size"),
        )
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    weights = config.weights
    weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, weights, config.share, config.max_epochs)
    sources = literal_table(
        spark,
        zip(range(len(names)), names, sizes, map(float, targets)),
        "stream long, name string, source_size long, target double",
    )
    joined = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    layout = stage(_add_stream_offsets(joined, config.seed))

    streams = [
        _SourceStream(size, round(target), config.block_words)
        for size, target in zip(sizes, targets)
    ]
    shards = -(-sum(stream.quota for stream in streams) // config.shard_blocks)
    assign_blocks = partial(
        _assign_blocks_to_shards, streams=streams, shards=shards, seed=config.seed
    )
    blocks = spark.range(shards).mapInArrow(
        assign_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return MixPlan(
        docs, layout, _join_documents_to_blocks(layout, blocks, config.block_words)
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if len(weights) != len(sizes) or min([*weights, share, max_epochs]) < 0:
        raise ValueError("every source needs one weight, and no amount may be negative")
    weights = list(map(Fraction, weights))
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            remaining_words * weights[i] / remaining_weight,
            Fraction(max_epochs) * sizes[i],
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


@dataclass(frozen=True)
class _SourceStream:
    """A source of ``size`` words from which ``taken`` words are sampled across all epochs."""

    size: int
    taken: int
    block_words: int

    def blocks_for(self, n_words: int) -> int:
        return -(-n_words // self.block_words)

    @property
    def quota(self) -> int:
        full_epochs, remainder = divmod(self.taken, max(self.size, 1))
        return full_epochs * self.blocks_for(self.size) + self.blocks_for(remainder)

    def draw(self, sample_indices: np.ndarray, seed: Sequence[int]) -> Iterator[tuple]:
        """Yield ``(epoch, blocks, block_ends)`` for the indices, permuting each epoch separately."""
        epochs, indices_in_epoch = np.divmod(sample_indices, self.blocks_for(self.size))
        for epoch in np.unique(epochs).tolist():
            epoch_words = min(self.size, self.taken - epoch * self.size)
            blocks = permute_indices(
                indices_in_epoch[epochs == epoch],
                self.blocks_for(epoch_words),
                [*seed, epoch],
            )
            yield epoch, blocks, np.minimum(
                (blocks + 1) * self.block_words, epoch_words
            )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    rows = totals.orderBy(asc_nulls_last("source")).head(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return [name for name, _ in rows], [size for _, size in rows]


def _add_stream_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each row's word offset within its source when ordered by a seeded hash.

    Each source is bucketed by hash range, so only the bucket totals go through a single task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_hash = xxhash64(lit(seed), "doc_key")
    bucketed = df.withColumn(
        "range", shiftright(sort_hash, 62 - num_partitions.bit_length())
    )
    totals = bucketed.groupBy("stream", "range").agg(F.sum("size").alias("size"))

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets = totals.withColumn(
        "base", exclusive_prefix_sum(Window.partitionBy("stream").orderBy("range"))
    )
    offset_in_bucket = exclusive_prefix_sum(
        Window.partitionBy("stream", "range").orderBy(sort_hash, "doc_key")
    )
    joined = bucketed.join(bucket_offsets.drop("size"), ["stream", "range"])
    return joined.select(*df.columns, (col("base") + offset_in_bucket).alias("start"))


def _assign_blocks_to_shards(
    batches: Iterable[pa.RecordBatch],
    streams: list[_SourceStream],
    shards: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    quotas = np.array([stream.quota for stream in streams], np.int64)
    for batch in batches:
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, offsets, counts in iter_shard_quotas(
            quotas, shards, shard_range, seed
        ):
            sampled_blocks = [
                np.broadcast_arrays(i, *blocks)
                for i in np.flatnonzero(counts).tolist()
                for blocks in streams[i].draw(
                    offsets[i] + np.arange(counts[i]), [seed, i]
                )
            ]
            positions = np.random.default_rng([seed, shard, shard + 1]).permutation(
                counts.sum()
            )
            yield pa.record_batch(
                [np.full_like(positions, shard), positions, *np.hstack(sampled_blocks)],
                _BLOCK_SCHEMA,
            )


def _join_documents_to_blocks(
    layout: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per overlap between a document and a sampled block."""
    block_ids_expr = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    piece_start_expr = f"greatest(start, block * {block_words})"
    overlaps = layout.where("size > 0").withColumn(
        "block", explode(expr(block_ids_expr))
    )
    # Force a sort-merge join: Spark estimates the blocks at one row per shard and might
    # broadcast them.
    pieces = overlaps.join(blocks.hint("merge"), ["stream", "block"]).selectExpr(
        *[
            "doc_key",
            "doc_id",
            "source",
            "stream",
            "start",
            "size",
            "shard",
            "position",
            "epoch",
        ],
        f"int({piece_start_expr} % {block_words}) AS offset",
        f"int({piece_start_expr} - start) AS first_word",
        f"int(least(start + size, block_end) - {piece_start_expr}) AS n_words",
    )
    return pieces.where("n_words > 0")
