"""Detect benchmark contamination, including copies with changed numbers, names and units.

Benchmark items and documents are normalized to templates and joined on their window hashes. Windows
that match at the same offset form an alignment, which counts only if its slots are consistent: a
value repeated in the item maps to a single value in the document, and distinct values stay distinct.

A fixed-size Bloom filter drops nearly all document windows before the shuffle. It has no false
negatives, so a larger benchmark affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    collect_set,
    count,
    expr,
    flatten,
    isnotnull,
    least,
    lower,
    max_by,
    posexplode,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.batches import HASH_MULTIPLIER, split_batches, window_starts
from yearbook.llm.documents import (
    covered_length,
    document_key,
    stage,
    null_to_empty,
    unique_column_name,
    join_document_results,
)
from yearbook.llm.templates import TokenTemplates

_INT64_LIST = pa.list_(pa.int64())
_ITEM_VARIANT_FIELDS = {"lowered": pa.int32(), "item_id": pa.int64()}
_ITEM_SCHEMA = pa.schema(
    {
        **_ITEM_VARIANT_FIELDS,
        "form": pa.int64(),
        "hashes": _INT64_LIST,
        "item_slots": _INT64_LIST,
    }
)
_WINDOW_SCHEMA = pa.schema(
    {
        "doc_key": pa.binary(),
        "position": pa.int64(),
        "hash": pa.int64(),
        "slots": _INT64_LIST,
    }
)
_BLOOM_ADDRESS_BITS = 27
_BLOOM_NUM_HASHES = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are ``window`` tokens long, and a shorter item forms a single window. Items with fewer
    than ``min_item_tokens`` tokens are too unspecific to match and are skipped. Within an alignment,
    the ratio of distinct values on each side to distinct value pairs must be at least
    ``min_consistency``; 1 requires a one-to-one mapping. Consistent windows must cover at least
    ``min_tokens`` tokens or a ``min_coverage`` fraction of the item. A lowercased copy has no names
    to check, so only ``min_coverage`` applies to it.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_coverage: float = 0.7


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_key`` and ``item_id``, given a benchmark of ids and texts.

    ``coverage`` is the fraction of the item's tokens that matched, and ``changed_slots`` is the
    number of item values replaced in the document. Items that share a template are reported under
    their smallest id, nulls first. Null and empty texts never match, and duplicate rows count once.
    """
    item_windows = _build_item_windows(benchmark, matching)
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )
    texts = docs.select(document_key().alias("doc_key"), null_to_empty().alias("text"))
    hash_windows = partial(_hash_document_windows, widths=widths, known=bloom_filter)
    matched_windows = texts.mapInArrow(
        hash_windows, from_arrow_schema(_WINDOW_SCHEMA)
    ).join(item_windows, "hash")

    group_keys = ["doc_key", "form", "lowered", "item_id", "n_tokens", "width"]
    slot_pairs = expr(
        "filter(arrays_zip(item_slots, slots), pair -> pair.item_slots != 0)"
    )
    alignments = matched_windows.groupBy(
        *group_keys, col("position") - col("item_position")
    ).agg(
        collect_set("item_position").alias("starts"),
        array_distinct(flatten(collect_set(slot_pairs))).alias("pairs"),
    )
    distinct_counts = [
        size(array_distinct(f"pairs.{side}")) for side in ("item_slots", "slots")
    ]
    consistent_alignments = alignments.where(
        least(*distinct_counts) >= matching.min_consistency * size("pairs")
    )
    starts = array_distinct(flatten(collect_set("starts")))
    matches = consistent_alignments.groupBy(*group_keys).agg(
        covered_length(starts, col("width")).alias("covered"),
        expr(
            "max(size(filter(pairs, pair -> pair.item_slots != pair.slots))) AS changed"
        ),
    )
    coverage = col("covered") / col("n_tokens")
    is_long_match = expr(f"lowered = 0 AND covered >= {matching.min_tokens}")
    meets_threshold = is_long_match | (coverage >= matching.min_coverage)
    best_matches = (
        matches.where(meets_threshold)
        .groupBy("doc_key", "item_id")
        .agg(
            F.max(coverage).alias("coverage"),
            max_by("changed", struct(coverage, "changed")).alias("changed_slots"),
        )
    )
    contamination = stage(best_matches)
    bloom_filter.destroy()
    return contamination


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the `find_contamination` columns of the best match.

    The best match has the highest coverage, with ties broken by the smaller ``item_id``. Clean
    documents have nulls in the match columns, and with an empty benchmark all documents are clean.
    Result columns overwrite input columns of the same name.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "changed_slots"))
    summary = (
        find_contamination(docs, benchmark, matching)
        .groupBy("doc_key")
        .agg(
            count("*").alias("n_items"),
            *[
                best_match[name].alias(name)
                for name in ("item_id", "coverage", "changed_slots")
            ],
        )
    )
    return join_document_results(docs, summary).withColumns(
        {"contaminated": isnotnull("n_items"), "n_items": zeroifnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by `find_contamination`, leaving the others unchanged."""
    join_key = unique_column_name(docs, "doc_key")
    contaminated_keys = find_contamination(docs, benchmark, matching).select(
        col("doc_key").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _build_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the windows of the original and lowercased items, deduplicated by ``form``."""
    case_variants = posexplode(array(null_to_empty(), lower(null_to_empty()))).alias(
        "lowered", "text"
    )
    texts = benchmark.select(col("item_id").cast("long"), case_variants)
    forms = texts.mapInArrow(
        partial(_hash_item_forms, matching=matching), from_arrow_schema(_ITEM_SCHEMA)
    )
    first_item = F.min(struct(*_ITEM_VARIANT_FIELDS, "hashes", "item_slots")).alias(
        "item"
    )
    distinct_forms = forms.groupBy("form").agg(first_item)
    width_expr = "size(item.item_slots) - size(item.hashes) + 1"
    window_expr = f"struct(hash, i AS item_position, slice(item.item_slots, i + 1, {width_expr}) item_slots)"
    return stage(
        distinct_forms.selectExpr(
            "form",
            "item.lowered",
            "item.item_id",
            "size(item.item_slots) AS n_tokens",
            f"{width_expr} AS width",
            f"inline(transform(item.hashes, (hash, i) -> {window_expr}))",
        )
    )


def _hash_item_forms(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        templates = TokenTemplates.of(batch["text"])
        rows = []
        variants = batch.select(list(_ITEM_VARIANT_FIELDS)).to_pylist()
        for variant, (start, end) in zip(variants, pairwise(templates.offsets)):
            if end - start < max(matching.min_item_tokens, 1):
                continue
            template = TokenTemplates(
                templates.kinds[start:end], templates.values[start:end], [0]
            )
            hashes = template.window_hashes(min(matching.window, end - start))
            slots = template.slots()
            # Ignore the last slot: in a document, it may extend into the words after the item.
            slots[-1] = 0
            _, first_indices, inverse = np.unique(
                slots, return_index=True, return_inverse=True
            )
            form_hash = (
                xxhash.xxh3_64_intdigest(
                    hashes.tobytes() + first_indices[inverse].tobytes()
                )
                - 2**63
            )
            rows.append(
                {**variant, "form": form_hash, "hashes": hashes, "item_slots": slots}
            )
        yield pa.RecordBatch.from_pylist(rows, _ITEM_SCHEMA)


def _hash_document_windows(
    batches: Iterable[pa.RecordBatch], widths: list[int], known: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows whose hashes pass the broadcast Bloom filter ``known``."""
    for batch in split_batches(batches):
        templates = TokenTemplates.of(batch["text"])
        slots = templates.slots()
        for width in widths:
            hashes = templates.window_hashes(width)
            starts, row_indices = window_starts(templates.offsets, width)
            for hash_index in range(_BLOOM_NUM_HASHES):
                word_index, bit_mask = _locate_bloom_bit(hashes[starts], hash_index)
                is_candidate = known.value[word_index] & bit_mask != 0
                starts = starts[is_candidate]
                row_indices = row_indices[is_candidate]
            slot_values = slots[starts[:, None] + np.arange(width)].ravel()
            window_slots = pa.FixedSizeListArray.from_arrays(slot_values, width).cast(
                _INT64_LIST
            )
            location_columns = [
                batch["doc_key"].take(row_indices),
                starts - templates.offsets[row_indices],
            ]
            yield pa.record_batch(
                [*location_columns, hashes[starts], window_slots], _WINDOW_SCHEMA
            )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes, as an array of 64-bit words.

    Bits are aggregated on the executors, so the driver collects at most one row per word.
    """

    def compute_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hash_index in range(_BLOOM_NUM_HASHES):
                yield pa.record_batch(
                    [*_locate_bloom_bit(batch[0].to_numpy(), hash_index)],
                    ["cell", "bit"],
                )

    bit_masks = item_windows.select("hash").mapInArrow(
        compute_bits, "cell long, bit long"
    )
    nonzero_words = bit_masks.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    bitset = np.zeros(1 << (_BLOOM_ADDRESS_BITS - 6), np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _locate_bloom_bit(
    hashes: np.ndarray, hash_index: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = hashes.view(np.uint64) * np.uint64(
        pow(int(HASH_MULTIPLIER), hash_index, 2**64)
    )
    bit_index = (mixed_hashes >> np.uint64(64 - _BLOOM_ADDRESS_BITS)).view(np.int64)
    return bit_index >> 6, 1 << (bit_index & 63)
