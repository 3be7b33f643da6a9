"""Group near-duplicate documents using 64-bit SimHash fingerprints and deletion variants.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. They therefore share a variant of that segment in which the bit
is a wildcard, and an equi-join on the variants finds them. Fingerprints are deduplicated first, and
oversized buckets are re-indexed on their remaining bits, so no bucket is truncated and no large
bucket needs an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, struct

from yearbook.llm.batches import as_bytes, iter_text_slices
from yearbook.llm.documents import (
    document_key,
    deduplicate_by_document_key,
    stage,
    null_to_empty,
    unique_column_name,
)
from yearbook.operators.balance import add_group_aggregate
from yearbook.operators.components import connected_components
from yearbook.sources.literals import literal_map

_SEED = 42
_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 16
_LINKS_PER_TASK = 1_000_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a long.

    A bit is set if it is set in the XXH64 hashes of more than half of the word shingles, including
    duplicates, so a tie gives 0. Only A-Z are lowercased. A text shorter than ``shingle_words``
    words is treated as a single shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded_texts = (
            text for rows in iter_text_slices(texts) for text in as_bytes(texts[rows])
        )
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded_texts],
            pa.int64(),
        )

    return simhash_udf(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``leads`` for each row.

    A group is a connected component of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is its smallest ID, and is null only if all its IDs are null. ``leads`` marks
    its representative, the document with the smallest key. Null, empty and blank texts share
    fingerprint 0, which is matched like any other. Duplicate rows get identical results, other
    columns are ignored, and an empty input gives an empty result.
    """
    fingerprint_col = fingerprint(null_to_empty(), shingle_words).alias("fingerprint")
    rows = stage(
        docs.select(document_key().alias("doc_key"), "doc_id", fingerprint_col)
    )
    first_doc = F.min(struct("doc_key", "doc_id")).alias("first")
    distinct_fingerprints = stage(rows.groupBy("fingerprint").agg(first_doc))
    links = _contract_edges(
        stage(find_similar_pairs(distinct_fingerprints, max_distance))
    )
    components = connected_components(links, "low", "high")
    grouped = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
    with_representative = add_group_aggregate(
        grouped, ["component"], F.min("first").alias("leader"), ["fingerprint"]
    )
    return rows.join(
        with_representative.select("fingerprint", "leader"), "fingerprint"
    ).select(
        *rows.columns,
        col("leader.doc_id").alias("component_id"),
        (col("leader.doc_key") == col("doc_key")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the representative, of each group from `find_near_duplicate_groups`."""
    key_col = unique_column_name(docs, "doc_key")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = (
        groups.filter("leads").select(col("doc_key").alias(key_col)).distinct()
    )
    return (
        deduplicate_by_document_key(docs, key_col)
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def find_similar_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear more than once. Buckets of up to ``max_bucket_size`` rows are self-joined and
    verified. Members of a larger bucket agree on one segment, and a matching pair's remaining bits
    are still within the distance, so those bits are split again in the same way.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    pending = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS signature", "0L AS wild", f"{_ALL_BITS}L AS uncut"
    )
    remaining_masks, pair_dfs = [_ALL_BITS], []
    while remaining_masks:
        members = _drop_singleton_buckets(
            _explode_variants(pending, remaining_masks, segments=max_distance // 2 + 1)
        )
        needs_split = (col("size") > max_bucket_size) & (col("uncut") != 0)
        pair_dfs.append(
            _verify_candidate_pairs(members.filter(~needs_split), max_distance)
        )
        pending = members.filter(needs_split)
        remaining_masks = [
            row.uncut for row in pending.select("uncut").distinct().collect()
        ]
    return reduce(DataFrame.union, pair_dfs)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _explode_variants(
    rows: DataFrame, remaining_masks: Iterable[int], segments: int
) -> DataFrame:
    """Emit a row with a ``signature`` for each wildcard bit in each segment of the ``uncut`` bits."""
    variants_by_mask = {
        mask: list(_iter_variant_masks(mask, segments)) for mask in remaining_masks
    }
    variant_lookup = literal_map(
        variants_by_mask, "long", "array<struct<kept: long, wild: long, rest: long>>"
    )
    return rows.withColumn("cut", explode(variant_lookup[col("uncut")])).selectExpr(
        "fingerprint",
        "xxhash64(signature, cut.rest, cut.kept, fingerprint & cut.kept) AS signature",
        "wild | cut.wild AS wild",
        "cut.rest AS uncut",
    )


def _iter_variant_masks(remaining_mask: int, segments: int) -> Iterator[dict[str, int]]:
    """Yield masks for each variant's fixed (``kept``), wildcard and remaining (``rest``) bits.

    Identical segments share all their variants. To avoid duplicate pairs they are matched only on
    the first variant; on the others, a pair must differ in the ``wild`` bit.
    """
    bits = np.int64(1) << np.arange(64)
    for segment in np.array_split(bits[bits & remaining_mask != 0], segments):
        segment_mask = int(np.bitwise_or.reduce(segment))
        for i, wildcard in enumerate(segment.tolist()):
            yield {
                "kept": segment_mask ^ wildcard,
                "wild": wildcard if i else 0,
                "rest": remaining_mask ^ segment_mask,
            }


def _drop_singleton_buckets(variants: DataFrame) -> DataFrame:
    """Keep the variants whose bucket can produce a pair, and add the bucket ``size``."""
    buckets = variants.groupBy("signature").agg(
        expr("count(*) AS size"),
        expr(
            "bit_or(fingerprint & wild) & bit_or(~fingerprint & wild) = max(wild) AS differs"
        ),
    )
    candidate_buckets = stage(buckets.filter("size > 1 AND differs").drop("differs"))
    # Force a sort-merge join: Spark estimates the variants at the size of the fingerprints and
    # might broadcast them.
    return stage(variants.hint("merge").join(candidate_buckets, "signature"))


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    low = members.selectExpr("signature", "wild", "fingerprint AS low")
    high = members.selectExpr("signature", "fingerprint AS high")
    match_condition = f"low < high AND (low ^ high) & wild = wild AND bit_count(low ^ high) <= {max_distance}"
    return low.join(high, "signature").filter(match_condition).select("low", "high")


def _contract_edges(links: DataFrame) -> DataFrame:
    """Reduce the edge count and path lengths while preserving the connected components.

    Each task converts the components of its bounded-size partition into star graphs, which saves
    the distributed connected components algorithm most of its iterations.
    """
    repartitioned = links.repartition(links.count() // _LINKS_PER_TASK + 1)
    return repartitioned.mapInArrow(_components_to_stars, links.schema)


def _components_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.vstack(batch.columns) for batch in batches)]
    )
    nodes = np.unique(edges)
    edges = np.searchsorted(nodes, edges)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"low": nodes[root], "high": nodes})
