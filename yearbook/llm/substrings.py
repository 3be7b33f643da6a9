"""Exact substring deduplication using suffix automata built over reference shards.

Matching every document against every shard would take quadratic time, so candidates are routed by
anchor. A window's anchor is its n-gram with the smallest hash (its minimizer); identical windows
have the same anchor, and adjacent windows usually share one. For each repeated anchor:

1. the earliest passage is assigned to a reference shard, whose suffix automaton is built on an
   executor;
2. later passages are streamed through that automaton, and the maximal spans whose matching
   statistics reach the window length are removed;
3. the few unmatched windows may still be duplicates of each other, so the steps are repeated with
   whole windows as anchors until none remain.

Hashes are used only for routing: a word is removed only after an automaton confirms an exact match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from yearbook.llm.batches import (
    TokenizedTexts,
    as_bytes,
    hash_strings,
    iter_text_slices,
    split_batches,
    window_hashes,
    window_starts,
)
from yearbook.llm.documents import (
    document_key,
    stage,
    null_to_empty,
    with_struct_fields,
    join_document_results,
)
from yearbook.llm.suffix_automaton import SuffixAutomaton

_LOCATION_FIELDS = {"doc_key": pa.binary(), "start": pa.int32(), "stop": pa.int32()}
_ANCHOR_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "offset": pa.int32(), "anchor": pa.int64()}
)
_PASSAGE_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "text": pa.string(),
        "owner": pa.int64(),
        "is_first": pa.bool_(),
    }
)
_AUTOMATON_SCHEMA = pa.schema(
    {"shard": pa.int64(), "n_bytes": pa.int64(), "automaton": pa.binary()}
)
_MATCH_RESULT_SCHEMA = pa.schema({**_LOCATION_FIELDS, "text": pa.string()})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept_text": pa.string(),
    }
)
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")
_MAX_BROADCAST_SHARDS = 1024
_NUM_FETCH_PARTITIONS = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and broadcast settings. These affect performance only, not results.

    Each reference shard holds about ``shard_words`` words. The most heavily used automata,
    including those for hot passages, are broadcast up to a total of ``broadcast_bytes``. The rest
    are shuffled only to the tasks that need them, with one replica per ``streamed_words`` words.
    """

    shard_words: int = 100_000
    broadcast_bytes: int = 64 << 20
    streamed_words: int = 1_000_000


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove repeated spans, adding ``n_words``, ``n_removed``, ``spans`` and ``kept_text``.

    A word is removed if it falls in a window of ``min_words`` consecutive words that also starts
    earlier in the original input, in the same document or a previous one. ``spans`` lists the
    maximal removed spans as zero-based word offsets, with ``stop`` exclusive. Retained words keep
    their trailing whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Null IDs sort
    last. Rows with the same ID and text count as one document and are not deduplicated against each
    other; different texts with the same ID are ordered by hash. Existing columns with the same
    names as the output columns are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spans_by_doc = _find_repeated_spans(docs, min_words, sharding).groupBy("doc_key")
    docs_with_spans = join_document_results(
        docs, spans_by_doc.agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    remove_spans_udf = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(null_to_empty(), sort_array("spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return repeated spans as ``doc_key``, ``start`` and ``stop`` rows. Spans may overlap."""
    segments = docs.select(
        document_key().alias("doc_key"),
        lit(0).alias("offset"),
        null_to_empty().alias("text"),
    )
    anchor_words, span_dfs = (width + 1) // 2, []
    while not span_dfs or not segments.isEmpty():
        passages = _build_candidate_passages(segments, width, anchor_words, sharding)
        match_results = _match_passages(passages, width, sharding)
        span_dfs.append(match_results.where("text IS NULL").drop("text"))
        segments = match_results.where("text IS NOT NULL").selectExpr(
            "doc_key", "start AS offset", "text"
        )
        anchor_words = width
    return reduce(DataFrame.union, span_dfs)


def _build_candidate_passages(
    segments: DataFrame, width: int, anchor_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Extract the passages around repeated anchors.

    ``owner`` identifies the block of text that contains the anchor's first occurrence.
    """
    find_anchors = partial(_find_anchors, width=width, anchor_words=anchor_words)
    anchors = stage(
        segments.mapInArrow(find_anchors, from_arrow_schema(_ANCHOR_SCHEMA))
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        expr("min(struct(doc_key, start)) AS first"), expr("count(*) AS occurrences")
    )
    first_occurrences = stage(anchor_stats.where("occurrences > 1").drop("occurrences"))
    route = struct(
        "start",
        "stop",
        expr(
            f"xxhash64(first.doc_key, first.start DIV {sharding.shard_words}) AS owner"
        ),
        expr("first = struct(doc_key, start) AS is_first"),
    )
    anchors_by_segment = anchors.join(first_occurrences, "anchor").groupBy(
        "doc_key", "offset"
    )
    routes = stage(
        anchors_by_segment.agg(sort_array(collect_set(route)).alias("routes"))
    )
    candidate_segments = segments.dropDuplicates(["doc_key", "offset"]).join(
        routes, ["doc_key", "offset"]
    )
    extract_passages = partial(_extract_passages, width=width)
    return stage(
        candidate_segments.mapInArrow(
            extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
        )
    )


def _match_passages(
    passages: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Match later passages against the reference shards.

    Matched spans have a null ``text``; unmatched spans keep their text.
    """
    num_reference_words = (
        passages.where("is_first").selectExpr("sum(stop - start)").first()[0] or 0
    )
    num_shards = num_reference_words // sharding.shard_words + 1
    sharded_passages = passages.withColumn("shard", pmod("owner", lit(num_shards)))
    reference_passages = sharded_passages.where("is_first").select("shard", "text")
    query_passages = sharded_passages.where("NOT is_first").select(
        "shard", *_MATCH_RESULT_SCHEMA.names
    )
    references_by_shard = reference_passages.repartition("shard").sortWithinPartitions(
        "shard"
    )
    automata = stage(
        references_by_shard.mapInArrow(
            _build_automata, from_arrow_schema(_AUTOMATON_SCHEMA)
        )
    )
    shard_load = stage(
        query_passages.groupBy("shard").agg(expr("sum(stop - start) AS words"))
    )

    selected_automata = _select_broadcast_automata(
        automata, shard_load, sharding.broadcast_bytes
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(selected_automata)
    is_broadcast = col("shard").isin(list(selected_automata))
    shuffle_inputs = query_passages.where(~is_broadcast), automata.where(~is_broadcast)
    copartitioned = _copartition_with_automata(*shuffle_inputs, shard_load, sharding)
    match_inputs = query_passages.where(is_broadcast).unionByName(
        copartitioned, allowMissingColumns=True
    )
    sorted_inputs = match_inputs.sortWithinPartitions("shard", isnull("automaton"))
    match_partition = partial(
        _match_partition, width=width, everywhere=broadcast_automata
    )
    match_results = stage(
        sorted_inputs.mapInArrow(
            match_partition, from_arrow_schema(_MATCH_RESULT_SCHEMA)
        )
    )
    broadcast_automata.destroy()
    return match_results


def _select_broadcast_automata(
    automata: DataFrame, shard_load: DataFrame, max_bytes: int
) -> dict[int, bytes]:
    """Collect the automata with the most words to match, up to ``max_bytes`` in total."""
    shard_stats = shard_load.join(automata.select("shard", "n_bytes"), "shard")
    top_shards = shard_stats.orderBy(desc("words"), "shard").head(_MAX_BROADCAST_SHARDS)
    cumulative_bytes = accumulate(row.n_bytes for row in top_shards)
    selected_shards = [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= max_bytes
    ]
    selected_automata = automata.where(col("shard").isin(selected_shards)).repartition(
        _NUM_FETCH_PARTITIONS
    )
    return {
        row.shard: bytes(row.automaton) for row in selected_automata.toLocalIterator()
    }


def _copartition_with_automata(
    query_passages: DataFrame,
    automata: DataFrame,
    shard_load: DataFrame,
    sharding: ShardingConfig,
) -> DataFrame:
    """Co-partition passages with a replica of their automaton, salting hot shards to limit skew."""
    hot_shards = shard_load.where(col("words") > sharding.streamed_words)
    num_replicas_expr = f"coalesce(words DIV {sharding.streamed_words}, 0) + 1"
    salted_passages = query_passages.join(hot_shards, "shard", "left").selectExpr(
        *query_passages.columns,
        f"pmod(xxhash64(doc_key, start), {num_replicas_expr}) AS salt",
    )
    replicated_automata = automata.join(hot_shards, "shard", "left").selectExpr(
        "shard", "automaton", f"explode(sequence(0L, {num_replicas_expr} - 1)) AS salt"
    )
    combined = salted_passages.unionByName(
        replicated_automata, allowMissingColumns=True
    )
    return combined.repartition("shard", "salt").drop("salt")


def _find_anchors(
    batches: Iterable[pa.RecordBatch], width: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows ``[start, stop)`` that share an anchor."""
    position_mask = np.uint64(2**32 - 1)
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        starts, rows = window_starts(words.offsets, width)
        if not len(starts):
            continue
        hashes = window_hashes(hash_strings(words.vocabulary)[words.ids], anchor_words)
        # Pack the position into the low bits so the minimum also locates the leftmost minimal hash.
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        shifted_hashes = (
            packed_hashes[shift : shift + starts[-1] + 1]
            for shift in range(width - anchor_words + 1)
        )
        anchor_positions = (
            reduce(np.minimum, shifted_hashes)[starts] & position_mask
        ).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        rows = rows[run_starts]
        offset = batch["offset"].to_numpy()[rows]
        start = starts[run_starts] - words.offsets[rows] + offset
        stop = start + np.diff(run_starts, append=len(starts))
        anchor = hashes[anchor_positions[run_starts]].view(np.int64)
        yield pa.record_batch(
            [batch["doc_key"].take(rows), start, stop, offset, anchor], _ANCHOR_SCHEMA
        )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same ``owner`` and ``is_first``, and extract their text."""
    for batch in split_batches(batches):
        routes = batch["routes"]
        row_indices = np.repeat(np.arange(len(batch)), routes.value_lengths())
        start, stop, owner, is_first = map(np.asarray, routes.flatten().flatten())
        extends_previous = start[1:] == stop[:-1]
        for column in (row_indices, owner, is_first):
            extends_previous &= column[1:] == column[:-1]
        doc_keys = batch["doc_key"].to_pylist()
        offsets = batch["offset"].to_pylist()
        words = [text.split() for text in as_bytes(batch["text"])]
        passages = []
        for group_start, group_stop in pairwise(
            [0, *np.flatnonzero(~extends_previous) + 1, len(row_indices)]
        ):
            row = row_indices[group_start]
            word_start = start[group_start]
            word_stop = stop[group_stop - 1] + width - 1
            text = b" ".join(
                words[row][word_start - offsets[row] : word_stop - offsets[row]]
            )
            passages.append(
                (
                    doc_keys[row],
                    word_start,
                    word_stop,
                    text,
                    owner[group_start],
                    is_first[group_start],
                )
            )
        yield _to_record_batch(passages, _PASSAGE_SCHEMA)


def _build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in groupby(_split_by_shard(batches), key=itemgetter(0)):
        serialized = SuffixAutomaton.of(
            pa.concat_arrays(batch["text"] for _, batch in shard_batches)
        ).to_bytes()
        yield _to_record_batch(
            [(shard, len(serialized), serialized)], _AUTOMATON_SCHEMA
        )


def _match_partition(
    batches: Iterable[pa.RecordBatch], width: int, everywhere: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Match each shard's passages against its automaton.

    The automaton is read from the shard's first row or from the broadcast variable ``everywhere``.
    """
    for shard, shard_batches in groupby(_split_by_shard(batches), key=itemgetter(0)):
        automaton = None
        for _, batch in shard_batches:
            if automaton is None:
                serialized = batch["automaton"][0].as_py()
                automaton = SuffixAutomaton.from_bytes(
                    serialized or everywhere.value[shard]
                )
            for passages in split_batches([batch.filter(batch["text"].is_valid())]):
                yield _to_record_batch(
                    list(_match_against_automaton(passages, automaton, width)),
                    _MATCH_RESULT_SCHEMA,
                )


def _match_against_automaton(
    passages: pa.RecordBatch, automaton: SuffixAutomaton, width: int
) -> Iterator[tuple]:
    words = TokenizedTexts.of(passages["text"])
    is_match_end = automaton.matching_statistics(words) >= width
    locations = zip(passages["doc_key"].to_pylist(), passages["start"].to_pylist())
    texts_with_bounds = zip(as_bytes(passages["text"]), pairwise(words.offsets))
    for (doc_key, start), (text, (begin, end)) in zip(locations, texts_with_bounds):
        is_matched = is_match_end[begin + width - 1 : end]
        passage_words = [] if is_matched.all() else text.split()
        for run_start, run_stop in pairwise(
            [0, *np.flatnonzero(np.diff(is_matched)) + 1, len(is_matched)]
        ):
            stop = run_stop + width - 1
            unmatched_text = (
                None
                if is_matched[run_start]
                else b" ".join(passage_words[run_start:stop])
            )
            yield doc_key, start + run_start, start + stop, unmatched_text


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in iter_text_slices(texts):
            results = map(
                _remove_spans_from_text,
                as_bytes(texts[row_slice]),
                spans[row_slice].to_pylist(),
            )
            yield _to_record_batch(
                list(results), pa.schema(_REMOVAL_RESULT_TYPE)
            ).to_struct_array()


def _remove_spans_from_text(text: bytes, ordered_spans: list[dict] | None) -> tuple:
    if not ordered_spans:
        return len(text.split()), 0, [], text
    merged_spans = ordered_spans[:1]
    for span in ordered_spans[1:]:
        if span["start"] <= merged_spans[-1]["stop"]:
            merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
        else:
            merged_spans.append(span)
    words = _WORD_WITH_SPACE.findall(text)
    bounds = [
        0,
        *(bound for span in merged_spans for bound in span.values()),
        len(words),
    ]
    kept_words = [
        word
        for start, stop in zip(bounds[::2], bounds[1::2])
        for word in words[start:stop]
    ]
    return (
        len(words),
        len(words) - len(kept_words),
        merged_spans,
        b"".join(kept_words).rstrip(),
    )


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at shard boundaries. The input must be sorted by shard."""
    for batch in batches:
        shards, shard_starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard, (start, stop) in zip(
            shards.tolist(), pairwise([*shard_starts, len(batch)])
        ):
            yield shard, batch[start:stop]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a record batch.

    String values are passed as bytes and not validated, since Spark allows malformed UTF-8.
    """
    columns = [
        (
            pa.array(values, pa.binary()).view(dtype)
            if dtype == pa.string()
            else pa.array(values, dtype)
        )
        for values, dtype in zip(zip(*rows), schema.types)
    ]
    return pa.record_batch(columns, schema=schema)
