"""An exact edit-distance similarity join that uses blocking to avoid a cross join.

It combines two published filters, neither of which produces false negatives:

- Segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). If a name is split into k + 1 segments,
  k edits leave at least one intact. This needs few blocking keys per name, but many names may share
  a segment (' islands').
- Deletions (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Names
  within k edits become equal when at most k characters are deleted from each. This needs many
  blocking keys per name, but only near-identical names share one.

Names are blocked by segment first. A block is compared pairwise if that is cheaper than generating
its deletion variants, so the cost per name depends on its length and not on the block size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from yearbook.sources.scratch import stage_as_table

DELETIONS_PER_TASK = 500_000


def find_fuzzy_matches(
    probes: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``probe``, ``known`` and ``distance`` for all pairs within ``max_distance`` edits.

    Both inputs must have distinct non-empty strings in column ``name``, and both are scanned
    several times. An edit inserts, deletes or substitutes one code point.
    """
    probe_blocks = _segment_blocks(
        probes, max_distance, _possible_alignments(max_distance)
    )
    identity_alignments = [(0, segment, 0) for segment in range(max_distance + 1)]
    known_blocks = _segment_blocks(known, max_distance, identity_alignments)

    block_sizes = probe_blocks.groupBy("block").agg(expr("count(*) AS probes"))
    block_sizes = block_sizes.join(
        known_blocks.groupBy("block").agg(
            expr("count(*) AS members"), expr("max(length(name)) AS length")
        ),
        "block",
    )
    deletions_per_name = _estimate_deletion_count("length", max_distance)
    hot_blocks = block_sizes.filter(
        f"double(probes) * members > (probes + members) * {deletions_per_name}"
    )
    hot_blocks = stage_as_table(hot_blocks.select("block"))

    def drop_hot_blocks(blocks: DataFrame) -> DataFrame:
        return blocks.join(hot_blocks, "block", "left_anti")

    def stage_hot_names(blocks: DataFrame) -> DataFrame:
        return stage_as_table(
            blocks.join(hot_blocks, "block", "left_semi").select("name").distinct()
        )

    candidates = _candidate_pairs(
        drop_hot_blocks(probe_blocks), drop_hot_blocks(known_blocks)
    ).unionByName(
        _candidate_pairs_by_deletion(
            stage_hot_names(probe_blocks), stage_hot_names(known_blocks), max_distance
        )
    )
    distance = levenshtein("probe", "known", max_distance).alias("distance")
    return (
        candidates.select("probe", "known", distance).filter("distance >= 0").distinct()
    )


def _candidate_pairs(probe_blocks: DataFrame, known_blocks: DataFrame) -> DataFrame:
    known_df = known_blocks.withColumnRenamed("name", "known").hint("merge")
    return probe_blocks.withColumnRenamed("name", "probe").join(known_df, "block")


def _candidate_pairs_by_deletion(
    probes: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """The pairs that share a deletion, listed and joined at about `DELETIONS_PER_TASK`.

    Spark would size these tasks by the names, which are a hundred times fewer than their deletions.
    """
    deletion_count_agg = expr(
        f"sum({_estimate_deletion_count('length(name)', max_distance)})"
    )
    num_deletions = probes.union(known).agg(deletion_count_agg).first()[0] or 0
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_deletions / DELETIONS_PER_TASK))

    def build_blocks(names: DataFrame) -> DataFrame:
        blocks = _deletion_blocks(
            names.repartition(num_partitions, "name"), max_distance
        )
        return blocks.repartition(num_partitions, "block")

    return _candidate_pairs(build_blocks(probes), build_blocks(known))


def _estimate_deletion_count(length_sql: str, max_distance: int) -> str:
    return f"pow({length_sql} + 1, {max_distance}) / {math.factorial(max_distance)}"


def _possible_alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """List the feasible (probe length minus match length, intact segment index, shift) tuples.

    There is always an intact segment with no more edits before it than segments before it, and
    likewise after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _segment_blocks(
    names: DataFrame, max_distance: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    num_segments = max_distance + 1
    alignments_sql = (
        f"inline(array({', '.join(map(str, alignments))})) AS (longer, piece, shift)"
    )
    segments = names.selectExpr("name", alignments_sql).selectExpr(
        "name",
        "piece",
        "length(name) - longer AS size",
        f"int(piece * size DIV {num_segments}) + shift AS start",
        f"int((piece + 1) * size DIV {num_segments}) + shift AS stop",
    )
    return segments.filter(
        "size > 0 AND start >= 0 AND stop <= length(name)"
    ).selectExpr(
        "name", "xxhash64(size, piece, substr(name, start + 1, stop - start)) AS block"
    )


def _deletion_blocks(names: DataFrame, max_distance: int) -> DataFrame:
    """Generate a blocking key for each variant of a name with up to ``max_distance`` deletions.

    Deletions are applied left to right, and deleting past the end is a no-op. In a run of identical
    characters only the first is deleted. The few remaining duplicate variants only repeat a
    candidate pair, so tasks do not need to keep state to deduplicate them.
    """
    variants = names.selectExpr("name", "name AS variant", "1 AS start")
    for _ in range(max_distance):
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(start, length(variant) + 1)) AS cut"
            )
            .filter(
                "cut = start OR substr(variant, cut, 1) != substr(variant, cut - 1, 1)"
            )
            .selectExpr(
                "name", "overlay(variant, '', cut, 1) AS variant", "cut AS start"
            )
        )
    return variants.selectExpr("name", "xxhash64(variant) AS block")
