"""Test source targets, the splitting tree and end-to-end mixing on synthetic documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, words_of
from tests.support.compare import as_tuples
from yearbook.llm.mixing import MixConfig, compute_capped_targets, plan_mix
from yearbook.llm.splitting_tree import (
    sample_hypergeometric,
    permute_indices,
    iter_shard_quotas,
)
from yearbook.session import session_settings

RECIPE = MixConfig({"hot": 1, "small": 5, None: 2}, block_words=16, shard_blocks=10)


@pytest.fixture
def corpus(table):
    """Return a corpus in which each word encodes its document id and position."""
    rng = random.Random(5)
    sources = ["hot"] * 150 + ["small"] * 6 + [None] * 60 + ["unwanted"] * 10
    rows = [
        (doc_id, " ".join(f"{doc_id}:{i}" for i in range(rng.randrange(50))), source)
        for doc_id, source in enumerate(sources)
    ]
    return table("doc_id long, text string, source string", rows)


def test_capped_targets_redistribute_excess():
    assert compute_capped_targets([10, 100, 890, 0], [3, 2, 1, 1], 1, 3) == [
        30,
        300,
        670,
        0,
    ]
    assert compute_capped_targets([10, 90], [1, 0], 1, 3) == [30, 0]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 3)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(6)
    counts = np.array([3, 2, 0, 4])
    observed = Counter(
        tuple(sample_hypergeometric(counts, 4, rng)) for _ in range(10_000)
    )
    for sample, frequency in observed.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(9, 4)
        assert frequency / 10_000 == pytest.approx(probability, abs=0.015)


def test_shard_quotas_are_exact_across_tasks_beyond_a_billion_blocks():
    quotas = np.array([10**11, 5, 0, 3 * 10**9])
    allocated = 0
    for shard in range(13):
        ((_, offsets, shard_quotas),) = iter_shard_quotas(
            quotas, 13, range(shard, shard + 1), seed=1
        )
        assert (offsets == allocated).all() and (shard_quotas >= 0).all()
        assert abs(shard_quotas.sum() - quotas.sum() / 13) < 1
        allocated = offsets + shard_quotas
    assert (allocated == quotas).all()


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_contains_each_index_once(size):
    assert sorted(permute_indices(np.arange(size), size, [1, 2])) == list(range(size))


def test_mix_meets_targets_with_disjoint_shuffled_blocks(corpus):
    mix = plan_mix(corpus, RECIPE)
    usage = mix.usage().collect()
    segments = mix.texts().collect()
    counts_by_source = defaultdict(Counter)
    blocks = defaultdict(list)
    for segment in segments:
        words = segment.text.split()
        assert words == [
            f"{segment.doc_id}:{segment.first_word + n}" for n in range(segment.n_words)
        ]
        assert segment.offset == len(blocks[segment.shard, segment.position])
        blocks[segment.shard, segment.position] += [segment.source] * len(words)
        counts_by_source[segment.source].update(words)
    for row in usage:
        word_counts = counts_by_source[row.source]
        assert word_counts.total() == round(row.target) <= 3 * row.source_size
        occurrences = [word_counts[f"{row.doc_id}:{i}"] for i in range(row.size)]
        assert sum(occurrences) == row.taken
        assert all(abs(n - row.target / row.source_size) < 1 for n in occurrences)
    assert (
        set(counts_by_source["small"].values()) == {3}
        and not counts_by_source["unwanted"]
    )
    assert set(Counter(shard for shard, _ in blocks).values()) <= {9, 10}
    assert sum(len(block) != 16 for block in blocks.values()) <= 7
    assert (
        len({block[0] for (_, position), block in blocks.items() if position == 0}) > 1
    )


def test_mix_is_independent_of_partitioning(spark, corpus):
    expected = as_tuples(plan_mix(corpus, RECIPE).texts())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert (
            as_tuples(plan_mix(corpus.repartition(5, "text"), RECIPE).texts())
            == expected
        )


def test_usage_includes_all_edge_case_rows(odd):
    rows = (
        plan_mix(odd, MixConfig(lambda sources: [1] * len(sources))).usage().collect()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert sum(row.taken for row in rows) == sum(row.size for row in rows)
    assert all(row.taken <= 3 * row.size for row in rows)
