"""Test SimHash fingerprints, pairs and groups on synthetic texts against a Python reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, words_of
from tests.support.compare import as_tuples
from yearbook.llm import simhash
from yearbook.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 256), (1, 256), (2, 256), (2, 40), (4, 256)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(table, distance, bucket_rows):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, rng.getrandbits(64)}
    for _ in range(250):
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ 1 << rng.choice([*range(64), 0, 31, 32, 63])
        )
    fingerprints |= {7 << 32 | rng.getrandbits(9) << 12 for _ in range(120)}
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    pairs_df = find_similar_pairs(
        table("fingerprint long", zip(map(signed, fingerprints))), distance, bucket_rows
    )
    assert set(as_tuples(pairs_df)) == {
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    }


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_groups_are_connected_components_of_similar_fingerprints(
    documents, monkeypatch, links_per_task
):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", links_per_task)
    words = generate_text(1, 900).split()
    texts = ["A b", "a B", "É b", "é b", "a b c d"]
    for step in range(40):
        words[22 * step] = f"edit{step}"
        texts.append(" ".join(words))
    random.Random(4).shuffle(texts)
    fingerprints, groups = list(map(plain_fingerprint, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    assert any(
        (fingerprints[i] ^ fingerprints[group]).bit_count() > 2
        for i, group in enumerate(groups)
    )
    groups_df = find_near_duplicate_groups(documents(enumerate(texts))).drop(
        "doc_key", "leads"
    )
    assert as_tuples(groups_df) == list(
        zip(range(len(texts)), map(signed, fingerprints), groups)
    )


def test_groups_blank_texts_and_duplicate_rows_consistently(odd):
    groups = {1: 1, 2: 1, 3: 1, 2**63 - 1: 5}
    expected = [
        {
            "id": i,
            "bits": signed(plain_fingerprint(text)),
            "group": groups.get(i, i if text else 1),
        }
        for i, text in EDGE_CASE_DOCUMENTS
    ]
    assert as_tuples(
        find_near_duplicate_groups(odd).drop("doc_key", "leads")
    ) == as_tuples(expected)


def test_keeps_exactly_one_row_per_group(odd):
    deduped_ids = as_tuples(drop_near_duplicates(odd).select("doc_id"))
    assert deduped_ids == [(doc_id,) for doc_id in (-(2**63), 1, 4, 5, 6, 6, 7, None)]
