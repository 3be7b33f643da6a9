"""Test substring deduplication on synthetic texts against a brute-force n-gram reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, words_of
from yearbook.llm import substrings
from yearbook.llm.batches import TokenizedTexts
from yearbook.llm.substrings import ShardingConfig, remove_repeated_spans
from yearbook.llm.suffix_automaton import SuffixAutomaton


def expected_kept_words(texts, width):
    seen, kept_words = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            removed.update(range(start, start + width) if ngram in seen else ())
            seen.add(ngram)
        kept_words.append([word for i, word in enumerate(words) if i not in removed])
    return kept_words


def generate_overlapping_texts(seed, count):
    """Generate small-vocabulary texts with overlapping repeats within and across documents."""
    rng = random.Random(seed)
    texts = ["a " * 70, "a b\tc\n" * 30]
    for _ in range(count):
        source_words = words_of(rng.choice(texts))
        start = rng.randrange(20)
        padding = [rng.choices("abcé", k=rng.randrange(25)) for _ in range(2)]
        texts.append(
            " ".join(
                padding[0]
                + source_words[start : start + rng.randrange(60)]
                + padding[1]
            )
        )
    return rng.sample(texts, len(texts))


def test_matching_statistics_return_longest_matching_suffix_lengths():
    rng = random.Random(3)
    passages, texts = (
        [" ".join(rng.choices(s, k=40)) for _ in range(9)] for s in ("abc", "abcd")
    )
    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton.of(pa.array(passages)).to_bytes()
    )
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(" ".join(words[end - n : end]) in p for p in passages)
        )
        for words in map(str.split, texts + passages)
        for end in range(1, 41)
    ]
    assert (
        automaton.matching_statistics(
            TokenizedTexts.of(pa.array(texts + passages))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, sharding",
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(200, 20_000, 150)),
        (7, ShardingConfig(50, 0, 100)),
    ],
    ids=["all broadcast", "some broadcast", "none broadcast"],
)
def test_span_removal_matches_brute_force_reference(documents, width, sharding):
    texts = generate_overlapping_texts(width, 150)
    result_df = remove_repeated_spans(
        documents(enumerate(texts, -9)), width, sharding
    ).sort("doc_id")
    for row, expected_words in zip(
        result_df.collect(), expected_kept_words(texts, width), strict=True
    ):
        assert words_of(row.kept_text) == expected_words
        assert (
            row.n_removed
            == row.n_words - len(expected_words)
            == sum(b - a for a, b in row.spans)
        )
        assert all(
            prev.stop < curr.start for prev, curr in zip(row.spans, row.spans[1:])
        )


def test_hash_collisions_do_not_affect_results(documents, monkeypatch):
    original_hash_strings = substrings.hash_strings
    monkeypatch.setattr(
        substrings, "hash_strings", lambda words: original_hash_strings(words) * 0
    )
    result_df = remove_repeated_spans(
        documents(enumerate(["a b c", "d e f", "d e f"])), 3
    )
    assert [row.kept_text for row in result_df.sort("doc_id").collect()] == [
        "a b c",
        "d e f",
        "",
    ]


def test_removes_only_previously_seen_spans_from_edge_case_rows(odd, documents):
    overlapping_df = documents([(0, f"Before.\n\n{generate_text(8, 45)} After\tit.")])
    rows = remove_repeated_spans(
        odd.unionByName(overlapping_df, allowMissingColumns=True)
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(row.n_words == len(words_of(row.text)) for row in rows)
    assert Counter((row.doc_id, row.n_removed) for row in rows if row.n_removed) == {
        (None, 45): 1,
        (2**63 - 1, 40): 1,
    }
    assert all(row.kept_text == (row.text or "") for row in rows if not row.n_removed)


def test_empty_input_produces_empty_output(odd):
    assert remove_repeated_spans(odd.limit(0)).isEmpty()
