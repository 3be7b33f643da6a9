"""Test line rules and quality statistics on synthetic texts against a pure-Python reference."""

import random
from collections import Counter

import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, words_of
from yearbook.llm.quality import QualityRules, assess_quality, filter_by_quality

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference(documents):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a ",
        "🌍 ",
        "#",
        "<|>",
        "\n",
        "\r\n",
        "\t",
        "\N{NO-BREAK SPACE}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    for row in assess_quality(
        documents(enumerate([*texts, "a " * 5, "a " * 6]))
    ).collect():
        assert tuple(
            row[name] for name in BASE_STAT_COLUMNS
        ) == expected_base_statistics(row.text)


def test_line_is_attributed_to_first_violated_rule(documents):
    expected_rules = {
        "© 2031 Arvia Press. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "Home | News | Contact us.": "navigation",
        "Atlas > Asia > Arvia": "navigation",
        "Read more...": "navigation",
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "He said, “It is done.”": None,
        "Is home far? Write to ana@mail.example": None,
        "今日は晴れです。": None,
        "  ": None,
    }
    for row in assess_quality(documents(enumerate(expected_rules))).collect():
        violations = [
            rule
            for rule in set(expected_rules.values())
            if rule and row[f"n_{rule}_lines"]
        ]
        assert (violations or [None]) == [expected_rules[row.text]]
        assert row.clean_text == ("" if violations else row.text)


@pytest.mark.parametrize("junk_chars, kept", [(40, True), (41, False)])
def test_drops_document_exceeding_max_lost_percent(documents, junk_chars, kept):
    sentence = "a b c d e f g h i j".ljust(59, "j") + "."
    docs = documents([(1, f"{sentence}\n\n{'x' * junk_chars}")]).selectExpr(
        "*", "0L AS n_chars"
    )
    cleaned = filter_by_quality(docs, QualityRules(max_lost_percent=40)).collect()
    assert cleaned == [(1, f"{sentence}\n", 61)] * kept


def test_assesses_edge_case_rows_independently(odd):
    rows = assess_quality(odd).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    for row in rows:
        assert tuple(
            row[name] for name in BASE_STAT_COLUMNS
        ) == expected_base_statistics(row.text)
        assert (row.kept, row.result) == (not row.base_failed, "mine")
    assert assess_quality(odd.limit(0)).isEmpty()
