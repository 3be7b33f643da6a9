"""Synthetic texts shared across tests."""

from __future__ import annotations

import random
import re


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with no passage repeated within or across seeds."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ké li mo nu pa re si to vü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(" ".join(words[i : i + 9]) + "." for i in range(0, num_words, 9))


LONG_TEXT = generate_text(99, 60_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 30)),
    (6, generate_text(7, 31)),
    (None, generate_text(8, 45)),
    (None, None),
    (-(2**63), generate_text(9, 25) + "\nnon\N{NO-BREAK SPACE}breaking 🌍 \0 ÉÉ."),
    (2**63 - 1, generate_text(5, 40)),
    (7, LONG_TEXT),
]
CONFLICTING_COLUMN_NAMES = (
    """doc_key result joined row parts pieces verdict new_text size start shard
    spans kept score n_words n_tokens fingerprint n_items Hash a.b""".split()
)
