"""Normalize texts into templates: lowercase tokens with typed slots for numbers, units and names.

Punctuation is dropped. Any capitalized word other than a function word is treated as a name
regardless of its position, so a passage has the same template in every context. Adjacent slots of
the same type, such as a full name or a list of numbers, are collapsed into one slot whose value is
the last word.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearbook.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    as_bytes,
    hash_strings,
    prefix_sums,
    window_hashes,
)

LITERAL, NUMBER, UNIT, NAME, PRONOUN, _UNIT_AFTER_NUMBER = range(6)

# English words that differ between variants of the same question, grouped by slot type.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNIT_NOUNS = """meter metre kilometer kilometre centimeter centimetre millimeter millimetre mile
    yard gram kilogram pound ounce ton tonne liter litre milliliter millilitre gallon pint cup
    second minute hour day week month year dollar euro cent rupee degree watt volt""".split()
OTHER_UNITS = "foot feet inch inches yen percent $ € £ ¥ % °".split()
UNIT_SYMBOLS = (
    "mm cm m km mi ft yd mg g kg lb lbs oz ml l s sec min h hr mph kph usd eur".split()
)
PRONOUNS = "he she him his her hers himself herself".split()
# English words that are capitalized at the start of a sentence but are not names.
FUNCTION_WORDS = """a an the this that these those i you it we they there and but or if so then
    of in on at to for from with by as after before each every all some no not is are was were be
    do does did has have can will what which who when where why how find calculate let""".split()

_WORD_KINDS = {
    NUMBER: NUMBER_WORDS,
    UNIT: [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS],
    _UNIT_AFTER_NUMBER: UNIT_SYMBOLS,
    PRONOUN: PRONOUNS,
    LITERAL: FUNCTION_WORDS,
}
# Kana and ideographs are written without spaces, so each character is its own token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
# A sign counts as a unit only next to a digit or at the start of a word; elsewhere it is ignored.
_UNIT_SIGN = r"(?<=[\d\n])[$€£¥%°]|[$€£¥](?=\d)"
_TOKEN_OR_BREAK = re.compile(
    rf"\n|[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[{_CJK_RANGES}]|{_UNIT_SIGN}"
)


@dataclass(frozen=True)
class TokenTemplates:
    """Flattened template tokens for a batch of texts. Text i starts at ``offsets[i]``."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenTemplates:
        """Build templates from non-null texts, analyzing each distinct word only once."""
        words = TokenizedTexts.of(texts)
        tokens, vocab_offsets = _tokenize_vocabulary(words.vocabulary)
        token_counts = np.diff(vocab_offsets)[words.ids]
        word_offsets = prefix_sums(token_counts)
        token_ids = np.repeat(
            vocab_offsets[words.ids] - word_offsets[:-1], token_counts
        ) + np.arange(word_offsets[-1])
        text_offsets = word_offsets[words.offsets]

        kinds = _classify_tokens(tokens)[token_ids]
        has_next = np.ones(len(token_ids), bool)
        has_next[text_offsets[text_offsets > 0] - 1] = False
        follows_number = np.roll((kinds == NUMBER) & has_next, 1)
        is_unit_symbol = kinds == _UNIT_AFTER_NUMBER
        kinds[is_unit_symbol] = np.where(follows_number[is_unit_symbol], UNIT, LITERAL)
        is_slot_end = (kinds == LITERAL) | (kinds != np.roll(kinds, -1)) | ~has_next
        values = hash_strings(pc.utf8_lower(tokens))[token_ids[is_slot_end]]
        return cls(kinds[is_slot_end], values, prefix_sums(is_slot_end)[text_offsets])

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, using only the type of each slot.

        If fewer than a third of a window's tokens are literals, its slot values are hashed too,
        since it would otherwise match any table or list of names.
        """
        is_literal = self.kinds == LITERAL
        hashes = window_hashes(
            np.where(is_literal, self.values, self.kinds * HASH_MULTIPLIER), width
        )
        cumulative_literals = prefix_sums(is_literal)
        slot_heavy_windows = np.flatnonzero(
            3 * (cumulative_literals[width:] - cumulative_literals[:-width]) < width
        )
        for i in range(width):
            hashes[slot_heavy_windows] = (
                hashes[slot_heavy_windows] + self.values[slot_heavy_windows + i]
            ) * HASH_MULTIPLIER
        return hashes.view(np.int64)

    def slots(self) -> np.ndarray:
        """Return the hashed value of each number, unit and name, and 0 for all other tokens."""
        is_slot = (self.kinds != LITERAL) & (self.kinds != PRONOUN)
        return np.where(is_slot, self.values.view(np.int64), 0)


def _tokenize_vocabulary(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize every vocabulary word and return the flattened tokens with per-word offsets."""
    lines = b"\n".join([b"", *as_bytes(vocabulary), b""]).decode(errors="replace")
    matches = pa.array(
        _TOKEN_OR_BREAK.findall(unicodedata.normalize("NFKC", lines)), pa.string()
    )
    is_break = np.asarray(pc.equal(matches, "\n"))
    return matches.filter(~is_break), np.flatnonzero(is_break) - np.arange(
        len(vocabulary) + 1
    )


def _classify_tokens(tokens: pa.Array) -> np.ndarray:
    kinds = np.full(len(tokens), LITERAL, np.uint8)
    kinds[np.asarray(pc.utf8_is_title(tokens))] = NAME
    kinds[np.asarray(pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1)))] = (
        NUMBER
    )
    kind_by_word = {word: kind for kind, words in _WORD_KINDS.items() for word in words}
    indices = (
        pc.index_in(pc.utf8_lower(tokens), pa.array(kind_by_word))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(
        indices >= 0, np.array(list(kind_by_word.values()), np.uint8)[indices], kinds
    )
