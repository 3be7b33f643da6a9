"""Exact token counting that skips subword merges where possible.

Before the job starts, each vocabulary string is encoded on its own to find the whole tokens: those
that encode to exactly one token, which vocabulary membership alone does not guarantee. Tasks split
texts into pre-tokens, whose boundaries no token can cross. Whole tokens are counted directly, and
each remaining distinct pre-token is encoded once. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yearbook.llm.batches import as_bytes, prefix_sums, iter_text_slices
from yearbook.llm.documents import null_to_empty, with_struct_fields

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_PRE_TOKEN_CACHE_SIZE = 1 << 18


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``n_whole_tokens``, the number of those tokens that needed no merges.

    ``tokenizer_path`` is a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file on
    the driver. Counts match the tokenizer's own, with no BOS, EOS or padding tokens and no
    truncation. Null or empty text has zero tokens. Each row is counted independently from its full
    text. Existing columns with the same names as the output columns are overwritten.
    """
    counter = load_counter(tokenizer_path)

    @arrow_udf("n_tokens long, n_whole_tokens long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                counts = counter.count(texts[row_slice])
                yield pa.StructArray.from_arrays(counts, ["n_tokens", "n_whole_tokens"])

    return with_struct_fields(docs, count_tokens_udf(null_to_empty()))


def load_counter(tokenizer_path: str) -> SentencePieceCounter | HuggingFaceCounter:
    """Load a token counter from a tokenizer file and precompute its whole tokens."""
    path = Path(tokenizer_path)
    counter_classes = {".model": SentencePieceCounter, ".json": HuggingFaceCounter}
    if path.suffix not in counter_classes:
        raise ValueError(
            f"{path} is neither a SentencePiece .model nor a tokenizers .json"
        )
    return counter_classes[path.suffix].prove(path.read_bytes())


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter for a SentencePiece model.

    A pre-token is a run of spaces plus the following word. Pre-tokens are stored without their
    first space, because SentencePiece prepends one to every input.
    """

    model: bytes
    whole: pa.Array

    @classmethod
    def prove(cls, model: bytes) -> SentencePieceCounter:
        """Build a counter with precomputed whole tokens, rejecting models unsafe to split on spaces."""
        tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError("the model has pieces that reach across words")
        if tokenizer.normalize(" a  b ") != "▁▁a▁▁b▁":
            raise ValueError(
                "the model must keep all spaces and put one before the text"
            )
        unprefixed_pieces = [
            piece[1:] for piece in pieces if piece.startswith(_SPACE_MARK)
        ]
        encoded = tokenizer.encode(unprefixed_pieces, num_threads=1)
        whole_tokens = [
            piece.encode()
            for piece, ids in zip(unprefixed_pieces, encoded)
            if len(ids) == 1
        ]
        # A single space cannot be passed to the tokenizer, but one character never needs merging.
        if "" not in unprefixed_pieces:
            raise ValueError("the model has no piece for a single space")
        return cls(model, pa.array([b"", *whole_tokens], pa.binary()))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and whole-token counts for each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        distinct_pre_tokens = pre_tokens.dictionary
        ids = pre_tokens.indices.to_numpy()
        unprefixed = pc.binary_replace_slice(
            distinct_pre_tokens, 0, len(_SPACE_MARK.encode()), b""
        )
        is_whole = np.asarray(pc.is_in(unprefixed, self.whole))
        lengths = np.ones(len(unprefixed), np.int64)
        lengths[~is_whole] = list(
            map(self._merged_length, as_bytes(unprefixed.filter(~is_whole)))
        )
        return tuple(
            np.diff(prefix_sums(counts[ids])[offsets]) for counts in (lengths, is_whole)
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts with per-text offsets."""
        normalized = pa.array(
            map(self._library.normalize, as_bytes(texts)), pa.binary()
        )
        text_offsets = prefix_sums(pc.binary_length(normalized).to_numpy())
        buffer = normalized.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        marker = _SPACE_MARK.encode()
        marker_offsets = np.flatnonzero(data[:-2] == marker[0])
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == marker[1])
            & (data[marker_offsets + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + len(marker)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), buffer]
        pre_tokens = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
        return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _merged_length(self) -> Callable[[bytes], int]:
        return _memoize_lengths(lambda pre_token: len(self._library.encode(pre_token)))


@dataclass(frozen=True)
class HuggingFaceCounter:
    """Token counter for a Hugging Face tokenizer, using its own normalizer and pre-tokenizer."""

    model: bytes
    whole: frozenset[str]

    @classmethod
    def prove(cls, model: bytes) -> HuggingFaceCounter:
        """Build a counter with precomputed whole tokens."""
        tokenizer = Tokenizer.from_buffer(model)
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        candidates = {
            token.removesuffix(word_suffix) for token in tokenizer.get_vocab(False)
        }
        return cls(
            model,
            frozenset(s for s in candidates if len(tokenizer.model.tokenize(s)) == 1),
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and whole-token counts for each text."""
        counts = [
            self._count_text(text.decode(errors="replace")) for text in as_bytes(texts)
        ]
        return tuple(np.array(column, np.int64) for column in zip(*counts))

    def _count_text(self, text: str) -> tuple[int, int]:
        tokenizer = self._library
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        # Added tokens are extracted before pre-tokenization by internal rules, so encode in full.
        if (
            not tokenizer.pre_tokenizer
            or self._added.search(text)
            or self._added.search(normalized)
        ):
            return len(tokenizer.encode(text, add_special_tokens=False)), 0
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        to_encode = [
            pre_token for pre_token, _ in pre_tokens if pre_token not in self.whole
        ]
        num_whole_tokens = len(pre_tokens) - len(to_encode)
        return (
            num_whole_tokens + sum(map(self._merged_length, to_encode)),
            num_whole_tokens,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> re.Pattern:
        added_tokens = self._library.get_added_tokens_decoder().values()
        return re.compile(
            "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
        )

    @cached_property
    def _merged_length(self) -> Callable[[str], int]:
        return _memoize_lengths(
            lambda pre_token: len(self._library.model.tokenize(pre_token))
        )


def _memoize_lengths(length_fn: Callable[[AnyStr], int]) -> Callable[[AnyStr], int]:
    """Wrap ``length_fn`` in an LRU cache, caching only short pre-tokens to bound memory use."""
    cached_length_fn = lru_cache(_PRE_TOKEN_CACHE_SIZE)(length_fn)
    return lambda pre_token: (
        cached_length_fn(pre_token) if len(pre_token) < 64 else length_fn(pre_token)
    )
