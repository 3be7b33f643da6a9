"""Toxicity scoring based on how much better a toxic dictionary compresses text than a non-toxic one.

A toxic document consists mostly of non-toxic words, so dictionaries trained on whole documents
would differ mainly by noise. Instead, the toxic zstandard dictionary is trained on the words that
distinguish toxic documents, and the non-toxic one on similar words from non-toxic documents. Each
window of a few words is compressed with both, and its gain is the difference in bytes. A logistic
regression, fitted on out-of-fold features, maps the number of windows reaching each of several gain
thresholds to a probability.
"""

from __future__ import annotations

import math
import string
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import nsmallest
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from yearbook.llm.batches import as_bytes, prefix_sums, iter_text_slices
from yearbook.llm.documents import (
    document_key,
    stage,
    null_to_empty,
    with_struct_fields,
)
from yearbook.sources.literals import literal_table

GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 6)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Without padding, a window is too short to compress and its tail is not searched for matches.
_PADDING = b"\xff" * 24
_MIN_MATCH_LENGTH = 6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STEM_BYTES = range(4, 11)
# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a discriminative stem.
_MIN_TOXIC_RATIO = 16
_MIN_TOXIC_EVIDENCE = 11
_SKETCH_SIZE = 16
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``sample_documents`` and ``sample_bytes`` cap the sample per class."""

    sample_documents: int = 2000
    sample_bytes: int = 5 << 20
    dictionary_bytes: int = 64 << 10
    window_words: int = 4


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return features per text: the count and fraction of windows reaching each gain threshold.

        Long texts accumulate gains by chance, so length is also a feature for texts with any gain.
        """
        text_windows = [
            _encode_windows(_tokenize(text), self.window_words) for text in texts
        ]
        offsets = prefix_sums([len(windows) for windows in text_windows])
        flat = [window for windows in text_windows for window in windows]
        gains = _compressed_lengths(self.ordinary, flat) - _compressed_lengths(
            self.toxic, flat
        )
        counts = [
            np.diff(prefix_sums(gains >= min_gain)[offsets])
            for min_gain in GAIN_THRESHOLDS
        ]
        num_windows = np.diff(offsets)
        sqrt_fractions = np.sqrt(counts / np.maximum(num_windows, 1))
        has_gain = counts[0] > 0
        base_features = [
            np.ones(len(num_windows)),
            has_gain,
            has_gain * np.log1p(num_windows),
        ]
        return np.column_stack([*base_features, *np.log1p(counts), *sqrt_fractions])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the calibrated weights of their features."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full text, so duplicate rows get the same score. Null or empty
        text has no gains and scores low. Existing columns with these names are replaced.
        """

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_text_slices(texts):
                    features = self.dictionaries.evidence(as_bytes(texts[row_slice]))
                    yield pa.array(_sigmoid(features @ self.weights))

        scored = with_struct_fields(
            docs, struct(predict_proba(null_to_empty()).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Labels with a null id or value are ignored, and an id with conflicting labels is toxic. Exact
    and near duplicates count once. If either class is missing, the model gives every text the
    smoothed fraction of toxic examples, which is 0.1 if there are no examples at all.
    """
    texts, is_toxic, prior = _sample_training_data(docs, labels, config)
    if is_toxic.all() or not is_toxic.any():
        empty = Dictionaries(b"", b"", config.window_words)
        return ToxicityModel(
            empty, empty.evidence([b""])[0] * math.log(prior / (1 - prior))
        )
    term_matrix = _DocumentTermMatrix.of(texts)
    folds = np.arange(len(texts)) % _NUM_FOLDS
    features = []
    for fold in range(_NUM_FOLDS):
        dictionaries = term_matrix.dictionaries(is_toxic, folds != fold, config)
        features.append(dictionaries.evidence(compress(texts, folds == fold)))
    weights = _fit_calibration(
        np.vstack(features), is_toxic[np.argsort(folds, kind="stable")], prior
    )
    return ToxicityModel(
        term_matrix.dictionaries(is_toxic, folds >= 0, config), weights
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], np.ndarray, float]:
    """Return full texts sampled per class in hash order, their labels, and the toxic prior."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    key = F.hex(document_key()).alias("doc_key")
    doc_metadata = docs.select(
        "doc_id",
        xxhash64(null_to_empty()).alias("hash"),
        octet_length(null_to_empty()).alias("size"),
        key,
    )
    examples = stage(
        doc_metadata.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("hash", "size")
        .agg(expr("max(int(toxic)) > 0 AS toxic"), F.min("doc_key").alias("doc_key"))
    )
    selected = []
    for toxic in (True, False):
        remaining_bytes = config.sample_bytes
        class_examples = examples.filter(col("toxic") == toxic).orderBy("hash")
        for example in class_examples.head(config.sample_documents):
            if example.size <= remaining_bytes:
                remaining_bytes -= example.size
                selected.append((example.doc_key, len(selected), toxic))
    keys_df = literal_table(
        docs.sparkSession, selected, "doc_key string, place int, toxic boolean"
    )
    texts_df = docs.select(key, null_to_empty().cast("binary").alias("text"))
    sample = (
        texts_df.join(broadcast(keys_df), "doc_key")
        .distinct()
        .toArrow()
        .sort_by("place")
    )
    prior = examples.selectExpr("(count_if(toxic) + 0.1D) / (count(*) + 1)").first()[0]
    texts = sample["text"].to_pylist()
    keep_mask = _near_dedup_mask(texts)
    return (
        list(compress(texts, keep_mask)),
        np.array(sample["toxic"], bool)[keep_mask],
        prior,
    )


def _near_dedup_mask(texts: Sequence[bytes]) -> np.ndarray:
    """Return a mask that drops near duplicates of earlier texts, using bottom-k trigram sketches.

    Otherwise, every rare word in a heavily duplicated toxic text would look discriminative.
    """
    seen_hashes = set()
    keep_mask = np.zeros(len(texts), bool)
    for index, words in enumerate(map(_tokenize, texts)):
        trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
        sketch = nsmallest(_SKETCH_SIZE, set(map(xxhash.xxh3_64_intdigest, trigrams)))
        keep_mask[index] = 2 * len(seen_hashes.intersection(sketch)) <= len(sketch)
        seen_hashes.update(sketch)
    return keep_mask


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """Sparse binary matrix recording which words occur in each sampled text."""

    vocabulary: pa.Array
    text_of_use: np.ndarray
    word_of_use: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _DocumentTermMatrix:
        distinct_words = [
            pa.array(sorted(set(_tokenize(text))), pa.binary()) for text in texts
        ]
        encoded = pa.concat_arrays(distinct_words).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), [len(words) for words in distinct_words]
        )
        return cls(encoded.dictionary, text_indices, encoded.indices.to_numpy())

    def dictionaries(
        self, is_toxic: np.ndarray, train_mask: np.ndarray, config: TrainingConfig
    ) -> Dictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``."""
        toxic_mask = (is_toxic & train_mask)[self.text_of_use]
        nontoxic_mask = (~is_toxic & train_mask)[self.text_of_use]
        is_discriminative = self._telling(toxic_mask, nontoxic_mask)[self.word_of_use]
        toxic_words = self._words_of(toxic_mask & is_discriminative)
        nontoxic_words = self._words_of(nontoxic_mask & ~is_discriminative)
        similar_words = [
            _longest_prefix_match(word, nontoxic_words) for word in toxic_words
        ]
        trained = (
            _train_dictionary(words, config.dictionary_bytes)
            for words in (toxic_words, similar_words)
        )
        return Dictionaries(*trained, config.window_words)

    def _words_of(self, mask: np.ndarray) -> list[bytes]:
        return (
            self.vocabulary.take(np.unique(self.word_of_use[mask])).sort().to_pylist()
        )

    def _telling(self, toxic_mask: np.ndarray, nontoxic_mask: np.ndarray) -> np.ndarray:
        """Flag the words with a prefix that is significantly overrepresented in toxic texts."""
        base_rate = (toxic_mask.sum() + 1) / (
            toxic_mask.sum() + nontoxic_mask.sum() + 2
        )
        terminated_words = pc.binary_join_element_wise(self.vocabulary, b"", b" ")
        is_discriminative = np.zeros(len(terminated_words), bool)
        for length in _STEM_BYTES:
            stems = (
                pc.binary_slice(terminated_words, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            n_toxic, n_nontoxic = (
                np.bincount(stems[self.word_of_use[mask]], minlength=len(stems)) + 1e-9
                for mask in (toxic_mask, nontoxic_mask)
            )
            rate = n_toxic / (n_toxic + n_nontoxic)
            llr = n_toxic * np.log(rate / base_rate) + n_nontoxic * np.log(
                (1 - rate) / (1 - base_rate)
            )
            is_frequent = (
                n_toxic * (1 - base_rate) >= _MIN_TOXIC_RATIO * base_rate * n_nontoxic
            )
            is_discriminative |= (is_frequent & (llr >= _MIN_TOXIC_EVIDENCE))[stems]
        return is_discriminative


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _encode_windows(
    words: Sequence[bytes], width: int, padding: bytes = _PADDING
) -> list[bytes]:
    """Group words into windows, replacing each byte with a running checksum of its word.

    This encoding only lets words match from their start, so a non-toxic word does not compress
    better just because it shares a suffix with a toxic one.
    """
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    spaces = np.flatnonzero(data == ord(" ")).astype(np.uint32)
    word_start = np.repeat(spaces, np.diff(spaces, append=len(data)))
    hashes = (
        (np.arange(len(data), dtype=np.uint32) - word_start << 8) + data
    ) * _HASH_MULTIPLIER
    sums = np.cumsum(hashes ^ hashes >> 15, dtype=np.uint32)
    encoded = (np.square(sums - sums[word_start]) >> 24).astype(np.uint8).tobytes()
    boundaries = [*spaces[:-1:width].tolist(), len(data) - 1]
    return [encoded[start : end + 1] + padding for start, end in pairwise(boundaries)]


def _longest_prefix_match(word: bytes, sorted_words: Sequence[bytes]) -> bytes:
    """Return the entry of ``sorted_words`` that has the longest common prefix with ``word``."""
    index = bisect(sorted_words, word)
    candidates = sorted_words[max(index - 1, 0) : index + 1]
    return max(
        candidates, key=lambda other: len(commonprefix([word, other])), default=b""
    )


def _train_dictionary(words: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary. The trainer needs many samples, so the words are repeated."""
    if not words:
        return b""
    samples = _encode_windows(words, 1, padding=b"\n") * (64 // len(words) + 2)
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=6, split_point=1.0
    ).as_bytes()


def _compressed_lengths(dictionary: bytes, windows: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(len, map(_make_compressor(dictionary), windows)), np.int64, len(windows)
    )


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a raw-content compressor, as entropy tables would measure language, not toxicity."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=5,
        min_match=_MIN_MATCH_LENGTH,
        write_content_size=False,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary.ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=parameters
    ).compress


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, reweighting the classes to the prior."""
    toxic_rate = is_toxic.mean()
    sample_weights = np.where(
        is_toxic, prior / toxic_rate, (1 - prior) / (1 - toxic_rate)
    )
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge
        gradient = features.T @ (sample_weights * (is_toxic - probs)) - ridge @ weights
        weights += np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
