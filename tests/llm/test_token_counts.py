"""Test token counts against the reference tokenizer libraries on synthetic and fuzzed texts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import EDGE_CASE_DOCUMENTS
from yearbook.llm.token_counts import HuggingFaceCounter, count_tokens, load_counter


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer(name):
    rng = random.Random(2)
    fragments = [
        *"  \n\r\t\0▁é🌍日.'",
        " " * 17,
        " the",
        "ing",
        "The",
        "2031",
        "<s>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    path = tokenizer_path(name)
    counts, single_token_counts = load_counter(path).count(pa.array(texts))
    assert counts.tolist() == list(map(load_reference_counter(path), texts))
    assert 0 < single_token_counts.sum() < counts.sum()


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counts, single_token_counts = HuggingFaceCounter.prove(
        tokenizer.to_str().encode()
    ).count(pa.array(["abc ab"]))
    assert (counts[0], single_token_counts[0]) == (3, 1)


def test_counts_tokens_for_each_edge_case_row(odd):
    path = tokenizer_path("piece_bpe_32k.model")
    rows = count_tokens(odd, path).collect()
    reference_counter = load_reference_counter(path)
    assert [row.n_tokens for row in rows] == [
        reference_counter(row.text or "") for row in rows
    ]
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert count_tokens(odd.filter("text IS NULL"), path).first().n_tokens == 0
    assert count_tokens(odd.limit(0), path).isEmpty()


def test_unsupported_tokenizer_format_raises():
    with pytest.raises(ValueError, match="neither"):
        load_counter("ranks.txt")
