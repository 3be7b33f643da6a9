"""Test held-out toxicity accuracy on synthetic texts that use invented words as insults."""

import random

import pytest

from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, generate_text
from yearbook.llm import toxicity
from yearbook.llm.toxicity import TrainingConfig, train_toxicity
from yearbook.sources.literals import literal_table

INSULTS = ["grox", "snarfle", "blatherwick", "zounder"]


def example(number):
    rng = random.Random(number)
    words = generate_text(number, 40 + number % 90).split()
    for _ in range(3 if number % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return number, " ".join(words), int(number % 5 == 0)


@pytest.fixture(scope="module")
def examples(spark):
    return literal_table(
        spark, map(example, range(600)), "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(examples, examples.filter("doc_id < 400"))


def test_classifies_held_out_texts_accurately(model, examples):
    scored_df = model.score(examples.filter("doc_id >= 400"), threshold=0.3)
    assert scored_df.filter("predicted != toxic").count() <= 2


def test_detects_insults_regardless_of_case_punctuation_and_position(model, documents):
    texts = [
        f"{generate_text(1, 30)} GROX, Snarfle!",
        f"{LONG_TEXT} {' '.join(INSULTS * 200)}",
        LONG_TEXT,
    ]
    scored_df = model.score(documents(enumerate(texts)), threshold=0.3).sort("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0]


def test_edge_case_rows_get_low_scores(model, odd):
    rows = model.score(odd).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in rows)
    assert model.score(odd.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(5, 0)],
        [(1, 1), (2, 0), (None, 1), (4, None), (5, 0), (6, 0), (6, 1), (8, 1)],
    ],
)
def test_training_handles_sparse_and_noisy_labels(odd, table, labels):
    model = train_toxicity(odd, table("doc_id long, toxic int", labels))
    assert all(0 <= row.score <= 1 for row in model.score(odd).collect())


def test_sample_respects_size_limit_and_prior_uses_full_dataset(examples):
    texts, is_toxic, prior = toxicity._sample_training_data(
        examples, examples, TrainingConfig(10, 3000)
    )
    for class_mask in (is_toxic, ~is_toxic):
        assert (
            0
            < sum(len(text) for text, in_class in zip(texts, class_mask) if in_class)
            <= 3000
        )
    assert prior == pytest.approx(0.2, abs=0.001)
