"""Test benchmark contamination detection on synthetic questions and documents."""

import pytest

from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, generate_text
from yearbook.llm.decontamination import drop_contaminated, flag_contaminated

WALK_TEMPLATE = (
    "{} walks {} {} to the market every morning and then {} walks back along the river with {}. "
    "How far does {} walk if {} takes the same road home?"
)
WALK_ITEM = WALK_TEMPLATE.format("Tom", "3", "miles", "Tom", "Ann", "Tom", "he")
SHORT_ITEM = "What is the capital of Arvia?"
TABLE_ITEM = "Arvia 12 Brem 7 Dulo 30 Tesh 4 Orsé 19"


@pytest.fixture
def benchmark(documents):
    items = [
        (1, WALK_ITEM),
        (1, WALK_ITEM),
        (2, SHORT_ITEM),
        (3, TABLE_ITEM),
        (4, "Yes."),
    ]
    same_template_item = (
        9,
        WALK_TEMPLATE.format("Eve", "8", "yards", "Eve", "Bo", "Eve", "she"),
    )
    return documents([*items, (5, None), same_template_item], "item_id")


def test_detects_items_with_consistent_parameter_substitutions(documents, benchmark):
    cases = {
        WALK_ITEM: (1, 0),
        WALK_ITEM.upper(): (1, 0),
        WALK_ITEM.replace(" ", "\n ").replace("?", " ?!"): (1, 0),
        WALK_ITEM.replace("the ", "the%%% "): (1, 0),
        WALK_TEMPLATE.format(
            "Zorbu", "1,250.5", "km", "Zorbu", "Mary Jane", "Zorbu", "she"
        ): (1, 4),
        WALK_TEMPLATE.format(
            "Tom", "twenty five", "miles", "Tom", "Ann", "Tom", "he"
        ): (1, 1),
        WALK_TEMPLATE.format("Tom", "3", "miles", "Ben", "Ann", "Carl", "he"): None,
        WALK_TEMPLATE.format("Ann", "3", "miles", "Ann", "Ann", "Ann", "she").replace(
            "the", "my"
        ): None,
        "walks back along the river with nobody at all": None,
        "What is the capital of Brem?": (2, 0),
        TABLE_ITEM: (3, 0),
        "Kesh 1 Lorn 2 Mav 3 Nool 5 Pirr 8": None,
        "Yes.": None,
    }
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(-n - 1, 30)}"
        for n, passage in enumerate(cases)
    ]
    rows = (
        flag_contaminated(documents(enumerate(texts)), benchmark)
        .sort("doc_id")
        .collect()
    )
    matches = [
        (row.item_id, row.changed_slots) if row.contaminated else None for row in rows
    ]
    assert dict(zip(cases, matches)) == cases


def test_detects_edited_item_within_but_not_across_documents(documents):
    words = generate_text(1, 20).split()
    texts = [[*words[:10], "inserted", *words[10:]], words[:10], words[10:]]
    docs = (
        documents(enumerate(map(" ".join, texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    decontaminated_df = drop_contaminated(
        docs, documents([(1, " ".join(words))], "item_id")
    )
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [1, 2]


def test_flags_edge_case_rows_independently(odd, documents):
    items = [
        (None, generate_text(8, 45)),
        (1, generate_text(7, 31)),
        (2, generate_text(5, 40)),
        (3, LONG_TEXT[-300:]),
    ]
    rows = flag_contaminated(odd, documents(items, "item_id")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        expected_ids = [item_id for item_id, text in items if text in (row.text or "")]
        assert (row.contaminated, row.n_items, row.doc_key) == (
            bool(expected_ids),
            len(expected_ids),
            "mine",
        )
        assert [row.item_id] == (expected_ids or [None])


def test_empty_benchmark_keeps_all_rows(odd, benchmark):
    assert drop_contaminated(odd, benchmark.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
