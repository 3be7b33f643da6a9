"""Small synthetic corpora for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit, when

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS


@pytest.fixture
def documents(spark):
    """Return a factory that builds a multi-partition DataFrame from (id, text) pairs."""

    def create_documents_df(rows, id_column="doc_id", text_column="text"):
        ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
        columns = {
            id_column: pa.array(ids, pa.int64()),
            text_column: pa.array(texts, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return create_documents_df


@pytest.fixture
def odd(documents):
    """Return edge-case documents with nulls, duplicates, ties and extreme lengths.

    Includes extra columns whose names collide with the operators' internal columns.
    """
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    source = when(length("text") % 2 == 0, "even")
    return documents(EDGE_CASE_DOCUMENTS).withColumns(
        {"source": source, **extra_columns}
    )
