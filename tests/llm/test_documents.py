"""Tests that document annotation returns the same result with every join strategy."""

import pytest

from kerfline.llm.common.documents import annotate, document_key
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("route", [{}, {"sparse": True}, {"bulky": True}])
def test_annotates_only_matching_documents_without_broadcast(
    spark, no_broadcasts, route
):
    rows = [
        (1, "a", "k"),
        (1, "a", "k"),
        (1, "b", "k"),
        (None, "a", None),
        (2, None, "k"),
    ]
    rows += [(doc_id, "", "k") for doc_id in range(3, 50)]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, found string")
    annotations_df = (
        documents_df.filter("text = 'a' OR text IS NULL")
        .select(*document_key())
        .distinct()
    )
    annotated_df = annotate(
        documents_df,
        annotations_df,
        lambda annotation: {"hit": annotation.isNotNull()},
        **route
    )
    assert_rows_equal(annotated_df, [(*row, row[1] in ("a", None)) for row in rows])
