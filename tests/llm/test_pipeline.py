"""End-to-end tests for the pipeline stages, plus empty-input tests for every corpus plan."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerfline.llm import plans
from kerfline.workspace import stage
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_corpus,
    generate_sentence,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def write_corpus(spark, output_dir, **rows_by_table) -> str:
    for table_name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(table_name, []), schema)
        df.coalesce(1).write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: clean and low-quality documents, plus one case per stage (IDs 100+)."""
    footer = generate_sentence(900, 40)
    words = generate_sentence(1, 80).split()
    texts = {doc_id: generate_sentence(doc_id, 80) for doc_id in range(40)}
    texts |= {
        doc_id: generate_sentence(doc_id, 80).replace(" ", "### ")
        for doc_id in range(40, 60)
    }
    texts |= {
        0: f"{generate_sentence(0, 80)}\n{footer}",
        100: f"{generate_sentence(100, 80)}\n{replace_random_words(footer, 0, 1)}",
        101: texts[2],
        102: " ".join(words[:40]) + "\n" + " ".join(words[40:]),
        103: f"{generate_sentence(103, 70)} {generate_sentence(901, 12)}",
    }
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", f"source{doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 40), 0) for doc_id in range(60)],
        benchmark=[(1, generate_sentence(901, 30))],
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


def collect_stage_results(spark, df, data_dir) -> list[list]:
    columns, results = df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stage(transform(spark, df, data_dir), "stage")
        results.append(df.collect())
    return results


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_results, mixed_rows = collect_stage_results(spark, documents_df, corpus_dir)
    ids_by_stage = [
        {row.doc_id for row in rows}
        for rows in (documents_df.collect(), *filter_results)
    ]
    dropped_ids = [before - after for before, after in pairwise(ids_by_stage)]
    assert dropped_ids == [set(range(40, 60)), {101}, {102}, {103}]
    (trimmed_row,) = (row for row in filter_results[-1] if row.doc_id == 100)
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_sentence(100, 80),
        len(generate_sentence(100, 80)),
    )

    total_words = sum(len(row.text.split()) for row in filter_results[-1])
    for source, weight in (("source0", 5), ("source1", 2), ("source2", 1)):
        sampled_words = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 8, abs=60)
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        mixed_rows
    )


def test_all_stages_handle_edge_cases(spark, empty_corpus_dir):
    conflicting_columns = dict.fromkeys(
        ["epoch", "score", "kept", "size", "items", "weight"], F.expr("map(1, 2)")
    )
    results = collect_stage_results(
        spark,
        make_edge_case_corpus(spark).withColumns(conflicting_columns),
        empty_corpus_dir,
    )
    assert list(map(len, results[:-1])) == [11, 9, 8, 8]
    assert {row.doc_id for row in results[-1]} >= {1, 6}


@pytest.mark.parametrize(
    "plan",
    [
        plans.quality_scores,
        plans.source_mix,
        plans.near_duplicate_groups,
        plans.embedding_neighbours,
        plans.similar_lines_removed,
        plans.benchmark_overlap,
        plans.chat_transcripts,
        plans.repeated_lines_removed,
        plans.repeated_passages_removed,
        plans.long_repeats_removed,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, plan):
    assert plan(spark, empty_corpus_dir).collect() == []
