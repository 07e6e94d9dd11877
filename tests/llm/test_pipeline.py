"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from loanlens.sources.frames import create_local_df
from loanlens.sources.storage import stage_as_parquet
from tests.llm.made_up import make_edge_case_rows, generate_text


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_local_df(
        spark, [(1, generate_text(20, 50))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, documents, folder):
    docs = documents(
        [
            *make_edge_case_rows(),
            (10, generate_text(100, 10)),
            (11, generate_text(100, 10)),
            (12, generate_text(100, 10) + " and more"),
            (13, f"{generate_text(40, 13)} {generate_text(20, 50)}"),
            (14, generate_text(50, 14), None, None),
        ]
    )
    columns, dropped_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = Counter(row.doc_id for row in docs.select("doc_id").collect())
        docs = stage_as_parquet(stage(spark, docs, folder), name)
        assert docs.columns == columns
        dropped_ids[name] = set(
            input_counts
            - Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert dropped_ids == {
        "language_id": {1, 2, 3, 4},
        "exact_dedup": {7, 10},
        "near_dedup": {12},
        "decontamination": {13},
    }
    mixed_rows = (
        corpus_pipeline.mix_sources(spark, docs, folder)
        .select("doc_id", "position")
        .collect()
    )
    assert {5} <= {row.doc_id for row in mixed_rows} <= {5, 6, 7, 11, 14}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, documents, folder, name, stage):
    expected = {"exact_dedup": {2, 3, 4, 5, 6, 7, None}, "mixing": {4, 5, 6, 7}}
    ids = {
        row.doc_id
        for row in stage(spark, documents(make_edge_case_rows()), folder).collect()
    }
    assert ids == expected.get(name, {1, 2, 3, 4, 5, 6, 7, None})


def test_language_id_retains_texts_when_all_labels_are_null(
    spark, documents, folder, caplog
):
    docs = documents(
        [
            (doc_id, text, None, source)
            for doc_id, text, _, source in make_edge_case_rows()
        ]
    )
    filtered_df = corpus_pipeline.identify_language(spark, docs, folder)
    assert (
        filtered_df.columns == docs.columns and "no language was learned" in caplog.text
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        5: 1,
        6: 1,
        7: 2,
        None: 1,
    }


def test_handles_empty_input(spark, documents, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_end_to_end_run_produces_mix_of_deduplicated_texts(spark, corpus):
    mixed_rows = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(row.position for row in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(doc_counts.values()) == {1, 2}
    assert 700 < len(doc_counts) == len({row.text for row in mixed_rows}) < 927
