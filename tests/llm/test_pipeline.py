"""End-to-end tests for the corpus pipeline on sample documents with injected bad records."""

import pyarrow.parquet as pq

import corpus_pipeline
from standin.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
)
from tests.support import make_df, sample_folder, collect_sorted_tuples


def test_stages_drop_injected_records_and_retain_clean_documents(spark):
    data_dir = sample_folder("sf0.001")
    table_names = "documents", "labels", "benchmark"
    sample, labels, benchmark_items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in table_names
    )
    texts = {row["doc_id"]: row["text"] for row in sample}
    clean_ids = {
        row["doc_id"]
        for row in labels
        if row["quality"] and len(texts[row["doc_id"]].split()) >= 50
    }
    first_id, second_id = sorted(clean_ids, key=lambda doc_id: -len(texts[doc_id]))[:2]
    contaminated_text = f"{texts[second_id][:1500]} {benchmark_items[0]['text']}"
    injected = [
        (9001, texts[first_id]),
        (9002, replace_random_words(texts[first_id], 1, 2)),
        (9003, contaminated_text),
        (9004, "spam " * 80),
    ]
    rows = [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in sample]
    docs_df = make_documents_df(
        spark,
        rows
        + [(*case, None, "planted") for case in injected]
        + make_edge_case_rows(2000),
    )

    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]

    def get_remaining_injected_ids(stage_name):
        return sorted(
            set(ids_by_stage[stage_name]) & {doc_id for doc_id, _ in injected}
        )

    assert clean_ids <= set(ids_by_stage["quality_rules"])
    assert [get_remaining_injected_ids(name) for name in list(ids_by_stage)[:3]] == [
        [9001, 9002, 9003],
        [9003],
        [],
    ]
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["decontamination"])
    assert len(ids_by_stage["source_mixing"]) > len(set(ids_by_stage["source_mixing"]))
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]


def test_empty_input_writes_complete_empty_token_output(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "item_id bigint, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).collect()
        == []
    )
    assert (tmp_path / "tokens" / "format.json").exists()
    assert (
        spark.read.parquet(str(tmp_path / "tokens" / "reading_order")).collect() == []
    )
