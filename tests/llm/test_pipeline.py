"""Tests that each pipeline stage applies its filters and handles edge-case rows and empty input."""

import pytest

import corpus_pipeline
from epitally.llm.token_files import TokenSequences
from tests.build import create_df
from tests.llm.corpus import to_multiset, documents, edge_case_documents, generate_text


def test_drops_bad_documents_at_expected_stages(spark, tmp_path):
    benchmark_text = generate_text(99, 30)
    good_texts = [generate_text(seed, 600) for seed in range(8)]
    bad_texts = [
        "too short",
        good_texts[0].upper(),
        good_texts[1] + " more",
        f"{generate_text(50, 80)} {benchmark_text}",
    ]
    docs = documents(
        spark, [f"{text}\nSubscribe now" for text in good_texts + bad_texts]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_df(spark, "item_id long, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    remaining_ids = set(range(12))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{8}, {9, 10}, {11}, set()]
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids = remaining_ids - dropped_ids
        assert to_multiset(docs, "doc_id") == to_multiset(zip(remaining_ids))
    assert to_multiset(docs) == to_multiset(documents(spark, good_texts))

    tokens_dir = str(tmp_path / "tokens")
    result = (
        corpus_pipeline.run(spark, str(tmp_path), tokens_dir).orderBy("start").collect()
    )
    assert [row.doc_id for row in result] == list(range(8))
    n_stored_tokens = sum(mask.true_count for _, mask in TokenSequences(tokens_dir))
    assert n_stored_tokens == sum(row.n_tokens for row in result)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_tables, name, stage):
    empty_df = documents(spark, [])
    result_df = stage(spark, edge_case_documents(spark), tiny_tables)
    assert result_df.collect() and stage(spark, empty_df, tiny_tables).collect() == []
    assert name == "token_ids" or result_df.dtypes == empty_df.dtypes
