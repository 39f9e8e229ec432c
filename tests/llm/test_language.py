"""Tests for language identification: held-out accuracy, sparsity, calibration and bounded sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from epitally.llm import queries
from epitally.llm.language import (
    FtrlParams,
    fit_temperature,
    identify_language,
    train_language_model,
)
from epitally.llm.sampling import labelled_sample
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    generate_text,
)

# Two synthetic languages with mostly overlapping alphabets.
LETTERS = {"xa": "abcdefghij", "xb": "bcdefghijk"}


@pytest.fixture(scope="module")
def labelled(spark):
    xa_df, xb_df = (
        documents(
            spark,
            [generate_text(seed, 80, letters) for seed in range(150)],
            lang=language,
        )
        for language, letters in LETTERS.items()
    )
    return xa_df.union(xb_df)


def test_held_out_accuracy_without_label_leakage(spark, small_tables, tmp_path):
    predictions_df = queries.predicted_languages(spark, small_tables).cache()
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").join(
        predictions_df, "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert docs.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.98

    masked_df = docs.select(
        "doc_id", "text", expr("if(held_out, 'xx', lang)").alias("lang")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        queries.predicted_languages(spark, str(tmp_path))
    ) == to_multiset(predictions_df)
    predictions_df.unpersist()


def test_prediction_uses_full_text_and_l1_penalty_induces_sparsity(spark, labelled):
    model = train_language_model(labelled)
    texts = [
        generate_text(1, 500, LETTERS["xa"])
        + " "
        + generate_text(2, 5000, LETTERS["xb"]),
        "aba",
        "cde",
    ]
    predictions = (
        identify_language(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions[:2]] == ["xb", "xa"] and predictions[
        2
    ].score < predictions[1].score
    dense_model = train_language_model(labelled, optimiser=FtrlParams(l1=0))
    assert np.count_nonzero(model.weights) < np.count_nonzero(dense_model.weights) / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_trains_and_predicts_on_edge_case_rows(spark):
    predictions_df = identify_language(
        edge_case_documents(spark), train_language_model(edge_case_documents(spark))
    )
    for text, language, score in to_multiset(
        predictions_df, "text", "lang_pred", "score"
    ):
        if any(map(str.isalpha, text or "")):
            assert language in ("de", "en", "fr") and 0.3 < score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert_extra_columns_preserved(predictions_df, "lang_pred", "score")


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    assert to_multiset(
        identify_language(documents(spark, ["abc"]), model), "lang_pred"
    ) == {("und",): 1}
    assert identify_language(documents(spark, []), model).count() == 0


def test_samples_are_bounded_balanced_and_deterministic(spark, labelled):
    docs = labelled.union(documents(spark, ["rare"] * 3, lang="xc"))
    texts, labels = labelled_sample(docs, "lang", max_rows=1000, max_bytes=30_000)
    assert 10_000 < sum(map(len, texts)) <= 30_000 and labels.count("xc") == 1
    assert labelled_sample(docs.repartition(5), "lang", 1000, 30_000) == (texts, labels)
    assert 0 < len(labelled_sample(docs, "lang", max_rows=12, max_bytes=10**9)[0]) <= 12
