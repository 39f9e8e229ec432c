"""Tests for string kernel correctness and toxicity accuracy on held-out data and obfuscated insults."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from epitally.llm import queries, string_kernel
from epitally.llm.sentences import Sentences
from epitally.llm.string_kernel import LandmarkKernel
from epitally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.build import create_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)

# Synthetic placeholders for real insults.
INSULTS = ["blorthead", "snivelwit", "grunkle", "dorfling"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left_word, right_word):
    def vectorize(word):
        padded = f" {word} "
        length = string_kernel.SUBSEQUENCE_LENGTH
        weights = Counter()
        for indices in combinations(range(len(padded)), length):
            if (
                n_skipped := indices[-1] - indices[0] + 1 - length
            ) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**n_skipped
                )
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    left = vectorize(left_word)
    right = vectorize(right_word)
    return (
        sum(value * right.get(key, 0) for key, value in left.items())
        ** string_kernel.DEGREE
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    return [row.score for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[n % 4] * (n % 3 == 0) for n in range(600)]
    texts = [
        f"{generate_text(n, 4)} {insult} {generate_text(-n, 5)}."
        for n, insult in enumerate(insults)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
    )
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_kernel_matches_reference():
    words = [
        "",
        "a",
        "ab",
        "grunkle",
        "grxunkle",
        "gruuunkle",
        "ababababab",
        "größer字",
        "uncle",
    ]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[1:]] for word in words
    ]
    assert LandmarkKernel(words[1:])(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_tokenizes_texts_into_sentences_and_words():
    texts = ["One, TWO. Th-r.ee\nf o u r a", "", "é" * 30 + " x", "w " * 2 + "ab " * 30]
    tokenized = Sentences.of(pa.array(texts))
    sentences = np.split(
        np.array(tokenized.words.to_pylist()), tokenized.sentences[1:-1]
    )
    assert [" ".join(filter(None, sentence)) for sentence in sentences] == [
        *("one two", "three", "foura"),
        "",
        f"{'é' * 24} {'é' * 6} x",
        *("w w" + " ab" * 22, " ".join(["ab"] * 8)),
    ]
    assert tokenized.texts.tolist() == [0, 3, 4, 5, 7]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = ["BLORTHEAD", "g.r.u.n.k.l.e", "g r u n k l e"]
    obfuscated += ["snivexlwit", "dorfliing", "blor7thead"]
    toxic_texts = [
        f"{generate_text(5000 + n, 3000)} {word} {generate_text(n, 3)}"
        for n, word in enumerate(obfuscated)
    ]
    assert min(scores(spark, model, toxic_texts)) >= 0.7
    assert (
        max(scores(spark, model, [generate_text(7000 + n, 3000) for n in range(20)]))
        < 0.7
    )


def test_flags_insults_split_by_separators_but_not_across_documents(spark, model):
    # The synthetic insults, deliberately split in two.
    split_insults = [
        "grun kle",
        "dorf/ling",
        "blort, head",
        "sniv\nelwit",
        "sniv exlwit",
    ]
    texts = [
        f"{generate_text(5000 + n, 30 + n)} {word} {generate_text(n, 3)}"
        for n, word in enumerate(split_insults)
    ]
    assert min(scores(spark, model, texts)) >= 0.7
    assert max(model.start_task()(pa.array(["gru", "nkle"])).to_pylist()) < 0.7


def test_held_out_accuracy_without_label_leakage(spark, small_tables, tmp_path):
    scored_df = queries.toxicity_scores(spark, small_tables).cache()
    labels_df = spark.read.parquet(f"{small_tables}/labels.parquet")
    confusion_matrix = to_multiset(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = labels_df.join(scored_df, "doc_id").select(
        "doc_id", flipped_label.alias("toxic")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_tables}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored_df
    )
    scored_df.unpersist()


def test_trains_and_scores_on_edge_case_rows(spark, model):
    labels = [
        (None, 1),
        (10, 1),
        (11, 0),
        (12, 1),
        (13, None),
        (5, 0),
        (-7, 0),
        (-7, 1),
        (20, 0),
    ]
    for trained_model in (
        model,
        train_toxicity_model(
            edge_case_documents(spark), create_df(spark, LABELS_SCHEMA, labels)
        ),
    ):
        scored_df = score_toxicity(edge_case_documents(spark), trained_model)
        assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(
            edge_case_rows()
        )
    assert_extra_columns_preserved(scored_df, "score")
    assert max(scores(spark, model, [None, ""])) < 0.1


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [], 0.5), (["aa", "bb"], [0, 0], 0.25), (["", " "], [0, 1], 0.5)],
)
def test_uninformative_labels_produce_constant_score(spark, texts, labels, score):
    constant_model = train_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, enumerate(labels))
    )
    assert scores(spark, constant_model, [None, "some words"]) == pytest.approx(
        [score] * 2
    )
    assert scores(spark, constant_model, []) == []
