"""Queries that run each corpus operator with default settings on the full tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, crc32, lit, lower, lpad, octet_length

from epitally.llm import recipe
from epitally.llm.columns import text_or_empty
from epitally.llm.decontamination import find_contamination
from epitally.llm.language import identify_language, train_language_model
from epitally.llm.line_quality import assess_quality
from epitally.llm.mixing import mix
from epitally.llm.ngram_scoring import score_texts
from epitally.llm.sharding import text_size, write_shards
from epitally.llm.simhash import near_duplicate_classes
from epitally.llm.token_counts import count_tokens
from epitally.llm.token_files import document_digests, write_token_files
from epitally.llm.toxicity import score_toxicity, train_toxicity_model
from epitally.sources import files
from epitally.workspace import ensure_parallelism, make_scratch_folder


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_parallelism(
        _read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards balanced by byte size and return their shard assignments."""
    output_dir = files.join_path(make_scratch_folder(spark, "shards"), "documents")
    return write_shards(
        _read_table(spark, data_dir, "documents"), output_dir, recipe.SHARDS
    ).select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance."""
    matches_df = find_contamination(
        _read_texts(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        col("matches.item_id").alias("item_ids"),
        array_min("matches.edits").alias("min_edits"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate class."""
    docs = _read_texts(spark, data_dir)
    classes_df = near_duplicate_classes(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return classes_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and boilerplate counts and quality filter result."""
    return assess_quality(_read_texts(spark, data_dir, "source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as Arrow files, and read back each document's location and checksum."""
    output_dir = files.join_path(make_scratch_folder(spark, "tokens"), "sequences")
    docs = _read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, recipe.ID_TOKENIZER, recipe.END_ID)
    return document_digests(spark, output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    held_out = _in_fold(1, 3)
    train_labels_df = _read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(
        _read_table(spark, data_dir, "documents"), train_labels_df
    )
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores_df = score_toxicity(_read_texts(spark, data_dir), model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = _in_fold(1, 3)
    model = train_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = identify_language(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a same-size corpus with the recipe's weights, one row per document occurrence."""
    levels = recipe.mixture_levels()
    mixed_df = mix(
        _read_table(spark, data_dir, "documents"), levels, max_epochs=recipe.MAX_EPOCHS
    )
    domain = levels[0].column.alias("domain")
    return mixed_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(_read_texts(spark, data_dir), recipe.COUNT_TOKENIZER).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > recipe.TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 10% holdout."""
    scores_df = score_texts(
        _read_table(spark, data_dir, "documents"), training=~_in_fold(0, 10)
    )
    return scores_df.withColumn("trained_on", ~col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )
