"""Clean, deduplicate, decontaminate, mix and tokenize raw documents into token files.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema and drop any extra columns. The first stage filters out null text, and the others treat it as
empty. Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from epitally.llm import recipe
from epitally.llm.decontamination import drop_contaminated
from epitally.llm.line_quality import filter_by_quality
from epitally.llm.mixing import mix
from epitally.llm.simhash import drop_near_duplicates
from epitally.llm.token_files import document_digests, write_token_files
from epitally.session import build_session
from epitally.sources import files
from epitally.workspace import ensure_parallelism, make_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip per-source boilerplate lines."""
    filtered_df = filter_by_quality(ensure_parallelism(docs.select(COLUMNS)))
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(COLUMNS), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a ``benchmark`` table item."""
    benchmark_df = spark.read.parquet(files.join_path(sf_dir, "benchmark.parquet"))
    return drop_contaminated(docs.select(COLUMNS), benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the recipe's domain, language and source weights."""
    mixed_df = mix(
        docs.select(COLUMNS), recipe.mixture_levels(), max_epochs=recipe.MAX_EPOCHS
    )
    return mixed_df.select(COLUMNS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write Arrow token files, then read them back to return each row's position and checksum."""
    folder = folder or files.join_path(
        make_scratch_folder(spark, "tokens"), "sequences"
    )
    write_token_files(docs, folder, recipe.ID_TOKENIZER, recipe.END_ID)
    return document_digests(spark, folder)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Token files are written to ``token_folder`` if given, which must be a new directory. All other
    output stays in the session's shared scratch directory until the application exits.
    """
    scratch_dir = make_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(files.join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is write_token_ids else {}
        result_df = stage(spark, docs, sf_dir, **options)
        path = files.join_path(scratch_dir, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    given = parser.parse_args()
    written = run(build_session(), given.tables, given.token_folder)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
