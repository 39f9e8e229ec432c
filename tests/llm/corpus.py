"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "shard slot range position size matches contaminated row fingerprint class identity count host"
    " host_key unwanted record kept n_words score lang_pred leaf quota epoch n_tokens block rank"
    " label toxic start ids a.b"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate space-separated random words of two to eight letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  three \n\n short\twords ",
    "a b c d e a b c d e a b c d e f",
    "x x x x x x x x x x x x",
    "same line\nsame line\n \n \nsame line \nsame line",
    "ÉCOLE İstanbul Straße ǅ ﬁne é a b c  d　  e \x85 f\x1c g",
    "漢字かな交じり文 🦩🦩 \U00020000 \x00 �",
    "it's we'll 'tis ''s a  <|endoftext|> b<|endoftext|>\n<s> </s> <unk> <0x41> ▁x▁▁y",
    "#*$%&|<> 12345 3.14 !!!! ....",
    " " * 700 + "x" + "ab" * 400 + "\r\n" * 9,
    generate_text(1, 60_000),
    generate_text(2, 3_000).replace(" ", ""),
]


def documents(
    spark: SparkSession, texts: Iterable, lang="en", source="src1"
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, null columns, a duplicate id and duplicate rows."""
    rows = [(10 + i, text, "en", "src1", 0) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None, None, None),
        (None, generate_text(3, 30), None, "src2", None),
    ]
    rows += [
        (5, generate_text(4, 30), "de", None, 1),
        (5, generate_text(5, 30), "de", None, 1),
    ]
    return rows + [(-7, generate_text(6, 30), "fr", "src2", 2)] * 3


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a multi-partition DataFrame of ``edge_case_rows`` plus the ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, edge_case_rows()).repartition(3)
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def assert_extra_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and only the ``overwritten`` extra columns changed."""
    assert len(set(result.columns)) == len(result.columns)
    preserved = [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert set(to_multiset(result, *preserved)) == {("mine",) * len(preserved)}


def query_documents(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
