"""Tests for per-document quality counts, cross-document boilerplate removal and quality filtering."""

import random
import re
from collections import Counter

from epitally.catalog import equivalent_sql
from epitally.llm import line_quality, queries
from epitally.llm.line_quality import QualityRules, assess_quality, filter_by_quality
from tests.compare import (
    assert_same_table,
    spy_on,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.llm.corpus import (
    query_documents,
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    assessed_df = assess_quality(edge_case_documents(spark))
    assert to_multiset(assessed_df, "doc_id", *COUNT_COLUMNS) == to_multiset(
        (r[0], *plain_counts(r[1])) for r in edge_case_rows()
    )
    assert_extra_columns_preserved(assessed_df, "kept", "n_words")
    assert_extra_columns_preserved(filter_by_quality(edge_case_documents(spark)))


def test_counts_match_reference_with_overlapping_repeats(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=size)) for size in range(80)
    ]
    assert to_multiset(
        assess_quality(documents(spark, texts)), *COUNT_COLUMNS
    ) == to_multiset(map(plain_counts, texts))


def test_removes_boilerplate_per_host(spark, as_if_huge):
    def make_pages(count, start_seed):
        return [
            f"{generate_text(start_seed + n, 20)}\n\n Page  {n} OF the\tsite"
            for n in range(count)
        ]

    docs = documents(spark, make_pages(6, 0), source=None).union(
        documents(spark, make_pages(5, 10))
    )
    filtered_df = filter_by_quality(docs)
    assert collect_sorted_rows(filtered_df.filter("source IS NULL"), "text") == sorted(
        (generate_text(n, 20) + "\n",) for n in range(6)
    )
    assert collect_sorted_rows(
        filtered_df.filter("source IS NOT NULL"), "text"
    ) == sorted(zip(make_pages(5, 10)))


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    texts = [generate_text(1, 30)] * 20 + [generate_text(2, 400) + "\nagain" * 20]
    assessed_df = assess_quality(documents(spark, texts))
    assert to_multiset(assessed_df, "n_removed_lines", "kept") == {(0, True): 21}


def test_removes_short_lines_only_above_max_line_share(spark):
    docs = documents(
        spark, [generate_text(n, 20) + "\nfooter" * (n < 10) for n in range(100)]
    )
    for max_share, expected_count in ((0.1, 0), (0.09, 10)):
        assessed_df = assess_quality(docs, rules=QualityRules(max_line_share=max_share))
        assert assessed_df.filter("n_removed_lines > 0").count() == expected_count


def test_removes_long_repeated_lines_below_max_line_share_on_large_hosts(
    spark, as_if_huge
):
    passage = generate_text(-1, 40)
    texts = [f"{generate_text(10 + n, 20)}\nYes.\n{passage}" for n in range(6)] + [
        passage
    ]
    docs = documents(spark, texts + [generate_text(100 + n, 10) for n in range(1500)])
    changed_df = assess_quality(docs).filter("n_removed_lines > 0")
    expected = [(f"{generate_text(10 + n, 20)}\nYes.", True) for n in range(6)] + [
        ("", False)
    ]
    assert to_multiset(changed_df, "clean_text", "kept") == to_multiset(expected)


def test_removes_only_the_footer_from_near_duplicates(spark):
    lines = [generate_text(500 + n, 20 + 2 * n) for n in range(8)]
    near_duplicates = [
        "\n".join(lines).replace(line, f"{line} edited") for line in lines
    ]
    texts = near_duplicates + [generate_text(n, 30) for n in range(10)]
    docs = documents(spark, [f"{text}\nAll rights reserved." for text in texts])
    assert to_multiset(filter_by_quality(docs), "text") == to_multiset(zip(texts))


def test_boilerplate_only_documents_are_not_treated_as_near_duplicates(spark):
    rng = random.Random(0)
    boilerplate_lines = [generate_text(n, 12 + n) for n in range(20)]
    docs = documents(
        spark, ["\n".join(rng.sample(boilerplate_lines, 3)) for _ in range(200)]
    )
    assert filter_by_quality(docs).count() == 0


def test_rejects_documents_with_too_little_text_after_boilerplate_removal(spark):
    menu = "\n".join(generate_text(1000 + line, 3) for line in range(20))
    docs = documents(
        spark, [f"{menu}\n{generate_text(n, n)}" for n in (0, 9, 19, 20, 50, 80)]
    )
    assessed_df = assess_quality(docs).select(
        "doc_id", "n_removed_words", "depleted", "kept"
    )
    assert collect_sorted_rows(assessed_df) == [
        (n, 60, n < 3, n >= 3) for n in range(6)
    ]


def test_query_avoids_python_udfs_and_matches_sql(spark, small_tables):
    verdicts_df = queries.quality_verdicts(spark, small_tables)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    expected = query_documents(small_tables, equivalent_sql(queries.quality_verdicts))
    assert_same_table(verdicts_df.toArrow(), expected)


def test_handles_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_count_join_does_not_shuffle_lines_unique_within_a_host(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    join_calls = spy_on(monkeypatch, line_quality, "lookup_join")
    texts = [
        "\n".join(generate_text(20 * n + line, 12) for line in range(20))
        for n in range(50)
    ]
    docs = documents(spark, [f"{text}\nAll rights reserved." for text in texts])
    assert to_multiset(filter_by_quality(docs), "text") == to_multiset(zip(texts))
    (matches_df,) = (
        joined_df for _, joined_df in join_calls if "opening" in joined_df.columns
    )
    assert 150 <= count_shuffled_rows(matches_df) < 300
