"""Quality rules: remove each host's boilerplate lines and filter out low-quality documents.

Uses only built-in Spark functions. Only line hashes are shuffled for counting, and the
per-document rules run on arrays within each row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from epitally.functions.arrays import count_at_most
from epitally.llm.columns import (
    WORD,
    text_or_empty,
    unique_column_name,
    with_fields,
    words,
)
from epitally.operators.joins import lookup_join
from epitally.sources import files
from epitally.workspace import checkpoint, make_scratch_folder

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_END_CHARS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``assess_quality``.

    A line is boilerplate if it is in more than ``max_line_documents`` of a host's documents,
    regardless of host size. Lines of at most ``short_line_chars`` characters recur by chance, so
    they must also be in more than ``max_line_share`` of them.

    A document is a near-duplicate if at most ``max_own_share`` of its words are in original lines,
    whose prefix and suffix each occur in at most ``max_line_documents`` documents. It keeps lines
    found mostly within one near-duplicate cluster, so that such documents aren't emptied.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_words: int = 10
    max_repeat_pct: int = 20
    min_kept_share: float = 0.25
    short_line_chars: int = 10
    max_own_share: float = 0.05

    def __post_init__(self):
        if not 0 < self.max_line_share <= 1:
            raise ValueError("max_line_share must be above 0 and at most 1")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` refers to it."""
    return transform(array(value), lambda x: func(x))[0]


def _parse_lines(text: Column) -> Column:
    """Return the index (``place``), ``chars``, ``words`` and ``keys`` of each non-blank line.

    The keys are hashes of the full line, its prefix and its suffix, after normalising case, digits
    and whitespace. An edited line usually retains its prefix or suffix hash.
    """

    def to_line_struct(line: Column, index: Column) -> Column:
        parts = line, left(line, lit(_END_CHARS)), right(line, lit(_END_CHARS))
        num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return struct(
            index.alias("place"),
            length(line).alias("chars"),
            (num_spaces + 1).alias("words"),
            array(*(xxhash64(lit(i), part) for i, part in enumerate(parts))).alias(
                "keys"
            ),
        )

    normalised = regexp_replace(lower(text), r"[ \t\x0B-\x0D]{2,}|[\t\x0B-\x0D]", " ")
    lines = transform(
        split(regexp_replace(normalised, "[0-9]+", "0"), "\n"), lambda x: trim(x)
    )
    return F.filter(transform(lines, to_line_struct), lambda line: line["chars"] > 0)


def _count_words(lines_col: str) -> Column:
    return aggregate(
        lines_col, lit(0).cast("long"), lambda acc, line: acc + line["words"]
    )


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Return whether a sorted array, which may be null, contains the value."""
    candidate = get(sorted_array, count_at_most(sorted_array, value) - 1)
    return coalesce(candidate == value, lit(False))


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by windows whose hashes occur more than once."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash = get(ordered, i - 1)["hash"]
            next_hash = get(ordered, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    all_distinct = size(array_distinct(windows)) == size(windows)
    starts = _evaluate_once(sort_array(indexed), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(_evaluate_once(starts, count_covered))


def _count_repeated_words(word_hashes: Column) -> Column:
    starts = sequence(lit(0), size(word_hashes) - _WINDOW_WORDS)
    windows = transform(
        starts,
        lambda start: xxhash64(*(word_hashes[start + k] for k in range(_WINDOW_WORDS))),
    )
    too_short = size(word_hashes) <= _WINDOW_WORDS
    return when(too_short, 0).otherwise(_evaluate_once(windows, _count_covered_words))


def text_statistics(text: Column) -> Column:
    """Return a struct of per-text counts.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words in five-word windows that occur more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(tokens: Column) -> Column:
        fields = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _evaluate_once(
                lines, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": _evaluate_once(
                transform(tokens, lambda x: xxhash64(x)), _count_repeated_words
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return _evaluate_once(words(text), build_stats)


def _materialize_lines(docs: DataFrame, host: Column) -> DataFrame:
    """Persist each text's ``host``, ``document`` and ``lines`` so that texts are parsed once."""
    texts = docs.select(
        host.alias("host"),
        xxhash64("text").alias("document"),
        _parse_lines(text_or_empty()).alias("lines"),
    )
    path = files.join_path(make_scratch_folder(docs.sparkSession, "lines"), "hashes")
    texts.write.parquet(path)
    return docs.sparkSession.read.schema(texts.schema).parquet(path)


def _find_repeated_keys(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's keys above the document threshold; ``common`` if above the share too."""
    # Add a null key to every document, so that its count is the host's number of documents.
    doc_keys = array_union(flatten("lines.keys"), array(lit(None).cast("long")))
    keys = texts.select("host", "document", explode(doc_keys).alias("key"))
    counts = keys.groupBy("host", "key").agg(
        count_distinct("document").alias("documents")
    )
    frequent = checkpoint(counts.filter(col("documents") > rules.max_line_documents))
    host_sizes = frequent.filter(isnull("key")).select(
        "host", col("documents").alias("size")
    )
    with_host_size = lookup_join(frequent.dropna(subset="key"), host_sizes, ["host"])
    is_common = col("documents") > rules.max_line_share * col("size")
    return with_host_size.select("host", "key", "documents", is_common.alias("common"))


def _find_repeated_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each distinct text's lines that exceed the boilerplate thresholds.

    Near-duplicates also get a cluster ID (``family``), hashed from the prefixes of their two
    longest shared lines.
    """
    lines = texts.withColumn("total", _count_words("lines"))
    lines = lines.select("host", "document", "total", inline("lines"))
    keys = lines.select("*", posexplode("keys").alias("part", "key"))
    keys = keys.withColumn("opening", col("keys")[1]).drop("keys")
    matches = lookup_join(
        keys, _find_repeated_keys(texts, rules), ["host", "key"], selective=True
    )

    is_repeated = (col("part") == 0) & (
        col("common") | (col("chars") > rules.short_line_chars)
    )
    by_doc = matches.groupBy("host", "document", "total").agg(
        collect_set(struct("words", "place", "opening")).alias("shared"),
        collect_set(
            when(is_repeated, struct("place", "words", "key", "documents"))
        ).alias("lines"),
    )
    is_near_dup = col("total") - _count_words("shared") <= rules.max_own_share * col(
        "total"
    )
    longest = F.slice(sort_array("shared", asc=False), 1, 2)
    cluster_id = when(is_near_dup, xxhash64(sort_array(longest["opening"]))).alias(
        "family"
    )
    by_doc = by_doc.filter(size("lines") > 0).select(
        "host", "document", cluster_id, "lines"
    )
    return checkpoint(by_doc).select("host", "document", "family", inline("lines"))


def find_boilerplate_lines(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return the indices (``places``) and word count (``words``) of the lines to remove.

    The result is keyed by the ``host`` and ``document`` hashes. Documents with the same text count
    once, so exact duplicates don't turn a text into boilerplate. Lines are joined to their counts
    individually, so a host may have any number of repeated lines.
    """
    lines = _find_repeated_lines(_materialize_lines(docs, host), rules)
    clusters = (
        lines.dropna(subset="family")
        .groupBy("host", "key", "documents", "family")
        .count()
    )
    near_dup_keys = clusters.filter(2 * col("count") > col("documents"))
    near_dup_keys = checkpoint(
        near_dup_keys.select("host", "key", lit(True).alias("copied"))
    )
    lines = lookup_join(lines, near_dup_keys, ["host", "key"], "left")
    by_doc = lines.filter(isnull("family") | isnull("copied")).groupBy(
        "host", "document"
    )
    line_indices = sort_array(collect_list("place")).alias("places")
    return checkpoint(by_doc.agg(line_indices, F.sum("words").alias("words")))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    remaining_lines = F.filter(
        split(text, "\n"), lambda _, i: ~_in_sorted_array(i, line_indices)
    )
    return when(line_indices.isNull(), text).otherwise(
        array_join(remaining_lines, "\n")
    )


def assess_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``text_statistics``, ``clean_text`` with host boilerplate removed, and quality flags.

    ``base_failed``: the text has fewer than ``min_words`` words, or repeats more than
    ``max_repeat_pct`` of them. ``depleted``: removing boilerplate (``n_removed_lines``,
    ``n_removed_words``) left fewer than ``min_words`` or less than ``min_kept_share`` of the words.
    ``kept``: neither flag is set.

    A null text is treated as empty and fails. Null hosts form one group. Blank lines are never
    removed. Duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through; the new ones replace existing columns of the same names.
    """
    base_names = "host_key", "text_key", "unwanted", "unwanted_words", "statistics"
    host_key, text_key, indices_col, removed_words_col, stats_col = temp_cols = [
        unique_column_name(docs, x) for x in base_names
    ]
    join_keys = {host_key: xxhash64(host), text_key: xxhash64("text")}
    boilerplate = find_boilerplate_lines(docs, join_keys[host_key], rules).toDF(
        *join_keys, indices_col, removed_words_col
    )
    # Compute statistics before the join, so texts pass through it only if the caller reads them.
    df = docs.withColumns({**join_keys, stats_col: text_statistics(text_or_empty())})
    df = lookup_join(df, boilerplate, list(join_keys), "left").withColumns(
        {
            "clean_text": _remove_lines(text_or_empty(), col(indices_col)),
            "n_removed_lines": zeroifnull(array_size(indices_col)).cast("long"),
            "n_removed_words": zeroifnull(col(removed_words_col)),
        }
    )
    df = with_fields(df, col(stats_col)).drop(*temp_cols)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_pct * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining = greatest(lit(rules.min_words), rules.min_kept_share * n_words)
    depleted = (col("n_removed_lines") > 0) & (
        n_words - col("n_removed_words") < min_remaining
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~(base_failed | depleted),
        }
    )


def filter_by_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass ``assess_quality``, with clean ``text`` and other columns unchanged."""
    packed = docs.select("text", xxhash64(host).alias("host"), struct("*").alias("row"))
    accepted = assess_quality(packed, "host", rules).filter("kept")
    cleaned_row = col("row").withField("text", col("clean_text"))
    return accepted.select(cleaned_row.alias("row")).select("row.*")
