"""Find benchmark items inside documents, even where they were slightly edited.

Windows of an item's size are embedded by CGK walks and looked up in bit-sampling hash tables of
the items (see ``cgk``). Each collision names an item, whose edit distance is then computed
exactly. Before that, a lossless screen spares the embedding of windows that hold too few pieces of
any one item, in their places, to be close to it. The search never shuffles documents.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    make_valid_utf8,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from epitally.llm.arrays import (
    TextNormalizer,
    ngram_hashes,
    lengths_to_offsets,
    map_text_chunks,
    concat_ranges,
    run_offsets,
)
from epitally.llm.cgk import WalkHashes, hashes_for_recall, to_byte_symbols
from epitally.llm.columns import unique_column_name
from epitally.operators.joins import lookup_join
from epitally.workspace import checkpoint

_MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"
_MAX_WINDOW_CHARS = 512
_SIZE_RATIO = 1.25
_MAX_PIECE_CHARS = 12
_PIECES_PER_EDIT = 1.25
_HITS_AT_ONCE = 1 << 17
_WALK_BATCH_SIZE = 1 << 16


def substring_edit_distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into a substring of ``text``, by Myers' bit vectors."""
    if item in text:
        return 0
    places: dict[str, int] = {}
    for place, character in enumerate(item):
        places[character] = places.get(character, 0) | 1 << place
    every = (1 << len(item)) - 1
    last = 1 << len(item) - 1
    rises, falls = every, 0
    edits = fewest = len(item)
    for character in text:
        equal = places.get(character, 0) | falls
        level = (((equal & rises) + rises) ^ rises) | equal
        gains = falls | ~(level | rises)
        losses = rises & level
        edits += bool(gains & last) - bool(losses & last)
        fewest = min(fewest, edits)
        rises = (losses << 1 | ~(level | gains << 1)) & every
        falls = gains << 1 & level & every
    return fewest


def _passes_pigeonhole_filter(item: str, text: str, edits: int) -> bool:
    """Whether ``text`` has all pieces of ``item`` but ``edits`` of them, as a close copy must."""
    step = max(len(item) // (2 * edits + 1), 1)
    return (
        sum(item[at : at + step] not in text for at in range(0, len(item), step))
        <= edits
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class _Passage:
    """An item, or one of the equal parts of a very long one.

    If a whole item is within the edit rate, so is at least one of its parts.
    """

    item: int
    offset: int
    codes: np.ndarray


def _group_passages_by_size(items: list[np.ndarray]) -> list[list[_Passage]]:
    passages = []
    for number, codes in enumerate(items):
        edges = np.linspace(
            0, len(codes), math.ceil(len(codes) / _MAX_WINDOW_CHARS) + 1, dtype=int
        )
        passages += [_Passage(number, a, codes[a:b]) for a, b in zip(edges, edges[1:])]
    groups: list[list[_Passage]] = []
    for passage in sorted(passages, key=lambda passage: len(passage.codes)):
        if not groups or len(passage.codes) > _SIZE_RATIO * len(groups[-1][0].codes):
            groups.append([])
        groups[-1].append(passage)
    return groups


class _WindowTables:
    """The hash tables of passages of about one length, which share a window size."""

    def __init__(
        self, passages: list[_Passage], edit_rate: float, recall: float, seed: int
    ):
        strings = [to_byte_symbols(passage.codes) for passage in passages]
        self.passages = passages
        self.hashes: WalkHashes = hashes_for_recall(strings, edit_rate, recall, seed)
        keys = self.hashes.keys_of_strings(strings).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = (order % len(passages)).astype(np.int32)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[_Passage, int]]:
        """Each passage and window start that share a key in some table."""
        batch = max(_WALK_BATCH_SIZE // self.hashes.walks, 1)
        for first in range(0, len(starts), batch):
            some = starts[first : first + batch]
            keys = self.hashes.keys(symbols, some).ravel()
            low = np.searchsorted(self._keys, keys)
            hit = np.flatnonzero(self._keys.take(low, mode="clip") == keys)
            owners = np.searchsorted(self._keys, keys[hit], side="right") - low[hit]
            passage = self._owners[concat_ranges(low[hit], owners)].astype(np.int64)
            pairs = np.unique(passage * len(some) + np.repeat(hit % len(some), owners))
            for number, start in zip(
                (pairs // len(some)).tolist(), some[pairs % len(some)]
            ):
                yield self.passages[number], int(start)


class _PigeonholeFilter:
    """Finds where copies may start, by cutting each passage into more pieces than it has edits.

    An edit spoils one piece at most, and moves those behind it by one place at most. So a copy has
    all the other pieces, and the starts that they point to lie within its edits of each other.
    """

    def __init__(self, groups: list[list[_Passage]], edit_rate: float):
        strings = [passage.codes for group in groups for passage in group]
        lengths = np.array(list(map(len, strings)))
        self._groups = lengths_to_offsets(list(map(len, groups)))
        self._edits = (edit_rate * lengths).astype(int)
        selective = int(1 / max(_PIECES_PER_EDIT * edit_rate, 1 / _MAX_PIECE_CHARS))
        self._chars = min(selective, int((lengths // (self._edits + 1)).min()))
        pieces = lengths // self._chars
        self._intact = pieces - self._edits
        self._bits = min(int(pieces.sum()).bit_length() + 6, 22)
        slots = np.concatenate(
            [self._slots(codes)[:: self._chars] for codes in strings]
        )
        self._firsts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._known = np.diff(self._firsts) > 0
        # Adding the place of a hit gives the passage in the high bits and its start in the low.
        passages = np.arange(len(strings)).repeat(pieces) << 32
        places = self._chars * concat_ranges(np.zeros(len(strings), int), pieces)
        self._votes = (passages + _MAX_WINDOW_CHARS - places)[np.argsort(slots)]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return deque(ngram_hashes(codes, self._chars), 1).pop() >> (32 - self._bits)

    def _agreeing(self, votes: np.ndarray) -> np.ndarray:
        """Passages and the earliest and latest starts on which enough of the sorted votes agree."""
        edges = np.searchsorted(votes, np.arange(len(self._edits) + 1) << 32)
        edits = self._edits.repeat(np.diff(edges))
        intact = self._intact.repeat(np.diff(edges))
        lasts = np.arange(len(votes)) + intact - 1
        spread = np.append(votes, 1 << 62).take(lasts, mode="clip") - votes
        close = np.flatnonzero(spread <= edits)
        passage, start = np.divmod(votes[close], 1 << 32)
        start -= _MAX_WINDOW_CHARS
        return np.stack(
            [passage, start + spread[close] - edits[close], start + edits[close]]
        )

    def windows(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each group of passages, the ascending places at which a copy of one may start."""
        slots = self._slots(codes)
        places = np.flatnonzero(self._known.take(slots))
        firsts = self._firsts.take(slots := slots[places])
        hits = self._firsts.take(slots + 1) - firsts
        edges = run_offsets(lengths_to_offsets(hits)[:-1] // _HITS_AT_ONCE)
        spans = [np.zeros((3, 0), int)]
        for begin, end in zip(edges, edges[1:]):
            some = slice(
                begin, np.searchsorted(places, places[end - 1] + 2 * _MAX_WINDOW_CHARS)
            )
            votes = self._votes.take(concat_ranges(firsts[some], hits[some]))
            spans.append(
                self._agreeing(np.sort(votes + places[some].repeat(hits[some])))
            )
        passage, earliest, latest = np.hstack(spans)
        for first, last in zip(self._groups, self._groups[1:]):
            own = (first <= passage) & (passage < last)
            ends = np.sort(latest[own] + 1).clip(0, len(codes))
            begins = np.maximum(np.sort(earliest[own]), np.append(0, ends)[:-1])
            yield concat_ranges(begins, np.maximum(ends - begins, 0))


class BenchmarkIndex:
    """A bounded block of benchmark items, ready to be searched for inside a task."""

    def __init__(
        self,
        ids: list,
        items: list[np.ndarray],
        edit_rate: float,
        recall: float,
        seed: int,
    ):
        self._ids = ids
        self._items = list(map(_decode_code_points, items))
        self._edit_rate = edit_rate
        groups = _group_passages_by_size(items)
        self._tables = [
            _WindowTables(group, edit_rate, recall, seed) for group in groups
        ]
        self._screen = _PigeonholeFilter(groups, edit_rate)

    def _suspects(self, codes: np.ndarray) -> list[list[int]]:
        """Item, start and end of the stretches around collisions, with overlaps joined."""
        symbols, spans = to_byte_symbols(codes), []
        for tables, starts in zip(self._tables, self._screen.windows(codes)):
            for passage, start in tables.collisions(symbols, starts):
                length = len(self._items[passage.item])
                begin = start - passage.offset
                slack = length // 4 + int(self._edit_rate * length)
                spans.append(
                    [passage.item, max(begin - slack, 0), begin + length + slack]
                )
        joined: list[list[int]] = []
        for item, begin, end in sorted(spans):
            if joined and joined[-1][0] == item and begin <= joined[-1][2]:
                joined[-1][2] = end
            else:
                joined.append([item, begin, end])
        return joined

    def search(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """For each folded text, the items that it holds and the fewest edits that each needs."""
        found: list[dict[int, int]] = [{} for _ in offsets[1:]]
        for number, begin, end in self._suspects(codes):
            item = self._items[number]
            first, last = np.searchsorted(offsets[:-1], [begin, end], side="right") - 1
            for text in range(first, last + 1):
                stretch = _decode_code_points(
                    codes[max(begin, offsets[text]) : min(end, offsets[text + 1])]
                )
                allowed = found[text].get(number, int(self._edit_rate * len(item)))
                if not _passes_pigeonhole_filter(item, stretch, allowed):
                    continue
                if (edits := substring_edit_distance(item, stretch)) <= allowed:
                    found[text][number] = edits
        rows = [
            [(self._ids[number], edits) for number, edits in row.items()]
            for row in found
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
        )

    def matches(self) -> Column:
        """``search`` as a column over ``text``."""

        def start_task():
            fold = TextNormalizer(np.strings.isalnum)
            return lambda texts: self.search(*fold(texts.to_pylist()))

        return map_text_chunks(start_task, _MATCHES_TYPE, chunk_bytes=2 << 20)


def _iter_item_blocks(
    benchmark: DataFrame, min_chars: int, block_chars: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The ids and folded texts of all items, in blocks of about ``block_chars`` characters."""
    text = make_valid_utf8("text").alias("text")
    items = benchmark.select(col("item_id").cast("long"), text).dropna(subset="text")
    blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    fold = TextNormalizer(np.strings.isalnum)
    for block in range(blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), blocks) == block
        ).distinct()
        rows = sorted(rows.collect(), key=lambda row: row.text)
        codes, offsets = fold([row.text for row in rows])
        folded = [codes[a + 1 : b - 1] for a, b in zip(offsets, offsets[1:])]
        usable = [
            number
            for number, item in enumerate(folded)
            if len(item) >= max(min_chars, 1)
        ]
        if usable:
            yield [rows[number].item_id for number in usable], [
                folded[number] for number in usable
            ]


def _matches_by_block(docs: DataFrame, indexes: Iterator[BenchmarkIndex]) -> DataFrame:
    """Add ``matches``, null if there are none. A pass stores only its hits, by a text's digest."""
    key = unique_column_name(docs, "digest")
    digest = unhex(sha2("text", 256))
    hits = []
    for index in indexes:
        found = docs.select("text", explode(index.matches()).alias("match"))
        hits.append(checkpoint(found.select(digest.alias(key), "match").distinct()))
    by_text = reduce(DataFrame.union, hits).groupBy(key)
    by_text = checkpoint(by_text.agg(collect_list("match").alias("matches")))
    keyed = docs.drop("matches").withColumn(key, digest)
    return lookup_join(keyed, by_text, [key], "left").drop(key)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.12,
    recall: float = 0.95,
    min_item_chars: int = 20,
    block_chars: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``matches``, a sorted array of ``item_id`` and ``edits``, and ``contaminated``.

    Texts are compared as case-folded words of letters and digits. A document matches an item of
    ``benchmark`` (``item_id``, ``text``) if some stretch of it is at most ``edit_rate`` edits per
    character away. No match is false. Copies that use up all those edits are found with
    probability ``recall``, closer ones more often, and unedited ones always. Higher edit rates
    weaken the screen and need more walks, so they cost far more. A benchmark of more than
    ``block_chars`` characters is searched for block by block, in one pass each; only the hits are
    stored, and then joined to the documents.

    Null and empty texts match nothing. Items that are null or shorter than ``min_item_chars``
    would match by chance and are ignored. Repeated items count once, and repeated documents each
    keep their row. Either table may be empty. Other columns pass through; the two new ones
    replace columns of those names.
    """
    if not 0 <= edit_rate <= 0.25:
        raise ValueError("the edit rate must be between 0 and 0.25")
    blocks = _iter_item_blocks(benchmark, min_item_chars, block_chars)
    first_blocks = list(islice(blocks, 2))
    none = array().cast(_MATCHES_TYPE)
    indexes = (
        BenchmarkIndex(*one, edit_rate, recall, seed)
        for one in chain(first_blocks, blocks)
    )
    if len(first_blocks) > 1:
        marked = _matches_by_block(docs, indexes)
    else:
        marked = docs.withColumn(
            "matches", next(indexes).matches() if first_blocks else none
        )
    in_order = sort_array(array_distinct(coalesce("matches", none)))
    marked = marked.withColumn("matches", in_order)
    return marked.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows in which ``find_contamination`` finds no item, with their columns unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    marked = find_contamination(packed, benchmark, **options)
    return marked.filter("NOT contaminated").select("row.*")
