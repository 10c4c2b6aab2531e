"""Removal of documents that repeat benchmark passages, found by suffix arrays of the training text.

Each run of documents is a shard with its own sorted suffix array of word
numbers.  Every suffix of every benchmark item is searched in it by
bisection, which yields the longest verbatim match, its places and all
places of the item's windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words

#: Text in one shard of the training suffix array.
SHARD_BYTES = 8 << 20


class Items(NamedTuple):
    """Benchmark words as numbers from 1 up, with each item's bounds and name, and the window size."""

    vocabulary: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    names: list[str | None]
    window: int


class Matches(NamedTuple):
    """What one shard holds of the benchmark."""

    n_words: np.ndarray
    hit: np.ndarray
    items: list[list[str]]
    longest: np.ndarray
    longest_at: np.ndarray


def index_items(benchmark: DataFrame, window: int = 10, max_bytes: int = 256 << 20) -> Items:
    """The benchmark (item_id, text) as numbers, for every task to search with.

    Items without an id are searched too, but have no name to report.
    A benchmark over ``max_bytes`` of text is refused; split it and search with each part.
    """
    plain = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; the most at once is {max_bytes}")
    table = plain.toArrow()
    split = words.split(table.column("text"), words.ALPHANUMERIC, lower=True)
    vocabulary, numbers = np.unique(split.hashes, return_inverse=True)
    return Items(vocabulary, numbers + 1, split.bounds, table.column("item_id").to_pylist(), window)


def _suffix_array(text: np.ndarray, suffixes: np.ndarray, depth: int, vocabulary: int) -> np.ndarray:
    """The suffixes of ``text`` in order of their first ``depth`` numbers, a few numbers at a time while ties last."""
    bits = max(1, int(vocabulary).bit_length())
    each = 63 // bits
    group = np.zeros(len(suffixes), np.int64)
    open_ = np.arange(len(suffixes))
    for start in range(0, depth, each):
        if not len(open_):
            break
        key = np.zeros(len(open_), np.int64)
        for k in range(start, start + each):
            key = key << bits | text[np.minimum(suffixes[open_] + k, len(text) - 1)]
        order = np.lexsort((key, group[open_]))
        places = open_[order]
        key = key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[places][1:] != group[places][:-1]))
        suffixes[open_] = suffixes[places]
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~new | np.append(~new[1:], False)
        open_ = open_[tied]
    return suffixes


def _bisect(text: np.ndarray, array: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, number: np.ndarray) -> np.ndarray:
    """First place in each range of the suffix array whose number at ``depth`` is at least the one given."""
    low, high = low.copy(), high.copy()
    while (some := low < high).any():
        middle = (low + high) >> 1
        below = text[np.minimum(array[np.minimum(middle, len(array) - 1)] + depth, len(text) - 1)] < number
        low = np.where(some & below, middle + 1, low)
        high = np.where(some & ~below, middle, high)
    return low


def _places(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges one after the other, and the range each belongs to."""
    sizes = high - low
    of = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[of], of


def search(column: pa.Array, items: Items) -> Matches:
    """Every item's windows and its longest verbatim matches in a shard of texts."""
    split = words.split(column, words.ALPHANUMERIC, lower=True)
    n, lengths = len(column), np.diff(items.bounds)
    hit, longest, longest_at = np.zeros(len(split.hashes), bool), np.zeros(n, np.int64), np.full(n, -1)
    found: list[set[str]] = [set() for _ in range(n)]
    if lengths.any() and len(split.hashes):
        place = np.minimum(np.searchsorted(items.vocabulary, split.hashes), len(items.vocabulary) - 1)
        numbers = np.where(items.vocabulary[place] == split.hashes, place + 1, 0)
        # A zero after each document ends its suffixes, as a word outside the benchmark does.
        text = np.zeros(len(numbers) + n, np.int64)
        text[np.arange(len(numbers)) + split.documents] = numbers
        # A match needs this many benchmark words in a row, so no other suffix can hold one.
        shortest = int(min(items.window, lengths[lengths > 0].min()))
        foreign = np.append(0, np.cumsum(text == 0))
        suffixes = np.flatnonzero(foreign[shortest:] == foreign[:-shortest]) if len(text) >= shortest else np.zeros(0, int)
        array = _suffix_array(text, suffixes, int(lengths.max()), len(items.vocabulary))
        document_at = np.searchsorted(split.bounds[1:-1] + np.arange(1, n), np.arange(len(text)), "right")
        # All suffixes of all items narrow their ranges of the suffix array together, a word at a time.
        item = np.repeat(np.arange(len(lengths)), lengths)
        start = np.arange(len(items.numbers))
        rest = items.bounds[1:][item] - start
        wanted = np.minimum(items.window, lengths[item])
        low, high, depth = np.zeros(len(start), np.int64), np.full(len(start), len(array)), 0
        while len(start):
            number = items.numbers[start + depth]
            low, high = _bisect(text, array, low, high, depth, number), _bisect(text, array, low, high, depth, number + 1)
            depth += 1
            on = low < high
            start, rest, wanted, item, low, high = (x[on] for x in (start, rest, wanted, item, low, high))
            full = wanted <= depth
            if full.any():
                at, of = _places(low[full], high[full])
                own = document_at[array[at]]
                better = longest[own] < depth
                longest[own[better]], longest_at[own[better]] = depth, (array[at] - own - split.bounds[own])[better]
                exact = wanted[full][of] == depth
                spots, own = array[at][exact] - own[exact], own[exact]
                hit |= words.covered(len(hit), np.unique(spots), depth)
                for d, i in np.unique(np.stack([own, item[full][of][exact]]), axis=1).T.tolist():
                    if items.names[i] is not None:
                        found[d].add(items.names[i])
            more = rest > depth
            start, rest, wanted, item, low, high = (x[more] for x in (start, rest, wanted, item, low, high))
    return Matches(split.counts, words.per_document(hit, split.bounds), [sorted(f) for f in found], longest, longest_at)


def find(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in every row's whole text, letter case and punctuation aside.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  Returns doc_id, n_words, n_hit (words inside a window),
    n_items, items_sha256 (of the sorted, comma-joined item ids),
    contaminated, items, and the longest match with the word it starts at.
    A null text has no words; repeated rows are judged alike; an item id on
    several items is listed once, and an item without an id counts as a hit
    but isn't listed; without items nothing is contaminated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index_items(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", SHARD_BYTES):
            m = search(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": m.n_words.astype(np.int64), "n_hit": m.hit,
                "n_items": pa.array([len(x) for x in m.items], pa.int64()),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in m.items],
                "contaminated": m.hit > 0, "items": pa.array(m.items, pa.list_(pa.string())),
                "longest_match": m.longest, "longest_match_at": pa.array(m.longest_at, mask=m.longest == 0),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, "
        "items array<string>, longest_match bigint, longest_match_at bigint")


def remove(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark window."""
    shared = docs.sparkSession.sparkContext.broadcast(index_items(benchmark, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text", SHARD_BYTES):
            yield batch.filter(pa.array(search(batch.column("text"), shared.value).hit == 0))

    return docs.mapInArrow(run, docs.schema)
