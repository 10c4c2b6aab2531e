"""Packing of tokenised documents into training sequences of a fixed length.

Texts are tokenised where they are read and only piece lengths travel on.
Groups of pieces are packed best-fit first and then improved by local
search: the emptiest bin gives its pieces away, by moves and by one-for-one
and two-for-one exchanges that each make a fuller bin fuller, until it is
empty or no exchange is left.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words
from footfall.sources.storage import reliable_checkpoint

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
#: Bins that the search tries first after every step.
EMPTIEST = 4


def byte_encoder(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE ``tokenizers`` file, whose merges rank as its ids do.

    Special tokens written out in a text are ordinary text.
    """
    import tiktoken

    model = json.loads(tokenizer_json)["model"]
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if all(c in letters for c in piece)}
    ranks.pop(b"<|endoftext|>", None)
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(docs: DataFrame, tokenizer_json: str, size: int = 1024) -> DataFrame:
    """Tokenise every text, end it with the end id, and cut those longer than ``size``; the first piece takes the rest."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(shared.value).encode_ordinary
        for batch in words.slices(batches, "text"):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), END], "<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                rows += [(i, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            own, n, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), pa.array(n.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Longest piece first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, own = room.pop(at)
        else:
            free, own = size, len(bins)
            bins.append([])
        bins[own].append(item)
        if free > length:
            insort(room, (free - length, own))
    return bins


class _Bins:
    """Bins of pieces under local search: steps that move length from one underfull bin to another.

    A step is a move, an exchange of one piece for a shorter one, or of two
    pieces for one shorter than both together.  Each raises the sum of the
    squared fills, so a search ends.
    """

    def __init__(self, lengths: np.ndarray, bins: list[list[int]], size: int):
        self.lengths, self.bins, self.size = lengths, bins, size
        self.fill = np.array([lengths[b].sum() for b in bins], np.int64)
        self.place = np.zeros(len(lengths), np.int64)
        for own, items in enumerate(bins):
            self.place[items] = own
        self.loose = np.flatnonzero(self.fill[self.place] < size)

    def _put(self, item: int, target: int) -> None:
        source, length = self.place[item], self.lengths[item]
        self.bins[source].remove(item)
        self.bins[target].append(item)
        self.place[item] = target
        self.fill[source] -= length
        self.fill[target] += length

    def _offers(self, source: int) -> list[tuple[int, tuple[int, ...]]]:
        """Every total length that one or two pieces of a bin have, with pieces of that length."""
        by_length: dict[int, list[int]] = {}
        for item in self.bins[source]:
            by_length.setdefault(int(self.lengths[item]), []).append(item)
        offers = {length: (items[0],) for length, items in by_length.items()}
        for one, other in combinations_with_replacement(by_length, 2):
            if one != other or len(by_length[one]) > 1:
                offers.setdefault(one + other, (by_length[one][0], by_length[other][-1]))
        return list(offers.items())

    def step(self, source: int) -> bool:
        """Take the step from ``source`` that moves most length; false if there is none."""
        fill = self.fill
        room = np.where(fill > 0, self.size - fill, 0)
        room[source] = 0
        # The bin that gains must end up fuller than the source was.
        least = fill[source] - fill
        offers = self._offers(source)
        for length, items in sorted(offers, reverse=True):
            target = int(np.argmin(np.where((room >= length) & (length > least), room, self.size + 1)))
            if room[target] >= length > least[target]:
                for item in items:
                    self._put(item, target)
                return True
        at = self.place[self.loose]
        room, least, lengths = room[at], np.maximum(least[at], 0), self.lengths[self.loose]
        some = room > least
        room, least, lengths, loose = room[some], least[some], lengths[some], self.loose[some]
        most, given, taken = 0, (), 0
        for total, items in offers if len(loose) else ():
            gain = total - lengths
            gain[(gain > room) | (gain <= least)] = 0
            top = int(np.argmax(gain))
            if gain[top] > most:
                most, given, taken = int(gain[top]), items, int(loose[top])
        if given:
            target = int(self.place[taken])
            self._put(taken, source)
            for item in given:
                self._put(item, target)
        return bool(given)

    def search(self) -> list[list[int]]:
        """Step from the emptiest bin that allows it until the total length needs every bin left, or no bin has a step.

        After every step the emptiest bins are tried again.  Others without a
        step are passed over until no bin has one, and then all are tried
        once more.
        """
        least = -(-int(self.fill.sum()) // self.size)
        stuck = np.zeros(len(self.bins), bool)
        while np.count_nonzero(self.fill) > least:
            before = self.fill.copy()
            partly = np.flatnonzero((self.fill > 0) & (self.fill < self.size))
            partly = partly[np.argsort(self.fill[partly], kind="stable")]
            stuck[partly[:EMPTIEST]] = False
            again = stuck[partly].any()
            for source in partly[~stuck[partly]].tolist():
                if self.step(source):
                    stuck[self.fill != before] = False
                    break
                stuck[source] = True
            else:
                if not again:
                    break
                stuck[:] = False
        return [b for b in self.bins if b]


def pack_lengths(lengths: np.ndarray, size: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece, in as few bins of ``size`` as the search finds."""
    bins = _Bins(lengths, _best_fit(lengths, size), size).search()
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for own, items in enumerate(bins):
        number[items] = own
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return number, offset


def pack(docs: DataFrame, tokenizer_json: str, size: int = 1024, group: int = 20_000) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Pieces are dealt evenly at random to groups of
    about ``group``, each packed by one task, so memory doesn't grow with the
    corpus and each group wastes a part of one sequence at most.  A null or
    empty text is its end id alone; repeated rows are packed as often as they occur.
    """
    cut = reliable_checkpoint(pieces(docs, tokenizer_json, size))
    groups = max(1, -(-cut.count() // group))

    def run(table: pa.Table) -> pa.Table:
        number, offset = pack_lengths(table.column("length").to_numpy(), size)
        number += table.column("part")[0].as_py() << 32
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    # By place in the stored table, so that copies of one row are spread too.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return cut.withColumn("part", part).groupBy("part").applyInArrow(run, schema)
