"""Removal of passages that occur more than once anywhere in a corpus, whole documents or not.

Reference blocks that don't overlap anchor the search: a repeated window of
35 words holds at least one whole 18-word block of its document, so the
same 18 words turn up among the rolling windows of the other place.  Every
rolling window probes the blocks; around the hits, runs are extended to
maximal exact repeats by comparing every window of full size.

Windows travel as fingerprints sorted into buckets, packed by unit (a run
of documents in one task), at about five bytes each.  A frequent window
thus adds bytes to a few packed rows and never a row of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words
from footfall.llm.membership import keep_members, membership
from footfall.sources.storage import reliable_checkpoint

#: Text whose windows travel together.
UNIT_BYTES = 8 << 20
#: Text whose windows meet in one bucket, on average.
BUCKET_BYTES = 16 << 20

_PACKED = "bucket int, unit bigint, fingerprints binary, places binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as byte planes of their differences, most of which are zeros that compress away."""
    return np.diff(numbers, prepend=0).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()).astype(np.int64)


def _deal(fingerprints: np.ndarray, places: np.ndarray, kind: type, buckets: int, unit: int, own: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket, and one (bucket below zero) that says where the unit's documents lie."""
    bucket = ((fingerprints >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    fingerprints, places = fingerprints[order].astype(kind), places[order]
    cuts = list(zip(starts, np.append(starts[1:], len(order))))
    return pa.RecordBatch.from_arrays([
        pa.array([*used.tolist(), -1 - unit % buckets], pa.int32()), pa.array([unit] * (len(used) + 1), pa.int64()),
        pa.array([*(fingerprints[a:b].tobytes() for a, b in cuts), own.tobytes()], pa.binary()),
        pa.array([*(_pack(places[a:b]) for a, b in cuts), _pack(bounds)], pa.binary()),
    ], ["bucket", "unit", "fingerprints", "places"])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Runs of documents with numbers that are the same whenever the task runs again on the same rows."""
    for n, batch in enumerate(words.slices(batches, "text", UNIT_BYTES)):
        yield TaskContext.get().partitionId() << 32 | n, batch


def _own(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("own").to_numpy(zero_copy_only=False)


def _probe(block: int, buckets: int):
    """All rolling windows of ``block`` words; the lowest bit of a place marks those that are reference blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, batch in _units(batches):
            split = words.split(batch.column("text"))
            starts = words.window_starts(split.bounds, block)
            is_block = (starts - split.bounds[split.documents[starts]]) % block == 0
            yield _deal(words.windows(split.hashes, starts, block), starts << 1 | is_block, np.uint32, buckets, unit, _own(batch), split.bounds)

    return run


def _extend(window: int, block: int, buckets: int):
    """All windows of full size that hold a hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, batch in _units(batches):
            split = words.split(batch.column("text"))
            hits = np.concatenate([_unpack(h.as_py()) + at for h, at in zip(batch.column("starts"), split.bounds)])
            near = np.append(0, np.cumsum(np.bincount(hits, minlength=len(split.hashes))))
            starts = words.window_starts(split.bounds, window)
            starts = starts[near[starts + window - block + 1] > near[starts]]
            yield _deal(words.windows(split.hashes, starts, window), starts << 1, np.uint64, buckets, unit, _own(batch), split.bounds)

    return run


def _meet(kind: type, need_block: bool):
    """Within a bucket, the places whose fingerprint occurs again (with a reference block among them), by unit."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table.select(["unit", "fingerprints", "places"])
        units = table.column("unit").to_numpy()
        places = [_unpack(p.as_py()) for p in table.column("places")]
        fingerprints = np.concatenate([np.frombuffer(f.as_py(), kind) for f in table.column("fingerprints")])
        order = np.argsort(fingerprints)
        new = np.append(True, fingerprints[order][1:] != fingerprints[order][:-1])
        group = np.cumsum(new) - 1
        good = np.bincount(group) > 1
        if need_block:
            good &= np.bincount(group, np.concatenate(places)[order] & 1) > 0
        hit = np.zeros(len(order), bool)
        hit[order] = good[group]
        ends = np.cumsum([len(p) for p in places])
        found = [p[hit[e - len(p) : e]] >> 1 for p, e in zip(places, ends)]
        some = [i for i, f in enumerate(found) if len(f)]
        return pa.table({
            "unit": pa.array(units[some], pa.int64()), "fingerprints": pa.nulls(len(some), pa.binary()),
            "places": pa.array([_pack(found[i]) for i in some], pa.binary()),
        })

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """The hits of one unit, given to its documents."""
    rows = list(zip(table.column("fingerprints").to_pylist(), table.column("places").to_pylist()))
    own, bounds = next((np.frombuffer(f, np.int64), _unpack(p)) for f, p in rows if f is not None)
    hits = np.sort(np.concatenate([np.zeros(0, np.int64), *(_unpack(p) for f, p in rows if f is None)]))
    cuts = np.searchsorted(hits, bounds)
    some = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "own": pa.array(own[some], pa.int64()),
        "starts": pa.array([_pack(hits[cuts[i] : cuts[i + 1]] - bounds[i]) for i in some], pa.binary()),
    })


def _repeated(packed: DataFrame, kind: type, need_block: bool) -> DataFrame:
    """``own`` and the packed window starts of every document with a repeated window."""
    met = packed.groupBy("bucket").applyInArrow(_meet(kind, need_block), "unit bigint, fingerprints binary, places binary")
    by_document = met.groupBy("unit").applyInArrow(_by_document, "own bigint, starts binary")
    # Rows of equal id and text have equal hits.
    return reliable_checkpoint(by_document.dropDuplicates(["own"]))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            split = words.split(batch.column("text"))
            starts = [_unpack(s) + at for s, at in zip(batch.column("starts").to_pylist(), split.bounds) if s is not None]
            gone = words.covered(len(split.hashes), np.concatenate([np.zeros(0, np.int64), *starts]), window)
            # The kept words and the space after each, cut from the text in one pass.
            data, sizes = split.data, np.where(gone, 0, split.ends - split.starts)
            kept = np.zeros(len(data) + 1, np.int64)
            np.add.at(kept, split.starts[~gone], 1)
            np.add.at(kept, split.ends[~gone], -1)
            letters = data[np.cumsum(kept[:-1]) > 0]
            ends = np.cumsum(sizes[~gone])
            letters = np.insert(letters, ends, 32).tobytes()
            cuts = np.append(0, np.cumsum(sizes + ~gone))[split.bounds]
            texts = [letters[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(split.counts.astype(np.int64)), pa.array(words.per_document(gone, split.bounds)),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array([t.decode() for t in texts], pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words found anywhere else, the same text included.

    Words are runs without white space, taken as they are.  Returns doc_id,
    n_words, n_removed, kept_text (the words left, joined by spaces) and its
    SHA-256 for every row.  All copies of a passage go.  Repeated rows are
    each other's copies; a null text has no words.  ``docs`` (doc_id, text;
    more columns are ignored) should come from storage, so that a task that
    runs again sees the same rows.
    """
    block = (window + 1) // 2
    kind = docs.schema["doc_id"].dataType.simpleString()
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("own", F.xxhash64("doc_id", "text"))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    hits = _repeated(plain.mapInArrow(_probe(block, buckets), _PACKED), np.uint32, True)
    near = keep_members(plain, "own", membership(hits.select("own"))).join(hits, "own").sortWithinPartitions("own")
    repeats = _repeated(near.mapInArrow(_extend(window, block, buckets), _PACKED), np.uint64, False)
    members = membership(repeats.select("own"))
    cut = keep_members(plain, "own", members).join(repeats, "own", "left").select("doc_id", "text", "starts")
    whole = keep_members(plain, "own", members, inside=False).select("doc_id", "text", F.lit(None).cast("binary").alias("starts"))
    return cut.unionByName(whole).mapInArrow(_cut(window), f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
