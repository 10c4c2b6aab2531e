"""Near-duplicate documents: pairs whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets form one node.  MinHash bands propose
groups of similar nodes; inside a group, pairs are compared a few MinHash
values at a time and dropped once the posterior probability of reaching the
threshold is below a tolerance, and the pairs left are verified on their
exact sets.  Groups are compared in blocks of bounded size, which return
counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words
from footfall.llm.components import components
from footfall.llm.membership import keep_members, membership
from footfall.sources.storage import reliable_checkpoint

#: Bands of MinHash values and values in each: a pair at 0.8 misses all bands once in 150,000 cases.
BANDS, ROWS = 30, 5
#: MinHash values compared between two looks at the posterior.
STEP = 15
#: Nodes of one group that are compared with as many others in one go.
BLOCK = 512

_random = np.random.default_rng(20240229)
_MULTIPLIERS = _random.integers(1 << 20, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one text after the other, with their bounds.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    split = words.split(column)
    starts = words.window_starts(split.bounds, size)
    hashes, own = words.windows(split.hashes, starts, size), split.documents[starts]
    short = np.flatnonzero((split.counts > 0) & (split.counts < size))
    if len(short):
        for n in np.unique(split.counts[short]):
            some = short[split.counts[short] == n]
            hashes = np.append(hashes, words.windows(split.hashes, split.bounds[some], int(n)))
            own = np.append(own, some)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(own[new], np.arange(len(column) + 1))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of the non-empty sets that begin at ``starts``, a row for each."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_MULTIPLIERS, _OFFSETS)], axis=1)


def _node_of(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    return words.mix(np.add.reduceat(words.mix(shingles), starts)).astype(np.int64)


def matches_needed(threshold: float, tolerance: float) -> np.ndarray:
    """Least number of equal MinHash values after each step that keeps a pair, from a uniform prior."""
    s = (np.arange(4000) + 0.5) / 4000
    needed = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        chance = density[:, s >= threshold].sum(axis=1) / density.sum(axis=1)
        needed.append(int(np.argmax(chance >= tolerance)))
    return np.array(needed)


def _compare(sets: list[np.ndarray], values: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one set from ``left`` and a later one from ``right`` that reach the threshold."""
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    a, b = a[b > a], b[b > a]
    equal = np.zeros(len(a), np.int32)
    for step, least in enumerate(needed):
        some = slice(step * STEP, (step + 1) * STEP)
        for at in range(0, len(a), 1 << 18):
            part = slice(at, at + (1 << 18))
            equal[part] += (values[a[part], some] == values[b[part], some]).sum(axis=1, dtype=np.int32)
        alive = equal >= least
        a, b, equal = a[alive], b[alive], equal[alive]
    if not len(a):
        return a, b
    # Exact sizes of the intersections: mark one set's shingles and count the marks in each partner.
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in used])
    numbers = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)[1].astype(np.int32)
    bounds = np.append(0, np.cumsum(sizes))
    first, second = place[: len(a)], place[len(a) :]
    mark = np.zeros(int(numbers.max()) + 1, bool)
    good = np.zeros(len(a), bool)
    edges = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    for start, stop in zip(edges, np.append(edges[1:], len(a))):
        own = numbers[bounds[first[start]] : bounds[first[start] + 1]]
        mark[own] = True
        others = second[start:stop]
        common = np.array([np.count_nonzero(mark[numbers[bounds[o] : bounds[o + 1]]]) for o in others])
        mark[own] = False
        good[start:stop] = common >= threshold * (len(own) + sizes[others] - common) - 1e-9
    return a[good], b[good]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest number that each of ``n`` numbers is linked to."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            some = np.flatnonzero(np.diff(bounds))
            node, bands = np.zeros(batch.num_rows, np.int64), np.zeros((0, BANDS), np.uint64)
            if len(some):
                node[some] = _node_of(shingles, bounds[:-1][some])
                bands = signatures(shingles, bounds[:-1][some]).reshape(-1, ROWS).astype(np.uint64)
                starts = np.arange(0, bands.size, ROWS)
                bands = words.windows(bands.ravel(), starts, ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
            offsets = np.zeros(batch.num_rows + 1, np.int32)
            offsets[1:] = np.cumsum(np.diff(bounds) > 0) * BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("own"), pa.array(node, mask=np.diff(bounds) == 0),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.mix(bands.ravel()).astype(np.int64))),
            ], ["doc_id", "own", "node", "bands"])

    return run


def _sets_of(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            rows = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(rows, pa.binary())], ["own", "shingles"])

    return run


def _verify(threshold: float, needed: np.ndarray):
    """Links within the block pairs of one table, as each node's linked documents and its lowest linked node."""

    def run(table: pa.Table) -> pa.Table:
        node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
        lengths = np.array([len(x) for x in sets])
        values = signatures(np.concatenate(sets), np.cumsum(lengths) - lengths)
        root, low, high = (table.column(c).to_numpy() for c in ("root", "low", "high"))
        order = np.lexsort((node, high, low, root))
        edges = np.flatnonzero(np.append(True, (np.diff(root[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)))
        lowest, links = node.copy(), np.zeros(len(node), np.int64)
        for start, stop in zip(edges, np.append(edges[1:], len(order))):
            own = order[start:stop]
            inner = low[own[0]] == high[own[0]]
            at = np.arange(len(own))
            left = at if inner else at[block[own] == low[own[0]]]
            right = at if inner else at[block[own] == high[own[0]]]
            found = [_compare([sets[i] for i in own], values[own], *sides, threshold, needed) for sides in ([(left, right)] if inner else [(left, right), (right, left)])]
            a, b = (np.concatenate(x) for x in zip(*found))
            np.add.at(links, own[a], copies[own[b]])
            np.add.at(links, own[b], copies[own[a]])
            lowest[own] = node[own[_forest(len(own), a, b)]]
        return pa.table({"node": node, "lowest": lowest, "links": links})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """doc_id, own, class_id, n_links and leads of every row of ``docs`` (doc_id, text; more columns are ignored).

    Words are runs without white space, taken as they are.  ``n_links``
    counts the other rows at or above the threshold, copies included;
    ``class_id`` is the lowest doc_id that links lead to, the row's own if
    it has none, and ``leads`` marks that document.  ``own`` tells rows of
    one id with different texts apart.
    A text without words (null, empty) has no link.
    """
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("own", F.xxhash64("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = reliable_checkpoint(plain.mapInArrow(_sketch(size), f"doc_id {kind}, own bigint, node bigint, bands array<bigint>"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "own")).alias("first")
    ).withColumn("own", F.col("first.own"))
    # Nodes that share a band hang on the lowest of them; linked nodes thus end up in one group, compared as a whole.
    bands = rows.where("node is not null").select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    # A node has one hub for each band at most; all of them hang on the lowest.
    hubs = bands.join(hubs, "band").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    groups = components(hubs.select(F.explode(F.array_append("hubs", F.col("node"))).alias("a"), F.array_min("hubs").alias("b")))
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = reliable_checkpoint(groups.join(sizes, "root").join(nodes, "node"))
    sets = keep_members(plain, "own", membership(members.select("own"))).mapInArrow(_sets_of(size), "own bigint, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = members.withColumn("block", block).withColumn("other", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # A member is copied once for each block of its group, so a task holds a few block pairs whatever the group's size.
    tasks = max(1, (members.agg(F.sum("blocks")).first()[0] or 0) // 1000)
    dealt = sets.dropDuplicates(["own"]).join(spread, "own").withColumn("task", F.pmod(F.xxhash64("root", "low", "high"), F.lit(tasks)))
    found = reliable_checkpoint(dealt.groupBy("task").applyInArrow(
        _verify(threshold, matches_needed(threshold, tolerance)), "node bigint, lowest bigint, links bigint"
    ))
    roots = components(found.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = nodes.select("node", "copies", "first").join(links, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    classes = judged.groupBy("root").agg(F.min("first").alias("head"))
    judged = judged.join(classes, "root").select("node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    this = F.struct("doc_id", "own")
    return rows.select("doc_id", "own", "node").join(judged, "node", "left").withColumn("head", F.coalesce("head", this)).select(
        "doc_id", "own", F.col("head.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("head").eqNullSafe(this).alias("leads"),
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that lead their class of near duplicates.

    Rows of equal id and text are one document and leave one row.
    """
    leaders = near_duplicates(docs, size, threshold).where("leads").select(F.col("own").alias("leader"))
    # The caller's columns stay inside ``row``, where no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("own", F.xxhash64("row.doc_id", F.col("row.text").cast("string")))
    kept = rows.join(leaders, F.col("own") == F.col("leader"), "left_semi").dropDuplicates(["own"])
    return kept.select(*[F.col(f"row.`{c}`") for c in docs.columns])
