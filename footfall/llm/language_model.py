"""Log-likelihood of documents under a gated recurrent language model and under a unigram model.

The recurrent model predicts a class for the next word and then the word.
Frequent words have learned scores within their class; rare words are
classed by their ending and share their class by corpus counts, so every
word has a probability.  It is trained with truncated backpropagation on
all training documents: tasks train copies on their own documents, and the
copies are averaged between rounds.  Scoring carries the state from each
document's first word to its end.

Counts of rare words stay distributed: their occurrences meet the counts
in buckets, and only sums for each document come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words
from footfall.sources.storage import reliable_checkpoint

UNIT_BYTES = 8 << 20
#: Words with learned scores, the words in each of their classes, and the classes of all other words.
FREQUENT, GROUP, ENDINGS = 1024, 32, 64
GROUPS = FREQUENT // GROUP
#: Words whose counts every task holds.
COMMON = 1 << 17
HIDDEN = 16
#: Words that one step of backpropagation looks back on.
WINDOW = 24
END = np.uint64(0x5851F42D4C957F2D)


class Statistics(NamedTuple):
    """Counts of the training text: its common words by fingerprint, the frequent ones by rank, and totals."""

    common: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int
    class_size: np.ndarray


class Tokens(NamedTuple):
    """Words and ends of a run of documents, with each word's ending class and document bounds."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def tokens_of(column: pa.Array) -> Tokens:
    split = words.split(column, lower=True)
    n = len(column)
    place = np.arange(len(split.hashes)) + split.documents
    hashes, endings = np.full(len(place) + n, END), np.zeros(len(place) + n, np.int64)
    hashes[place] = split.hashes
    last = split.data[split.ends - 1].astype(np.uint64)
    before = split.data[np.maximum(split.ends - 2, split.starts)].astype(np.uint64)
    endings[place] = words.mix(last << np.uint64(8) | before) & np.uint64(ENDINGS - 1)
    return Tokens(hashes, endings, split.bounds + np.arange(n + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text", UNIT_BYTES):
        t = tokens_of(batch.column("text"))
        word, first, n = np.unique(t.hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(t.endings[first]), pa.array(n)], ["word", "ending", "n"])


def statistics(training: DataFrame) -> Statistics:
    """Count every word of the training documents; only the most common ones and totals reach the driver."""
    counts = reliable_checkpoint(training.select("text").mapInArrow(_count, "word bigint, ending bigint, n bigint").groupBy("word", "ending").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    word, ending, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
    classes = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    size = np.zeros(ENDINGS)
    size[classes.column("ending").to_numpy()] = classes.column("n").to_numpy() + classes.column("words").to_numpy()
    total, distinct = (int(np.sum(classes.column(c).to_numpy())) for c in ("n", "words"))
    np.subtract.at(size, ending[:FREQUENT], n[:FREQUENT] + 1)
    word = word.view(np.uint64)
    order, ranks = np.argsort(word), np.argsort(word[:FREQUENT])
    return Statistics(word[order], n[order], word[:FREQUENT][ranks], ranks, total, distinct, size + 1)


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the sorted table holds, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[place] == keys, place


def symbols_of(t: Tokens, s: Statistics) -> np.ndarray:
    """The rank of a frequent word, or ``FREQUENT`` plus the class of another."""
    known, place = _lookup(s.frequent, t.hashes)
    out = FREQUENT + t.endings
    out[known] = s.symbols[place[known]]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _choice(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of the chosen column after each state; the exponentials of all columns and their sum."""
    scores = h @ weights + bias
    # States lie within -1 and 1, which bounds the scores; only large ones need a shift before exp.
    if np.abs(weights).sum(axis=0).max() + np.abs(bias).max() > 60:
        scores -= scores.max(axis=1, keepdims=True)
    out = scores[np.arange(len(h)), chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    return out - np.log(total), scores, total


def new_weights(seed: int = 5) -> dict[str, np.ndarray]:
    """Small random weights; ``inputs`` holds the gate inputs of every symbol, and of a text's start in its last row."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "inputs": draw(FREQUENT + ENDINGS + 1, 3 * HIDDEN), "loop": draw(HIDDEN, 3 * HIDDEN),
        "classes": draw(HIDDEN, GROUPS + ENDINGS), "class_bias": np.zeros(GROUPS + ENDINGS, np.float32),
        "members": draw(GROUPS, HIDDEN, GROUP), "member_bias": np.zeros((GROUPS, GROUP), np.float32),
    }


def _step(w: dict[str, np.ndarray], symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit for a row of texts: new state, gates, candidate and the loop's share in it."""
    x, u = w["inputs"][symbols], h @ w["loop"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    keep, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], u[:, 2 * HIDDEN :]
    new = np.tanh(x[:, 2 * HIDDEN :] + reset * inner)
    return new + keep * (h - new), keep, reset, inner, new


def _classes(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < FREQUENT, symbols // GROUP, symbols - FREQUENT + GROUPS)


def _output(w: dict[str, np.ndarray], h: np.ndarray, symbols: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each symbol after its state; with ``slopes``, also the loss's slope by state."""
    own, back = _classes(symbols), None
    out, chances, total = _choice(h, w["classes"], w["class_bias"], own)
    if slopes is not None:
        chances /= total[:, None]
        chances[np.arange(len(h)), own] -= 1
        slopes["classes"], slopes["class_bias"] = h.T @ chances, chances.sum(axis=0)
        back = chances @ w["classes"].T
    order = np.argsort(own.astype(np.uint8), kind="stable")
    cuts = np.searchsorted(own[order], np.arange(GROUPS + 1))
    for g in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[g] : cuts[g + 1]]
        member = symbols[rows] % GROUP
        more, chances, total = _choice(h[rows], w["members"][g], w["member_bias"][g], member)
        out[rows] += more
        if slopes is not None:
            chances /= total[:, None]
            chances[np.arange(len(rows)), member] -= 1
            slopes["members"][g], slopes["member_bias"][g] = h[rows].T @ chances, chances.sum(axis=0)
            back[rows] += chances @ w["members"][g].T
    return out, back


def train(w: dict[str, np.ndarray], symbols: np.ndarray, starts: np.ndarray, rate: float = 0.05) -> None:
    """One pass over a run of texts, in place: rows side by side, a window at a time, the state carried on.

    Slopes reach back to the start of the window, and no further than a text's start.
    """
    rows = int(np.clip(len(symbols) // 4000, 8, 256))
    length = len(symbols) // rows
    targets = symbols[: rows * length].reshape(rows, length).T
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    first = first[: rows * length].reshape(rows, length).T
    inputs = np.vstack([np.full((1, rows), FREQUENT + ENDINGS), targets[:-1]])
    inputs[first] = FREQUENT + ENDINGS
    goes_on = (~first)[:, :, None].astype(np.float32)
    seen = {k: np.full_like(v, 1e-3) for k, v in w.items()}
    h = np.zeros((rows, HIDDEN), np.float32)
    for at in range(0, length, WINDOW):
        span = range(at, min(at + WINDOW, length))
        trail = []
        for t in span:
            before = h * goes_on[t]
            h, *inner = _step(w, inputs[t], before)
            trail.append((before, *inner, h))
        slopes = {"members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"]), "loop": np.zeros_like(w["loop"])}
        _, back = _output(w, np.concatenate([x[-1] for x in trail]), targets[span.start : span.stop].ravel(), slopes)
        back = back.reshape(len(span), rows, HIDDEN)
        gates = np.empty((len(span), rows, 3 * HIDDEN), np.float32)
        later = np.zeros_like(h)
        for i in reversed(range(len(span))):
            before, keep, reset, inner, new, _ = trail[i]
            later = later + back[i]
            candidate = later * (1 - keep) * (1 - new * new)
            gates[i, :, :HIDDEN] = later * (before - new) * keep * (1 - keep)
            gates[i, :, HIDDEN : 2 * HIDDEN] = candidate * inner * reset * (1 - reset)
            gates[i, :, 2 * HIDDEN :] = candidate
            by_loop = gates[i].copy()
            by_loop[:, 2 * HIDDEN :] *= reset
            slopes["loop"] += before.T @ by_loop
            later = (later * keep + by_loop @ w["loop"].T) * goes_on[span[i]]
        used = inputs[span.start : span.stop].ravel()
        order = np.argsort(used, kind="stable")
        touched, cuts = np.unique(used[order], return_index=True)
        by_symbol = np.add.reduceat(gates.reshape(-1, 3 * HIDDEN)[order], cuts)
        size = np.float32(1 / (len(span) * rows))
        for name, slope in slopes.items():
            slope *= size
            seen[name] += slope * slope
            w[name] -= rate * slope / np.sqrt(seen[name])
        by_symbol *= size
        seen["inputs"][touched] += by_symbol * by_symbol
        w["inputs"][touched] -= rate * by_symbol / np.sqrt(seen["inputs"][touched])


def score(w: dict[str, np.ndarray], symbols: np.ndarray, bounds: np.ndarray, rows: int = 512) -> np.ndarray:
    """Natural log-probability of each text's symbols, the state carried through the whole text."""
    lengths = np.diff(bounds)
    # Texts queue in rows of about equal length, so that all rows advance together.
    order = np.argsort(-lengths, kind="stable")
    rows = max(1, min(rows, len(order)))
    fill, queues = np.zeros(rows, np.int64), [[] for _ in range(rows)]
    for start in range(0, len(order), rows):
        some = order[start : start + rows]
        for row, text in zip(np.argsort(fill, kind="stable"), some):
            queues[row].append(text)
            fill[row] += lengths[text]
    by_length = np.argsort(-fill, kind="stable")
    queues, fill = [queues[r] for r in by_length], fill[by_length]
    place = [np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in q]) for q in queues]
    before = np.append(FREQUENT + ENDINGS, symbols[:-1])
    before[bounds[:-1]] = FREQUENT + ENDINGS
    first = np.ones(len(symbols), np.float32)
    first[bounds[:-1]] = 0
    out, h = np.zeros(len(symbols)), np.zeros((rows, HIDDEN), np.float32)
    for at in range(0, int(fill[0]), WINDOW):
        active = int(np.searchsorted(-fill, -at))
        block = np.full((WINDOW, active), -1)
        for r in range(active):
            own = place[r][at : at + WINDOW]
            block[: len(own), r] = own
        states, h = np.empty((WINDOW, active, HIDDEN), np.float32), h[:active]
        for t in range(WINDOW):
            h = states[t] = _step(w, before[block[t]], h * first[block[t]][:, None])[0]
        real = block.ravel() >= 0
        own = block.ravel()[real]
        out[own] = _output(w, states.reshape(-1, HIDDEN)[real], symbols[own])[0]
    return np.add.reduceat(out, bounds[:-1])


def _flat(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in sorted(w)])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = new_weights(), 0
    for k in sorted(out):
        out[k] = flat[at : at + out[k].size].reshape(out[k].shape).astype(np.float32)
        at += out[k].size
    return out


def fit(training: DataFrame, s: Statistics, shares: tuple[int, ...] = (1, 3, 4)) -> dict[str, np.ndarray]:
    """Train on every document once, dealt to rounds in these shares; tasks' copies are averaged after each."""
    spark = training.sparkSession
    w = new_weights()
    statistics_ = spark.sparkContext.broadcast(s)
    part = F.pmod(F.xxhash64("text"), F.lit(sum(shares)))
    for n, share in enumerate(shares):
        start = spark.sparkContext.broadcast(_flat(w))

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = _shaped(start.value), 0
            for batch in words.slices(batches, "text", UNIT_BYTES):
                t = tokens_of(batch.column("text"))
                train(own, symbols_of(t, statistics_.value), t.bounds[:-1])
                seen += len(t.hashes)
            if seen:
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"task": pa.array([task % 32], pa.int32()), "weights": [(_flat(own).astype(np.float64) * seen).tobytes()], "seen": [seen]})

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float64) for x in table.column("weights"))
            return pa.table({"weights": [total.tobytes()], "seen": [sum(table.column("seen").to_pylist())]})

        low = sum(shares[:n])
        some = training.where(part.between(low, low + share - 1)).select("text")
        # Sums of 32 groups of tasks at most come to the driver, however many tasks there are.
        sums = some.mapInArrow(run, "task int, weights binary, seen bigint").groupBy("task").applyInArrow(add, "weights binary, seen bigint").collect()
        if sums:
            w = _shaped(sum(np.frombuffer(x.weights, np.float64) for x in sums) / sum(x.seen for x in sums))
    return w


def _rare_sums(table: pa.Table) -> pa.Table:
    """Counts of a bucket's rare words from the training documents in it, summed up for each document."""
    if table.column("bucket")[0].as_py() < 0:
        return table.select(["unit", "documents", "logs", "rows"])
    hashes, owners = ([np.frombuffer(x.as_py(), k) for x in table.column(c)] for c, k in (("words", np.uint64), ("documents", np.uint32)))
    own = np.concatenate(owners)
    _, word = np.unique(np.concatenate(hashes), return_inverse=True)
    count = np.bincount(word, own & 1)[word]
    logs, known, at, out = np.log10(count + 1), count > 0, 0, []
    for o in owners:
        some = slice(at, at + len(o))
        document, place = np.unique(o >> 1, return_inverse=True)
        out.append((document.tobytes(), np.stack([np.bincount(place, logs[some]), np.bincount(place, known[some])]).tobytes()))
        at += len(o)
    return pa.table({
        "unit": table.column("unit"), "documents": pa.array([o[0] for o in out], pa.binary()),
        "logs": pa.array([o[1] for o in out], pa.binary()), "rows": table.column("rows"),
    })


def _complete(table: pa.Table) -> pa.Table:
    """The rows of one unit's documents with the sums of their rare words added."""
    rows = next(r for r in table.column("rows").to_pylist() if r)
    sums = np.zeros((2, len(rows)))
    for documents, logs in zip(table.column("documents").to_pylist(), table.column("logs").to_pylist()):
        if documents:
            sums[:, np.frombuffer(documents, np.uint32)] += np.frombuffer(logs).reshape(2, -1)
    for r, more, known in zip(rows, *sums.tolist()):
        r["n_known"] += int(known)
        r["base_score"] += more
        r["score"] += more
    return pa.Table.from_pylist(rows, schema=pa.schema(list(table.schema.field("rows").type.value_type)))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; more columns are ignored) by models of the rows not held out.

    A seventh of the ids, by CRC-32, is held out.  Texts are lower-cased
    (A-Z) words without white space and one end, which a null or empty text
    has too.  Returns doc_id, held_out, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (add-one unigram model) and score
    (recurrent model), both log10 of the text's probability.
    """
    spark = docs.sparkSession
    crc = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    plain = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), (crc % 7 == 2).alias("held_out"))
    training = plain.where("not held_out")
    s = statistics(training)
    model = spark.sparkContext.broadcast((s, fit(training, s)))
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (32 << 20)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"doc_id: {kind}, held_out: boolean, n_tokens: bigint, n_known: bigint, train_tokens: bigint, base_score: double, score: double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s, w = model.value
        for n, batch in enumerate(words.slices(batches, "text", UNIT_BYTES)):
            unit = TaskContext.get().partitionId() << 32 | n
            t = tokens_of(batch.column("text"))
            symbols = symbols_of(t, s)
            common, place = _lookup(s.common, t.hashes)
            logs = np.zeros(len(t.hashes))
            logs[common] = np.log10(s.counts[place[common]] + 1)
            rare_class = symbols >= FREQUENT
            within = np.where(rare_class, logs - np.log10(s.class_size)[t.endings], 0)
            lengths = np.diff(t.bounds)
            base = np.add.reduceat(logs, t.bounds[:-1]) - lengths * np.log10(s.total + s.distinct + 1)
            full = score(w, symbols, t.bounds) / np.log(10) + np.add.reduceat(within, t.bounds[:-1])
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            rows = pa.StructArray.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(lengths), pa.array(np.add.reduceat(common.astype(np.int64), t.bounds[:-1])),
                pa.array(np.full(len(lengths), s.total)), pa.array(base), pa.array(full),
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
            # Each rare word goes to its bucket with its document and whether that is a training document.
            rare = np.flatnonzero(~common)
            own = np.repeat(np.arange(len(lengths)), lengths)[rare]
            bucket = (t.hashes[rare] >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint32), kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            hashes, own = t.hashes[rare][order], (own << 1 | ~held[own])[order].astype(np.uint32)
            cuts = list(zip(starts, np.append(starts[1:], len(order))))
            offsets = pa.array([0] * (len(cuts) + 1) + [len(rows)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([*used.tolist(), -1 - unit % buckets], pa.int32()), pa.array([unit] * (len(cuts) + 1), pa.int64()),
                pa.array([*(hashes[a:b].tobytes() for a, b in cuts), None], pa.binary()),
                pa.array([*(own[a:b].tobytes() for a, b in cuts), None], pa.binary()),
                pa.nulls(len(cuts) + 1, pa.binary()), pa.ListArray.from_arrays(offsets, rows),
            ], ["bucket", "unit", "words", "documents", "logs", "rows"])

    sent = plain.mapInArrow(run, f"bucket int, unit bigint, words binary, documents binary, logs binary, rows array<struct<{row}>>")
    summed = sent.groupBy("bucket").applyInArrow(_rare_sums, f"unit bigint, documents binary, logs binary, rows array<struct<{row}>>")
    return summed.groupBy("unit").applyInArrow(_complete, row.replace(":", ""))
