"""Graded quality of documents by ordinal cumulative-link regression.

One weight per hashed text feature and ordered thresholds between the
grades are fitted to graded ratings.  The model gives every document an
expected grade and the probability of at least the grade wanted, which
decides what is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words

#: Letters, digits and bytes beyond ASCII each count as one kind of character; others as themselves.
_KINDS = np.array([
    ord("A") if chr(b).isupper() else ord("a") if chr(b).islower() else ord("9") if chr(b).isdigit() else b
    for b in range(128)
] + [ord("a")] * 128, np.uint8)


class Model(NamedTuple):
    """Sorted feature numbers with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and 30-bit feature number of every lower-case word, word shape (``Aa,``) and level of repetition."""
    plain = words.split(column, words.ALPHANUMERIC, lower=True)
    spaced = words.split(column)
    kinds = _KINDS[spaced.data]
    keep = np.ones(len(kinds) + 1, bool)
    keep[1:-1] = kinds[1:] != kinds[:-1]
    keep[spaced.starts] = True
    place = np.append(0, np.cumsum(keep))
    shapes = words.byte_spans(kinds[keep[:-1]], place[spaced.starts], place[spaced.ends])
    repeated = words.per_document(words.repeated_windows(spaced, 3), spaced.bounds)
    levels = words.mix((10 * repeated // np.maximum(spaced.counts, 1)).astype(np.uint64) + np.uint64(1))
    numbers = np.concatenate([plain.hashes, words.mix(shapes), levels]) >> np.uint64(34)
    return np.concatenate([plain.documents, spaced.documents, np.arange(len(column))]), numbers


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        documents, numbers = _features(batch.column("text"))
        pairs = np.unique(documents.astype(np.uint64) << np.uint64(30) | numbers)
        bounds = np.searchsorted(pairs >> np.uint64(30), np.arange(batch.num_rows + 1))
        own = (pairs & np.uint64((1 << 30) - 1)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array([own[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["grade", "features"],
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(
    rows: list[np.ndarray], grades: np.ndarray, passes: int = 12, rate: float = 2.0, sparsity: float = 10.0, min_documents: int = 4
) -> Model:
    """Fit by follow-the-regularised-leader steps, whose L1 term leaves chance words without any weight."""
    if not grades.max():
        return Model(np.zeros(0, np.uint32), np.zeros(0), np.zeros(0))
    lengths = np.array([len(r) for r in rows])
    features, places, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    common = seen >= min_documents
    renumber = np.cumsum(common) - 1
    used = common[places]
    document = np.repeat(np.arange(len(rows)), lengths)[used]
    places = renumber[places[used]]
    bounds = np.searchsorted(document, np.arange(len(rows) + 1))
    n_cuts = int(grades.max())
    shares = np.array([(grades <= k).mean() for k in range(n_cuts)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log(shares / (1 - shares))
    pull, seen2, weights = (np.zeros(int(common.sum())) for _ in range(3))
    random = np.random.default_rng(7)
    for _ in range(passes):
        for chosen in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            own = np.concatenate([places[bounds[i] : bounds[i + 1]] for i in chosen])
            sizes = bounds[chosen + 1] - bounds[chosen]
            at = np.repeat(np.arange(len(chosen)), sizes)
            level = np.bincount(at, weights[own], len(chosen))
            padded = np.concatenate([[-np.inf], cuts, [np.inf]])
            upper, lower = (_sigmoid(padded[grades[chosen] + k] - level) for k in (1, 0))
            slopes = upper * (1 - upper), lower * (1 - lower)
            chance = np.maximum(upper - lower, 1e-9)
            by_level = (slopes[0] - slopes[1]) / chance
            for k in range(n_cuts):
                step = np.where(grades[chosen] == k, slopes[0], 0) - np.where(grades[chosen] == k + 1, slopes[1], 0)
                cuts[k] += 0.05 * (step / chance).mean()
            cuts = np.maximum.accumulate(cuts + 1e-6 * np.arange(n_cuts))
            touched, back = np.unique(own, return_inverse=True)
            slope = np.bincount(back, by_level[at], len(touched))
            grown = seen2[touched] + slope**2
            pull[touched] += slope - (np.sqrt(grown) - np.sqrt(seen2[touched])) / rate * weights[touched]
            seen2[touched] = grown
            free = np.maximum(np.abs(pull[touched]) - sparsity, 0) * -np.sign(pull[touched])
            weights[touched] = free / ((1 + np.sqrt(grown)) / rate)
    some = weights != 0
    return Model(features[common][some], weights[some], cuts)


def fit(docs: DataFrame, ratings: DataFrame, sample: int = 16_000) -> Model | None:
    """Fit to at most ``sample`` rated documents, taken evenly by a hash of their ids.

    ``ratings`` holds doc_id and an integer grade from 0 up; rows without a
    grade don't count.  None if no document is rated.
    """
    graded = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    bounded = graded.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    rated = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(bounded), "doc_id")
    table = rated.select("grade", "text").mapInArrow(_rated_features, "grade int, features binary").toArrow()
    if not table.num_rows:
        return None
    rows = [np.frombuffer(x, np.uint32) for x in table.column("features").to_pylist()]
    return train(rows, table.column("grade").to_numpy())


def score(column: pa.Array, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade of each text, and its probability of the highest grade."""
    if model is None:
        return np.full(len(column), np.nan), np.ones(len(column))
    documents, numbers = _features(column)
    level = np.zeros(len(column))
    if len(model.features):
        place = np.minimum(np.searchsorted(model.features, numbers), len(model.features) - 1)
        found = model.features[place] == numbers
        pairs = np.unique(documents[found] * len(model.features) + place[found])
        level = np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], len(column))
    above = 1 - _sigmoid(model.cuts[None, :] - level[:, None])
    # With one grade only, there is nothing above it to fall short of.
    return above.sum(axis=1), above[:, -1] if len(model.cuts) else np.ones(len(column))


def grade(docs: DataFrame, ratings: DataFrame, least: float = 0.5, sample: int = 16_000) -> DataFrame:
    """doc_id, expected_grade, p_top (probability of the highest grade) and kept (``p_top >= least``) per row.

    Whole texts count.  A null or empty text has no features and gets the
    corpus's usual grade; repeated rows are scored alike; without any rating
    every row is kept with a null grade, and with ratings of grade 0 alone
    every row is kept with that grade.  An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, ratings, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            expected, top = score(batch.column("text"), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(expected, from_pandas=True), pa.array(top), pa.array(top >= least)],
                ["doc_id", "expected_grade", "p_top", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    plain = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, f"doc_id {kind}, expected_grade double, p_top double, kept boolean")


def keep_good(docs: DataFrame, ratings: DataFrame, least: float = 0.5, sample: int = 16_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`grade` keeps."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, ratings, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield batch.filter(pa.array(score(batch.column("text"), model.value)[1] >= least))

    return docs.mapInArrow(run, docs.schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 toxic, 1 poor, 2 good; unknown where a label is missing."""
    grade_of = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    return labels.select("doc_id", grade_of.cast("int").alias("grade"))
