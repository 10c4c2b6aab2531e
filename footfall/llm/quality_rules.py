"""Quality rules whose thresholds follow each language and source.

Text measures are taken once per document and summarised by mergeable
quantile sketches per language and source.  A document fails when a measure
lies far outside the middle half of its own group, so a source that uses
many symbols by nature isn't held to the habits of another.  The sketches
merge into those of languages and of the corpus, which steady the bounds of
small groups; the bounds are joined to the measures for the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import words
from footfall.sources.storage import reliable_checkpoint

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: Measures held against their group, with the spread below which differences never count.
MEASURES = {
    "symbols_per_word": 0.05,
    "duplicate_line_share": 0.1,
    "repeated_word_share": 0.1,
    "mean_word_length": 0.75,
}


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """For each document, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([bounds[:-1], breaks + 1])
    documents = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    order = np.lexsort((starts, documents))
    starts, documents = starts[order], documents[order]
    last = np.append(documents[1:] != documents[:-1], True)
    ends = np.where(last, bounds[documents + 1], np.append(starts[1:] - 1, 0))
    sums = np.append(0, np.cumsum(in_word))
    some = sums[ends] > sums[starts]
    keys = words.mix(words.byte_spans(data, starts[some], ends[some]) + documents[some].astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    size = len(bounds) - 1
    return np.bincount(documents[some], minlength=size) - np.bincount(documents[some][first], minlength=size)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        split = words.split(batch.column("text"))
        data, bounds = words.text_bytes(batch.column("text"))
        in_word = words.NON_SPACE[data]
        counts = {
            "n_words": split.counts,
            "word_chars": words.per_document(in_word & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": words.per_document(_SYMBOLS[data], bounds),
            "n_dup_lines": _duplicate_lines(data, bounds, in_word),
            "n_repeat_words": words.per_document(words.repeated_windows(split, 3), split.bounds),
            "n_lines": words.per_document(data == 10, bounds) + 1,
        }
        columns = [batch.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays(
            columns + [pa.array(v.astype(np.int64)) for v in counts.values()], ["doc_id", "lang", "source", *counts]
        )


def measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and repeated words of each document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, source string, " + ", ".join(
        f"{c} bigint" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    )
    plain = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"))
    return plain.mapInArrow(_measure, schema)


def _shares(table: DataFrame) -> DataFrame:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return table.withColumns({
        "symbols_per_word": per_word("n_symbols"),
        "duplicate_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_word_share": per_word("n_repeat_words"),
        "mean_word_length": per_word("word_chars"),
    })


def _quartiles(measure: str) -> Column:
    return F.struct(*[F.kll_sketch_get_quantile_double(measure, F.lit(p)).alias(name) for name, p in (("low", 0.25), ("high", 0.75))])


def _blend(own: Column, wider: Column, weight: Column) -> Column:
    return F.struct(*[(weight * own[q] + (1 - weight) * wider[q]).alias(q) for q in ("low", "high")])


def thresholds(table: DataFrame, reach: float = 3.0, backing: int = 50) -> DataFrame:
    """Accepted range of every measure for each language and source.

    The range is the middle half of the values, moved out on both sides by
    ``reach`` times its width.  A group's quartiles are blended with those of
    its language, which count like ``backing`` documents, and a language's
    likewise with the corpus's.  So the more documents a group has, the more
    it follows its own.
    """
    groups = table.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    quartiles = lambda name: F.struct(*[_quartiles(m).alias(m) for m in MEASURES]).alias(name)
    by_language = groups.groupBy("lang").agg(*merged).select("lang", F.col("n").alias("n_lang"), quartiles("of_lang"))
    overall = groups.agg(*merged).select(quartiles("of_all"))
    own = groups.select("lang", "source", "n", quartiles("own")).alias("g")
    joined = own.join(by_language.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(overall))

    def accepted(measure: str, spread: float) -> Column:
        of_lang = _blend(F.col("of_lang")[measure], F.col("of_all")[measure], F.col("n_lang") / (F.col("n_lang") + backing))
        middle = _blend(F.col("own")[measure], of_lang, F.col("n") / (F.col("n") + backing))
        room = F.greatest(middle["high"] - middle["low"], F.lit(spread)) * reach
        return F.struct((middle["low"] - room).alias("low"), (middle["high"] + room).alias("high"))

    return joined.select("g.lang", "g.source", F.struct(*[accepted(m, s).alias(m) for m, s in MEASURES.items()]).alias("accepted"))


def apply_rules(docs: DataFrame, reach: float = 3.0, backing: int = 50) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, lang, source; more columns are ignored).

    ``base_failed`` marks texts under 50 words or with over half of their
    words in repeated three-word windows.  ``kept`` is false for those and
    for texts outside the accepted range of their language and source, which
    only documents that pass the base rules define.  A null text has no
    words and fails; a null language or source is a group of its own;
    repeated rows each get a row; no rows give no rows.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    table = reliable_checkpoint(_shares(measures(docs)).withColumn("base_failed", base))
    ranges = thresholds(table.where("not base_failed"), reach, backing).alias("t")
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(f"d.{m}").between(F.col(f"t.accepted.{m}.low"), F.col(f"t.accepted.{m}.high"))
    same = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return table.alias("d").join(ranges, same, "left").select(
        "d.doc_id", "d.n_words", "d.word_chars", "d.n_symbols", "d.n_dup_lines", "d.n_repeat_words", "d.base_failed",
        (~F.col("d.base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "d.lang", "d.source", *[f"d.{m}" for m in MEASURES],
    )
