"""Removal of repeated runs of lines, by prefix doubling over line-id sequences.

A document is the sequence of its lines with text, each named by a
fingerprint.  Blocks of 2, 4, 8, ... lines are named by the names of their
two halves, so any stretch of lines has a name made of two blocks.  Places
whose following lines agree for at least the minimum length share a common
prefix: they form one interval of the corpus's suffix array.  All but the
first of an interval start a later copy, and overlapping copies join into
maximal repeated runs.  Nothing here needs the order of the intervals, so
they are told apart by name and not ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.storage import reliable_checkpoint

_DOCUMENT = ["doc_id", "own"]


def _shortest(lengths: Column, at: Column, min_chars: int, step: int) -> Column:
    """How many lines from ``at`` on, or up to ``at`` for ``step`` -1, hold ``min_chars`` characters; null if there are too few."""
    add = lambda so_far, i: F.when(so_far["chars"] >= min_chars, so_far).otherwise(F.struct(
        (so_far["chars"] + F.coalesce(F.get(lengths, at + step * i), F.lit(0))).alias("chars"), (i + 1).alias("n")
    ))
    # Every line has a character at least, so no stretch needs more lines than that.
    more = F.aggregate(
        F.sequence(F.lit(0), F.lit(min_chars - 1)), F.struct(F.lit(0).alias("chars"), F.lit(0).alias("n")), add,
        lambda found: F.when(found["chars"] >= min_chars, found["n"]),
    )
    return F.when(F.get(lengths, at) >= min_chars, 1).otherwise(more)


def common_prefixes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every shortest stretch of lines with ``min_chars`` characters, forwards and backwards from each line with text.

    A run of lines that is long enough and occurs earlier consists of such
    stretches, and each of them occurs earlier too.  Equal stretches have
    equal names.  ``start`` and ``stop`` are line numbers; blank lines belong
    to the line before them, or to the first line with text.
    """
    numbered = F.transform(F.split("text", "\n"), lambda content, i: F.struct(content.alias("content"), i.alias("i")))
    lines = docs.select(*_DOCUMENT, F.filter(numbered, lambda x: x["content"] != "").alias("lines"), F.size(F.split("text", "\n")).alias("n"))
    lines = lines.where(F.size("lines") > 0).select(
        *_DOCUMENT, "n", F.transform("lines", lambda x: x["i"]).alias("numbers"),
        F.transform("lines", lambda x: F.length(x["content"])).alias("lengths"), F.transform("lines", lambda x: F.xxhash64(x["content"])).alias("names0"),
    )
    doublings = max(min_chars, 1).bit_length() - 1
    for k in range(doublings):
        halves = f"names{k}"
        lines = lines.withColumn(f"names{k + 1}", F.transform(halves, lambda name, i: F.xxhash64(name, F.get(halves, i + 2**k))))

    def stretch(first: Column, n: Column) -> Column:
        # Two blocks of the largest size that fits cover the stretch.
        name = F.xxhash64(F.get("names0", first), F.lit(1))
        for k in range(1, doublings + 1):
            name = F.when(n >= 2**k, F.xxhash64(F.get(f"names{k}", first), F.get(f"names{k}", first + n - 2**k), n)).otherwise(name)
        start = F.when(first == 0, 0).otherwise(F.get("numbers", first))
        return F.when(n.isNotNull(), F.struct(name.alias("name"), start.alias("start"), (F.coalesce(F.get("numbers", first + n), F.col("n")) - 1).alias("stop")))

    places = F.sequence(F.lit(0), F.size("numbers") - 1)
    forwards = F.transform(places, lambda i: F.struct(i.alias("first"), _shortest(F.col("lengths"), i, min_chars, 1).alias("n")))
    backwards = F.transform(places, lambda i: F.struct(i.alias("last"), _shortest(F.col("lengths"), i, min_chars, -1).alias("n")))
    backwards = F.transform(backwards, lambda s: F.struct((s["last"] - s["n"] + 1).alias("first"), s["n"].alias("n")))
    found = F.array_distinct(F.concat(forwards, backwards))
    lines = lines.withColumn("found", F.filter(found, lambda s: s["n"].isNotNull()))
    return lines.select(*_DOCUMENT, F.inline(F.transform("found", lambda s: stretch(s["first"], s["n"]))))


def repeated_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Maximal runs of lines (``start`` to ``stop``) that repeat earlier ones, for rows of doc_id, own and text."""
    stretches = reliable_checkpoint(common_prefixes(docs, min_chars))
    place = F.struct(*_DOCUMENT, "start")
    # As a table of its own, so that the join below can split the places of a very common stretch.
    intervals = reliable_checkpoint(stretches.groupBy("name").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n"))
    later = stretches.join(intervals, "name").where(~place.eqNullSafe(F.col("first")))
    by_start = Window.partitionBy(*_DOCUMENT).orderBy("start", "stop")
    reach = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = later.select(*_DOCUMENT, "start", "stop", F.coalesce(F.col("start") > reach + 1, F.lit(True)).cast("int").alias("opens"))
    runs = opens.withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*_DOCUMENT, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def _cut(docs: DataFrame, min_chars: int) -> DataFrame:
    """``row`` (a document without its repeated lines), ``n_lines`` and ``n_removed``."""
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    # The caller's columns stay inside ``row``, where no name can clash.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.text").cast("string").alias("text"))
    keyed = keyed.withColumn("own", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed.drop("row"), min_chars).groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    runs = runs.select(F.col("doc_id").alias("of"), F.col("own").alias("of_own"), "runs")
    cut = keyed.join(runs, (F.col("own") == F.col("of_own")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")
    lines = F.split("text", "\n")
    stays = lambda _, i: ~F.exists("runs", lambda r: i.between(r["start"], r["stop"]))
    left = F.array_join(F.filter(lines, stays), "\n")
    n_removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"] + 1), F.lit(0))
    return cut.select(
        F.when(F.col("runs").isNull(), F.col("row")).otherwise(F.col("row").withField("text", left)).alias("row"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"), n_removed.alias("n_removed"),
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, without later copies of repeated line runs.

    A run counts if it has ``min_chars`` characters in all, so short lines go
    together with their neighbours.  Runs are compared without blank lines;
    those after a removed line go with it.  The copy in the lowest doc_id
    stays, and in it the first.  ``n_lines`` and ``n_removed`` are added, in
    place of columns with those names; a text that loses every line becomes
    empty.  A null text stays null; rows with equal id and text count as one
    document and stay alike.  An empty table gives no rows.
    """
    return _cut(docs, min_chars).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")


def keep_new_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """As :func:`remove_repeated_lines` with the columns of ``docs`` alone; documents that lose every line go."""
    cut = _cut(docs, min_chars).where("n_removed < n_lines or n_lines = 0")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("row.text")).otherwise(F.col("row.n_chars"))
        cut = cut.withColumn("row", F.col("row").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return cut.select(*[F.col(f"row.`{c}`") for c in docs.columns])
