"""A Merkle tree over a table of documents, with the proof of every row.

Each row is a leaf.  The leaves of a language, in order of doc_id, form one
tree whose nodes hash up to eight children, and the languages' roots form
the tree above them.  Blocks of 512 leaves are built on their own.  Then
blocks swap roots as in a butterfly network: in each round eight
neighbouring subtrees exchange theirs, and every block hashes the common
parent itself.  After the last round each block knows the root and all
siblings on its way there, so nothing has to be handed down the tree again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.storage import reliable_checkpoint

FANOUT = 8
#: Levels of the tree within one block.
DEPTH = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def leaf(*columns: Column) -> Column:
    """SHA-256 over the values: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(own: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(proof, own, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) and the ``total`` within each ``tree``, in the given order.

    A range partitioning sorts all trees at once, so a large tree spreads
    over many tasks; only the number of rows per task and tree is summed up.
    """
    ordered = reliable_checkpoint(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    # The number holds the partition in its upper bits and the row within it below.
    ordered = ordered.withColumn("row", F.monotonically_increasing_id())
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("tree", "task").agg(F.min("row").alias("start"), F.count("*").alias("n")).select(
        F.col("tree").alias("run_tree"), F.col("task").alias("run_task"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("total"),
    )
    same = (F.col("task") == F.col("run_task")) & F.col("tree").eqNullSafe(F.col("run_tree"))
    return ordered.join(runs, same).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "run_tree", "run_task", "shift")


def _over(a: Column, b: int | Column) -> Column:
    return F.floor(a / b)


def _siblings(nodes: Column, own: Column) -> Column:
    """The other nodes of the run of eight that holds the node at ``own``, as the texts before and after it."""
    start = _over(own, FANOUT) * FANOUT
    join = lambda first, n: F.array_join(F.slice(nodes, first.cast("int"), n.cast("int")), "")
    return F.struct(join(start + 1, own - start).alias("before"), join(own + 2, start + FANOUT - 1 - own).alias("after"))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), _over(F.size(nodes) - 1, FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _exchange(subtrees: DataFrame) -> DataFrame:
    """Swap the ``root`` of every subtree until each has the root of its ``tree``, and the ``steps`` that lead there.

    ``place`` numbers the subtrees of a tree from 0 to ``total`` - 1.  In a
    round, the partners of a subtree are those with the same lower digits
    (base eight) in the neighbouring runs.  The last run may be short; its
    members then stand in for the partners that it lacks.
    """
    state = subtrees.withColumn("steps", F.array().cast(_STEPS))
    largest = subtrees.agg(F.max("total")).first()[0] or 0
    span = 1
    while span < largest:
        low, run = F.col("place") % span, _over(F.col("place"), span)
        short = F.col("total") - _over(F.col("total") - 1, span) * span
        alone = (run != _over(F.col("total") - 1, span)) | (run % FANOUT == 0)
        seats = F.when(alone, F.array(low)).otherwise(F.sequence(low, F.lit(span - 1).cast("long"), short))
        sent = state.withColumns({"digit": (run % FANOUT).cast("int"), "above": _over(run, FANOUT), "low": low, "seat": F.explode(seats)})
        # What a member sends to further seats needs no steps of its own.
        sent = sent.withColumn("steps", F.when(F.col("seat") == F.col("low"), F.col("steps")))
        partners = F.array_sort(F.collect_list(F.struct("digit", "root")).over(Window.partitionBy("tree", "above", "seat")))
        met = sent.withColumn("roots", F.transform(partners, lambda p: p["root"])).where("seat = low")
        grows = F.col("total") > span
        state = met.select(
            "tree", "place", "total",
            F.when(grows, F.sha2(F.array_join("roots", ""), 256)).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.array_append("steps", _siblings(F.col("roots"), F.col("digit")))).otherwise(F.col("steps")).alias("steps"),
        )
        span *= FANOUT
    return state


def _blocks(leaves: DataFrame) -> DataFrame:
    """Subtrees of up to 512 numbered leaves: their ``members``, the nodes of each level below the top, and the top."""
    size = FANOUT**DEPTH
    members = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "received_leaf")))
    blocks = leaves.groupBy("tree", _over(F.col("place"), size).alias("block"), _over(F.col("total") + size - 1, size).alias("total")).agg(members.alias("members"))
    blocks = blocks.withColumn("level0", F.transform("members", lambda m: m["leaf"]))
    for k in range(DEPTH):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    # A tree of one block ends at its first level with a single node.
    height = F.lit(DEPTH)
    for k in reversed(range(DEPTH)):
        height = F.when((F.col("total") == 1) & (F.size("members") <= FANOUT**k), k).otherwise(height)
    levels = F.array(*[F.col(f"level{k}") for k in range(DEPTH + 1)])
    return blocks.select("tree", F.col("block").alias("place"), "total", "members", F.slice(levels, 1, height).alias("levels"), F.get(F.get(levels, height), F.lit(0)).alias("root"))


def build(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, ``leaf``, ``subroot`` of its language, ``root`` of the table, and ``proof``.

    The proof lists, level by level, the digests to put before and after the
    node so far; :func:`fold` follows it.  ``received`` names columns of
    ``docs`` that hold another copy's values, such as ``{"text": "copy"}``;
    their digest is returned as ``received_leaf``, which otherwise equals
    ``leaf``.  Nulls are values of their own and come first; rows with equal
    doc_id are ordered by their digest, and repeated rows are leaves of
    their own.  Other columns don't count.  An empty table gives no rows.
    """
    own = [F.col(c) for c in COLUMNS]
    copy = [F.col((received or {}).get(c, c)) for c in COLUMNS]
    leaves = docs.select(F.col("lang").alias("tree"), "doc_id", leaf(*own).alias("leaf"), leaf(*copy).alias("received_leaf"))
    blocks = reliable_checkpoint(_blocks(_numbered(leaves, ["doc_id", "leaf", "received_leaf"])))
    swapped = reliable_checkpoint(_exchange(blocks.select("tree", "place", "total", "root")))
    # The languages' roots form a tree of their own, built in the same way.
    languages = swapped.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("subroot"))
    top = _numbered(languages, ["lang"])
    upper = _exchange(top.select("tree", "place", "total", F.col("subroot").alias("root"))).select("place", "root", F.col("steps").alias("upper"))
    upper = top.select("place", "lang", "subroot").join(upper, "place").drop("place")
    proofs = swapped.select(F.col("tree").alias("of"), F.col("place").alias("at"), "steps").join(upper, F.col("of").eqNullSafe(F.col("lang")))
    known = blocks.drop("root").join(proofs, (F.col("place") == F.col("at")) & F.col("tree").eqNullSafe(F.col("of")))

    def proven(member: Column, i: Column) -> Column:
        lower = F.transform("levels", lambda nodes, k: _siblings(nodes, _over(i, F.pow(F.lit(FANOUT), k))))
        return F.struct(member["doc_id"].alias("doc_id"), member["leaf"].alias("leaf"), member["received_leaf"].alias("received_leaf"), lower.alias("lower"))

    rows = known.select(F.explode(F.transform("members", proven)).alias("m"), "subroot", "root", "steps", "upper")
    return rows.select("m.doc_id", "m.leaf", "subroot", "root", F.concat("m.lower", "steps", "upper").alias("proof"), "m.received_leaf")


def verify(proofs: DataFrame) -> DataFrame:
    """Fold every received leaf with the original siblings: the ``folded_root``, and whether it is the root (``verified``)."""
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    checked = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("proof")).alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
