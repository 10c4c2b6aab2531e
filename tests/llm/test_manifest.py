"""Merkle manifests against a plain recursive tree, on rows made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copy string, leaf string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root and, for every node, the siblings before and after it, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at // 8 * 8
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], paths


def made_up_rows(sizes):
    pick = random.Random(4)
    rows, at = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            at += 1
            text = pick.choice([None, "", "Text é", "same"])
            rows.append((at * 7919 % 100_003, text, lang, pick.choice([None, "web"]), pick.choice([None, 5]), pick.choice([text, "forged"]), "x", "y"))
    return rows


@pytest.mark.parametrize("depth", [1, 3])
def test_proofs(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)  # 1: many blocks, and short last runs at several levels
    rows = made_up_rows({None: 1, "": 8, "de": 9, "en": 677, "é": 64, "fr": 65, "it": 513, "ja": 2, "ko": 3, "pt": 72})
    rows += [rows[30], rows[30], (None, "no id", "de", None, None, "no id", None, None), (rows[40][0], "another", rows[40][2], None, None, None, None, None)]
    trees = defaultdict(list)
    for doc_id, text, lang, source, n_chars, copy, *_ in rows:
        own, received = (leaf_of((doc_id, source, lang, n_chars, t)) for t in (text, copy))
        trees[lang].append((doc_id is not None, doc_id or 0, own, received))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for members in trees.values():
        members.sort()
    subtrees = [tree([m[2] for m in trees[lang]]) for lang in order]
    root, tops = tree([top for top, _ in subtrees])
    want = Counter()
    for lang, (subroot, paths), top in zip(order, subtrees, tops):
        for (has_id, doc_id, own, received), path in zip(trees[lang], paths):
            folded = received
            for before, after in path + top:
                folded = sha(before + folded + after)
            want[doc_id if has_id else None, own, subroot, root, sha("".join(a + b for a, b in path + top)), folded, folded == root] += 1
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert Counter(tuple(r) for r in manifest.verify(manifest.build(docs, {"text": "copy"})).collect()) == want


def test_untouched_rows_verify(spark):
    docs = spark.createDataFrame(made_up_rows({"en": 20}), SCHEMA)
    checked = manifest.verify(manifest.build(docs))
    assert checked.where("verified").count() == 20
    assert manifest.build(docs.where("false")).count() == 0
    assert manifest.build(docs.limit(1)).where((F.col("root") == F.col("leaf")) & (F.size("proof") == 0)).count() == 1
