"""Line deduplication against a search of all earlier lines, on texts made up for the test."""

import random
from collections import Counter

import pytest

from footfall.llm import line_dedup

SCHEMA = "doc_id long, text string, own string, runs int, n_lines int, n_chars long"


def brute_force(rows, min_chars):
    """Every line in a long enough run that also starts at an earlier place goes."""
    documents = sorted({(r[0] is not None, r[0] or 0, r[1]) for r in rows if r[1] is not None}, key=lambda d: d[:2])
    lines = [[(i, line) for i, line in enumerate(text.split("\n")) if line] for *_, text in documents]
    seen, out = set(), {}
    for (has_id, doc_id, text), own in zip(documents, lines):
        gone, count = set(), len(text.split("\n"))
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(line for _, line in own[a:b])
                if run in seen and sum(map(len, run)) >= min_chars:
                    last = own[b][0] if b < len(own) else count
                    gone |= set(range(own[a][0] if a else 0, last))
            # Runs that start here are earlier ones for the next line only.
            seen |= {tuple(line for _, line in own[a:b]) for b in range(a + 1, len(own) + 1)}
        left = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out[doc_id if has_id else None, text] = (left, count, len(gone))
    return Counter((r[0], *(out[r[0], r[1]] if r[1] is not None else (None, 0, 0))) for r in rows)


@pytest.mark.parametrize("min_chars", [1, 5, 9, 20])
def test_all_later_copies_of_long_runs_go(spark, min_chars):
    pick = random.Random(min_chars)
    words = ["", "", "a", "bb", "ccc", "line é", "a line of its own", " "]
    texts = ["\n".join(pick.choices(words, k=pick.randint(0, 12))) for _ in range(60)] + [None, "", "\n\n", "bb\n" * 300]
    rows = [(i * 37 % 101, t, "clash", 7, 7, 7) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (500, texts[3], None, None, None, None), (None, texts[4], None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = line_dedup.remove_repeated_lines(docs, min_chars)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got.collect()) == brute_force(rows, min_chars)
    assert {(r.own, r.runs) for r in got.collect()} == {("clash", 7), (None, None)}


def test_the_whole_run_counts(spark):
    notice = "free copy\nno refund\nask us now"  # 28 characters in three short lines, made up for the test
    rows = [(1, f"one\n{notice}\n", "a", 1, 2, 3), (2, f"{notice}\n\ntwo", "b", 1, 2, 3), (3, notice, "c", 1, 2, 3), (4, "no refund", "d", 1, 2, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.keep_new_lines(docs).collect()}
    assert got == {1: rows[0][1:], 2: ("two", "b", 1, 2, 3), 4: rows[3][1:]}
    assert line_dedup.keep_new_lines(docs.where("false")).count() == line_dedup.remove_repeated_lines(docs.where("false")).count() == 0
