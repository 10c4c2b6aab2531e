"""Corpus operators against brute force on small made-up texts with nulls, copies, ties and odd white space."""

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination, language_model, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, token_counts, warc,
)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, own string"


def made_up_rows():
    """Invented texts over a tiny vocabulary, so that windows, lines and whole texts repeat often."""
    pick = random.Random(11)
    texts = [" ".join(pick.choice(["a", "b", "The", "é,", "x\n", "☃"]) for _ in range(pick.randint(0, 60))) for _ in range(80)]
    texts += [None, None, "", " \n\t ", texts[3], texts[3], texts[4] + " end", "w" * 5000, " ".join(map(str, range(3000)))]
    rows = [(i, t, pick.choice(["en", None]), "s", "clash") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "a b a b a b", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def split(text):
    return re.findall(WORD, text or "")


def test_quality_measures(docs, empty, rows):
    def measure(text):
        words, seen, repeated = split(text), set(), 0
        for line in (text or "").split("\n"):
            if re.search(WORD, line):
                repeated += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)

    got = quality_rules.apply_rules(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((r[0], *measure(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in got)
    assert quality_rules.apply_rules(empty).count() == 0


def test_repeated_passages(docs, empty, rows):
    size = 6
    texts = [split(r[1]) for r in rows]
    windows = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    want = Counter()
    for row, words in zip(rows, texts):
        gone = {j for i in range(len(words) - size + 1) if windows[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[row[0], len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = repeated_passages.remove_repeated_passages(docs, size).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in got) == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicates(docs, empty, rows):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(r[1])) else set() for r in rows]
    links = Counter(i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((r[0], links[i]) for i, r in enumerate(rows))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (5, 84, 85)").count() == 1
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_large_group_of_near_duplicates_is_compared_in_small_parts(spark, monkeypatch):
    verify = near_duplicates._verify

    def bounded(*settings):
        run = verify(*settings)

        def check(table):
            assert table.num_rows < 5000, "one task holds too many sets"
            return run(table)

        return check

    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    monkeypatch.setattr(near_duplicates, "_verify", bounded)
    text = " ".join(map(str, range(100)))
    copies = spark.createDataFrame([(i, f"{text} end{i}") for i in range(600)], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in near_duplicates.near_duplicates(copies).collect()} == {(0, 599)}


def test_language_model(docs, empty, rows, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 4)  # so that most words take the way of rare ones
    texts = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(r[1])] + [None] for r in rows]
    held = [zlib.crc32(b"" if r[0] is None else str(r[0]).encode()) % 7 == 2 for r in rows]
    count = Counter(w for t, h in zip(texts, held) if not h for w in t)
    total = sum(count.values())
    want = sorted((str(r[0]), h, len(t), sum(w in count for w in t), total, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)) for r, h, t in zip(rows, held, texts))
    got = language_model.score_documents(docs).collect()
    plain = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [x[:5] for x in plain] == [x[:5] for x in want]
    assert np.allclose([x[5] for x in plain], [x[5] for x in want])
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    assert language_model.score_documents(empty).count() == 0


def test_language_model_learns_from_every_word():
    group = language_model.GROUP
    symbols = np.tile([0, group, 2 * group], 8)  # eight rows of three words, each of a class of its own
    weights = language_model.new_weights()
    language_model.train(weights, symbols, np.arange(0, len(symbols), 3))
    assert (weights["class_bias"][:3] > 0).all() and (weights["class_bias"][3:] < 0).all()


def test_language_model_beats_word_counts_on_held_out_documents(spark, folder_small):
    scored = language_model.score_documents(spark.read.parquet(f"{folder_small}/documents.parquet")).where("held_out")
    n, better, score, base = scored.agg(F.count("*"), F.count_if(F.col("score") > F.col("base_score")), F.sum("score"), F.sum("base_score")).first()
    assert score > base and better > 0.8 * n


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in made_up_rows()}
    got = packing.pack(docs, source, 64).collect()
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length <= 64 and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert len(ids[r.doc_id]) > 64 or r.piece == 0
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.pack(empty, source).count() == 0
    number, _ = packing.pack_lengths(np.array([5, 4, 4, 3, 2, 2]), 10)  # best fit alone takes three bins
    assert number.max() == 1


def fewest_bins(lengths, size):
    """The best number of bins: for every set of pieces, the fewest bins and the least fill of the last."""
    best = {0: (1, 0)}
    for chosen in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                bins, fill = best[chosen ^ 1 << i]
                options.append((bins, fill + length) if fill + length <= size else (bins + 1, length))
        best[chosen] = min(options)
    return best[(1 << len(lengths)) - 1][0]


def test_packing_takes_the_fewest_sequences_in_nearly_all_small_cases():
    random = np.random.default_rng(1)
    more = Counter()
    for _ in range(200):
        lengths = random.integers(1, random.integers(4, 21), size=random.integers(1, 11))
        more[int(packing.pack_lengths(lengths, 20)[0].max()) + 1 - fewest_bins(lengths.tolist(), 20)] += 1
    # A local search can end one short where several pieces would have to change places at once.
    assert more[0] >= 198 and more[0] + more[1] == 200


def test_thresholds_follow_a_group_with_many_documents(spark):
    words = lambda i, symbols: " ".join(f"word{(i * 31 + j * j) % 9973}{'#' * symbols}" for j in range(60))
    rows = [(i, words(i, i % 2), "en", "code") for i in range(300)] + [(1000 + i, words(i, 0), "en", "news") for i in range(300)]
    # The same text with one symbol a word is usual in one source and far out in the other.
    rows += [(5000, words(7, 1), "en", "code"), (5001, words(7, 1), "en", "news"), (5002, words(7, 0), "en", "news")]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert (kept[5000], kept[5001], kept[5002]) == (True, False, True) and sum(kept.values()) == 602


def test_one_of_each_class_keeps_its_own_columns(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text, "a", 1, "x"), (2, text + " end", "b", 2, "y"), (3, "other", "c", 3, "z")]
    got = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, own string, leader int, row string")).collect()
    assert sorted(tuple(r) for r in got) == [rows[0], rows[2]]


def test_decontamination(spark, docs, empty, rows):
    items = [(1, "a b the é a b the x a b the é"), (2, "Snow ☃"), (2, "a A"), (3, None), (None, "b"), (4, "...")]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(i and str(i), tuple(w[a : a + 4])) for i, t in items if (w := lower(t)) for a in range(max(1, len(w) - 3))}
    want = Counter()
    for row in rows:
        words = lower(row[1])
        found = [(i, a, len(w)) for i, w in windows for a in range(len(words) - len(w) + 1) if tuple(words[a : a + len(w)]) == w]
        hit, names = {a + k for _, a, n in found for k in range(n)}, sorted({i for i, _, _ in found if i})
        want[row[0], len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(tuple(r)[:6] for r in decontamination.find(docs, benchmark, 4).collect()) == want
    assert decontamination.remove(docs, benchmark, 4).count() == sum(n for k, n in want.items() if not k[-1])
    assert decontamination.find(docs, benchmark.where("false")).where("contaminated").count() == decontamination.find(empty, benchmark).count() == 0


def test_token_counts():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("▁", -2.0), ("a", -2.0), ("b", -2.5), ("ab", -4.5), ("▁a", -4.0), ("ba", -3.0), ("bb", -5.0), ("aba", -5.0)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    pick = random.Random(5)
    texts = ["".join(pick.choice("aabb ☃é▁\n") for _ in range(pick.randint(0, 25))) for _ in range(2000)] + [" ", "  a "]
    assert token_counts.Counter(vocabulary).counts(pa.array([*texts, None])).tolist() == [*(len(e.ids) for e in exact.encode_batch(texts)), 0]


def test_classifier_finds_grades(spark, empty):
    pick = random.Random(2)
    mark = {0: "vile", 1: "dull", 2: "fine"}  # invented words that stand for the grades
    texts = [(i, " ".join(pick.choice("lorem ipsum dolor sit amet".split()) for _ in range(30)) + " " + mark[i % 3], i % 3) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string, grade int")
    graded = quality_classifier.grade(table, table.where("doc_id < 400").select("doc_id", "grade"))
    held = graded.join(table.select("doc_id", "grade"), "doc_id").where("doc_id >= 400")
    assert held.where(F.col("kept") == (F.col("grade") == 2)).count() >= 0.97 * held.count()
    lowest = quality_classifier.grade(table, table.select("doc_id", F.lit(0).alias("grade"))).agg(F.count_if("kept"), F.max("expected_grade")).first()
    assert tuple(lowest) == (600, 0)
    nothing = table.where("false").select("doc_id", "grade")
    assert quality_classifier.grade(table, nothing).where("kept").count() == 600
    assert quality_classifier.keep_good(empty, nothing).count() == 0


def test_web_derivatives(spark):
    page = b'<html><head><title>A &amp; B</title></head><body><p>Hi <b>you</b><script>x</script><p><a href="/c">c</a></html>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    record = warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x>"), ("WARC-Target-URI", "http://e.test/"), ("WARC-Date", "2024-01-01T00:00:00Z")], block)
    rows = warc.build_derivatives(spark.createDataFrame([(record,), (None,), (b"junk",)], "record binary")).collect()
    metadata, conversion, *bad = rows
    assert [r.record_type for r in rows] == ["metadata", "conversion", None, None] and all(r.problem for r in bad)
    assert {metadata.refers_to, conversion.refers_to} == {"<urn:x>"} and conversion.payload_digest == warc.digest(page)
    headers, text = warc.read_record(bytes(conversion.record))
    assert text == b"Hi you\nc" and headers["warc-block-digest"] == warc.digest(text)
    assert b"outlink: http://e.test/c\r\n" in warc.read_record(bytes(metadata.record))[1]


@pytest.mark.parametrize("start", ["<p>Hello", "Hello", "</head>Hello", "<body>Hello", "</head><body><p>Hello"])
def test_a_head_ends_where_the_text_begins(start):
    head = "<head lang=en>\n<meta charset=utf-8><!-- x --><title>T <b></title><script>'<body>'</script><style>p {}</style><link href=x>"
    assert warc.plain_text(f"<html>{head}{start}</html>") == "Hello"


def chunked(data, size=7):
    return b"".join(b"%x\r\n%s\r\n" % (len(data[i : i + size]), data[i : i + size]) for i in range(0, len(data), size)) + b"0\r\n\r\n"


@pytest.mark.parametrize("headers, encode", [
    ("Transfer-Encoding: chunked", chunked),
    ("Content-Encoding: gzip", gzip.compress),
    ("Content-Encoding: deflate", zlib.compress),
    ("Content-Encoding: deflate", lambda data: zlib.compress(data)[2:-4]),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", lambda data: chunked(gzip.compress(data[:20]) + gzip.compress(data[20:]))),
    ("Content-Encoding: gzip, identity\r\nTransfer-Encoding: chunked", gzip.compress),
    ("Transfer-Encoding: chunked", bytes),
])
def test_encoded_pages_are_decoded(headers, encode):
    page = "<html><body><p>Grüße <b>you</b></p></body></html>".encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + encode(page)
    record = warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x>")], block)
    metadata, conversion = warc.derivatives(record)
    assert warc.read_record(conversion["record"])[1].decode() == "Grüße you" and metadata["payload_digest"] == warc.digest(encode(page))


@pytest.mark.parametrize("coding, body", [("br", b"x"), ("gzip", b"\x1f\x8bnot really gzip")])
def test_other_encodings_are_a_problem(spark, coding, body):
    block = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\n\r\n".encode() + body
    record = warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x>")], block)
    rows = warc.build_derivatives(spark.createDataFrame([(record, 1), (record, 2)], "record binary, problem int"))
    assert [coding in r.problem and r.record is None for r in rows.collect()] == [True, True]
    assert warc.build_derivatives(rows.select("record").where("false")).count() == 0
