"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word and a
Viterbi pass carries the best score and its number of pieces.  White space
ends a word, so each distinct word is solved once per worker and batch after
batch only looks its count up.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import words

#: Stands for a space, and begins every word.
MARK = "▁"
#: How far below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Solved words that a worker remembers at most.
REMEMBERED = 1_000_000


class Counter:
    """Counts the pieces of the best segmentation of a word.

    Among equal scores the piece that starts first wins, and neighbouring
    unknown characters form one token, as in public unigram tokenizers.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.solved: dict[int, int] = {}

    def count(self, word: str) -> int:
        size = len(word)
        best, pieces, ends_unknown = [0.0] + [None] * size, [0] * (size + 1), [False] * (size + 1)
        single = [False] * size
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        if len(self.automaton):
            for end, (length, score) in self.automaton.iter(word):
                matches[end].append((length, score))
                single[end] |= length == 1
        for end in range(size):
            top, start = None, 0
            for length, score in matches[end]:
                total = best[end + 1 - length] + score
                if top is None or total > top or total == top and end + 1 - length < start:
                    top, start = total, end + 1 - length
            count, unknown = pieces[start] + 1, False
            if not single[end]:
                total = best[end] + self.unknown
                if top is None or total > top:
                    top, unknown = total, True
                    count = pieces[end] + (not ends_unknown[end])
            best[end + 1], pieces[end + 1], ends_unknown[end + 1] = top, count, unknown
        return pieces[size]

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        # A mark in the text itself counts as a space.
        data, bounds = words.text_bytes(pc.replace_substring(column, MARK, " "))
        # A word begins at each space, which the mark stands for, and at the start of a text.
        begins = data == 0x20
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        begins = np.flatnonzero(begins)
        own = np.searchsorted(bounds, begins, "right") - 1
        starts, ends = begins + (data[begins] == 0x20), np.append(begins[1:], len(data))
        keys, first, inverse = np.unique(words.byte_spans(data, starts, ends), return_index=True, return_inverse=True)
        solved = np.zeros(len(keys), np.int64)
        text = data.tobytes()
        for i, (key, a, b) in enumerate(zip(keys.tolist(), starts[first].tolist(), ends[first].tolist())):
            count = self.solved.get(key)
            if count is None:
                count = self.count(MARK + text[a:b].decode())
                if len(self.solved) >= REMEMBERED:
                    self.solved.clear()
                self.solved[key] = count
            solved[i] = count
        return np.bincount(own, solved[inverse], len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every row's whole text; a null or empty text has none, repeated rows count alike."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in words.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counter.counts(batch.column("text")))], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, n_tokens bigint")


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model, each scored as Zipf's law has it for its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -float(np.log(rank + 2))) for rank, i in enumerate(normal)]
