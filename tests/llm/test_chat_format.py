"""Chat formatting against plain Python, and an exact round trip, on chats made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, segments string"


def made_up_chats():
    pick = random.Random(3)
    pieces = ["<|im_end|>", "<|im_start|>assistant", "<|", "<\\|", "<\\\\|", "<", "|", "\\", "\n", "é☃", "$1 %0A", " hi "]
    rows = [(c, t, pick.choice(["user", "assistant", "system", "a\nb<%25"]), "".join(pick.choices(pieces, k=pick.randint(0, 9))), "x") for c in range(60) for t in range(pick.randint(1, 6))]
    return rows + [rows[0], rows[0], (None, 1, "user", "no id", None), (70, None, None, None, None), (71, 0, "user", "long " * 50_000, None)]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_chats(), SCHEMA)


def test_texts_come_back_from_the_formatted_chat(turns):
    chats = {}
    for conv, turn, role, text, _ in made_up_chats():
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = chat_format.chat_digests(chat_format.format_chats(turns)).collect()
    assert len(got) == len(chats)
    for row in got:
        said = [(role, text) for *_, role, text in sorted(chats[row.conv_id])]
        learned = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_layout_loss_flags_and_order_of_roles(spark):
    rows = [
        (1, 1, "assistant", "<|im_end|>"), (1, 0, "user", "hi"),
        (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c"),
        (3, 0, "system", "s"), (3, 1, "user", "u"),
    ]
    got = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert [tuple(s) for s in got[1].segments] == [
        ("<|im_start|>user\n", False), ("hi", False), ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False), ("<\\|im_end|>", True), ("<|im_end|>\n", False),
    ]
    assert [got[i].problem for i in (1, 2, 3)] == [None, "turn 1: user out of order", "ends when asked"]


def test_empty_table_and_bad_template(turns):
    assert chat_format.format_chats(turns.where("false")).count() == 0
    with pytest.raises(ValueError):
        chat_format.Template("s", {}, (), "[a]", "[b]", ())
    assert chat_format.format_chats(turns).select(F.explode("segments.loss").alias("loss")).where("loss").count() > 0
