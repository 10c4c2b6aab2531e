"""Chats written as one marked-up text each, with the parts a model learns from.

A :class:`Template` declares which role may follow which as a finite-state
machine, the control strings around each turn, and the roles whose texts
count towards the training loss.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every control string starts with these two characters; in a text they are always kept apart.
MARK = "<|"
#: Characters that would end a role's name early, as written in it; the first one is read back last.
_ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C"}


@dataclass(frozen=True)
class Template:
    """``moves`` maps a state and a role to the next state; a role without a move from there is out of order."""

    first: str
    moves: dict[tuple[str, str], str]
    last: tuple[str, ...]
    opening: str
    closing: str
    learned: tuple[str, ...]

    def __post_init__(self):
        if not (self.opening.startswith(MARK) and self.closing.startswith(MARK) and self.opening != self.closing):
            raise ValueError(f"control strings must differ and start with {MARK}")


CHATML = Template(
    first="start",
    moves={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    last=("answered",),
    opening="<|im_start|>",
    closing="<|im_end|>",
    learned=("assistant",),
)


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every ``<|``, ``<\\|``, ..., so that it holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_name(role: Column) -> Column:
    for plain, code in _ROLE_CODES.items():
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role_of(name: Column) -> Column:
    for plain, code in reversed(_ROLE_CODES.items()):
        name = F.replace(name, F.lit(code), F.lit(plain))
    return name


def _problem(turns: Column, template: Template) -> Column:
    """What is wrong with the order of the roles, or null: the machine runs over the turns and halts at the first misfit."""
    moves = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state} {role}", after)])

    def step(at: Column, turn: Column) -> Column:
        after = F.try_element_at(moves, F.concat_ws(" ", at["state"], turn["role"]))
        misfit = F.format_string("turn %s: %s out of order", turn["turn"].cast("string"), turn["role"])
        return F.when(at["problem"].isNotNull(), at).otherwise(
            F.struct(F.coalesce(after, at["state"]).alias("state"), F.when(after.isNull(), misfit).alias("problem"))
        )

    start = F.struct(F.lit(template.first).alias("state"), F.lit(None).cast("string").alias("problem"))
    unfinished = lambda at: F.when(~at["state"].isin(*template.last), F.concat(F.lit("ends when "), at["state"]))
    return F.aggregate(turns, start, step, lambda at: F.coalesce(at["problem"], unfinished(at)))


def format_chats(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conv_id: its ``segments`` (text and loss flag, in order) and the ``problem`` with its roles, or null.

    ``turns`` holds conv_id, turn, role and text; other columns don't count.
    Turns are ordered by number, equal numbers by role and text; repeated
    rows stay.  A null text or role is empty, null numbers come first, and
    rows without a conv_id form one chat.  Chats with a problem are
    formatted all the same.  An empty table gives no rows.  A chat is one
    value, so it has to fit into memory, but no group of chats does.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.opening), _role_name(t["role"]), F.lit("\n")), F.lit(False)),
        part(escape(t["text"]), t["role"].isin(*template.learned)),
        part(F.lit(f"{template.closing}\n"), F.lit(False)),
    )))
    return chats.select("conv_id", segments.alias("segments"), _problem(F.col("turns"), template).alias("problem"))


def whole_text(segments: Column) -> Column:
    """The formatted text of a chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the chat's learned roles said: all text under the loss flags, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHATML) -> Column:
    """The turns (role and text) of a formatted chat, as they were before formatting."""
    parts = F.split(text, rf"\Q{template.opening}\E")
    body = lambda p: F.substr(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(template.closing) - 1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        _role_of(F.substring_index(p, "\n", 1)).alias("role"), unescape(body(p)).alias("text")
    ))


def chat_digests(chats: DataFrame, template: Template = CHATML) -> DataFrame:
    """Counts and SHA-256 digests of each chat's turns and learned text, all read back from its formatted text and flags."""
    text = whole_text(F.col("segments"))
    read = chats.select("conv_id", "problem", text.alias("text"), learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("text"), template))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "problem",
    )
