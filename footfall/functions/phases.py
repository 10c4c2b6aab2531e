"""Signal phase choices: ``All`` or ``Phase n``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHASE_PREFIX = "Phase "
_LABEL = r"^Phase -?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phase_number(label: Column | str) -> Column:
    """``Phase n`` as the int n; null for ``All``, other text or an int overflow."""
    t = _col(label)
    return F.when(t.rlike(_LABEL), F.substring(t, len(PHASE_PREFIX) + 1, 64).try_cast("int"))


def phase_label(number: Column | str) -> Column:
    """The int n as ``Phase n``; null stays null."""
    n = _col(number)
    return F.when(n.isNotNull(), F.concat(F.lit(PHASE_PREFIX), n.cast("string")))


def is_phase_choice(label: Column | str) -> Column:
    """True for ``All`` or a well-formed ``Phase n`` (n may be negative)."""
    t = _col(label)
    return (t == "All") | t.rlike(_LABEL)


def parse_phase(choice: str | int | None) -> int | None:
    """A phase choice from Python: ``All``/None gives None, ``Phase 4`` or 4 gives 4."""
    if choice is None or choice == "All":
        return None
    if isinstance(choice, int):
        return choice
    text = str(choice)
    if not text.startswith(PHASE_PREFIX):
        raise ValueError(f"phase must be 'All' or 'Phase n', got {choice!r}")
    return int(text[len(PHASE_PREFIX):])
