"""DuckDB SQL stating what the jobs return, over views named after the tables.

Each ``sql/<name>.sql`` file reads the views ``signal_sites``,
``ped_hourly``, ``ped_daily``, ``ped_live``, ``study_areas`` and ``report_requests`` and
returns the same columns as the job of the same name.  The tests compare
each job with its statement on small table folders.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")

#: View names the statements read, one per table file ``<name>.parquet``.
VIEWS = ("signal_sites", "ped_hourly", "ped_daily", "ped_live", "study_areas", "report_requests")


def load() -> dict[str, str]:
    """Every statement, keyed by the name of the job it states."""
    return {p.stem: p.read_text() for p in sorted(_FOLDER.glob("*.sql"))}


ALL: dict[str, str] = load()
