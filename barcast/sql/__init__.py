"""SQL restatements of queries whose results SQL can state exactly, used to check the Spark plans."""

from __future__ import annotations

from pathlib import Path

from barcast.sql.loader import ORACLES as _LOADER_ORACLES

_HERE = Path(__file__).parent

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
ORACLES.update(_LOADER_ORACLES)
