"""Plain-Python restatement of the folder-loading rules, row by row, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

REQUIRED = ("Date", "Open", "High", "Low", "Close", "Volume")
VALUES = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume", "OpenInt": "openint"}
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def listed(path: str) -> bool:
    return path.startswith("prices/") and "/" not in path[len("prices/"):] and path.endswith(".txt")


def live_versions(files: pd.DataFrame) -> pd.DataFrame:
    best = {}
    for r in files.itertuples():
        key = (r.landed_at, r.file_id)
        if r.path not in best or key > best[r.path][0]:
            best[r.path] = (key, r)
    return pd.DataFrame([v[1]._asdict() for v in best.values()])


def parse_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def parse_value(text):
    if text is None or not DECIMAL.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def audit_and_lines(files: pd.DataFrame, lines: pd.DataFrame):
    """(audit rows, candidate rows) for the live version of every listed path."""
    live = live_versions(files)
    by_file = {fid: g.sort_values("line_no") for fid, g in lines.groupby("file_id")}
    audit, cands = [], []
    for f in live.itertuples():
        if not listed(f.path):
            continue
        rows = by_file.get(f.file_id, pd.DataFrame(columns=["line_id", "line_no", "text"]))
        nonblank = [(r.line_id, r.line_no, r.text) for r in rows.itertuples() if r.text != ""]
        header, data = f.header, nonblank
        if header is None or header == "":
            header = nonblank[0][2] if nonblank else None
            data = nonblank[1:]
        status, missing = None, None
        names = header.removeprefix("﻿").split(",") if header is not None else []
        if f.size_bytes == 0:
            status = "empty"
        elif header is None:
            status = "unreadable"
        elif any(len(t.split(",")) > len(names) for _, _, t in data):
            status = "bad"
        elif not data:
            status = "blank"
        else:
            absent = sorted(set(REQUIRED) - set(names))
            status, missing = ("missing_columns", absent) if absent else ("loaded", None)
        bars = 0
        if status == "loaded":
            name = f.path.rsplit("/", 1)[1]
            ticker = name.split(".")[0].upper()
            for line_id, line_no, text in data:
                fields = text.split(",")
                get = lambda c: fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                day = parse_day(get("Date"))
                if day is None:
                    continue
                bars += 1
                row = {"ticker": ticker, "date": day, "path": f.path, "line_no": line_no, "line_id": line_id}
                row.update({dst: parse_value(get(src)) for src, dst in VALUES.items()})
                cands.append(row)
        audit.append(
            {"path": f.path, "file_id": f.file_id, "status": status, "missing_columns": missing,
             "data_lines": len(data), "bars": bars}
        )
    return audit, cands


def load_bars(files: pd.DataFrame, lines: pd.DataFrame) -> list[dict]:
    _, cands = audit_and_lines(files, lines)
    best = {}
    for c in cands:
        key = (c["ticker"], c["date"])
        rank = (c["path"].encode("utf-8"), c["line_no"], c["line_id"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, c)
    return [v[1] for v in best.values()]
