"""Plain-Python statements of the message and CSV rules, for checking the Spark code."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

from shopflow.sources.csv_export import NA_CELLS

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z| UTC)?$")
FIELDS = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]


def parse_time(text):
    if not isinstance(text, str) or text.endswith("\n"):
        return None
    m = TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


class _Raw(str):
    """A number kept as the text it was written with."""


def decode_value(value: bytes | None):
    """Nine decoded fields (or None for each) and whether the value is one object."""
    empty = {f: None for f in FIELDS}
    if value is None:
        return empty, False
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(
            text,
            parse_int=_Raw,
            parse_float=_Raw,
            parse_constant=lambda c: "NAN_TOKEN" if c == "NaN" else _Raw(c),
        )
    except ValueError:
        return empty, False
    if not isinstance(obj, dict):
        return empty, False
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in ("product_id", "user_id"):
            ok = isinstance(v, _Raw) and re.fullmatch(r"-?\d+", v) and -(2**63) <= int(v) < 2**63
            out[f] = int(v) if ok else None
        elif f == "price":
            if v == "NAN_TOKEN":
                out[f] = math.nan
            elif isinstance(v, _Raw):
                out[f] = float(v)
            else:
                out[f] = None
        else:
            if v == "NAN_TOKEN":
                v = '"NaN"'
            elif isinstance(v, (dict, list, bool)):
                v = json.dumps(v, separators=(",", ":")) if not isinstance(v, bool) else str(v).lower()
            out[f] = v
    out["event_time"] = parse_time(out["event_time"])
    return out, True


def parse_csv_line(line: str):
    """Nine converted cells of a data line, or None when the line is not one."""
    text = line[:-1] if line.endswith("\r") else line
    header = ",".join(FIELDS)
    if text == "" or text == header:
        return None
    cells = _split(text)
    if cells is None or len(cells) != 9:
        return None
    cells = [None if c in NA_CELLS else c for c in cells]
    out = dict(zip(FIELDS, cells))
    for f in ("product_id", "user_id"):
        v = out[f]
        out[f] = int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) and -(2**63) <= int(v) < 2**63 else None
    p = out["price"]
    out["price"] = float(p) if p is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", p) else None
    out["event_time"] = parse_time(out["event_time"])
    return out


def _split(text):
    cells, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            cells.append("".join(buf))
            if i == n:
                return cells
            if text[i] != ",":
                return None
            i += 1
            if i == n:
                cells.append("")
                return cells
        else:
            k = text.find(",", i)
            cell = text[i:] if k < 0 else text[i:k]
            if '"' in cell[:1]:
                return None
            cells.append(cell)
            if k < 0:
                return cells
            i = k + 1
            if i == n:
                cells.append("")
                return cells
