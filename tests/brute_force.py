"""Plain-Python versions of the speed-layer rules, used as independent oracles in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

FEED_FIELDS = ["STATION", "DATE", "SOURCE", "REPORT_TYPE", "CALL_SIGN", "QUALITY_CONTROL", "TMP"]
_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$", re.ASCII)
_PACKED = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def records(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def json_object(value: bytes | None) -> dict | None:
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _feed_time(v):
    if not isinstance(v, str) or not _TIME.match(v):
        return None
    try:
        return dt.datetime.strptime(v.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _source(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and _INT.match(v):
        return int(v)
    return None


def decode_feed(rec: dict) -> dict:
    obj = json_object(rec["value"])
    out = {"partition": rec["partition"], "offset": rec["offset"]}
    for f in FEED_FIELDS:
        v = None if obj is None else obj.get(f)
        if f == "DATE":
            out[f] = _feed_time(v)
        elif f == "SOURCE":
            out[f] = _source(v)
        else:
            out[f] = _text(v)
    return out


def tenths(packed: str | None) -> int | None:
    if packed is None or "+9999" in packed:
        return None
    m = _PACKED.match(packed.split(",", 1)[0])
    return int(m.group(1)) if m else None


def clean_feed(decoded: list[dict]) -> list[dict]:
    out = []
    for r in decoded:
        t = tenths(r["TMP"])
        if t is not None:
            out.append({**r, "tenths": t, "temperature": t / 10})
    return out


def hourly_windows(clean: list[dict]) -> dict[dt.datetime, tuple[float, float, float]]:
    groups: dict[dt.datetime, list[int]] = {}
    for r in clean:
        if r["DATE"] is None:
            continue
        start = r["DATE"].replace(minute=0, second=0, microsecond=0)
        groups.setdefault(start, []).append(r["tenths"])
    return {k: (sum(v) / (len(v) * 10), max(v) / 10, min(v) / 10) for k, v in groups.items()}


def late(records_: list[dict], allowance: dt.timedelta) -> list[tuple]:
    readings = []
    for rec in records_:
        d = decode_feed(rec)
        t = tenths(d["TMP"])
        if t is not None and d["DATE"] is not None:
            readings.append((rec["timestamp"], rec["partition"], rec["offset"], d["STATION"], d["DATE"]))
    readings.sort(key=lambda r: (r[0], r[1], r[2]))
    out, high = [], None
    for ts, part, off, station, date in readings:
        if high is not None:
            mark = high - allowance
            if date < mark:
                out.append((part, off, station, date, ts.replace(tzinfo=None), mark))
        high = date if high is None else max(high, date)
    return out


def _instant(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def decode_hourly(rec: dict) -> dict:
    obj = json_object(rec["value"])
    bounds = obj.get("datetime") if obj else None
    bounds = bounds if isinstance(bounds, dict) else {}
    return {
        "partition": rec["partition"], "offset": rec["offset"],
        "reported_hour": _instant(bounds.get("start")), "window_end": _instant(bounds.get("end")),
        "mean_tmp": _number(obj.get("mean_tmp")) if obj else None,
        "max_tmp": _number(obj.get("max_tmp")) if obj else None,
        "min_tmp": _number(obj.get("min_tmp")) if obj else None,
    }


def f32(x: float) -> float:
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def upsert(store: list[dict], versions: list[dict]) -> dict[dt.datetime, tuple[float, float, float]]:
    table = {r["reported_hour"].replace(tzinfo=None): (r["mean_tmp"], r["min_tmp"], r["max_tmp"]) for r in store}
    best: dict[dt.datetime, dict] = {}
    for v in versions:
        if v["reported_hour"] is None or any(v[m] is None or math.isnan(v[m]) for m in ("mean_tmp", "max_tmp", "min_tmp")):
            continue
        cur = best.get(v["reported_hour"])
        if cur is None or (v["partition"], v["offset"]) > (cur["partition"], cur["offset"]):
            best[v["reported_hour"]] = v
    for hour, v in best.items():
        table[hour] = (f32(v["mean_tmp"]), f32(v["min_tmp"]), f32(v["max_tmp"]))
    return table


# --- archive lines -----------------------------------------------------------------

CORE = ["STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", "CALL_SIGN",
        "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP"]
_STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", re.ASCII)


def split_outside_quotes(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(field: str) -> str | None:
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        field = field[1:-1].replace('""', '"')
    return field or None


def _strict_time(v):
    if v is None or not _STRICT.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _float(v):
    if v is None:
        return None
    try:
        return float(v)
    except ValueError:
        return None


def classify(line_no: int, line: str):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "header", None
    if text == "":
        return "blank", None
    if text.count('"') % 2:
        return "reject", None
    fields = [unquote(f) for f in split_outside_quotes(text)]
    if len(fields) < 16 or _strict_time(fields[1]) is None:
        return "reject", None
    return "reading", fields[:16]


def typed(fields: list) -> dict:
    out = dict(zip(CORE, fields))
    out["DATE"] = _strict_time(out["DATE"])
    out["SOURCE"] = _source(out["SOURCE"])
    out["LATITUDE"] = _float(out["LATITUDE"])
    out["LONGITUDE"] = _float(out["LONGITUDE"])
    return out


def chosen_versions(lines: list[dict], latest: bool) -> list[dict]:
    pick: dict[str, dt.datetime] = {}
    for r in lines:
        cur = pick.get(r["path"])
        if cur is None or (r["landed_at"] > cur if latest else r["landed_at"] < cur):
            pick[r["path"]] = r["landed_at"]
    return [r for r in lines if r["landed_at"] == pick[r["path"]]]
