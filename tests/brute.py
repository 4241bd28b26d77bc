"""Plain-Python statements of the landing and normalisation rules, used as
brute-force expectations for the Spark operators. They read the landing
table with pyarrow and walk it row by row, which is fine for test sizes."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

CDR_KEYS = ("result", "data", "results")
LIST_KEYS = ("data", "results")
ABSENT = object()


class DuplicateKey(ValueError):
    pass


def _no_dups(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise DuplicateKey(k)
        d[k] = v
    return d


def parse(body):
    """Parsed JSON, or ABSENT when the body is NULL, empty, invalid or
    repeats a key in any object."""
    if body is None:
        return ABSENT
    try:
        return json.loads(body, object_pairs_hook=_no_dups, parse_float=Decimal)
    except (ValueError, DuplicateKey):
        return ABSENT


def first(obj, keys, default=ABSENT):
    for k in keys:
        if isinstance(obj, dict) and k in obj:
            return obj[k]
    return default


def landing_rows(tables_dir: str) -> list[dict]:
    t = pq.read_table(os.path.join(tables_dir, "api_landing.parquet"))
    return t.to_pylist()


def distinct_pages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["fetch_id"], r["page_no"]), r)
    return list(seen.values())


def ok(status) -> bool:
    return status is not None and 200 <= status <= 299


def cdr_list(v):
    if not isinstance(v, dict):
        return ABSENT
    return first(v, CDR_KEYS)


def plain_list(v):
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return first(v, LIST_KEYS)
    return ABSENT


def stats_choice(v):
    if isinstance(v, list):
        return v[0] if v else {}
    if isinstance(v, dict):
        return v["data"] if "data" in v else v
    return ABSENT


def reason(r) -> str | None:
    if not ok(r["status"]):
        return "http_status"
    v = parse(r["body"])
    if v is ABSENT:
        return "unparseable"
    ep = r["endpoint"]
    if ep == "cdrs":
        lst = cdr_list(v)
        bad = not isinstance(v, dict) or (lst is not ABSENT and not isinstance(lst, list))
    elif ep == "stats":
        bad = not isinstance(stats_choice(v), dict)
    elif ep in ("splits", "queues"):
        lst = plain_list(v)
        bad = not isinstance(v, (dict, list)) or (
            lst is not ABSENT and lst is not None and not isinstance(lst, list)
        )
    else:
        bad = False
    return "bad_shape" if bad else None


def _numbers_as_float(x):
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float, Decimal)):
        return float(x)
    if isinstance(x, list):
        return [_numbers_as_float(e) for e in x]
    if isinstance(x, dict):
        return {k: _numbers_as_float(v) for k, v in x.items()}
    return x


def canon(x) -> str:
    """Canonical JSON text: sorted keys, numbers compared by value."""
    return json.dumps(_numbers_as_float(x), sort_keys=True, default=str, separators=(",", ":"))


def json_text(x):
    """Scalar JSON value as text: strings as is, numbers in JSON spelling."""
    if x is None or x is ABSENT:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, Decimal):
        return format(x, "f") if x == x.to_integral_value() and "E" not in str(x) else str(x)
    return json.dumps(x, separators=(",", ":"))


def cdr_page_records(rows):
    out = []
    for r in distinct_pages(rows):
        if r["endpoint"] != "cdrs" or not ok(r["status"]):
            continue
        v = parse(r["body"])
        if not isinstance(v, dict):
            continue
        lst = cdr_list(v)
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            out.append((r["target_date"], r["fetch_id"], r["page_no"], i, e))
    return out


def fetch_complete(rows):
    pages = {}
    for r in distinct_pages(rows):
        if r["endpoint"] == "cdrs":
            pages.setdefault(r["fetch_id"], {})[r["page_no"]] = r
    out = {}
    for fid, ps in pages.items():
        p = 1
        total = 0
        td = next(iter(ps.values()))["target_date"]
        while True:
            r = ps.get(p)
            if r is None or reason(r) is not None:
                out[fid] = (td, p, False, None)
                break
            v = parse(r["body"])
            lst = cdr_list(v)
            total += len(lst) if isinstance(lst, list) else 0
            if v.get("more") is not True:
                out[fid] = (td, p, True, total)
                break
            p += 1
    return out


def as_int(x):
    if x is None:
        return None
    return int(Decimal(str(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


_TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}(:?\d{2})?)?$")


def wallclock(text):
    if text is None:
        return None
    m = _TIME.match(text)
    assert m, text
    base = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    frac = m.group(4)
    if frac:
        base = base.replace(microsecond=int(frac[:6].ljust(6, "0")))
    return base


def cdr_normalize(e, target_date):
    to = e.get("to", ABSENT)
    if isinstance(to, dict):
        to_id = json_text(to["id"]) if "id" in to else ""
    else:
        to_id = json_text(e["to_id"]) if "to_id" in e else ""
    dur = e.get("duration", 0)
    return {
        "cdr_id": json_text(e.get("id")),
        "to_id": to_id,
        "start_time": wallclock(json_text(e.get("start_time"))),
        "answer_time": wallclock(json_text(e.get("answer_time"))),
        "end_time": wallclock(json_text(e.get("end_time"))),
        "duration": as_int(dur),
        "caller_name": json_text(e["caller_name"]) if "caller_name" in e else "",
        "user_extension": json_text(e.get("user")),
        "ingestion_batch": f"daily-{target_date.isoformat()}" if target_date else None,
    }


# --- Sequential loads, one date at a time ---------------------------------------


def chosen_cdr_fetch(rows, day):
    done = {
        fid: v for fid, v in fetch_complete(rows).items() if v[0] == day and v[2]
    }
    return max(done) if done else None


def cdr_batch(rows, day):
    """Normalised records of the date's latest complete fetch, in page and
    position order (object elements only)."""
    fid = chosen_cdr_fetch(rows, day)
    if fid is None:
        return []
    out = []
    for td, f, page, pos, e in sorted(
        (x for x in cdr_page_records(rows) if x[1] == fid), key=lambda x: (x[2], x[3])
    ):
        if isinstance(e, dict):
            out.append(cdr_normalize(e, td))
    return out


def _sd(ts):
    return ts.date() if ts is not None else None


def apply_cdr_day(stored: list[dict], batch: list[dict], day) -> tuple[list[dict], bool]:
    """One date's reload; returns the new rows and whether it was applied."""
    if not batch:
        return stored, False
    off = {(b["cdr_id"], _sd(b["start_time"])) for b in batch if _sd(b["start_time"]) != day}
    new = [
        r
        for r in stored
        if _sd(r["start_time"]) != day and (r["cdr_id"], _sd(r["start_time"])) not in off
    ] + batch
    ids = Counter_ids(new)
    if None in ids or any(c > 1 for c in ids.values()):
        return stored, False
    return new, True


def Counter_ids(rows):
    c: dict = {}
    for r in rows:
        c[r["cdr_id"]] = c.get(r["cdr_id"], 0) + 1
    return c
