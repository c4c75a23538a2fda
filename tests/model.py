"""A brute-force, single-process model of every job, written independently of
the Spark code from the rules the jobs document.  Tests compare Spark's
results with it on the bundled tables (including the dirty copy with nulls,
repeated rows and repeated keys).  It reads parquet with pyarrow and works
on plain Python values: timestamps as epoch microseconds, dates as epoch days.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

WORD = re.compile(r"[A-Za-z0-9_]")
SEP_END = re.compile(r"[^A-Za-z0-9_]+\Z")
SEP = re.compile(r"[^A-Za-z0-9_]+")
INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z\Z")
CUTOFF_US = 1773532800 * 1_000_000  # 2026-03-15T00:00:00Z


def load(data_dir: str, table: str) -> list[dict]:
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    micros = t.column("timestamp").cast(pa.timestamp("us", tz="UTC")).cast(pa.int64()).to_pylist()
    cols = [t.column(c).to_pylist() for c in ("key", "value", "partition", "offset")]
    return [dict(key=k, value=v, partition=p, offset=o, timestamp=s)
            for k, v, p, o, s in zip(*cols, micros)]


def distinct(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def log_sorted(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda r: (r["offset"], r["partition"]))


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def tokens_of(s: str) -> list[str]:
    s = s.lower()
    if s == "":
        return [""]
    if not WORD.search(s):
        return []
    return SEP.split(SEP_END.sub("", s))


# --- words -----------------------------------------------------------------

def word_rows(d):
    out = []
    for r in distinct(load(d, "text_lines")):
        if r["value"] is None:
            continue
        for i, tok in enumerate(tokens_of(text(r["value"]))):
            out.append((r["partition"], r["offset"], i, tok))
    return out


def word_count(d):
    c = defaultdict(int)
    for _, _, _, tok in word_rows(d):
        c[tok] += 1
    return [{"word": w, "count": n} for w, n in c.items()]


def tokenize_lines(d):
    return [{"partition": p, "offset": o, "pos": i, "token": t} for p, o, i, t in word_rows(d)]


def top_words(d):
    wc = sorted(word_count(d), key=lambda r: (-r["count"], r["word"].encode("utf-8")))[:100]
    return [{"rank": i + 1, **r} for i, r in enumerate(wc)]


def word_count_topic(d):
    return [{"key": r["word"].encode("utf-8"), "value": r["count"].to_bytes(8, "big", signed=True)}
            for r in word_count(d)]


def text_decode(d):
    out = []
    for r in distinct(load(d, "text_lines")):
        v = r["value"]
        if v is None:
            valid = None
        else:
            try:
                v.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
        out.append({"partition": r["partition"], "offset": r["offset"], "key_text": text(r["key"]),
                    "text": text(v), "valid_utf8": valid, "ts": r["timestamp"]})
    return out


# --- colours ---------------------------------------------------------------

def parse_vote(v: bytes | None, allowed):
    """(status, user, colour)."""
    if v is None:
        return "rejected", None, None
    s = text(v)
    if "," not in s:
        return "dropped", None, None
    f = s.split(",")
    while f and f[-1] == "":
        f.pop()
    if len(f) < 2:
        return "rejected", None, None
    return ("kept" if f[1] in allowed else "disallowed"), f[0], f[1]


def kept_votes(d, allowed=("green", "red", "yellow"), cutoff=None):
    out = []
    for r in log_sorted(distinct(load(d, "color_votes"))):
        if cutoff is not None and r["timestamp"] > cutoff:
            continue
        st, u, c = parse_vote(r["value"], allowed)
        if st == "kept":
            out.append({"partition": r["partition"], "offset": r["offset"], "user": u, "color": c})
    return out


def _color_counts(kept):
    cur = {}
    seen = set()
    for v in kept:
        cur[v["user"]] = v["color"]
        seen.add(v["color"])
    counts = {c: 0 for c in seen}
    for c in cur.values():
        counts[c] += 1
    return [{"color": c, "count": n} for c, n in counts.items()]


def favorite_color(d):
    return _color_counts(kept_votes(d))


def favorite_color_documented(d):
    return _color_counts(kept_votes(d, ("green", "red", "blue")))


def favorite_color_as_of(d):
    return _color_counts(kept_votes(d, cutoff=CUTOFF_US))


def favorite_color_changelog(d):
    cur, counts, out = {}, defaultdict(int), []
    for v in kept_votes(d):
        old = cur.get(v["user"])
        if old is not None:
            counts[old] -= 1
            out.append({"partition": v["partition"], "offset": v["offset"], "step": 0,
                        "color": old, "count": counts[old]})
        cur[v["user"]] = v["color"]
        counts[v["color"]] += 1
        out.append({"partition": v["partition"], "offset": v["offset"], "step": 1,
                    "color": v["color"], "count": counts[v["color"]]})
    return out


def user_color_topic(d):
    return kept_votes(d)


def _user_table(d):
    last = {}
    seen = set()
    for r in log_sorted(distinct(load(d, "user_colors"))):
        if r["key"] is None:
            continue
        u = text(r["key"])
        last[u] = r
        if r["value"] is not None:
            seen.add(text(r["value"]))
    return last, seen


def latest_user_color(d):
    last, _ = _user_table(d)
    return [{"user": u, "color": text(r["value"]), "partition": r["partition"], "offset": r["offset"]}
            for u, r in last.items() if r["value"] is not None]


def color_count_from_table(d):
    last, seen = _user_table(d)
    counts = {c: 0 for c in seen}
    for r in last.values():
        if r["value"] is not None:
            counts[text(r["value"])] += 1
    return [{"color": c, "count": n} for c, n in counts.items()]


# --- JSON payloads ---------------------------------------------------------

def _no_constants(name):
    raise ValueError(name)


def parse_obj(v: bytes):
    try:
        o = json.loads(text(v), parse_constant=_no_constants)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def lenient_double(a):
    if isinstance(a, bool):
        return 1.0 if a else 0.0
    if isinstance(a, (int, float)):
        return float(a)
    if isinstance(a, str):
        try:
            return float(a.strip())
        except ValueError:
            return 0.0
    return 0.0


def instant_ms(t):
    """Epoch ms (floored) of instant text, or None."""
    if not isinstance(t, str):
        return None
    m = INSTANT.match(t)
    if not m:
        return None
    import calendar
    import datetime as dt
    y, mo, da, h, mi, s, frac = m.groups()
    try:
        dt.datetime(int(y), int(mo), int(da), int(h), int(mi), int(s))
    except ValueError:
        return None
    secs = calendar.timegm((int(y), int(mo), int(da), int(h), int(mi), int(s), 0, 0, 0))
    micros = int((frac or "0").ljust(6, "0")[:6])
    return (secs * 1_000_000 + micros) // 1000


def decode_bank(d, cutoff=None):
    out = []
    for r in distinct(load(d, "bank_transactions")):
        if r["key"] is None or r["value"] is None:
            continue
        if cutoff is not None and r["timestamp"] > cutoff:
            continue
        o = parse_obj(r["value"])
        amount = ms = reason = None
        if o is None:
            reason = "bad_json"
        else:
            ms = instant_ms(o.get("time")) if "time" in o else None
            if "amount" in o:
                x = lenient_double(o["amount"])
                if math.isnan(x):
                    x = 0.0
                if -2147483649.0 < x < 2147483648.0:
                    amount = int(x)
            if "amount" not in o:
                reason = "no_amount"
            elif "time" not in o:
                reason = "no_time"
            elif ms is None:
                reason = "bad_time"
            elif amount is None:
                reason = "amount_range"
        out.append({"account": text(r["key"]), "partition": r["partition"], "offset": r["offset"],
                    "amount": amount, "event_time": None if ms is None else ms * 1000, "reason": reason})
    return out


def _bank_ok(d, cutoff=None):
    return [r for r in decode_bank(d, cutoff) if r["reason"] is None]


def bank_transactions_decode(d):
    return decode_bank(d)


def _balances(rows):
    acc = {}
    for r in rows:
        a = acc.setdefault(r["account"], {"account": r["account"], "count": 0, "balance": 0, "time": 0})
        a["count"] += 1
        a["balance"] += r["amount"]
        a["time"] = max(a["time"], r["event_time"])
    return list(acc.values())


def bank_balance(d):
    return _balances(_bank_ok(d))


def bank_balance_as_of(d):
    return _balances(_bank_ok(d, CUTOFF_US))


def bank_balance_int32(d):
    out = _balances(_bank_ok(d))
    for r in out:
        r["balance"] = ((r["balance"] + 2 ** 31) % 2 ** 32) - 2 ** 31
    return out


def bank_balance_changelog(d):
    state, out = {}, []
    for r in sorted(_bank_ok(d), key=lambda r: (r["offset"], r["partition"])):
        s = state.setdefault(r["account"], [0, 0, 0])
        s[0] += 1
        s[1] += r["amount"]
        s[2] = max(s[2], r["event_time"])
        out.append({"account": r["account"], "partition": r["partition"], "offset": r["offset"],
                    "count": s[0], "balance": s[1], "time": s[2]})
    return out


def bank_balance_daily(d):
    acc = {}
    for r in _bank_ok(d):
        day = r["event_time"] // 86_400_000_000
        a = acc.setdefault((r["account"], day), {"account": r["account"], "day": day, "count": 0, "net": 0})
        a["count"] += 1
        a["net"] += r["amount"]
    return list(acc.values())


def bank_late_records(d):
    high, out = {}, []
    for r in sorted(_bank_ok(d), key=lambda r: (r["offset"], r["partition"])):
        h = high.get(r["account"])
        if h is not None and r["event_time"] < h:
            out.append({"account": r["account"], "partition": r["partition"], "offset": r["offset"],
                        "event_time": r["event_time"], "lag_ms": (h - r["event_time"]) // 1000})
        high[r["account"]] = r["event_time"] if h is None else max(h, r["event_time"])
    return out


def fmt_instant(us: int) -> str:
    import datetime as dt
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    ms = (us // 1000) % 1000
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return f"{base}Z" if ms == 0 else f"{base}.{ms:03d}Z"


def bank_balance_topic(d):
    return [{"key": r["account"].encode(),
             "value": json.dumps({"count": r["count"], "balance": r["balance"], "time": fmt_instant(r["time"])},
                                 separators=(",", ":")).encode()} for r in bank_balance(d)]


# --- transactions ----------------------------------------------------------

def decode_trx(d):
    out = []
    for r in distinct(load(d, "trx_events")):
        if r["key"] is None or r["value"] is None:
            continue
        o = parse_obj(r["value"])
        amount = ms = reason = None
        if o is None:
            reason = "bad_json"
        else:
            ms = instant_ms(o.get("time")) if "time" in o else None
            if "amount" in o:
                x = lenient_double(o["amount"])
                if math.isfinite(x):
                    amount = x
            if "amount" not in o:
                reason = "no_amount"
            elif "time" not in o:
                reason = "no_time"
            elif ms is None:
                reason = "bad_time"
            elif amount is None:
                reason = "not_finite"
        out.append({"trx_key": text(r["key"]), "partition": r["partition"], "offset": r["offset"],
                    "amount": amount, "event_time": None if ms is None else ms * 1000, "reason": reason})
    return out


def _trx_ok(d):
    return [r for r in decode_trx(d) if r["reason"] is None]


def trx_events_decode(d):
    return decode_trx(d)


def _stats(rows, key, seeded=True, with_time=True):
    acc = {}
    for r in rows:
        k = key(r)
        a = acc.setdefault(k, {"n": 0, "s": 0.0, "hi": -math.inf, "lo": math.inf, "t": 0})
        a["n"] += 1
        a["s"] += r["amount"]
        a["hi"] = max(a["hi"], r["amount"])
        a["lo"] = min(a["lo"], r["amount"])
        a["t"] = max(a["t"], r["event_time"])
    out = []
    for k, a in acc.items():
        hi, lo = (max(a["hi"], 0.0), min(a["lo"], 0.0)) if seeded else (a["hi"], a["lo"])
        row = {"count": a["n"], "sum": a["s"], "avg": a["s"] / a["n"], "max": hi, "min": lo}
        if with_time:
            row["time"] = a["t"]
        out.append((k, row))
    return out


def transaction_stats(d):
    return [{"trx_key": k, **v} for k, v in _stats(_trx_ok(d), lambda r: r["trx_key"])]


def transaction_stats_true_extrema(d):
    return [{"trx_key": k, **v} for k, v in _stats(_trx_ok(d), lambda r: r["trx_key"], seeded=False)]


def transaction_stats_hourly(d):
    hour = 3_600_000_000
    return [{"trx_key": k[0], "window_start": k[1], **v}
            for k, v in _stats(_trx_ok(d), lambda r: (r["trx_key"], r["event_time"] // hour * hour),
                               with_time=False)]


def transaction_stats_changelog(d):
    state, out = {}, []
    for r in sorted(_trx_ok(d), key=lambda r: (r["offset"], r["partition"])):
        s = state.setdefault(r["trx_key"], [0, 0.0, -math.inf, math.inf, 0])
        s[0] += 1
        s[1] += r["amount"]
        s[2] = max(s[2], r["amount"])
        s[3] = min(s[3], r["amount"])
        s[4] = max(s[4], r["event_time"])
        out.append({"trx_key": r["trx_key"], "partition": r["partition"], "offset": r["offset"],
                    "count": s[0], "sum": s[1], "avg": s[1] / s[0], "max": max(s[2], 0.0),
                    "min": min(s[3], 0.0), "time": s[4]})
    return out


def transaction_amounts(d):
    return sorted(r["amount"] for r in _trx_ok(d))


# --- page views ------------------------------------------------------------

def decode_views(d):
    out = []
    for r in distinct(load(d, "page_views")):
        row = {"partition": r["partition"], "offset": r["offset"], "user_key": text(r["key"]),
               "user_id": None, "page": None, "duration": None, "ts": r["timestamp"], "reason": None}
        if r["value"] is None:
            row["reason"] = "tombstone"
        else:
            o = parse_obj(r["value"])
            if o is None:
                row["reason"] = "bad_json"
            else:
                u, p, du = o.get("userId"), o.get("page"), o.get("duration")
                row["user_id"] = u if isinstance(u, str) or u is None else json.dumps(u)
                row["page"] = p if isinstance(p, str) or p is None else json.dumps(p)
                if isinstance(du, bool) or du is None:
                    row["duration"] = 0
                elif isinstance(du, (int, float)):
                    row["duration"] = int(du)
                else:
                    try:
                        row["duration"] = int(float(du))
                    except (TypeError, ValueError):
                        row["duration"] = 0
        out.append(row)
    return out


def qualifying_views(d):
    return [r for r in decode_views(d)
            if r["reason"] is None and r["duration"] > 10 and r["page"] is not None]


def page_views_decode(d):
    return decode_views(d)


def page_view_counts(d):
    c = defaultdict(int)
    for r in qualifying_views(d):
        c[r["page"]] += 1
    return [{"page": p, "count": n} for p, n in c.items()]


def page_views_by_user(d):
    views, pages = defaultdict(int), defaultdict(set)
    for r in qualifying_views(d):
        if r["user_id"] is None:
            continue
        views[r["user_id"]] += 1
        pages[r["user_id"]].add(r["page"])
    return [{"user_id": u, "views": n, "pages": len(pages[u])} for u, n in views.items()]


def page_visitors_exact(d):
    views, users = defaultdict(int), defaultdict(set)
    for r in qualifying_views(d):
        views[r["page"]] += 1
        if r["user_id"] is not None:
            users[r["page"]].add(r["user_id"])
    return [{"page": p, "visitors": float(len(users[p])), "views": n} for p, n in views.items()]


def page_views_tumbling(d):
    c = defaultdict(int)
    w = 60_000_000
    for r in qualifying_views(d):
        c[(r["page"], r["ts"] // w * w)] += 1
    return [{"page": p, "window_start": s, "window_end": s + w, "count": n} for (p, s), n in c.items()]


def page_count_changelog(d):
    c, out = defaultdict(int), []
    for r in sorted(qualifying_views(d), key=lambda r: (r["offset"], r["partition"])):
        c[r["page"]] += 1
        out.append({"partition": r["partition"], "offset": r["offset"], "page": r["page"], "count": c[r["page"]]})
    return out


def republish_page_views(d):
    out = []
    for r in decode_views(d):
        if r["reason"] is not None:
            continue
        body = json.dumps({"userId": r["user_id"], "page": r["page"], "duration": r["duration"]},
                          separators=(",", ":"), ensure_ascii=False)
        out.append({"partition": r["partition"], "offset": r["offset"],
                    "key": None if r["user_id"] is None else r["user_id"].encode(), "value": body.encode()})
    return out


def page_count_table(d):
    last = {}
    for r in log_sorted(distinct(load(d, "count_updates"))):
        if r["key"] is None:
            continue
        v = r["value"]
        if v is not None and len(v) != 8:
            continue
        last[text(r["key"])] = v
    return [{"page": p, "count": int.from_bytes(v, "big", signed=True)}
            for p, v in last.items() if v is not None]


# --- topic audits ----------------------------------------------------------

TOPICS = ("page_views", "bank_transactions", "trx_events", "text_lines",
          "color_votes", "user_colors", "count_updates")


def topic_dedupe(d):
    out = []
    for t in TOPICS:
        for r in distinct(load(d, t)):
            out.append({"table": t, **r})
    return out


def topic_partition_summary(d):
    out = []
    for t in TOPICS:
        rows = load(d, t)
        by_part = defaultdict(list)
        for r in rows:
            by_part[r["partition"]].append(r)
        for p, rs in by_part.items():
            recs = sorted(distinct(rs), key=lambda r: r["offset"])
            late, high = 0, None
            for r in recs:
                if high is not None and r["timestamp"] < high:
                    late += 1
                high = r["timestamp"] if high is None else max(high, r["timestamp"])
            out.append({"table": t, "partition": p, "records": len(recs), "redelivered": len(rs) - len(recs),
                        "min_offset": recs[0]["offset"], "max_offset": recs[-1]["offset"],
                        "null_keys": sum(r["key"] is None for r in recs),
                        "tombstones": sum(r["value"] is None for r in recs),
                        "min_ts": min(r["timestamp"] for r in recs), "max_ts": max(r["timestamp"] for r in recs),
                        "late": late})
    return out


def key_skew_report(d):
    out = []
    for t in TOPICS:
        recs = distinct(load(d, t))
        c = defaultdict(int)
        for r in recs:
            if r["key"] is not None:
                c[r["key"]] += 1
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (k, n) in enumerate(top):
            out.append({"table": t, "rank": i + 1, "key": k, "records": n, "share": n / len(recs)})
    return out


def favorite_color_topic(d):
    return [{"key": r["color"].encode("utf-8"), "value": r["count"].to_bytes(8, "big", signed=True)}
            for r in favorite_color(d)]


def reject_summary(d):
    counts = defaultdict(int)
    for r in decode_bank(d):
        if r["reason"]:
            counts[("bank_transactions", r["reason"])] += 1
    for r in decode_trx(d):
        if r["reason"]:
            counts[("trx_events", r["reason"])] += 1
    for r in decode_views(d):
        if r["reason"]:
            counts[("page_views", r["reason"])] += 1
    for r in distinct(load(d, "text_lines")):
        if r["value"] is None:
            counts[("text_lines", "null_value")] += 1
    for r in distinct(load(d, "color_votes")):
        if parse_vote(r["value"], ("green", "red", "yellow"))[0] == "rejected":
            counts[("color_votes", "bad_vote")] += 1
    for r in distinct(load(d, "count_updates")):
        if r["key"] is not None and r["value"] is not None and len(r["value"]) != 8:
            counts[("count_updates", "bad_count")] += 1
    sizes = {t: len(distinct(load(d, t))) for t in TOPICS}
    return [{"table": t, "reason": why, "records": n, "share": n / sizes[t]} for (t, why), n in counts.items()]


def word_count_changelog(d):
    counts, out = defaultdict(int), []
    for p, o, i, t in sorted(word_rows(d), key=lambda r: (r[1], r[0], r[2])):
        counts[t] += 1
        out.append({"partition": p, "offset": o, "pos": i, "word": t, "count": counts[t]})
    return out


# --- views, sessions and colours by time; retries -------------------------

def _valid_count_updates(d):
    rows = log_sorted(distinct([r for r in load(d, "count_updates") if r["key"] is not None]))
    return [r for r in rows if r["value"] is None or len(r["value"]) == 8]


def _count_of(r):
    return None if r["value"] is None else int.from_bytes(r["value"], "big", signed=True)


def page_views_with_count(d):
    by_page = defaultdict(list)
    for r in _valid_count_updates(d):
        by_page[text(r["key"])].append(r)
    out = []
    for v in page_views_decode(d):
        if v["reason"] is None:
            known = [r for r in by_page.get(v["page"], []) if r["timestamp"] <= v["ts"]]
            out.append({k: v[k] for k in ("partition", "offset", "user_id", "page", "duration", "ts")}
                       | {"upstream_count": _count_of(known[-1]) if known else None})
    return out


def page_view_sessions(d, gap_us=30 * 60 * 1_000_000):
    users = defaultdict(list)
    for v in page_views_decode(d):
        if v["reason"] is None and v["user_id"] is not None:
            users[v["user_id"]].append(v)
    out = []
    for user, views in users.items():
        views.sort(key=lambda v: (v["ts"], v["offset"], v["partition"]))
        visits = []
        for v in views:
            if not visits or v["ts"] - visits[-1][-1]["ts"] > gap_us:
                visits.append([])
            visits[-1].append(v)
        out += [dict(user_id=user, session_start=s[0]["ts"], session_end=s[-1]["ts"], views=len(s),
                     pages=len({v["page"] for v in s} - {None}), entry_page=s[0]["page"], exit_page=s[-1]["page"])
                for s in visits]
    return out


def page_count_reconciliation(d):
    computed = {r["page"]: r["count"] for r in page_view_counts(d)}
    seen = defaultdict(int)
    for v in qualifying_views(d):
        seen[v["page"]] = max(seen[v["page"]], v["ts"])
    last = {text(r["key"]): r for r in _valid_count_updates(d)}
    published = {p: r for p, r in last.items() if r["value"] is not None}
    out = []
    for page in computed.keys() | published.keys():
        c, p = computed.get(page), _count_of(published[page]) if page in published else None
        status = "published_only" if c is None else "computed_only" if p is None else "equal" if c == p else "different"
        out.append(dict(page=page, computed=c, published=p, status=status, last_view=seen[page] if c is not None else None,
                        published_at=published[page]["timestamp"] if page in published else None))
    return out


def page_views_tumbling_topic(d):
    return [dict(key=r["page"].encode() + (r["window_start"] // 1000).to_bytes(8, "big", signed=True),
                 value=r["count"].to_bytes(8, "big")) for r in page_views_tumbling(d)]


def user_color_history(d):
    users = defaultdict(list)
    for r in log_sorted(distinct([r for r in load(d, "user_colors") if r["key"] is not None])):
        users[text(r["key"])].append(r)
    out = []
    for user, rows in users.items():
        held, since = None, None
        for t in sorted({r["timestamp"] for r in rows}):
            color = text([r for r in rows if r["timestamp"] <= t][-1]["value"])
            if color != held:
                if held is not None:
                    out.append(dict(user=user, color=held, valid_from=since, valid_to=t))
                held, since = color, t
        if held is not None:
            out.append(dict(user=user, color=held, valid_from=since, valid_to=None))
    return out


def producer_retries(d):
    out = []
    for table in ("page_views", "bank_transactions", "trx_events", "text_lines", "color_votes", "user_colors", "count_updates"):
        first = {}
        for r in log_sorted(distinct(load(d, table))):
            f = first.setdefault((r["key"], r["value"], r["timestamp"]), r)
            if f is not r:
                out.append(dict(table=table, partition=r["partition"], offset=r["offset"],
                                first_partition=f["partition"], first_offset=f["offset"]))
    return out


def json_field_profile(d):
    def constant(name):
        raise ValueError(name)
    kinds = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    out = []
    for table in ("page_views", "bank_transactions", "trx_events"):
        times, objects = defaultdict(list), 0
        for r in distinct(load(d, table)):
            try:
                found = json.loads((r["value"] or b"").decode("utf-8"), parse_constant=constant)
            except ValueError:
                continue
            if isinstance(found, dict):
                objects += 1
                for name, value in found.items():
                    times[name, kinds[type(value)]].append(r["timestamp"])
        out += [dict(table=table, field=f, type=t, records=len(ts), objects=objects, first_ts=min(ts), last_ts=max(ts))
                for (f, t), ts in times.items()]
    return out


def custom_table_function(d):
    out = []
    for r in distinct(load(d, "text_lines")):
        line = text(r["value"]) or ""
        found = [(m.start(), m[0]) for m in re.finditer(r"[^ \t\n\r\f\v]+", line)]
        out += [dict(partition=r["partition"], offset=r["offset"], key=text(r["key"]), pos=i, start=a[0], pair=a[1] + " " + b[1])
                for i, (a, b) in enumerate(zip(found, found[1:]))]
    return out
