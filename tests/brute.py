"""Plain-Python versions of the history rules, row by row, used as an
independent check of the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import duckdb

TRACKED = ["entity_id", "email", "status", "route_category", "phone_type", "ping_result", "ping_ts",
           "is_marketable", "is_existing_customer", "is_blacklisted", "address_class", "is_public"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def text(v):
    if v is None:
        return "NULL"
    return str(v)


def fingerprint(row: dict) -> str:
    return hashlib.sha256("|DM_NULL_SEPERATOR|".join(text(row[c]) for c in TRACKED).encode()).hexdigest()


def parse(v):
    if v is None:
        return None
    s = v.strip()
    return float(s) if NUMBER.fullmatch(s) else None


def load(folder: str):
    con = duckdb.connect()
    def rows(sql):
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]
    snap = rows(f"SELECT * FROM read_parquet('{folder}/contact_snapshot.parquet')")
    hist = rows(f"SELECT * FROM read_parquet('{folder}/contact_history.parquet')")
    runs = rows(f"SELECT DISTINCT run_id, run_ts FROM read_parquet('{folder}/load_run.parquet') ORDER BY run_ts, run_id")
    return snap, hist, runs


def snapshot_of(snap, run):
    seen = {}
    for r in snap:
        if r["run_id"] == run["run_id"] and r["delivered_at"] <= run["run_ts"]:
            seen[tuple(r[c] for c in TRACKED)] = {c: r[c] for c in TRACKED}
    return list(seen.values())


def valid(rows) -> bool:
    if not rows or any(r["entity_id"] is None for r in rows):
        return False
    keys = [r["entity_id"] for r in rows]
    return len(keys) == len(set(keys))


def apply_run(history: list[dict], rows: list[dict], run_ts: dt.datetime, gap: int = 1) -> list[dict]:
    close = run_ts - dt.timedelta(minutes=gap)
    cutoff = run_ts - dt.timedelta(days=365)
    snap = {r["entity_id"]: r for r in rows}
    out = []
    open_by_key: dict = {}
    for v in history:
        if v["valid_to"] is None:
            open_by_key.setdefault(v["entity_id"], []).append(v)
        else:
            out.append(dict(v))
    for key, versions in open_by_key.items():
        s = snap.get(key)
        if s is None:
            out.extend(dict(v, valid_to=close) for v in versions)
            continue
        h = fingerprint(s)
        same = [v for v in versions if v["hash_key"] == h]
        keep = max(same, key=lambda v: v["valid_from"]) if same else None
        for v in versions:
            out.append(dict(v) if v is keep else dict(v, valid_to=close))
    for key, s in snap.items():
        versions = open_by_key.get(key, [])
        h = fingerprint(s)
        if not any(v["hash_key"] == h for v in versions):
            new = dict(s, ping_result=parse(s["ping_result"]), valid_from=run_ts, valid_to=None, hash_key=h)
            out.append(new)
    return [v for v in out if v["valid_to"] is None or v["valid_to"] > cutoff]


def replay(folder: str, start_empty: bool = False, gap: int = 1):
    snap, hist, runs = load(folder)
    if start_empty:
        history = []
    else:
        seen = {}
        for v in hist:
            seen[(v["entity_id"], v["hash_key"], v["valid_from"])] = v
        history = list(seen.values())
    statuses = []
    for run in runs:
        rows = snapshot_of(snap, run)
        if not valid(rows):
            statuses.append((run["run_id"], "refused"))
            continue
        close = run["run_ts"] - dt.timedelta(minutes=gap)
        vfs = [v["valid_from"] for v in history]
        vts = [v["valid_to"] for v in history if v["valid_to"] is not None]
        latest_from = max(vfs) if vfs else None
        latest = max(vfs + vts) if vfs + vts else None
        if (gap > 0 and latest_from is not None and close < latest_from) or (latest is not None and run["run_ts"] <= latest):
            statuses.append((run["run_id"], "clock"))
            continue
        history = apply_run(history, rows, run["run_ts"], gap)
        statuses.append((run["run_id"], "accepted"))
    return history, statuses


def replay_steps(folder: str):
    """Like replay(), also returning per accepted run the history before it,
    its snapshot rows and the history after it."""
    snap, hist, runs = load(folder)
    seen = {}
    for v in hist:
        seen[(v["entity_id"], v["hash_key"], v["valid_from"])] = v
    history = list(seen.values())
    steps = []
    for run in runs:
        rows = snapshot_of(snap, run)
        if not valid(rows):
            continue
        close = run["run_ts"] - dt.timedelta(minutes=1)
        vfs = [v["valid_from"] for v in history]
        vts = [v["valid_to"] for v in history if v["valid_to"] is not None]
        if (vfs and close < max(vfs)) or (vfs + vts and run["run_ts"] <= max(vfs + vts)):
            continue
        after = apply_run(history, rows, run["run_ts"])
        steps.append((run, history, rows, after))
        history = after
    return steps


def change_summary(folder: str):
    out = {}
    for run, before, rows, after in replay_steps(folder):
        cutoff = run["run_ts"] - dt.timedelta(days=365)
        close = run["run_ts"] - dt.timedelta(minutes=1)
        bkeys = {(v["entity_id"], v["valid_from"], v["hash_key"]) for v in before}
        inserted = [v for v in after if (v["entity_id"], v["valid_from"], v["hash_key"]) not in bkeys]
        keys_before = {v["entity_id"] for v in before}
        closed_before = {(v["entity_id"], v["hash_key"]) for v in before if v["valid_to"] is not None}
        snap_keys = {r["entity_id"] for r in rows}
        newly_closed = [v for v in before if v["valid_to"] is None and any(
            a["entity_id"] == v["entity_id"] and a["valid_from"] == v["valid_from"] and a["hash_key"] == v["hash_key"]
            and a["valid_to"] == close for a in after)]
        purged = [v for v in before if v["valid_to"] is not None and v["valid_to"] <= cutoff]
        out[run["run_id"]] = (
            len(inserted),
            sum(1 for v in inserted if v["entity_id"] not in keys_before),
            sum(1 for v in inserted if (v["entity_id"], v["hash_key"]) in closed_before),
            sum(1 for v in newly_closed if v["entity_id"] in snap_keys),
            sum(1 for v in newly_closed if v["entity_id"] not in snap_keys),
            len(purged),
            sum(1 for v in after if v["valid_to"] is None),
        )
    return out


def single_open_pairs(folder: str):
    for run, before, rows, _ in replay_steps(folder):
        opened = {}
        for v in before:
            if v["valid_to"] is None:
                opened.setdefault(v["entity_id"], []).append(v)
        for r in rows:
            versions = opened.get(r["entity_id"], [])
            if len(versions) == 1:
                yield run["run_id"], versions[0], dict(r, ping_result=parse(r["ping_result"]))
