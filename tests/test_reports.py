"""Reports over the replay compared with plain-Python versions on small data."""

import datetime as dt
import math
import os

import pytest

import brute
from versionmart.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_run_change_summary(spark, folder):
    got = {r.run_id: (r.inserted, r.first_seen, r.repeated_hash, r.closed_superseded, r.closed_deleted, r.purged,
                      r.open_after) for r in jobs.run_change_summary(spark, folder).collect()}
    assert got == brute.change_summary(folder)


def test_column_change_counts_and_flags(spark, folder):
    cols = brute.TRACKED[1:]
    want, flags = {}, set()
    for run_id, old, new in brute.single_open_pairs(folder):
        for c in cols:
            k = want.setdefault((run_id, c), [0, 0])
            if old[c] != new[c]:
                k[0] += 1
                if old[c] is not None and new[c] is not None:
                    k[1] += 1
        for c in ("is_marketable", "is_existing_customer", "is_blacklisted", "is_public"):
            if old[c] != new[c]:
                flags.add((run_id, old["entity_id"], c, old[c], new[c]))
    got = {(r.run_id, r.column_name): [r.keys_changed, r.plain_unequal] for r in jobs.column_change_counts(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k in want} == want
    assert all(v == [0, 0] for k, v in got.items() if k not in want)
    got_flags = {(r.run_id, r.entity_id, r.flag, r.old_value, r.new_value) for r in jobs.flag_transitions(spark, folder).collect()}
    assert got_flags == flags


def test_integrity_audit(spark, folder):
    _, hist, _ = brute.load(folder)
    by_key = {}
    for v in hist:
        by_key.setdefault(v["entity_id"], []).append(v)
    want = {}
    end = dt.datetime(9999, 12, 31)
    for key, rows in by_key.items():
        ident = lambda v: (v["hash_key"], v["valid_from"])
        copies = {}
        for v in rows:
            copies[ident(v)] = copies.get(ident(v), 0) + 1
        distinct = {ident(v): v for v in rows}
        issues = {}
        rep = sum(n for n in copies.values() if n > 1)
        if rep:
            issues["repeated_row"] = rep
        opened = [i for i, v in distinct.items() if v["valid_to"] is None]
        if len(opened) > 1:
            issues["multiple_open"] = sum(copies[i] for i in opened)
        starts = {}
        for i in distinct:
            starts.setdefault(i[1], []).append(i)
        same = [i for group in starts.values() if len(group) > 1 for i in group]
        if same:
            issues["same_start"] = sum(copies[i] for i in same)
        inv = [i for i, v in distinct.items() if v["valid_to"] is not None and v["valid_to"] < v["valid_from"]]
        if inv:
            issues["inverted"] = sum(copies[i] for i in inv)
        sane = {i: v for i, v in distinct.items() if i not in inv}
        over = set()
        for a in sane:
            for b in sane:
                if a < b:
                    va, vb = sane[a], sane[b]
                    if va["valid_from"] <= (vb["valid_to"] or end) and vb["valid_from"] <= (va["valid_to"] or end):
                        over.update([a, b])
        if over:
            issues["overlap"] = sum(copies[i] for i in over)
        for issue, n in issues.items():
            want[(key, issue)] = n
    got = {(r.entity_id, r.issue): r.rows_involved for r in jobs.history_integrity_audit(spark, folder).collect()}
    assert got == want


def test_active_keys_per_day(spark, folder):
    history, _ = brute.replay(folder)
    got = {r.day: r.active_keys for r in jobs.active_keys_per_day(spark, folder).collect()}
    day = dt.date(2023, 10, 1)
    while day <= dt.date(2026, 3, 3):
        noon = dt.datetime.combine(day, dt.time(12))
        keys = {v["entity_id"] for v in history if v["valid_from"] <= noon and (v["valid_to"] is None or v["valid_to"] >= noon)}
        assert got[day] == len(keys), day
        day += dt.timedelta(days=1)


def test_duration_quantiles(spark, folder):
    history, _ = brute.replay(folder)
    groups = {}
    for v in history:
        if v["valid_to"] is not None and v["valid_to"] >= v["valid_from"]:
            groups.setdefault(v["status"], []).append((v["valid_to"] - v["valid_from"]).total_seconds() / 3600)
    rows = jobs.version_duration_quantiles(spark, folder).collect()
    assert {r.status for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.status])
        n = len(values)
        assert r.versions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_returning_keys(spark, folder):
    steps = brute.replay_steps(folder)
    present = [{r["entity_id"]: brute.fingerprint(r) for r in rows} for _, _, rows, _ in steps]
    ids = [run["run_id"] for run, _, _, _ in steps]
    want = set()
    keys = set().union(*present)
    for key in keys:
        seqs = [i for i, p in enumerate(present) if key in p]
        for a, b in zip(seqs, seqs[1:]):
            if b - a > 1:
                want.add((key, ids[a + 1], ids[b], b - a - 1, present[a][key] == present[b][key]))
    got = {(r.entity_id, r.left_run, r.returned_run, r.runs_absent, r.same_state) for r in jobs.returning_keys(spark, folder).collect()}
    assert got == want


def test_extend_lookup_dimensions(spark, folder):
    out = jobs.extend_lookup_dimensions(spark, folder).collect()
    for dim in ("phone", "route", "address", "ping"):
        ids = sorted(r.member_id for r in out if r.dimension == dim)
        assert ids == list(range(1, len(ids) + 1))
    base = {(r.dimension, r.member_id, r.value) for r in jobs.build_lookup_dimensions(spark, folder).collect()}
    assert base <= {(r.dimension, r.member_id, r.value) for r in out}


def test_mart_replay_ids_follow_first_dimensions(spark, folder):
    history, _ = brute.replay(folder, start_empty=True)
    versions = {(v["entity_id"], v["valid_from"]): v for v in history}
    members = {}
    for r in jobs.build_lookup_dimensions(spark, folder).collect():
        members.setdefault(r.dimension, {})[r.value] = r.member_id
    pings = {(r.ping_result, r.ping_ts): r.ping_id for r in jobs.build_ping_dimension(spark, folder).collect()}
    fact = jobs.mart_replay(spark, folder).collect()
    assert len(fact) == len(versions)
    for row in fact:
        v = versions[(row.entity_id, row.valid_from)]
        for dim, col in (("address", "address_class"), ("phone", "phone_type"), ("route", "route_category")):
            want = None if v[col] is None else members[dim].get(v[col])
            assert getattr(row, f"{dim}_id") == want
        key = (v["ping_result"], v["ping_ts"])
        assert row.ping_id == (None if None in key else pings.get(key))
        assert row.valid_to == v["valid_to"] and row.hash_key == v["hash_key"]
        assert row.valid_from_id == int(row.valid_from.strftime("%Y%m%d"))
        assert row.valid_to_id == (None if row.valid_to is None else int(row.valid_to.strftime("%Y%m%d")))
    coverage = {r.id_column: r for r in jobs.dimension_coverage(spark, folder).collect()}
    for r in coverage.values():
        assert r.null_id_rows == r.null_value_rows + r.unseen_value_rows and r.fact_rows == len(fact)


@pytest.mark.parametrize("sentinel", [None, "-777"])
def test_customer_upsert_equals_one_pass(spark, folder, sentinel):
    from versionmart.operators import dimensions as D
    from versionmart.operators import history as H
    from versionmart.plans.jobs import _mart

    mart = _mart(spark, folder, sentinel=sentinel)
    incremental = sorted(tuple(r) for r in mart.customers().select("entity_id", "email").collect())
    opened = mart.history.store.rows([e.attempt for e in mart.history.accepted_runs()], (H.INSERTED,))
    one_pass = sorted(tuple(r) for r in D.customers_after_runs(opened, sentinel=sentinel).collect())
    assert incremental == one_pass
    if sentinel is not None:
        got = sorted(tuple(r) for r in jobs.customer_dimension_upsert_sentinel(spark, folder).collect())
        assert got == one_pass


def _consecutive(folder):
    steps = brute.replay_steps(folder)
    for (prev, _, prev_rows, _), (run, _, rows, _) in zip(steps, steps[1:]):
        yield prev["run_id"], {r["entity_id"]: r for r in prev_rows}, run["run_id"], {r["entity_id"]: r for r in rows}


def test_snapshot_diff(spark, folder):
    want = set()
    for p_id, old, r_id, new in _consecutive(folder):
        for key in set(old) | set(new):
            if key not in old:
                want.add((r_id, p_id, key, "added", ()))
            elif key not in new:
                want.add((r_id, p_id, key, "removed", ()))
            elif brute.fingerprint(old[key]) != brute.fingerprint(new[key]):
                cols = tuple(c for c in brute.TRACKED[1:] if old[key][c] != new[key][c])
                want.add((r_id, p_id, key, "changed", cols))
            else:
                want.add((r_id, p_id, key, "unchanged", ()))
    got = {(r.run_id, r.prev_run_id, r.entity_id, r.change, tuple(r.changed_columns)) for r in jobs.snapshot_diff(spark, folder).collect()}
    assert got == want


def test_email_normalization_audit(spark, folder):
    import unicodedata

    def fold(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    want = set()
    for _, old, r_id, new in _consecutive(folder):
        for key in set(old) & set(new):
            a, b = old[key]["email"], new[key]["email"]
            if a != b:
                want.add((r_id, key, a, b, a is not None and b is not None and fold(a) == fold(b)))
    got = {(r.run_id, r.entity_id, r.old_email, r.new_email, r.cosmetic) for r in jobs.email_normalization_audit(spark, folder).collect()}
    assert got == want


def test_reverted_states_and_status_transitions(spark, folder):
    history, _ = brute.replay(folder)
    by_hash, by_key = {}, {}
    for v in history:
        by_hash.setdefault((v["entity_id"], v["hash_key"]), []).append(v)
        by_key.setdefault(v["entity_id"], []).append(v)
    want = set()
    for (key, h), versions in by_hash.items():
        versions.sort(key=lambda v: v["valid_from"])
        for i, v in enumerate(versions[1:], start=2):
            want.add((key, v["valid_from"], h, versions[0]["valid_from"], i))
    got = {(r.entity_id, r.valid_from, r.hash_key, r.first_valid_from, r.times_seen) for r in jobs.reverted_states(spark, folder).collect()}
    assert got == want
    pairs = {}
    for versions in by_key.values():
        versions.sort(key=lambda v: (v["valid_from"], v["hash_key"]))
        for a, b in zip(versions, versions[1:]):
            if a["status"] != b["status"]:
                pairs[(a["status"], b["status"])] = pairs.get((a["status"], b["status"]), 0) + 1
    got_pairs = {(r.from_status, r.to_status): r.transitions for r in jobs.status_transitions(spark, folder).collect()}
    assert got_pairs == pairs


def test_marketable_contacts_per_day(spark, folder):
    fact = jobs.mart_replay(spark, folder).collect()
    phones = {r.value: r.member_id for r in jobs.build_lookup_dimensions(spark, folder).collect() if r.dimension == "phone"}
    names = {v: k for k, v in phones.items()}
    want = {}
    day = dt.date(2025, 3, 1)
    while day <= dt.date(2026, 3, 3):
        noon = dt.datetime.combine(day, dt.time(12))
        for r in fact:
            if r.valid_from <= noon and (r.valid_to is None or r.valid_to >= noon):
                k = (int(day.strftime("%Y%m%d")), names.get(r.phone_id) if r.phone_id is not None else None)
                a, m = want.get(k, (0, 0))
                want[k] = (a + 1, m + (1 if r.is_marketable == 1 else 0))
        day += dt.timedelta(days=1)
    got = {(r.date_id, r.phone_type): (r.active, r.marketable) for r in jobs.marketable_contacts_per_day(spark, folder).collect()}
    assert got == want


def test_fact_as_of(spark, folder):
    t = dt.datetime(2025, 3, 6, 12, 0)
    fact = [r for r in jobs.mart_replay(spark, folder).collect() if r.valid_from <= t and (r.valid_to is None or r.valid_to >= t)]
    members = {}
    for r in jobs.build_lookup_dimensions(spark, folder).collect():
        members[(r.dimension, r.member_id)] = r.value
    pings = {r.ping_id: (r.ping_result, r.ping_ts) for r in jobs.build_ping_dimension(spark, folder).collect()}
    emails = {r.entity_id: r.email for r in jobs.customer_dimension_upsert(spark, folder).collect()}
    want = set()
    for r in fact:
        ping = pings.get(r.ping_id, (None, None))
        want.add((r.entity_id, emails.get(r.entity_id), r.status, members.get(("phone", r.phone_id)),
                  members.get(("route", r.route_id)), members.get(("address", r.address_id)), ping[0], ping[1],
                  r.is_marketable, r.is_existing_customer, r.is_blacklisted, r.is_public))
    got = {tuple(r) for r in jobs.fact_as_of(spark, folder).collect()}
    assert got == want
