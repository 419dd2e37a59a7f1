"""Jobs without an SQL statement checked against plain Python replays of their rules on the
odd tables (nulls, repeated rows, repeated keys)."""

import heapq
import json
from collections import defaultdict

import duckdb
import pandas as pd

from sqlcheck import odd_root
from tidepool.plans import bids, changes, people, visits, watermarks


def table(name, root=None):
    return duckdb.sql(f"SELECT * FROM read_parquet('{(root or odd_root())}/{name}.parquet')").df()


def _none(v):
    return None if v is None or v != v else v


def _log_rows():
    df = table("behavior_log").drop_duplicates("log_id")
    df = df[df.ts_ms.notna()].sort_values("log_id")
    return [(int(r.log_id), int(r.ts_ms), int(r.msg_partition)) for r in df.itertuples()]


def test_allowed_lateness(spark):
    size, delay, grace = 5000, 5000, 5000
    wm, fired, counts, firings = None, {}, defaultdict(int), {}
    pending = []
    out = []
    for log_id, ts, _ in _log_rows():
        ws = ts - ts % size
        end1 = ws + size - 1
        if wm is not None and wm >= end1:
            if wm < end1 + grace:
                counts[ws] += 1
                firings[ws] = firings.get(ws, 0) + 1
                out.append((ws, "late", firings[ws], counts[ws], log_id))
            else:
                out.append((ws, "diverted", None, None, log_id))
        else:
            if counts[ws] == 0 and ws not in fired:
                heapq.heappush(pending, ws)
            counts[ws] += 1
        wm = max(wm if wm is not None else -10**18, ts - delay - 1)
        while pending and pending[0] + size - 1 <= wm:
            w = heapq.heappop(pending)
            fired[w] = True
            firings[w] = 1
            out.append((w, "on_time", 1, counts[w], log_id))
    for w in pending:
        firings[w] = 1
        out.append((w, "on_time", 1, counts[w], None))
    got = watermarks.allowed_lateness(spark, odd_root()).collect()
    mine = sorted((int(r["window_start"].timestamp() * 1000), r["kind"], r["firing"], r["row_count"], r["trigger_log_id"])
                  for r in got)
    assert sorted(mine, key=str) == sorted(out, key=str)


def test_watermark_by_source(spark):
    rows = _log_rows()
    parts = sorted({p for _, _, p in rows})
    best, want = {}, {}
    for log_id, ts, p in rows:
        best[p] = max(best.get(p, ts), ts)
        comb = min(best.values()) - 5001 if len(best) == len(parts) else None
        want[log_id] = (p, best[p] - 5001, comb)
    got = {r["log_id"]: (r["msg_partition"], r["partition_watermark_ms"], r["combined_watermark_ms"])
           for r in watermarks.watermark_by_source(spark, odd_root()).collect()}
    assert got == want


def _bid_rows(key):
    df = table("bids")
    df = df[df.price.notna()].copy()
    df["item"] = df["item"].str.strip()
    df = df.sort_values(["bidtime", "bid_id"])
    out = defaultdict(list)
    for r in df.itertuples():
        out[getattr(r, key)].append((int(r.bid_id), r.bidtime, float(r.price)))
    return out


def test_rising_price_alert(spark):
    want = set()
    for item, rows in _bid_rows("item").items():
        timer, arm, alerted, prev = None, None, False, None
        for bid_id, t, p in rows:
            if timer is not None and t >= timer:
                want.add((item, arm))
                timer, alerted = None, True
            rise = prev is not None and p > prev
            if rise:
                if timer is None and not alerted:
                    timer, arm = t + pd.Timedelta(seconds=1), bid_id
            else:
                timer, alerted = None, False
            prev = p
        if timer is not None:
            want.add((item, arm))
    got = {(r["item"], r["arm_bid_id"]) for r in bids.rising_price_alert(spark, odd_root()).collect()}
    assert got == want


def test_v_shape_scan(spark):
    want = set()
    for item, rows in _bid_rows("item").items():
        i = 0
        while i < len(rows):
            j = i + 1
            while j < len(rows) and rows[j][2] < rows[j - 1][2]:
                j += 1
            k = j - 1 - i
            if k >= 2 and j < len(rows) and rows[j][2] > rows[j - 2][2]:
                want.add((rows[i][0], rows[j - 1][0], rows[j][0]))
                i = j
            else:
                i += 1
    got = {(r["start_bid_id"], r["bottom_bid_id"], r["end_bid_id"]) for r in bids.bid_price_v_shape(spark, odd_root()).collect()}
    assert got == want


def _visits(non_null_url=False):
    df = table("url_visits").drop_duplicates("visit_id")
    if non_null_url:
        df = df[df.url.notna()]
    df = df.sort_values(["ts_ms", "visit_id"])
    out = defaultdict(list)
    for r in df.itertuples():
        out[r.user_name].append((int(r.ts_ms), r.url))
    return out


def test_periodic_count_ttl(spark):
    want = set()
    for user, rows in _visits().items():
        count, last, timer = 0, None, None
        for t, _ in rows:
            if timer is not None and t >= timer:
                want.add((user, timer, count))
                timer = None
            if last is not None and t - last >= 10000:
                count = 0
            count, last = count + 1, t
            if timer is None:
                timer = t + 5000
        if timer is not None:
            want.add((user, timer, count))
    got = {(r["user_name"], r["report_ms"], r["visit_count"]) for r in visits.periodic_count_ttl(spark, odd_root()).collect()}
    assert got == want


def test_periodic_url_breakdown(spark):
    want = set()
    for user, rows in _visits(True).items():
        counts, timer = defaultdict(int), None
        for t, url in rows:
            if timer is not None and t >= timer:
                want.add((user, timer, tuple(sorted(counts.items()))))
                timer = None
            counts[url] += 1
            if timer is None:
                timer = t + 10000
        if timer is not None:
            want.add((user, timer, tuple(sorted(counts.items()))))
    got = {(r["user_name"], r["report_ms"], tuple(sorted(r["url_counts"].items())))
           for r in visits.periodic_url_breakdown(spark, odd_root()).collect()}
    assert got == want


def test_card_location_change(spark):
    df = table("card_swipes").sort_values(["swipe_time", "swipe_id"])
    want = set()
    by_card = defaultdict(list)
    for r in df.itertuples():
        loc = r.location.strip().lower() if isinstance(r.location, str) else None
        by_card[r.card_id].append((int(r.swipe_id), r.swipe_time, loc, r.action))
    for card, rows in by_card.items():
        for i, (sid, t, loc, act) in enumerate(rows):
            if act != "purchase" or loc is None:
                continue
            n = 0
            for sid2, t2, loc2, act2 in rows[i + 1:]:
                if (t2 - t).total_seconds() >= 600 or act2 != "purchase" or loc2 is None or loc2 == loc:
                    break
                n += 1
            if n:
                want.add((card, sid, n))
    got = {(r["card_id"], r["start_swipe_id"], r["swipe_count"]) for r in people.card_location_change(spark, odd_root()).collect()}
    assert got == want


def test_general_matcher_agrees_with_fixed_patterns(spark):
    general = people.match_sequence_general(spark, odd_root()).collect()
    by = defaultdict(set)
    for r in general:
        by[r["pattern"]].add((r["first_id"], r["last_id"]))
    assert by["bid_v_shape"] == {(r["start_bid_id"], r["end_bid_id"]) for r in bids.bid_price_v_shape(spark, odd_root()).collect()}
    cards = {(r["start_swipe_id"], r["swipe_count"]) for r in people.card_location_change(spark, odd_root()).collect()}
    assert {(a, n - 1) for a, _, _, _, n in [(r["first_id"], 0, 0, 0, r["row_count"]) for r in general
                                               if r["pattern"] == "card_location_change"]} == cards
    assert by["failed_login_consecutive"] == {(r["first_attempt_id"], r["third_attempt_id"])
                                              for r in people.failed_login_consecutive(spark, odd_root()).collect()}


def test_process_keyed_equals_timed_gate(spark):
    a = {tuple(r) for r in visits.process_keyed(spark, odd_root()).select("visit_id", "gate_rule_id").collect()}
    b = {tuple(r) for r in visits.visits_timed_gate(spark, odd_root()).select("visit_id", "gate_rule_id").collect()}
    assert a == b


def _replay(precombine):
    df = table("order_changes").drop_duplicates(["msg_partition", "msg_offset"]).sort_values("msg_offset")
    state, cur = {}, {}
    for r in df.itertuples():
        if r.msg_value is None:
            continue
        try:
            env = json.loads(r.msg_value)
        except ValueError:
            continue
        if not isinstance(env, dict) or env.get("op") not in ("r", "c", "u", "d"):
            continue
        row = env["after"] if env["op"] != "d" else env["before"]
        key = (env.get("after") or env.get("before") or {}).get("order_id")
        if key is None:
            continue
        val = precombine(row["ts"])
        if env["op"] == "d":
            state.pop(key, None)
            cur[key] = max(cur.get(key, val), val)
        elif key not in cur or val >= cur[key]:
            state[key], cur[key] = row, val
    return state


def test_upsert_latest_replay(spark):
    want = {k: (v["ts"], v["price"]) for k, v in _replay(lambda ms: ms).items()}
    got = {r["order_id"]: (int(r["ts"].timestamp() * 1000 + 0.5), f"{r['price']:.5f}")
           for r in changes.upsert_latest(spark, odd_root()).collect()}
    assert got == {k: (ts, f"{float(p):.5f}") for k, (ts, p) in want.items()}


def test_replicate_whole_seconds(spark):
    want = {k: v["ts"] // 1000 for k, v in _replay(lambda ms: ms // 1000).items()}
    got = {r["order_id"]: r["ts"] for r in changes.order_changes_replicate(spark, odd_root()).collect()}
    assert got == want


def test_snapshot_view_equals_upsert_latest(spark):
    a = {tuple(r) for r in changes.order_snapshot_view(spark, odd_root()).drop("commit_time").collect()}
    b = {tuple(r) for r in changes.upsert_latest(spark, odd_root()).collect()}
    assert a == b
