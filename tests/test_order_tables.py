"""Order versions and product totals, compared with a plain replay of the change feed."""

import json
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from sqlcheck import odd_root
from tidepool.plans import changes


def replayed(root):
    """Per order: its versions as [product, price, start, end, ended], from the whole feed."""
    import pandas as pd
    feed = pd.read_parquet(os.path.join(root, "order_changes.parquet")).drop_duplicates(["msg_partition", "msg_offset"])
    versions, newest, present = defaultdict(list), {}, set()
    for text in feed.sort_values("msg_offset")["msg_value"]:
        try:
            change = json.loads(text or "null", parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(change, dict) or change.get("op") not in ("r", "c", "u", "d"):
            continue
        row = change["before"] if change["op"] == "d" else change["after"]
        order, at = row["order_id"], change["source"]["ts_ms"]
        if change["op"] != "d" and row["ts"] < newest.get(order, row["ts"]):
            continue
        newest[order] = max(newest.get(order, row["ts"]), row["ts"])
        if order in present:
            versions[order][-1][3:] = at, True
        present.discard(order)
        if change["op"] != "d":
            price = None if row["price"] is None else Decimal(row["price"])
            versions[order].append([row["product_id"], price, at, None, False])
            present.add(order)
    return versions


def test_history_has_every_version(spark):
    got = changes.order_history(spark, odd_root()).select(
        "order_id", "version", "product_id", "price", F.unix_millis("valid_from"), F.unix_millis("valid_to"), ~F.col("is_current"))
    want = {(order, i, *v) for order, vs in replayed(odd_root()).items() for i, v in enumerate(vs, 1)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_current_versions_are_the_latest_rows(spark):
    current = changes.order_history(spark, odd_root()).where("is_current").select(*changes.ROW_COLS)
    latest = changes.upsert_latest(spark, odd_root()).select(*changes.ROW_COLS)
    assert sorted(map(str, current.collect())) == sorted(map(str, latest.collect()))


def test_product_totals_in_several_runs(spark):
    want = defaultdict(list)
    for versions in replayed(odd_root()).values():
        product, price, *_, ended = versions[-1]
        if not ended:
            want[product].append(price)
    want = {p: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for p, v in want.items()}

    root, base = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="totals-")
    feed = spark.read.parquet(os.path.join(odd_root(), "order_changes.parquet"))
    for part in (1, 0, 2):  # files may come out of order
        feed.where(F.col("msg_offset") % 3 == part).write.mode("append").parquet(f"{root}/order_changes.parquet")
        totals = changes.product_order_totals(spark, root, base)
    assert {r.product_id: (r.order_count, r.total_price) for r in totals.collect()} == want
    whole = changes.product_order_totals(spark, odd_root())
    assert {r.product_id: (r.order_count, r.total_price) for r in whole.collect()} == want
