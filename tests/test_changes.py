"""Change replay rules on made-up change envelopes: ties, deletes, older updates, re-creates."""

import json

from tidepool.operators import changes as ch


def _env(op, oid, ts, price, side="after"):
    row = {"order_id": oid, "order_date": 0, "customer_name": "x", "price": price, "product_id": 1,
           "order_status": False, "ts": ts}
    env = {"before": None, "after": None, "source": {"db": "shop_db", "table": "shop_orders", "ts_ms": ts},
           "op": op, "ts_ms": ts}
    env["before" if op == "d" else "after"] = row
    return json.dumps(env)


def test_replay_rules(spark):
    # made-up change feed: key 1 gets three equal-ts updates, key 2 is deleted and an older update
    # arrives after the delete, key 3 is deleted and re-created with a newer ts
    feed = [_env("r", 1, 100, "1.90000"), _env("u", 1, 100, "1100.90000"), _env("u", 1, 100, "20.90000"),
            _env("c", 2, 100, "5.00000"), _env("d", 2, 200, "5.00000"), _env("u", 2, 150, "6.00000"),
            _env("c", 3, 100, "7.00000"), _env("d", 3, 200, "7.00000"), _env("c", 3, 300, "8.00000"),
            None, '{"op": "u", "after": {"order_id": 4']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(feed)], "msg_offset long, msg_value string")
    ev = ch.events(ch.decode(df, keep_invalid=True))
    state = ch.replay(ev, "order_id", "msg_offset")
    live = {r["order_id"]: str(r["price"]) for r in ch.live_rows(state).collect()}
    assert live == {1: "20.90000", 3: "8.00000"}
    cur = {r["order_id"]: r["_cur"] for r in state.collect()}
    assert cur[2] == 200
