"""Parsing of JSON messages and CSV lines on small made-up inputs with the awkward cases."""

import tempfile

from tidepool.sources.json import parse_json_records


def test_json_fields_keep_their_json_type(spark):
    # made-up order messages, including a truncated one and mistyped fields
    msgs = ['{"orderId": "A1", "orderMoney": 12.5, "orderStatus": 1}',
            '{"orderId": 7, "orderMoney": "12.5", "orderStatus": 1.0, "extra": true}',
            '{"orderId": "A3", "orderMoney": 3',
            '[1, 2]']
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "id long, v string")
    out = parse_json_records(df, "v", {"orderId": "string", "orderMoney": "number", "orderStatus": "integer"})
    rows = {r["id"]: r for r in out.collect()}
    assert (rows[0]["orderId"], rows[0]["orderMoney"], rows[0]["orderStatus"], rows[0]["corrupt_record"]) == ("A1", 12.5, 1, None)
    assert (rows[1]["orderId"], rows[1]["orderMoney"], rows[1]["orderStatus"], rows[1]["corrupt_record"]) == (None, None, None, None)
    assert rows[2]["orderId"] is None and rows[2]["corrupt_record"] == msgs[2]
    assert rows[3]["corrupt_record"] == msgs[3]
