"""Feed decoding: typed records and rejects partition the feed exactly."""

import contextlib
import json

import pytest
from oracle import duck, duck_rows, rows_of

from tidepool.functions import json as js
from tidepool.plans import records
from tidepool.plans.sql import load
from tidepool.sources import feeds


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", [
    ("traffic_records", records.traffic_records),
    ("home_records", records.home_records),
    ("feed_rejects", records.traffic_rejects),
])
def test_decode_matches_sql(spark, request, folder, name, job):
    tables = request.getfixturevalue(folder)
    con = duck(tables, ["traffic_feed", "home_feed"])
    assert rows_of(job(spark, tables)) == duck_rows(con, load(name))


def test_edge_messages(spark):
    # Made-up messages, several deliberately broken (not JSON, not objects, trailing text).
    msgs = ['{"a": 1, "b": "x"}', '[1]', '7', 'oops', '{"a": NaN}', None, 'null', '{"a": 1}}',
            '{"a": "3.7", "b": 5}', '{"a": -2.9}', '{"a": "x"}', '  {"b": "NaN"}', '{}', '{"a":1},{"a":2}',
            '{"a":1}]x', '{"a":1},0]x', '']
    feed = spark.createDataFrame([(0, i, m, None) for i, m in enumerate(msgs)], feeds.FEED_SCHEMA)
    fields = (feeds.Field("a", "a", "int"), feeds.Field("b", "b", "string"))
    got = {r.msg_offset: (r.a, r.b) for r in feeds.decode_records(feed, fields).collect()}
    assert got == {0: (1, "x"), 4: (None, None), 8: (3, "5"), 9: (-2, None), 10: (None, None),
                   11: (None, "NaN"), 12: (None, None)}
    reasons = {r.msg_offset: r.reason for r in feeds.reject_messages(feed).collect()}
    assert reasons == {1: js.REASON_NOT_OBJECT, 2: js.REASON_NOT_OBJECT, 3: js.REASON_NOT_JSON,
                       5: js.REASON_NULL, 6: js.REASON_NOT_OBJECT, 7: js.REASON_NOT_JSON,
                       13: js.REASON_NOT_JSON, 14: js.REASON_NOT_JSON, 15: js.REASON_NOT_JSON,
                       16: js.REASON_NOT_JSON}


def test_decoding_agrees_with_the_json_module(spark):
    # Made-up messages with NaN inside and outside text, repeated keys and awkward key names.
    msgs = ['{"k": "x, NaN, y"}', '{"k": "a", "k": "b"}', '{"k": [NaN, "NaN,"], "it\'s": "q"}', 'NaN', '{"k": NaNs}',
            '{"k": "say \\"NaN\\", NaN"}', '{"it\'s": "why?", "k": NaN}', '{"what?": "a\\\\", "k": "NaN"}',
            '{"k": "' + "long text, NaN, " * 20_000 + '"}']
    keys = ("k", "it's", "what?")
    expected = {}
    for i, m in enumerate(msgs):
        with contextlib.suppress(ValueError):
            body = json.loads(m, parse_constant=lambda _: None)
            if isinstance(body, dict):
                expected[i] = tuple(v if isinstance(v := body.get(k), str) else None for k in keys)
    feed = spark.createDataFrame([(0, i, m, None) for i, m in enumerate(msgs)], feeds.FEED_SCHEMA)
    fields = [feeds.Field(k, f"c{i}", "string") for i, k in enumerate(keys)]
    got = {r.msg_offset: (r.c0, r.c1, r.c2) for r in feeds.decode_records(feed, fields).collect()}
    assert got.pop(2)[1] == expected.pop(2)[1] == "q"
    assert got == expected
    assert {r.msg_offset: r.reason for r in feeds.reject_messages(feed).collect()} == {
        3: js.REASON_NOT_OBJECT, 4: js.REASON_NOT_JSON}
