import math

import pytest
from pyspark.sql import functions as F

from shopflow.operators.decode import decode_messages, ingest_events, malformed_messages
from shopflow.operators.publish import round_trip
from shopflow.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from shopflow.sources.tables import read_messages, read_shop_events
from tests.conftest import data_dir
from tests.reference_parsers import FIELDS, decode_value

# Made-up messages for the tests; the variants below are broken on purpose.
BASE = (
    '{"event_time": "2019-10-01 00:00:00 UTC", "event_type": "view", "product_id": 10, '
    '"category_id": 2000000000000000001, "category_code": "home.lamp", "brand": "acme", '
    '"price": 9.5, "user_id": 1, "user_session": "s1"}'
)


def _with(field, raw):
    import re

    return re.sub(rf'"{field}": [^,}}]+', f'"{field}": {raw}', BASE, count=1)


def _messages(spark, values):
    rows = [(0, i, "t", None, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v), None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_dirty_message_cases(spark):
    cases = [
        (BASE, True, {"category_id": "2000000000000000001"}),
        (_with("brand", "NaN"), False, {"brand": '"NaN"'}),
        (_with("category_code", "NaN"), False, {}),
        (_with("brand", "null"), False, {}),
        (_with("brand", '"NaN"'), True, {"brand": "NaN"}),
        (_with("brand", '" \\"NaN\\" "'), False, {}),
        (_with("brand", '""'), True, {"brand": ""}),
        (_with("brand", '" acme "'), True, {"brand": " acme "}),
        (_with("event_time", '"junk"'), True, {"event_time": None}),
        (_with("product_id", '"12"'), True, {"product_id": None}),
        (_with("product_id", "12.0"), True, {"product_id": None}),
        (_with("product_id", "3000000000"), True, {"product_id": 3000000000}),
        (_with("user_session", "NaN"), True, {"user_session": '"NaN"'}),
        (_with("price", "oops"), False, {"brand": None}),
    ]
    df = _messages(spark, [c[0] for c in cases])
    decoded = {r.msg_offset: r for r in decode_messages(df).collect()}
    clean_count = ingest_events(df).count()
    assert clean_count == sum(1 for c in cases if c[1])
    for i, (_, _, checks) in enumerate(cases):
        for field, want in checks.items():
            assert decoded[i][field] == want, (i, field)
    assert math.isnan(decode_messages(_messages(spark, [_with("price", "NaN")])).first().price)


def test_fields_are_read_at_the_top_level_only(spark):
    cases = [
        ('{"meta":{"brand":1.50},"brand":2.50}', "2.50", None),
        ('{"brand":2.50,"meta":{"brand":1.50}}', "2.50", None),
        ('{"meta":[{"brand":1.50,"x":"}\\"{"}],"brand":2.50,"price":NaN}', "2.50", "nan"),
        ('{"meta":{"price":1},"price":"NaN","brand":"a {1.50}"}', "a {1.50}", None),
        ('{"brand":1.50,"brand":2.50}', "2.50", None),
        ('{"brand":1.50,"brand":"2.5"}', "2.5", None),
        ('{"meta":{"brand":1.50},"brand":"2.50"}', "2.50", None),
        ('{"meta":{"price":NaN},"price":Infinity,"brand":1e3}', "1e3", None),
    ]
    rows = decode_messages(_messages(spark, [c[0] for c in cases])).orderBy("msg_offset").collect()
    assert [(r.brand, None if r.price is None else str(r.price)) for r in rows] == [c[1:] for c in cases]


def test_values_keep_their_written_form(spark):
    cases = [
        ("price", '"NaN"', None),
        ("price", '"Infinity"', None),
        ("price", "Infinity", None),
        ("price", "-Infinity", None),
        ("price", "1e2", 100.0),
        ("brand", "1.50", "1.50"),
        ("brand", "-2.0e3", "-2.0e3"),
        ("brand", "12345678901234567890123", "12345678901234567890123"),
        ("brand", '"1.50"', "1.50"),
        ("user_session", "7.10", "7.10"),
    ]
    decoded = decode_messages(_messages(spark, [_with(field, raw) for field, raw, _ in cases]))
    rows = {r.msg_offset: r for r in decoded.collect()}
    assert [rows[i][field] for i, (field, _, _) in enumerate(cases)] == [want for *_, want in cases]


def test_text_beside_one_object_is_malformed(spark):
    nested = BASE[:-1] + ', "extra": {"a": [{"b": "}"}]}}'
    good = [BASE, nested, " " + BASE + "\n", _with("brand", '"a}b"'), _with("product_id", '{"a": 1}')]
    bad = [
        BASE + BASE,
        BASE + " junk}",
        BASE + "}",
        BASE + "," + BASE,
        BASE + "],[" + BASE,
        nested + nested,
        "{'brand':'a'}",
    ]
    found = {r.msg_value.decode() for r in malformed_messages(_messages(spark, good + bad)).collect()}
    assert found == set(bad)


def test_malformed_values(spark):
    values = [BASE, "", None, "null", "[" + BASE + "]", BASE[:40], "5", BASE + " x", "{}", b'{"brand": "a\xff"}']
    df = _messages(spark, values)
    bad = sorted(r.msg_offset for r in malformed_messages(df).collect())
    assert bad == [1, 2, 3, 4, 5, 6, 7]
    assert decode_messages(df).where(F.col("msg_offset") == 9).first().brand == "a�"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_decode_matches_reference_parser(spark, name):
    messages = read_messages(spark, data_dir(name))
    got = {(r.msg_partition, r.msg_offset): r for r in decode_messages(messages).collect()}
    for m in messages.collect():
        want, _ = decode_value(m.msg_value)
        row = got[(m.msg_partition, m.msg_offset)]
        for f in FIELDS:
            a, b = row[f], want[f]
            if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b, (m.msg_offset, f, a, b)


def test_malformed_matches_reference_parser(spark):
    messages = read_messages(spark, data_dir("odd"))
    got = {(r.msg_partition, r.msg_offset) for r in malformed_messages(messages).collect()}
    want = {(m.msg_partition, m.msg_offset) for m in messages.collect() if not decode_value(m.msg_value)[1]}
    assert got == want


def test_json_round_trip_is_exact(spark):
    events = read_shop_events(spark, data_dir("odd"))
    back = round_trip(events)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    assert sorted(map(key, back.collect())) == sorted(map(key, events.select(*EVENT_COLUMNS).collect()))


def test_late_share_by_day_matches_reference_parser(spark):
    from collections import Counter

    from shopflow.operators.quality import late_event_share_by_day

    messages = read_messages(spark, data_dir("sf0.001"))
    got = {r.event_date: (r.message_count, r.late_count) for r in late_event_share_by_day(messages).collect()}
    total, late = Counter(), Counter()
    for m in messages.collect():
        fields, _ = decode_value(m.msg_value)
        t = fields["event_time"]
        if t is None:
            continue
        total[t.date()] += 1
        broker = m.broker_time.replace(tzinfo=None)
        if (broker - t).total_seconds() > 3600:
            late[t.date()] += 1
    assert got == {d: (n, late[d]) for d, n in total.items()}
