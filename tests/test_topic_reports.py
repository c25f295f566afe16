"""Topic reports against results written out by hand."""

import datetime as dt

from conftest import make_messages

from sensorlake.operators import ingest as I
from sensorlake.session import prepare


def reading(device, extra=""):
    return f'{{"device_id": "{device}", "sensor_type": "t", "value": 1, "timestamp": 1704067200000{extra}}}'


def test_field_inventory_counts_kinds_of_values(spark):
    prepare(spark)
    messages = make_messages(spark, ['{"a": 1, "b": null}', '{"a": "x"}', '{"a": 2.5, "c": [1]}', "[1]", "{", None])
    got = {(r.field_name, r.json_type): (r.message_count, r.first_seq) for r in I.schema_field_inventory(messages).collect()}
    assert got == {("a", "number"): (2, 0), ("a", "string"): (1, 1), ("b", "null"): (1, 0), ("c", "array"): (1, 2)}


def test_heavy_devices_reach_their_share_of_the_day(spark):
    prepare(spark)
    messages = make_messages(spark, [reading("busy")] * 8 + [reading("calm"), reading("rare"), "{"])
    got = [tuple(r) for r in I.heavy_devices(messages, 0.2).collect()]
    assert got == [(dt.date(2024, 1, 1), "busy", 8)]
    assert len(I.heavy_devices(messages, 0.1).collect()) == 3


def test_reject_reasons_per_hour(spark):
    prepare(spark)
    got = I.reject_reason_summary(make_messages(spark, ["{", "", "[1]", reading("d")])).collect()
    assert {(r.reason, r.reject_count) for r in got} == {("unparseable", 2), ("not_object", 1)}


def test_lag_counts_readings_beyond_the_delay(spark):
    prepare(spark)
    # The event is at 00:00:00 and the broker takes the message a minute later.
    row, = I.ingest_lag_stats(make_messages(spark, [reading("d"), reading("d")])).collect()
    assert (row.reading_count, row.min_lag_ms, row.max_lag_ms, row.over_delay_count) == (2, 60000, 60000, 2)


def test_only_clocks_beyond_the_bounds_are_skewed(spark):
    prepare(spark)
    payloads = [reading("ok"), reading("ahead").replace("1704067200000", "1704067400000"),
                reading("reset").replace("1704067200000", "946684800000")]
    got = {r.device_id: (r.kind, r.skew_seconds) for r in I.clock_skew_readings(make_messages(spark, payloads)).collect()}
    assert got["ahead"] == ("ahead", 140) and got["reset"][0] == "behind" and len(got) == 2
