"""Random message values against a plain-Python statement of the strict decoding rules."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txsentry.schema import TOPIC_RECORD
from txsentry.sources.topic import decode_messages

UTC = dt.timezone.utc
TEXT_FIELDS = ("transaction_id", "user_id", "currency", "ip_address", "device_fingerprint", "merchant_category",
               "transaction_type", "country")
NUMBER_FIELDS = ("amount", "latitude", "longitude")
# Timestamp texts with their instant (None: not a timestamp).
TIMES = {
    "2026-03-01T02:00:00Z": dt.datetime(2026, 3, 1, 2, tzinfo=UTC),
    "2026-03-01T02:00:00.123456Z": dt.datetime(2026, 3, 1, 2, 0, 0, 123456, tzinfo=UTC),
    "2026-03-01T02:00:00+02:00": dt.datetime(2026, 3, 1, 0, tzinfo=UTC),
    "2026-03-01T02:00:00.5-05:30": dt.datetime(2026, 3, 1, 7, 30, 0, 500000, tzinfo=UTC),
    "2026-03-01T02:00:00": dt.datetime(2026, 3, 1, 2, tzinfo=UTC),
    "None": None, "abc": None, "": None,
}
ANY_VALUE = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-10**6, max_value=10**6),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from(["x", "12.5", "NaN", "123", "true", "[1]", "Unknown_Device", "USÉR", " padded "]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from(["a", "user_id"]), st.integers(), max_size=2))
OBJECT = st.dictionaries(
    st.sampled_from(TEXT_FIELDS + NUMBER_FIELDS + ("timestamp", "channel", "memo")),
    st.one_of(ANY_VALUE, st.sampled_from(sorted(TIMES))), max_size=8)


@st.composite
def message_values(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "compact", "cut", "other"]))
    if kind == "other":
        return draw(st.sampled_from([None, "", "null", "[1]", "{oops", "42", '"text"', "{}"]))
    obj = draw(OBJECT)
    text = json.dumps(obj, separators=(",", ":") if kind == "compact" else (", ", ": "))
    if kind == "cut" and len(text) > 2:
        text = text[:draw(st.integers(min_value=1, max_value=len(text) - 1))]
    return text


def expected(value):
    """(is_malformed, fields) under the decoding rules."""
    empty = {name: None for name in TEXT_FIELDS + NUMBER_FIELDS + ("timestamp",)}
    if value is None or value == "":
        return False, empty
    try:
        obj = json.loads(value)
    except ValueError:
        return True, empty
    if not isinstance(obj, dict):
        return True, empty
    fields, malformed = dict(empty), False
    for name in TEXT_FIELDS:
        v = obj.get(name)
        if isinstance(v, str):
            fields[name] = v
        elif v is not None:
            malformed = True
    for name in NUMBER_FIELDS:
        v = obj.get(name)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            fields[name] = float(v)
        elif v is not None:
            malformed = True
    v = obj.get("timestamp")
    if isinstance(v, str) and TIMES.get(v) is not None:
        fields["timestamp"] = TIMES[v]
    elif v is not None:
        malformed = True
    return malformed, fields


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message_values(), min_size=1, max_size=25))
def test_decoding_matches_plain_python(spark, values):
    rows = [(None, None if v is None else bytearray(v.encode("utf-8")), "transactions", 0, i,
             dt.datetime(2026, 3, 1, tzinfo=UTC), 0) for i, v in enumerate(values)]
    decoded = decode_messages(spark.createDataFrame(rows, TOPIC_RECORD)).withColumn(
        "us", F.unix_micros("timestamp"))
    got = {r.kafka_offset: r for r in decoded.collect()}
    for i, value in enumerate(values):
        malformed, fields = expected(value)
        row = got[i]
        assert row.is_malformed is malformed, value
        for name in TEXT_FIELDS + NUMBER_FIELDS:
            assert same(row[name], fields[name]), (value, name, row[name], fields[name])
        want = fields["timestamp"]
        want_us = None if want is None else int((want - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
        assert row.us == want_us, (value, row.us, want_us)
