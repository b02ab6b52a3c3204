"""Tests for decoding, routing, repairing and encoding log records. The malformed payloads are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from tests.support.rows import BASE_TIME, Fix, payload, make_records_df, collect_sorted
from wakeline.operators import events
from wakeline.schemas import EVENT_FIELDS, WIRE_EVENT_SCHEMA
from wakeline.sources.tables import create_small_df

FIX = Fix(211_000_001, 0, 10.5, 54.0)
VALID_PAYLOAD = payload(FIX)
FIELDS = (FIX.mmsi, BASE_TIME, 10.5, 54.0, 10.0, 90.0)

PAYLOADS = {
    None: [
        VALID_PAYLOAD,
        b"\n " + VALID_PAYLOAD + b" tail",
        VALID_PAYLOAD + payload(FIX, mmsi="x"),
        b'{"mmsi": "x", ' + VALID_PAYLOAD[1:],
        payload(FIX, extra={"mmsi": "x"}, note="y" * 100_000),
        payload(FIX, _fault="a key like any other"),
        payload(FIX, sog="NaN", cog=float("nan"), latitude=91),
        payload(FIX, sog=None, mmsi=2**63 - 1),
    ],
    "empty_payload": [None, b"", b" \t\r\n"],
    "malformed_json": [
        *(
            b"ping",
            b"null",
            b"42",
            b'"text"',
            b"[]",
            b"[" + VALID_PAYLOAD + b"]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:30],
            b"\xff",
            b"\x0b",
        ),
        *(payload(FIX, mmsi=value) for value in ("12", 1.5, 1.0, 2**63, True, {})),
        *(payload(FIX, sog=value) for value in ("2.5", "", "Infinity", [1.0], False)),
    ],
    "missing_required": [
        b"{}",
        VALID_PAYLOAD.replace(b"mmsi", b"MMSI"),
        payload(FIX, latitude=None, base_date_time="junk"),
    ],
    "bad_timestamp": [
        payload(FIX, base_date_time=value)
        for value in (None, 17, {}, "2024-01-01T00:00:00")
    ],
}
CASES = [(text, reason) for reason, texts in PAYLOADS.items() for text in texts]


def decode(spark, *payloads):
    return events.decode_events(make_records_df(spark, payloads))


def test_assigns_first_reject_reason_regardless_of_column_pruning(spark):
    decoded_df = decode(spark, *dict(CASES))
    for columns in (["reason"], ["reason", *EVENT_FIELDS]):
        assert [
            (CASES[row.offset][0], row.reason)
            for row in collect_sorted(decoded_df.select("offset", *columns))
        ] == CASES


@pytest.mark.parametrize(
    ("mode", "refused"),
    [("strict", events.REJECT_REASONS), ("lenient", ["empty_payload"])],
)
def test_routes_each_record_to_exactly_one_output(spark, mode, refused):
    decoded_df = decode(spark, *dict(CASES))
    accepted, rejected = (
        collect_sorted(route(decoded_df, mode))
        for route in (events.accepted_events, events.rejected_events)
    )
    assert sorted(row.offset for row in accepted + rejected) == list(range(len(CASES)))
    assert {row.offset for row in rejected} == {
        n for n, (_, reason) in enumerate(CASES) if reason in refused
    }


def test_unknown_mode_raises_value_error():
    with pytest.raises(ValueError, match="strict or lenient"):
        events.is_accepted("loose")


def test_type_mismatch_nulls_one_field_and_truncated_json_nulls_all(spark):
    decoded_df = decode(
        spark,
        payload(FIX, mmsi="12"),
        payload(FIX, longitude={"a": [1]}),
        VALID_PAYLOAD[:-1],
    )
    assert [
        row[1:] for row in collect_sorted(decoded_df.select("offset", *EVENT_FIELDS))
    ] == [
        (None, *FIELDS[1:]),
        (*FIELDS[:2], None, *FIELDS[3:]),
        (None,) * 6,
    ]


def test_rejected_events_preserve_raw_value(spark):
    rejected_df = events.rejected_events(decode(spark, None, b"", b" a\xffb "))
    assert collect_sorted(rejected_df.select("raw_value")) == [
        (None,),
        ("",),
        (" a\ufffdb ",),
    ]


def test_recover_events_repairs_producer_errors(spark):
    recoverable = [
        VALID_PAYLOAD.replace(b"mmsi", b"MMSI"),
        payload(FIX, mmsi=str(FIX.mmsi), longitude="10.5"),
        payload(FIX, base_date_time="2024-01-01T00:00:00.999Z"),
    ]
    unrecoverable = [
        VALID_PAYLOAD[:-1],
        payload(FIX, sog="1e1"),
        payload(FIX, mmsi="1.5"),
        payload(FIX, mmsi=None, MMSI=1),
        None,
    ]
    recovered_df = events.recover_events(
        events.rejected_events(decode(spark, *recoverable, *unrecoverable))
    )
    assert collect_sorted(recovered_df.select("offset", "reason", *EVENT_FIELDS)) == [
        (0, "missing_required", *FIELDS),
        (1, "malformed_json", *FIELDS),
        (2, "bad_timestamp", *FIELDS),
    ]


numbers = st.none() | st.floats(allow_nan=False, allow_infinity=False)
ids = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ids, st.just(str(BASE_TIME)), numbers, numbers, numbers, numbers),
        min_size=20,
    )
)
def test_encode_decode_round_trip_is_lossless(spark, rows):
    payloads = [
        row.value
        for row in events.encode_events(
            create_small_df(spark, rows, WIRE_EVENT_SCHEMA)
        ).collect()
    ]
    assert [tuple(json.loads(value).items()) for value in payloads] == [
        tuple(zip(EVENT_FIELDS, row)) for row in rows
    ]
    assert (
        events.parse_published_events(make_records_df(spark, payloads))
        .drop("value")
        .collect()
        == rows
    )


def test_get_latest_events_returns_highest_offsets_within_batch(spark):
    accepted_df = events.accepted_events(
        decode(spark, *[VALID_PAYLOAD] * 12), now=timestamp_seconds(lit(0))
    )
    assert [
        row.offset for row in events.get_latest_events(accepted_df).collect()
    ] == list(range(11, 1, -1))


@pytest.mark.parametrize("value", [b'{"a":1,"a":2}', b'[{"a":1,"a":2},{"mmsi":3}]'])
def test_nested_duplicate_key_does_not_affect_other_fields(spark, value):
    decoded_df = decode(spark, payload(FIX, sog="?").replace(b'"?"', value))
    assert collect_sorted(decoded_df.select(*EVENT_FIELDS, "reason")) == [
        (*FIELDS[:4], None, 90.0, "malformed_json")
    ]
