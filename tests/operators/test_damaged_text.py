"""Fuzz tests that check the decoders against Python's json and csv modules. All inputs are synthetic."""

import csv
import io
import json
import random

from pyspark.sql.functions import col, struct, when

from tests.support.rows import (
    Fix,
    at,
    evaluate,
    message,
    payload,
    make_records_df,
    collect_sorted,
    write_lines,
)
from wakeline.operators import feed
from wakeline.operators.deliveries import split_line
from wakeline.operators.events import decode_events
from wakeline.schemas import FEED_SCHEMA, MOTION_COLUMNS, NUMERIC_COLUMNS
from wakeline.sources.archive import read_positions_csv
from wakeline.sources.tables import create_small_df

FIX = Fix(211_000_001, 0, 10.5, 54.25)
JSON_FRAGMENTS = (*'{}[]",:\\ \t\n.-e0x', "", "null", "true", '"a"', "{}", "[1]", "é")


def corrupt_texts(*texts):
    """Yield every non-empty prefix of each text, plus copies with up to three random edits."""
    rng = random.Random(7)
    for text in texts:
        yield from (text[:length] for length in range(1, len(text) + 1))
        for _ in range(4000):
            mutated = text
            for _ in range(rng.randint(1, 3)):
                index = rng.randrange(len(mutated))
                mutated = (
                    mutated[:index]
                    + rng.choice(JSON_FRAGMENTS)
                    + mutated[index + rng.choice((0, 1, 1, 4)) :]
                )
            yield mutated


def parse_json_object(text, parse):
    try:
        parsed = parse(text)
    except json.JSONDecodeError:
        return None
    return parsed if isinstance(parsed, dict) else None


def extract_numeric_fields(json_obj, field_names):
    mmsi, *motion = ((json_obj or {}).get(name) for name in field_names)
    is_int64 = type(mmsi) is int and -(2**63) <= mmsi < 2**63
    return mmsi if is_int64 else None, *(
        float(value) if type(value) in (int, float) else None for value in motion
    )


def find_mismatches(texts, df, get_expected):
    return [
        (text, row[1:])
        for text, row in zip(texts, collect_sorted(df), strict=True)
        if row[1:] != get_expected(text)
    ]


def test_decode_events_matches_python_json_parser(spark):
    field_names = ("mmsi", *MOTION_COLUMNS)

    def get_expected(text):
        json_obj = parse_json_object(
            text.lstrip(), lambda stripped: json.JSONDecoder().raw_decode(stripped)[0]
        )
        numbers = extract_numeric_fields(json_obj, field_names)
        is_malformed = json_obj is None or numbers.count(None) > [
            json_obj.get(name) for name in field_names
        ].count(None)
        return *numbers, is_malformed

    texts = list(
        corrupt_texts(
            payload(FIX).decode(),
            payload(FIX, sog="1", cog=[{"a": "b"}], note={"c": ["d"]}).decode(),
        )
    )
    decoded_df = decode_events(
        make_records_df(spark, (text.encode() for text in texts))
    )
    actual = decoded_df.select(
        "offset", *field_names, col("reason").eqNullSafe("malformed_json")
    )
    assert find_mismatches(texts, actual, get_expected) == []


def test_parse_messages_matches_python_json_parser(spark):
    def get_expected(text):
        json_obj = parse_json_object(text, json.loads)
        if json_obj is None or "error" in json_obj:
            return "unreadable" if json_obj is None else "feed_error", None
        if json_obj.get("MessageType") != "PositionReport":
            return "other_type", None
        body = (
            json_obj["Message"].get("PositionReport")
            if isinstance(json_obj.get("Message"), dict)
            else None
        )
        if not isinstance(body, dict):
            return "no_body", None
        numbers = extract_numeric_fields(
            body, ("UserID", "Longitude", "Latitude", "Sog", "Cog")
        )
        return "published", dict(zip(("mmsi", *MOTION_COLUMNS), numbers, strict=True))

    texts = list(
        corrupt_texts(
            *(
                message(FIX, **{name: [{"a": "b"}]})
                for name in ("MetaData", "error", "Message")
            )
        )
    )
    parsed_df = feed.parse_messages(
        create_small_df(
            spark, ((at(n), text) for n, text in enumerate(texts)), FEED_SCHEMA
        )
    )
    event = when(feed.outcome() == "published", struct("mmsi", *MOTION_COLUMNS))
    assert (
        find_mismatches(
            texts, parsed_df.select("received_at", feed.outcome(), event), get_expected
        )
        == []
    )


def random_field_rows(alphabet):
    rng = random.Random(8)
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3000)
    ]


def as_csv(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_split_line_round_trips_csv_fields(spark):
    rows = random_field_rows('a ,"\\é\t')
    assert (
        evaluate(spark, split_line(col("line")), "line string", zip(map(as_csv, rows)))
        == rows
    )


def test_read_positions_csv_round_trips_multiline_fields(spark, tmp_path):
    rows = [
        [f"{index:04d}", *fields]
        for index, fields in enumerate(
            random_field_rows('a ,"\\é\t\r\n#\x01\u2028\ufeff')
        )
    ]
    write_lines(
        tmp_path / "a.csv.zst",
        as_csv(NUMERIC_COLUMNS),
        *(f"{as_csv(row)},," for row in rows),
    )
    actual = read_positions_csv(spark, str(tmp_path), ["a.csv.zst"], multiline=True)
    assert [list(row[:4]) for row in collect_sorted(actual)] == [
        [field or None for field in row] for row in rows
    ]
