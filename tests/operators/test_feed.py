"""Tests for normalizing feed messages into events. The malformed messages are synthetic."""

from tests.support.rows import Fix, at, message, collect_sorted
from wakeline.operators import feed
from wakeline.operators.boxes import BoundingBox
from wakeline.schemas import FEED_SCHEMA
from wakeline.sources.tables import create_small_df

FIX = Fix(211_000_001, 0, 10.5, 54.0)
VALID_MESSAGE = message(FIX)

MESSAGES = {
    "published": [
        f" {VALID_MESSAGE}\n",
        message(FIX, MetaData={"error": 1}),
        message(FIX, Message={"PositionReport": {}}),
    ],
    "unreadable": [
        "",
        "ping",
        "null",
        "7",
        f"[{VALID_MESSAGE}]",
        VALID_MESSAGE[:-1],
        f"{VALID_MESSAGE} x",
        f"{VALID_MESSAGE},{VALID_MESSAGE}",
        f"{VALID_MESSAGE}]",
    ],
    "feed_error": [
        '{"error": "Too many requests"}',
        message(FIX, error=None),
        message(FIX, error={}, Message=5),
    ],
    "other_type": [
        "{}",
        *(
            message(FIX, MessageType=message_type)
            for message_type in (None, 5, "positionreport", "ShipStaticData")
        ),
    ],
    "no_body": [
        message(FIX, Message=body)
        for body in (None, "", [], {}, {"PositionReport": [{}]})
    ],
}
MESSAGES["unreadable"] += [
    f"{VALID_MESSAGE},null] junk",
    f"{VALID_MESSAGE},null]",
    f'{VALID_MESSAGE},["',
]
MESSAGES["feed_error"] += [
    f'{{"error":{{"a":1,"a":2}},{VALID_MESSAGE[1:]}',
    f'{{"\\u0065rror":[{{"a":1,"a":2}},3],{VALID_MESSAGE[1:]}',
]


def make_feed_df(spark, texts, received_seconds=None):
    return create_small_df(
        spark,
        zip(map(at, received_seconds or range(len(texts))), texts, strict=True),
        FEED_SCHEMA,
    )


def test_assigns_first_matching_outcome_to_each_message(spark):
    cases = {text: outcome for outcome, texts in MESSAGES.items() for text in texts}
    actual = collect_sorted(
        feed.parse_messages(make_feed_df(spark, cases)).select(
            "received_at", feed.outcome().alias("outcome")
        )
    )
    assert dict(zip(cases, (row.outcome for row in actual), strict=True)) == cases
    assert feed.normalize_feed(make_feed_df(spark, cases)).count() == len(
        MESSAGES["published"]
    )


def test_normalize_feed_keeps_only_json_numbers_and_uses_receipt_time(spark):
    body = {"UserID": 1.5, "Longitude": 10, "Latitude": "54", "Sog": True, "cog": 1}
    texts = [VALID_MESSAGE, message(FIX, Message={"PositionReport": body})]
    assert collect_sorted(
        feed.normalize_feed(make_feed_df(spark, texts, [0.999, -0.001]))
    ) == [
        (None, "2023-12-31 23:59:59", 10.0, None, None, None),
        (FIX.mmsi, "2024-01-01 00:00:00", 10.5, 54.0, 10.0, 90.0),
    ]


def test_bounding_box_filter_is_inclusive_and_does_not_duplicate_events(spark):
    messages_df = make_feed_df(
        spark,
        [message(FIX._replace(longitude=x)) for x in (9.99, 10, 11, 12, 12.01, None)],
    )
    filtered_df = feed.normalize_feed(
        messages_df, [BoundingBox(54, 54, 10, 11), BoundingBox(50, 60, 11, 12)]
    )
    assert [row.longitude for row in collect_sorted(filtered_df)] == [10, 11, 12]
    assert feed.normalize_feed(messages_df, []).isEmpty()


def test_detects_outages_longer_than_two_minutes(spark):
    messages_df = make_feed_df(
        spark,
        [VALID_MESSAGE, VALID_MESSAGE, "ping", "ping", "ping", VALID_MESSAGE],
        [0, 120, 120, 130, 130, 240.5],
    )
    assert collect_sorted(feed.detect_outages(feed.parse_messages(messages_df))) == [
        (at(120), at(240.5), 120.5, 2)
    ]
