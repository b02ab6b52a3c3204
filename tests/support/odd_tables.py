"""Small edge-case input tables for the tests. All data, including the corrupted text, is synthetic.

A few vessels travel between ports in three regions: the antimeridian, the equator at the prime meridian, and
the North Pole. Their reports are shuffled and mixed with duplicate, conflicting and malformed records.
"""

import csv
import io
import itertools
import math
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.geometry import Position, offset
from tests.support.rows import (
    FEED_ARROW_SCHEMA,
    LOG_ARROW_SCHEMA,
    Fix,
    at,
    daily_file_path,
    message,
    payload,
    report,
    make_arrow_table,
)
from wakeline.schemas import ARCHIVE_COLUMNS

HOUR = 3600
NAN = float("nan")
SHARED_MMSI = 999_999_999
REGION_CENTRES = ((179.98, 10.0), (0.0, 0.0), (30.0, 89.95))
# Offsets in kilometres (east, north) from a region's centre: three ports, and an anchorage outside all of them.
HARBOURS = ((-20.0, -8.0), (19.0, -6.0), (2.0, 21.0))
ANCHORAGE = (1.0, 2.0)
# Reporting periods, in hours since BASE_TIME. Each period crosses midnight.
PERIODS = ((-7, 9), (64, 80), (114, 126))

BAD_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "-Infinity",
    "4,5",
    "7 kn",
    " 1.5 ",
    "+.5",
    "1e1",
    "-3",
    "181",
    "91",
)
BAD_TIMES = (
    None,
    "",
    "2024-01-01T00:00:00",
    "2024-02-30 00:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 0:00:00",
    "2024-01-01 00:00:00.5",
    " 2024-01-01 00:00:00",
    "2004-05-17 03:00:00",
    "1969-12-31 23:59:59",
)
BAD_TEXTS = {
    "mmsi": (
        None,
        "",
        "abc",
        " 211000001 ",
        "0211000002",
        "211000003.7",
        "2.11E8",
        "-5",
        "0",
        "9" * 20,
        "NaN",
    ),
    "base_date_time": BAD_TIMES,
    **dict.fromkeys(
        ("longitude", "latitude", "draft"),
        (*BAD_NUMBERS, "180", "-180", "90", "-90", "0"),
    ),
    **dict.fromkeys(("sog", "cog", "heading"), (*BAD_NUMBERS, "102.3", "360", "511")),
    "vessel_name": (
        None,
        "",
        "  ",
        " padded ",
        'the "Gull", II',
        "back\\slash\\",
        "Åsa",
        "a\nb",
        "#1",
        "ø" * 5000,
    ),
    "imo": (
        None,
        "",
        "IMO0000000",
        "9074729",
        " imo9074729 ",
        "IMO9074728",
        "IMO907472",
    ),
    "call_sign": (None, "", " c1 ", '"'),
    **dict.fromkeys(
        ("vessel_type", "length"), (None, "0", " 37 ", "70.0", "12345", "-1", "n/a")
    ),
    "status": (None, "", "15", " 7"),
}
BAD_PAYLOADS = (
    None,
    b"",
    b" \t\r\n",
    b"ping",
    b"null",
    b"42",
    b"[]",
    b"{}",
    b'{"mmsi": 1',
    b"\xff\xfe",
)
BAD_FIELDS = {
    "mmsi": (None, "211000001", 1.5, 2**63, True),
    "base_date_time": (
        *BAD_TIMES,
        17,
        "2024-01-05T20:00:00.25Z",
        "2031-01-01 00:00:00",
    ),
    **dict.fromkeys(
        ("longitude", "latitude", "sog", "cog"),
        (None, "2.5", "NaN", NAN, 181, 0, [1], False),
    ),
}
BAD_MEMBERS = {
    "error": (None, "Too many requests", {"code": 7}),
    "MessageType": (None, "ShipStaticData", "positionreport", " PositionReport"),
    "Message": (
        None,
        {},
        [],
        {"PositionReport": {}},
        {"PositionReport": 5},
        {"PositionReport": {"UserID": "7"}},
    ),
    "MetaData": ({"error": "nested"},),
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to ``folder`` as Parquet."""
    rng = random.Random(seed)
    fixes = list(_generate_fleet_fixes(rng))
    recent_fixes = [fix for fix in fixes if fix.second > 68 * HOUR]
    reports = _generate_reports(rng, [fix for fix in fixes if fix.second < 123 * HOUR])
    tables = {
        "position_reports": pa.Table.from_pylist(
            reports, pa.schema(dict.fromkeys(reports[0], "string"))
        ),
        "delivery_lines": _generate_deliveries(rng, recent_fixes),
        "event_log": _generate_event_log(rng, recent_fixes),
        "feed_messages": _generate_feed(rng, recent_fixes),
        **_make_archive_tables({row["file_path"] for row in reports}),
        **_make_geo_tables(),
        **_make_emission_tables(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_fleet_fixes(rng: random.Random) -> Iterator[Fix]:
    """Yield fixes for five vessels per region: two on the same route, two independent, and one using ``SHARED_MMSI``."""
    mmsis = itertools.count(211_000_001)
    for centre in REGION_CENTRES:
        pair_seed, *solo_seeds = (rng.random() for _ in range(4))
        for mmsi, route_seed in zip(
            [*itertools.islice(mmsis, 4), SHARED_MMSI],
            (pair_seed, pair_seed, *solo_seeds),
            strict=True,
        ):
            east_km = rng.uniform(0, 0.2)
            for start_hour, end_hour in PERIODS:
                waypoints = _generate_waypoints(
                    random.Random(route_seed + start_hour), start_hour * HOUR
                )
                yield from _generate_vessel_fixes(
                    rng, mmsi, offset(centre, east_km, 0), waypoints, end_hour * HOUR
                )


def _generate_waypoints(
    rng: random.Random, second: int
) -> Iterator[tuple[int, Position]]:
    """Yield (time, location) waypoints indefinitely, alternating between stops and straight legs."""
    location = rng.choice(HARBOURS)
    while True:
        yield second, location
        second += rng.randrange(HOUR, 3 * HOUR)
        yield second, location
        location = rng.choice(
            [other for other in (*HARBOURS, ANCHORAGE) if other != location]
        )
        second += rng.randrange(HOUR, 2 * HOUR)


def _generate_vessel_fixes(
    rng: random.Random,
    mmsi: int,
    centre: Position,
    waypoints: Iterator,
    cutoff_second: int,
) -> Iterator[Fix]:
    second = None
    for (start, (x0, y0)), (end, (x1, y1)) in itertools.pairwise(waypoints):
        second = start - start % 600 + 600 if second is None else second
        knots = round(math.hypot(x1 - x0, y1 - y0) / (end - start) * HOUR / 1.852, 1)
        course = round(math.degrees(math.atan2(x1 - x0, y1 - y0))) % 360
        while second < end:
            fraction = (second - start) / (end - start)
            longitude, latitude = offset(
                centre, x0 + (x1 - x0) * fraction, y0 + (y1 - y0) * fraction
            )
            yield Fix(
                mmsi,
                second,
                round(longitude, 5),
                round(latitude, 5),
                knots,
                float(course),
                float(course),
            )
            second += rng.choices(
                (1, 119, 480, 600, 1800, 1801, 3 * HOUR), (5, 10, 30, 60, 3, 1, 1)
            )[0]
        if second > cutoff_second:
            return


def _generate_reports(rng: random.Random, fixes: list[Fix]) -> list[dict]:
    def make_valid_report(fix: Fix) -> dict:
        is_fishing = fix.mmsi % 2
        identity = {
            "vessel_name": f"Boat {fix.mmsi}",
            "imo": "IMO9074729",
            "call_sign": f"C{fix.latitude // 40}",
        }
        status = ("7" if is_fishing else "0") if fix.sog else "5"
        dimensions = {
            "length": str(fix.mmsi % 13 * 12),
            "draft": str(5 + fix.second // HOUR % 3 / 4),
        }
        return report(
            fix,
            **identity,
            **dimensions,
            vessel_type="30" if is_fishing else "70",
            status=status,
        )

    rows = [make_valid_report(fix) for fix in fixes]
    rows += [
        make_valid_report(fix._replace(latitude=fix.latitude - 0.001, sog=None))
        for fix in rng.sample(fixes, 20)
    ]
    rows += [
        rng.choice(rows) | {name: value}
        for name, values in BAD_TEXTS.items()
        for value in values
    ]
    rows += [
        row | {"file_path": rng.choice(rows)["file_path"]}
        for row in rng.sample(rows, 30)
    ]
    rows += [rows[0]] * 40 + [
        dict.fromkeys(ARCHIVE_COLUMNS) | {"file_path": daily_file_path("2024-01-02")}
    ]
    return rng.sample(rows, len(rows))


def _generate_deliveries(rng: random.Random, fixes: list[Fix]) -> pa.Table:
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    columns = list(ARCHIVE_COLUMNS)
    extended_columns = [*columns, "note", "Note", "", "year", "MMSI", "a.b `c`", "é%41"]
    headers = [
        columns,
        ["note", *columns[::-1]],
        extended_columns,
        columns[:7],
        columns[:6],
        [*columns, "imo"],
        ["MMSI", *columns[1:]],
        columns,
    ]
    lines = []
    for delivery_id, header in enumerate(headers):
        rows = _generate_reports(rng, rng.sample(fixes, 60))
        csv_lines = [
            to_csv_line(header),
            *(
                to_csv_line([row.get(name, f"{name}{delivery_id}") for name in header])
                for row in rows
            ),
        ]
        csv_lines += [
            "",
            " ",
            csv_lines[0],
            csv_lines[1][:20],
            csv_lines[1] + csv_lines[2],
            '1,"unclosed',
        ]
        path = daily_file_path(f"2024-01-{4 + delivery_id % 3 * 2:02d}").removesuffix(
            ".zst" if delivery_id == 3 else ""
        )
        lines += [
            (delivery_id, line_no, path, text)
            for line_no, text in enumerate(csv_lines, 1)
        ]
    schema = pa.schema(
        {
            "delivery_id": "int64",
            "line_no": "int64",
            "file_path": "string",
            "line_text": "string",
        }
    )
    return make_arrow_table(
        schema, (entry for entry in lines if entry[:2] != (len(headers) - 1, 1))
    )


def _generate_event_log(rng: random.Random, fixes: list[Fix]) -> pa.Table:
    events = [(fix, payload(fix)) for fix in fixes + rng.sample(fixes, 50)]
    events += [
        (fix, payload(fix, latitude=fix.latitude - 1.5))
        for fix in rng.sample(fixes, 40)
    ]
    events += [
        (fix, b" " + payload(fix, extra={"mmsi": 1}) + b" tail")
        for fix in rng.sample(fixes, 5)
    ]
    events += [
        (fix, payload(fix).replace(b"mmsi", b"MMSI")) for fix in rng.sample(fixes, 5)
    ]
    events += [(rng.choice(fixes), raw_payload) for raw_payload in BAD_PAYLOADS]
    for name, values in BAD_FIELDS.items():
        events += [
            (fix := rng.choice(fixes), payload(fix, **{name: value}))
            for value in values
        ]
    offset_no, records = 2**32 - 500, []
    for fix, raw_payload in rng.sample(events, len(events)):
        offset_no += rng.choice((1, 1, 1, 2**18))
        logged_at = at(fix.second + rng.choice((0, 0, 0.25, 2, 600, 601, 5 * HOUR, -3)))
        records.append(
            (
                offset_no,
                rng.randrange(3),
                rng.choice(("ais-events", "AIS-events")),
                logged_at,
                raw_payload,
            )
        )
    return make_arrow_table(LOG_ARROW_SCHEMA, records)


def _generate_feed(rng: random.Random, fixes: list[Fix]) -> pa.Table:
    messages = [(fix, message(fix)) for fix in rng.choices(fixes, k=600)]
    messages += [
        (fix := rng.choice(fixes), message(fix) + suffix)
        for suffix in (" ", " tail", "{}", ",null")
    ]
    messages += [
        (rng.choice(fixes), text)
        for text in ("", "ping", "null", "[]", "{}", '{"error": "cut')
    ]
    for name, values in BAD_MEMBERS.items():
        messages += [
            (fix := rng.choice(fixes), message(fix, **{name: value}))
            for value in values
        ]
    return make_arrow_table(
        FEED_ARROW_SCHEMA,
        (
            (at(fix.second + rng.choice((0, 0.999, 5, 6, -5))), text)
            for fix, text in messages
        ),
    )


def _make_archive_tables(stored_paths: set[str]) -> dict[str, pa.Table]:
    extra_files = {
        daily_file_path("2023-06-01"): 0,
        daily_file_path("2023-06-02"): 131072,
        "raw/2023/ais-2024-01-01.csv.zst": 393216,
    }
    file_sizes = (
        dict.fromkeys(sorted(stored_paths), 5000)
        | extra_files
        | {"raw/notes.txt": 0, "raw/2024/ais-2024-01-03.CSV.ZST": 9}
    )
    days = [
        (None, None),
        (2023, None),
        (2023, "2024-01-01"),
        (2023, "2023-06-01"),
        (2024, "junk"),
    ]
    days += [(None, "2024-01-04"), (2024, "2024-01-02")]
    requests = itertools.product(days, ("refuse", "skip", "refuse", "SKIP", None))
    return {
        "archive_files": make_arrow_table(
            pa.schema({"file_path": "string", "size_bytes": "int64"}),
            file_sizes.items(),
        ),
        "load_requests": make_arrow_table(
            pa.schema(
                {
                    "request_id": "int64",
                    "load_year": "int32",
                    "load_date": "string",
                    "if_exists": "string",
                }
            ),
            ((-index, *day, policy) for index, (day, policy) in enumerate(requests)),
        ),
    }


def _make_geo_tables() -> dict[str, pa.Table]:
    def make_table_with_ids(
        id_column: str, columns: dict, rows: list[tuple]
    ) -> pa.Table:
        return make_arrow_table(
            pa.schema({id_column: "int64", **columns}),
            ((row_id, *row) for row_id, row in enumerate(rows)),
        )

    def make_double_fields(names: str) -> dict[str, str]:
        return dict.fromkeys(names.split(), "double")

    ports = [
        (*offset(centre, *harbour), 3.0)
        for centre in REGION_CENTRES
        for harbour in HARBOURS
    ]
    ports += [
        ports[0],
        (*offset(REGION_CENTRES[1], 22, -6), 5.0),
        (*offset(REGION_CENTRES[0], *ANCHORAGE), None),
    ]
    ports += [
        (None, 1.0, 9.0),
        (NAN, 0.0, 9.0),
        (181.0, 10.0, 500.0),
        (0.0, 0.0, NAN),
        (0.01, 0.0, -1.0),
    ]

    square = [
        (-0.1001, -0.1001),
        (0.1001, -0.1001),
        (0.1001, 0.1001),
        (-0.1001, 0.1001),
    ]
    star = [
        (
            (0.07 + n % 2 / 7) * math.cos(n / 16),
            (0.07 + n % 2 / 7) * math.sin(n / 16) + 1e-7,
        )
        for n in range(100)
    ]
    rings = [
        square,
        [*square, square[0]][::-1],
        star,
        [square[n] for n in (0, 2, 1, 3)][:3],
        None,
        [],
        square[:2],
    ]
    rings += [[*square, None], [*square, (NAN, 0.0)], [*square, (0.0, None)]]
    rings += [
        [(179.7, 9.8), (179.99999, 9.8), (179.99999, 10.3)],
        [(-170.0, 89.7), (170.0, 89.7), (0.5, 89.999)],
    ]
    zones = list(
        zip(
            itertools.cycle(("protected", "slow", None)),
            itertools.cycle((10.0, None, 0.0, 8.0)),
            rings,
        )
    )
    ring_type = pa.list_(pa.struct(make_double_fields("longitude latitude")))

    lines = [
        (0.03, -1.0, 0.03, 1.0),
        (1.0, 0.05, -1.0, 0.04),
        (179.9, 9.0, 179.9, 11.0),
        (-90.0, 89.9, 90.0, 89.9),
    ]
    lines += [(0.1, 0.1, 0.1, 0.1), (None, 0.0, 1.0, 1.0), (NAN, 0.0, 1.0, 1.0)]
    boxes = [
        ("all/over", -90, 90, -180, 180),
        ("wide", -1e3, 1e3, -1e3, 1e3),
        ("007", 0, 1, 0, 1),
        ("", -1, 0, -1, 0),
    ]
    boxes += [
        ("Pacific Co.", 9, 11, 179, 180),
        ("Pacific Co.", 9, 11, -180, -179),
        ("Pacific Co.", 9, 10, 170, 180),
    ]
    boxes += [
        ("nobody", 1, -1, -1, 1),
        ("nobody", -1, None, -1, 1),
        ("nobody", -1, NAN, -1, 1),
    ]
    bounds = make_double_fields("min_latitude max_latitude min_longitude max_longitude")
    return {
        "ports": make_table_with_ids(
            "port_id", make_double_fields("longitude latitude radius_km"), ports
        ),
        "sea_zones": make_table_with_ids(
            "zone_id",
            {"zone_kind": "string", "speed_limit": "double", "ring": ring_type},
            zones,
        ),
        "passage_lines": make_table_with_ids(
            "line_id",
            make_double_fields("longitude_a latitude_a longitude_b latitude_b"),
            lines,
        ),
        "subscription_boxes": make_table_with_ids(
            "box_id", {"subscriber": "string", **bounds}, boxes
        ),
    }


def _make_emission_tables() -> dict[str, pa.Table]:
    hulls = itertools.product(
        (None, "", "IMO0000000", "IMO9074729"),
        (5000.0, 0.0, -1.0, None),
        (14.0, NAN, None),
    )
    hull_schema = pa.schema(
        {
            "entry_id": "int64",
            "imo": "string",
            "main_kw": "double",
            "design_speed": "double",
        }
    )
    factors = {
        "usual_length": 50.0,
        "power_factor": 0.9,
        "design_speed": 12.0,
        "still_load": 0.05,
        "base_load": 0.07,
    }
    factors |= {"fuel_rate": 0.2, "co2_rate": 0.7, "nox_rate": NAN, "sox_rate": 0.0}
    factor_schema = pa.schema(
        {"vessel_class": "string", **dict.fromkeys(factors, "double")}
    )
    vessel_classes = "cargo tanker passenger fishing tug pleasure other unknown".split()
    return {
        "hull_engines": make_arrow_table(
            hull_schema, ((entry_id, *entry) for entry_id, entry in enumerate(hulls))
        ),
        "emission_factors": make_arrow_table(
            factor_schema, ((name, *factors.values()) for name in vessel_classes)
        ),
    }
