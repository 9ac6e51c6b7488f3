"""Edge-case test data for a small fleet. All data, including the malformed text, is synthetic.

The data is skewed: one truck sends over a third of the pings. Timestamps fall exactly on interval
boundaries and thresholds, and positions fall exactly on geofence edges. Timestamps, IDs, numbers
and file names also cover worst-case values and formats.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.support import at

HOT_TRUCK_ID = "T-HOT"
EDGE_CASE_IDS = [
    "t-1",
    "T-2\t",
    "T-3\N{NO-BREAK SPACE}",
    "Ｔ-4",
    "--",
    "T-\N{DELIVERY TRUCK}",
]
TRUCK_IDS = ["T-1", "T-2", "T-3", "T-4", "T-5", *EDGE_CASE_IDS]
STOPS = [
    (41.85, -87.65),
    (41.80, -87.70),
    (41.95, -87.55),
    (42.0, -87.8),
    (41.7, -87.5),
]
OUTLIER_POSITIONS = [
    (0.0, 0.0),
    (90.0, 0.0),
    (-90.0, 180.0),
    (-41.85, 92.35),
    (41.85, -180.0),
]
OUTLIER_YEARS = [1969, 1970, 2099]

GEOFENCES = [
    (1, "Main yard", "yard", 41.80, 41.90, -87.70, -87.60),
    (2, "Main yard", "yard", 41.80, 41.90, -87.70, -87.60),
    (3, "Dock in the yard", "site", 41.84, 41.86, -87.66, -87.64),
    (-4, None, "site", 41.94, 41.96, -87.56, -87.54),
    (5, "A single point", "site", 42.0, 42.0, -87.8, -87.8),
    (6, "South yard", "yard", 41.69, 41.71, -87.51, -87.49),
    (7, "Far from every truck", "site", -34.0, -33.9, 151.1, 151.2),
    (8, "Empty yard", "yard", 60.0, 60.1, 10.0, 10.1),
    (9, "Upside down", "yard", 41.90, 41.80, -87.70, -87.60),
    (10, "No edge", "site", None, 41.90, -87.70, -87.60),
    (11, "No kind", None, 41.0, 43.0, -88.0, -87.0),
    (2**40, "Larger than the globe", "district", -1e9, 1e9, -1e9, 1e9),
]

INVALID_PAYLOADS = [
    (None, None, None, None),
    ("", "41.5", "-87.5", "2025-03-07T00:00:00Z"),
    ("   ", "41.5", "-87.5", None),
    ("T-1", "41.5", "-87.5", "2025-02-30T00:00:00Z"),
    (" T-1", "41.5", "-87.5", "1741305600"),
    ("T-1", "41,25", "-87,5", "1741305600000"),
    ("T-2", "41,5", "-87.5", "2025-03-07 01:00:00"),
    ("T-2", "95", None, "2025-03-07T00:00:00Z"),
    ("T-2", "NaN", "-87.5", "2025-03-07T00:00:00Z"),
    ("T-9", "41.5", "-Infinity", "2025-03-07T00:00:00Z"),
    ("T-9", "41.5°N", "", "2025-03-07T00:00:00Z"),
]
RESCUED_DATA_SAMPLES = [
    '{"speed_kmh":52.5}',
    '{"speed_kmh":" 1e1 ","a.b":[1],"É":null}',
    '{"speed_kmh":"NaN","Speed_kmh":3,"tank":{"speed_kmh":4}}',
    '{"speed_kmh":true,"":"no name"}',
    "{}",
    "[1,2]",
    "{cut off",
]
MALFORMED_LINES = [
    "",
    " \t",
    "oops",
    "[1, 2]",
    "null",
    "{}",
    '{"truck_id": "T-1", "lat',
    '{"a":1} x',
]
FILE_NAMES = [
    "a.json",
    "b 1.json",
    "c+d.json",
    "e%20f.json",
    "g=h.json",
    "i[0].json",
    "J.txt",
]


def generate_edge_case_extracts(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every extract, deterministically for a given seed."""
    rng = random.Random(seed)
    history = _generate_ping_history(rng)
    return {
        "ping_history": history,
        "bronze_pings": _generate_bronze_rows(rng, history),
        "landing_lines": _generate_landed_lines(rng),
        "truck_details": [
            (truck_id, *_generate_truck_details(rng), at(days=1))
            for truck_id in [HOT_TRUCK_ID, *TRUCK_IDS[:4], "T-0"]
        ],
        "truck_roster": [
            (truck_id, *_generate_truck_details(rng))
            for truck_id in [HOT_TRUCK_ID, *TRUCK_IDS[2:6], "T-NEW"]
        ],
        "roster_updates": _generate_roster_edits(rng),
        "stored_positions": _generate_stored_positions(rng, history),
        "geofences": GEOFENCES,
    }


def _generate_truck_details(rng: random.Random) -> tuple:
    choices = [
        ["Acme"],
        [None, "M"],
        [None, 0, 2**31 - 1],
        [None, "North"],
        [None, "", "West"],
    ]
    return (*map(rng.choice, choices), rng.choice([None, "Ada", "ada", "Ada "]))


def _generate_track(
    rng: random.Random, start: datetime, min_points: int
) -> list[tuple]:
    """Generate GPS points for a truck driving between and dwelling at stops, with some outliers."""
    points, event_ts, (latitude, longitude) = [], start, rng.choice(STOPS)
    while len(points) < min_points:
        to_latitude, to_longitude = destination = rng.choice(STOPS)
        waypoints = [
            (
                latitude + (to_latitude - latitude) * s,
                longitude + (to_longitude - longitude) * s,
            )
            for s in (0.2, 0.4, 0.6, 0.8)
        ]
        for position in waypoints + [destination] * rng.randint(1, 9):
            event_ts += timedelta(
                seconds=rng.choice([300] * 25 + [61.000001, 900, 1800, 1801, 9000])
            )
            reported_position = (
                rng.choice(OUTLIER_POSITIONS) if rng.random() < 0.03 else position
            )
            points.append((*reported_position, event_ts))
        latitude, longitude = destination
    return points


def _next_run_time(timestamp: datetime) -> datetime:
    return timestamp + (at() - timestamp) % timedelta(minutes=15)


def _generate_ping_history(rng: random.Random) -> list[tuple]:
    tracks = {
        truck_id: _generate_track(rng, at(hours=rng.randrange(60)), 40)
        for truck_id in TRUCK_IDS
    }
    tracks |= {
        HOT_TRUCK_ID: _generate_track(rng, at(), 400),
        "T-ONCE": [(1.0, 1.0, at())],
    }
    rows = []
    for truck_id, points in tracks.items():
        for latitude, longitude, event_ts in points:
            run_ts = _next_run_time(
                event_ts + timedelta(minutes=rng.choice([0] * 12 + [-20, 30, 45, 1500]))
            )
            if truck_id in ("T-4", "--") and rng.random() < 0.1:
                event_ts = event_ts.replace(year=rng.choice(OUTLIER_YEARS))
            if run_ts < at(days=3):
                rows.append(
                    (
                        truck_id,
                        latitude,
                        longitude,
                        event_ts,
                        f"old/{run_ts:%d-%H}.json",
                        run_ts,
                        run_ts,
                    )
                )
    return [
        *rows,
        ("T-5", 0.0, 0.0, datetime(1970, 1, 1, tzinfo=UTC), "old/0.json", at(), at()),
    ]


def _format_raw_ping(
    rng: random.Random,
    truck_id: str,
    latitude: float,
    longitude: float,
    event_ts: datetime,
):
    """Format a ping as raw strings, using a randomly chosen valid representation."""
    timestamps = [
        event_ts,
        event_ts.astimezone(timezone(timedelta(hours=-6))),
        event_ts.replace(tzinfo=None),
    ]
    return (
        rng.choice([truck_id, truck_id, f" {truck_id}  "]),
        rng.choice(["{!r}", " {!r} ", "{:.17e}"]).format(latitude),
        repr(longitude),
        rng.choice(timestamps).isoformat(rng.choice("T ")),
    )


def _generate_bronze_rows(rng: random.Random, history: list[tuple]) -> list[tuple]:
    pings = [
        (truck_id, *point)
        for truck_id in [HOT_TRUCK_ID, *TRUCK_IDS]
        for point in _generate_track(rng, at(hours=92), 12)
    ]
    pings += rng.sample(pings, 30) + [row[:4] for row in rng.sample(history, 20)]
    pings += [
        (truck_id, -0.0, 1.5, event_ts)
        for truck_id, _, _, event_ts in rng.sample(pings, 15)
    ]
    same_ts_pings = [
        (HOT_TRUCK_ID, rng.uniform(40, 43), rng.uniform(-89, -86), at(days=4))
        for _ in range(40)
    ]
    payloads = [
        _format_raw_ping(rng, *ping) for ping in pings + same_ts_pings * 3
    ] + INVALID_PAYLOADS * 5
    rows = []
    for payload in payloads:
        run_ts = at(
            days=rng.choice([3, 4, 4, 5]), hours=rng.choice([0, 1, 23]), minutes=15
        )
        rescued_data = rng.choice(RESCUED_DATA_SAMPLES) if rng.random() < 0.2 else None
        rows.append((*payload, rescued_data, f"new/{rng.choice(FILE_NAMES)}", run_ts))
    return rows


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    pings = [
        (truck_id, *point)
        for truck_id in [HOT_TRUCK_ID, *TRUCK_IDS]
        for point in _generate_track(rng, at(days=5), 3)
    ]
    payloads = [_format_raw_ping(rng, *ping) for ping in pings] + INVALID_PAYLOADS * 2
    payloads += [
        (truck_id, 41.0, -87, event_ts.isoformat())
        for truck_id, _, _, event_ts in pings[::2]
    ]
    fields = ["truck_id", "latitude", "longitude", "event_ts"]
    extra_fields = [
        {},
        {},
        {},
        {"Truck_id": "x", "tank": {"level": [1, None]}},
        {"a,b": None},
    ]
    all_lines = [
        json.dumps(dict(zip(fields, payload)) | rng.choice(extra_fields))
        for payload in payloads
    ]
    all_lines += MALFORMED_LINES * 2
    rng.shuffle(all_lines)
    files = {
        name: all_lines[index :: len(FILE_NAMES)]
        for index, name in enumerate(FILE_NAMES)
    }
    original = files["a.json"]
    files |= {
        "again.json": original[::-1],
        "short.json": original[1:],
        "blank.json": [""],
    }
    return [
        (name, line_no, at(days=7, hours=5 * index), text)
        for index, (name, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_roster_edits(rng: random.Random) -> list[tuple]:
    truck_ids = [HOT_TRUCK_ID] * 6 + [None, "T-NEW", *TRUCK_IDS[:5]]
    timestamps = [at(90 * n) for n in range(48)] + [None]
    edits = [
        (
            n,
            rng.choice(truck_ids),
            *_generate_truck_details(rng),
            rng.choice(timestamps),
        )
        for n in range(150)
    ]
    return edits + rng.sample(edits, 20)


def _generate_stored_positions(rng: random.Random, history: list[tuple]) -> list[tuple]:
    latest_by_truck = {
        row[0]: row[1:4] for row in sorted(history, key=lambda row: row[3])
    }
    points = {
        HOT_TRUCK_ID: (41.90, -87.60, at()),
        "T-1": latest_by_truck["T-1"],
        "T-2": (None, -87.65, latest_by_truck["T-2"][2]),
        "T-3": (None, -80.0, None),
        "T-4": (41.85, None, at(days=4000)),
        "T-GONE": (None, None, None),
    }
    return [
        (truck_id, *point, *_generate_truck_details(rng), rng.choice([None, at()]))
        for truck_id, point in points.items()
    ]
