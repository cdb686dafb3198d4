"""Small input tables for the tests. All rows, including the invalid ones, are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import pairwise
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 10, 1, 55)
CSV_HEADER = "OrderID,TimeStamp,lat,lon,device"

_TIME, _INT = pa.timestamp("us"), pa.int32()
_FIX_COLUMNS = {"ts": _TIME, "lat": pa.float64(), "lon": pa.float64()}
TABLE_SCHEMAS = {
    "gps_fixes": {"order_id": pa.string(), **_FIX_COLUMNS, "received_at": _TIME},
    "open_fixes": {"order_id": pa.string(), **_FIX_COLUMNS},
    "template_fixes": {"template_id": pa.int64(), **_FIX_COLUMNS},
    "fix_csv_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "raw_line": pa.string(),
    },
    "grid_specs": {"grid_id": pa.int64()}
    | dict.fromkeys(
        ["cells_per_degree", "lat_min", "lat_max", "lon_min", "lon_max"], _INT
    ),
    "feature_specs": {
        "spec_id": pa.int64(),
        "front": _INT,
        "middle": _INT,
        "back": _INT,
    },
}

# Route waypoints, in cells north and east of the study grid's south-west corner. The last route leaves the grid.
ROUTES = (
    ((5, 5), (5, 35), (35, 35)),
    ((5, 5), (35, 5), (35, 35)),
    ((85, 15), (55, 15), (55, 45)),
    ((45, 85), (45, 55), (15, 55)),
    ((65, 65), (65, 93), (75, 93), (75, 75)),
)


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet. Tables that are not given are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_fix(order_id, seconds, north, east, delay=2):
    """Build a feed row at the center of a cell, given as an offset from the study grid's south-west corner."""
    return (
        order_id,
        timestamp_at(seconds),
        (34200.5 + north) / 1000,
        (108910.5 + east) / 1000,
        timestamp_at(seconds + delay),
    )


def make_trip_fixes(order_id, cells, start=0, pace=6):
    return [
        make_fix(order_id, start + pace * step, *cell)
        for step, cell in enumerate(cells)
    ]


def interpolate_cells(waypoints):
    cells = [waypoints[0]]
    for _, (north, east) in pairwise(waypoints):
        while (current := cells[-1]) != (north, east):
            cells.append(
                tuple(
                    pos + (target > pos) - (target < pos)
                    for pos, target in zip(current, (north, east))
                )
            )
    return cells


def csv_line(row, device="unit-1"):
    order_id, ts, lat, lon = row[:4]
    return f"{order_id},{int((ts - datetime(1970, 1, 1)).total_seconds())},{lat:.5f},{lon:.5f},{device}"


def _generate_noisy_route(rng, waypoints):
    cells = []
    jittered = [
        (north + rng.randint(-1, 1), east + rng.randint(-1, 1))
        for north, east in waypoints
    ]
    for north, east in interpolate_cells(jittered):
        cells += [(north, east)] * rng.choices([0, 1, 2, 25], [30, 900, 68, 2])[0]
        if rng.random() < 0.02:
            cells += [(north + rng.choice([1, -1, 12]), east), (north, east)]
    return cells


def _generate_unclosed_order(rng):
    """Generate a skewed order (~1/3 of the feed): parked for days, with jitter, trips, a stuck clock and duplicates."""
    cells = []
    for trip_idx in range(6):
        cells += [(88, 50 + (rng.random() < 0.02)) for _ in range(450)]
        cells += interpolate_cells([(88, 50), (93, 50), (79 - trip_idx, 48), (88, 50)])
    rows, seconds = [], -86400.0
    for cell in cells:
        seconds += rng.choices([0, 0.25, 45, 300, 300.001], [3, 20, 75, 1, 1])[0]
        rows.append(make_fix("unclosed", seconds, *cell))
    same_ts_rows = [
        make_fix("unclosed", 999, 88 + rng.uniform(-1, 1), 50) for _ in range(700)
    ]
    return rows + same_ts_rows + [make_fix("unclosed", 5000, 87, 50)] * 900


def _make_edge_case_trips():
    near_zero_coords = [
        (-0.0005, -0.0005),
        (0.0005, 0.0005),
        (-0.0015, 0.0005),
        (0.0, -0.0),
        (-0.0125, -0.0031),
    ]
    boundary_coords = [
        (90.0, 180.0),
        (-90.0, -180.0),
        (32.0015, 32.0035),
        (34.201, 108.91),
        (34.2, 109.0),
    ]
    invalid_coords = [(None, 108.95), (34.25, None), (nan, 108.95), (34.25, inf)]
    invalid_coords += [(999.0, 108.95), (108.95, 34.25), (nan, 999.0)]
    return [
        *(
            ("zero", timestamp_at(step), *coords, timestamp_at(step))
            for step, coords in enumerate(near_zero_coords)
        ),
        *(
            ("globe", timestamp_at(step), *coords, timestamp_at(step))
            for step, coords in enumerate(boundary_coords)
        ),
        *(
            (order_id, timestamp_at(30), *coords, timestamp_at(31))
            for coords in invalid_coords
            for order_id in ("trip-0", "never-valid")
        ),
        (None, timestamp_at(1), 34.25, 108.95, timestamp_at(2)),
        ("trip-1", None, 34.25, 108.95, timestamp_at(2)),
        (None, None, None, None, timestamp_at(2)),
        ("trip-2", datetime(2000, 1, 1), 34.25, 108.95, timestamp_at(2)),
        (
            "trip-3",
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            34.25,
            108.95,
            timestamp_at(2),
        ),
        ("archived", datetime(1969, 7, 20), 34.25, 108.95, datetime(1969, 7, 20)),
        make_fix("single", 0, 50, 40),
        *make_trip_fixes("parked", [(10, 10)] * 21),
        *make_trip_fixes("aliased", [(0, 90), (1, 0), (-1, 0), (1, 0), (2, 0)]),
        *(
            make_fix("borderline", step, 3, 3, delay)
            for step, delay in enumerate((600, -600, 600.001, -600.001))
        ),
        *(
            row
            for name in ("", "a", "A", "a ", "007", "7", "车", "￮", "🚕")
            for row in make_trip_fixes(name, [(1, 1), (2, 2)])
        ),
    ]


def _generate_deliveries(rng, feed):
    paths = [_generate_noisy_route(rng, ROUTES[n % 5])[: 5 * n + 1] for n in range(12)]
    new_rows = [
        row
        for n, cells in enumerate(paths)
        for row in make_trip_fixes(f"csv-{n}", cells, 500 * n)
    ]
    late_rows = [make_fix("unclosed", 7000 + step, 60, step) for step in range(5)]
    lines = [
        csv_line(row)
        for row in new_rows
        + new_rows[:9]
        + late_rows
        + [row for row in feed if row[0] == "parked"]
    ]
    lines += [
        '"quoted, id","1710000000","34.25","108.95","spare, aerial"',
        '"say ""hi""",1710000000,34.25,108.95,',
        ' padded ,0,-34,-108.9,5" screen',
        "#hash,9999999999,90,180,back\\slash",
        *(
            "",
            CSV_HEADER,
            "cut,1710000000,34.25",
            "extra,1,34.25,108.95,a,b",
            "comma,1,34,25,108,95,a",
        ),
        *(
            ",1,34.25,108.95,a",
            '"",1,34.25,108.95,a',
            "t,12345678901,34.25,108.95,a",
            "t,-1,34.25,108.95,a",
        ),
        *(
            "p,1,NaN,108.95,a",
            "p,1, 34.25,108.95,a",
            "p,1,3e1,108.95,a",
            "p,1,34.,108.95,a",
            "p,1,90.1,108.95,a",
        ),
        'open,1,34.25,108.95,"never closed',
    ]
    rng.shuffle(lines)
    files = {
        7: [CSV_HEADER, *lines[::4]],
        8: [CSV_HEADER, *lines[1::4]],
        5_000_000_000: [CSV_HEADER, *lines[2::4]],
    }
    files |= {-1: ["looks-good,1,34.25,108.95,but is the header", *lines[3::4]]}
    files |= {9: [CSV_HEADER], 10: ["", csv_line(late_rows[0])]}
    return [
        (file_id, line_no, line)
        for file_id, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]


def build_sample_tables():
    rng = random.Random(4)
    feed = _generate_unclosed_order(rng) + _make_edge_case_trips()
    for n in range(90):
        cells = _generate_noisy_route(rng, ROUTES[n % 5])
        start = 86400 * (n % 3) + rng.choice([0, 0, 9, 3000, 20000])
        feed += make_trip_fixes(
            f"trip-{n}",
            cells[: 30 if n % 11 == 10 else None],
            start,
            pace=rng.choice([6, 6, 9.5]),
        )
        if n % 9 == 0:
            feed += make_trip_fixes(f"pooled-{n}", cells, start + 10) + make_trip_fixes(
                f"behind-{n}", cells, start + 20.001
            )
    feed += [
        (*row[:4], row[4] + timedelta(seconds=rng.choice([0, 90, 170_000])))
        for row in rng.sample(feed, 150)
    ]
    feed = [
        (*row[:4], row[4] + timedelta(days=2)) if rng.random() < 0.03 else row
        for row in feed
    ]
    rng.shuffle(feed)
    templates = [
        row
        for n, route in enumerate(ROUTES[:3])
        for row in make_trip_fixes(n + 1, interpolate_cells(route)[::3])
    ]
    templates += (
        make_trip_fixes(4, interpolate_cells(ROUTES[0])[::3])
        + make_trip_fixes(5, [(9, 9)] * 3)
        + [(6, None, 34.2, 108.9)]
    )
    open_fixes = [
        row
        for n in range(14)
        for row in make_trip_fixes(
            f"open-{n}", _generate_noisy_route(rng, ROUTES[n % 5])[: 2 * n + 1], n
        )
    ]
    return {
        "gps_fixes": feed,
        "open_fixes": open_fixes
        + open_fixes[:7]
        + [("open-9", None, 34.2, 108.9), ("open-x", timestamp_at(0), nan, 108.9)],
        "template_fixes": templates + templates[:5],
        "fix_csv_lines": _generate_deliveries(rng, feed),
        "grid_specs": [
            (1, 1000, 34200, 34290, 108910, 109000),
            (2, 100, 3420, 3424, 10891, 10895),
            (3, 200, -3, 0, -1, 1),
            (4, 2_000_000_000, 0, 10, 0, 10),
            (5, 1000, 9, 5, 9, 5),
        ],
        "feature_specs": [
            *((1, 3, 0, 0), (2, 2, 4, 2), (3, 0, 9, 0), (4, 0, 1, 0)),
            *((5, 0, 0, 0), (6, 2, -1, 0), (7, 2**31 - 1, 0, 2**31 - 1)),
        ],
    }
