"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import naive
from tests.support import assert_rows_equal, collect_tuples
from tripgrid.jobs.profiling import sketch_sectors
from tripgrid.operators.prefixes import find_frequent_prefixes
from tripgrid.operators.sectors import roll_up_sketches
from tripgrid.operators.trips import filter_long_trips, build_trip_prefixes
from tripgrid.plans import prefixes, profiles
from tripgrid.sources.storage import read_current_version
from tripgrid.sources.tables import read_fixes


def test_approx_length_quantiles_are_within_rank_error(spark, town, town_trips):
    values = defaultdict(list)
    for trip in town_trips:
        for period in (str(trip.fixes[-1][0].date()), "all"):
            values[period, "n_fixes"].append(len(trip.fixes))
            values[period, "path_length"].append(len(trip.path))
    rows = collect_tuples(profiles.approx_length_quantiles(spark, town))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values for pct in (5, 25, 50, 75, 95, 99)
    )
    for period, measure, pct, n, estimate in rows:
        ranked = list(enumerate(sorted(values[period, measure]), 1))
        assert n == len(ranked)
        assert estimate in {
            value
            for rank, value in ranked
            if abs(rank - pct * n / 100) <= 1 + 0.005 * n
        }


def test_frequent_prefixes_match_exact_counts(spark, town, town_trips):
    trip_prefixes = [trip.path[:3] for trip in town_trips if len(trip.path) >= 3]
    counts = Counter(
        ",".join(f"{lat}:{lon}" for lat, lon in cells) for cells in trip_prefixes
    )
    assert_rows_equal(prefixes.approx_heavy_prefixes(spark, town), counts.items())
    heavy_hitters = [
        item for item in counts.items() if item[1] >= 0.025 * counts.total()
    ]
    assert 0 < len(heavy_hitters) < len(counts)
    assert_rows_equal(
        find_frequent_prefixes(
            filter_long_trips(build_trip_prefixes(read_fixes(spark, town), 3), 3),
            min_share=0.025,
        ),
        heavy_hitters,
    )


def test_sector_sketches_roll_up_to_any_period(spark, town, town_trips, tmp_path):
    ids_by_sector_period = defaultdict(list)
    for trip in town_trips:
        for fix in (fix for fix in trip.fixes if naive.in_grid(naive.cell(fix))):
            for period in (str(fix[0].date()), "all", str(fix[0].year)):
                ids_by_sector_period[naive.sector(naive.cell(fix)), period].append(
                    trip.id
                )
    estimates_df = sketch_sectors(spark, f"{town}/gps_fixes.parquet", str(tmp_path))
    yearly_df = roll_up_sketches(
        read_current_version(spark, str(tmp_path), "sector_sketches"),
        F.year("date").cast("string"),
    )
    rows = collect_tuples(estimates_df.union(yearly_df))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(order_ids)) for key, order_ids in ids_by_sector_period.items()
    )
    for sector, period, _, estimate in rows:
        n_trips = len(set(ids_by_sector_period[sector, period]))
        assert abs(estimate - n_trips) <= 0.05 * n_trips
