"""Tests that passages are numbered correctly and that overlapping areas do not duplicate fixes in the shuffle."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_valid_fixes_df,
    measure_shuffle_bytes,
)
from tests.town import make_trip_fixes
from tripgrid.functions.grid import STUDY_GRID, Grid
from tripgrid.operators import passages
from tripgrid.operators.trips import number_fixes
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.storage import materialize


def make_single_cell_fixes(spark):
    coord_cols = (34.2101 + F.rand(1) / 2000).alias("lat"), (
        108.9201 + F.rand(2) / 2000
    ).alias("lon")
    ts = F.expr("timestamp_ntz '2024-03-04' + make_dt_interval(0, 0, int(id)) AS ts")
    return materialize(
        spark.range(20_000).select(
            F.lit("a").alias("order_id"), ts, *coord_cols, F.expr("id AS pos")
        )
    )


def test_passages_of_any_length_are_numbered_across_slices(spark, configure):
    choice = random.Random(1).choice
    run_lengths = [
        64,
        64,
        63,
        1,
        1,
        63,
        129,
        *(choice([1, 2, 63, 64, 65, 200]) for _ in range(60)),
    ]
    area_ids = [
        run % 2 for run, length in enumerate(run_lengths) for _ in range(length)
    ]
    numbered_df = materialize(
        number_fixes(
            create_valid_fixes_df(
                spark, make_trip_fixes("a", [(area_id, 0) for area_id in area_ids])
            )
        )
    )
    runs = enumerate(groupby(enumerate(area_ids), key=lambda fix: fix[1]))
    expected = [
        (area_id, run // 2, pos) for run, (area_id, fixes) in runs for pos, _ in fixes
    ]
    configure({SLICE_ROWS: 16})
    areas = {
        area_id: Grid(34200 + area_id, 34200 + area_id, 108910, 108910)
        for area_id in (0, 1)
    }
    assert_rows_equal(
        passages.clip_to_areas(numbered_df, areas).select(
            "grid_id", "passage_no", "pos"
        ),
        expected,
    )


def test_fix_in_multiple_areas_is_shuffled_once(spark):
    fixes_df = make_single_cell_fixes(spark)

    def get_shuffle_bytes(n_areas):
        areas = dict.fromkeys(range(n_areas), STUDY_GRID)
        return measure_shuffle_bytes(
            spark, lambda: passages.clip_to_areas(fixes_df, areas).toArrow()
        )

    assert get_shuffle_bytes(10) < 2 * get_shuffle_bytes(1)


def test_fix_in_multiple_corridors_is_shuffled_once(spark):
    fixes_df = make_single_cell_fixes(spark)

    def get_shuffle_bytes(n_routes):
        cells_df = spark.range(n_routes).selectExpr(
            "id AS route", "34210 AS lat_cell", "108920 AS lon_cell"
        )
        return measure_shuffle_bytes(
            spark, lambda: passages.clip_to_cells(fixes_df, cells_df, "route").toArrow()
        )

    assert get_shuffle_bytes(10) < 2 * get_shuffle_bytes(1)
