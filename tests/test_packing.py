"""Tests that packing is lossless and keeps merge shuffles small. All rows are synthetic."""

import random

from pyspark.sql import functions as F

from tests import naive
from tests.support import (
    assert_rows_equal,
    configured,
    create_valid_fixes_df,
    generate_synthetic_fixes,
    measure_shuffle_bytes,
    collect_tuples,
)
from tests.town import timestamp_at, make_fix
from tripgrid.operators import packing
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.trip_store import TripStore


def test_packing_round_trip_is_bit_exact(spark):
    uniform = random.Random(1).uniform
    rows = [
        (
            str(n % 3),
            timestamp_at(uniform(-1e10, 1e10)),
            uniform(-90, 90),
            round(uniform(-180, 180), n % 9),
        )
        for n in range(1000)
    ]
    rows += [
        ("", timestamp_at(0), -0.0, 5e-324),
        ("", timestamp_at(0), 90.0, -180.0),
    ] * 2
    sorted_df = packing.sort_packed(
        create_valid_fixes_df(spark, rows), ["order_id"], len(rows)
    )
    assert sorted(map(repr, collect_tuples(sorted_df))) == sorted(map(repr, rows))


def test_merge_shuffles_few_bytes_per_fix(spark, tmp_path):
    fixes_df = generate_synthetic_fixes(spark, 300, 400)
    assert (
        measure_shuffle_bytes(
            spark, lambda: TripStore.open(spark, str(tmp_path)).merge(fixes_df)
        )
        < 20 * 120_000
    )
    assert (
        TripStore.open(spark, str(tmp_path)).trips().agg(F.sum("n_fixes")).first()[0]
        == 120_000
    )


def test_skewed_hour_merges_correctly_with_different_slice_sizes(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(packing, "PACK_ROWS", 7)
    monkeypatch.setattr(packing, "_PACKS_OPENED_AT_ONCE", 3)
    randrange = random.Random(2).randrange
    store = TripStore.open(spark, str(tmp_path))
    rows = [
        make_fix("crowded", randrange(40), randrange(3), randrange(3))
        for _ in range(400)
    ] + [make_fix("lone", 0, 1, 1)]
    for batch_index, slice_rows in enumerate((40, 10_000)):
        with configured(spark, {SLICE_ROWS: slice_rows}):
            store = store.merge(create_valid_fixes_df(spark, rows[batch_index::2]))
    trips = naive.trips(rows)
    expected = [
        (trip.id, pos, *cell, len(trip.path))
        for trip in trips
        for pos, cell in enumerate(trip.path)
    ]
    assert_rows_equal(store.path_cells(), expected)
    assert_rows_equal(store.fixes(), {row[:4] for row in rows})
