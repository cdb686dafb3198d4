"""Test top-k sector predictions against a brute-force ranking of all classes and on held-out trips."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import assert_rows_equal, create_valid_fixes_df, collect_tuples
from tests.town import interpolate_cells, make_trip_fixes
from tripgrid.functions.grid import Grid
from tripgrid.models.shortlist import (
    SectorRanker,
    ShortlistModel,
    compute_hit_rates,
    shortlist_sectors,
)
from tripgrid.models.trees import materialize_examples


def create_examples_df(spark, trips):
    """Build materialized examples from (start sector, label) pairs. All trips initially head east."""
    columns = {
        "order_id": pa.array(map(str, range(len(trips))), pa.string()),
        "sector_features": pa.array(
            [[start, start + 1, start + 2] for start, _ in trips],
            pa.list_(pa.float64()),
        ),
        "label_sector": pa.array([label for _, label in trips], pa.int64()),
    }
    return materialize_examples(spark.createDataFrame(pa.table(columns)))


def district(sector):
    return sector // 900 * 10 + sector % 90 // 10


def expected_sector_probabilities(forest, train, start):
    coords = [index for step in range(3) for index in divmod(start + step, 90)]
    district_probs = forest.predictProbability(Vectors.dense([*coords, 0, 2]))
    for sector in {label for _, label in train}:
        trips = [trip for trip in train if district(trip[1]) == district(sector)]
        sector_prob = sum(label == sector for _, label in trips) / len(trips)
        for key_fn in (district, int):
            labels = [
                label for origin, label in trips if key_fn(origin) == key_fn(start)
            ]
            sector_prob = (labels.count(sector) + 8 * sector_prob) / (len(labels) + 8)
        yield (
            0.99 * district_probs[district(sector)] + 0.01 * len(trips) / len(train)
        ) * sector_prob, sector


def test_shortlist_matches_brute_force_top_k(spark):
    rng = random.Random(1)
    starts = [0, 1, 93, 4000, 4003]
    destinations = [*range(450, 459), *range(540, 544), 7000, 7001, 8190]
    train = [
        (start, rng.choice(destinations[start % 7 :] if start else destinations[9:11]))
        for start in rng.choices(starts, k=150)
    ]
    ranker = SectorRanker.fit(create_examples_df(spark, train), depth=3)
    query_starts = [*starts, 5, 8000]
    expected = []
    for trip_idx, start in enumerate(query_starts):
        ranked = sorted(
            expected_sector_probabilities(ranker.forest, train, start),
            key=lambda x: (-round(x[0], 13), x[1]),
        )
        assert sum(probability for probability, _ in ranked) == pytest.approx(1)
        expected += [
            (str(trip_idx), rank, sector, float(p))
            for rank, (p, sector) in enumerate(ranked[:5], 1)
        ]
    shortlist_df = ranker.shortlist(
        create_examples_df(spark, [(start, 0) for start in query_starts])
    )
    assert_rows_equal(
        shortlist_df.select("order_id", "place", "predicted_sector", "probability"),
        expected,
    )


def test_every_grid_sector_is_a_distinct_class(spark):
    frequent_routes = {100: 8190, 4000: 0, 7000: 4321, 7003: 4322}
    train = [(2000, sector) for sector in range(8191)] + list(
        frequent_routes.items()
    ) * 300
    ranker = SectorRanker.fit(create_examples_df(spark, train), length=8191, depth=4)
    shortlists = defaultdict(dict)
    for row in (
        ranker.shortlist(create_examples_df(spark, list(frequent_routes.items())))
        .orderBy("place")
        .collect()
    ):
        shortlists[row.label_sector][row.predicted_sector] = row.probability
    assert ranker.forest.numClasses == 100 and len(shortlists) == len(frequent_routes)
    for label, probabilities in shortlists.items():
        assert len(probabilities) == 8191 and next(iter(probabilities)) == label
        assert 1 - 1e-9 < sum(probabilities.values()) <= 1


@pytest.mark.parametrize(("labels", "rates"), [([], (0.0, 0.0)), ([8, 7], (0.0, 0.5))])
def test_shortlist_is_limited_to_train_labels_and_unseen_labels_are_misses(
    spark, labels, rates
):
    train_df = create_examples_df(spark, [(0, label) for label in labels])
    test_df = create_examples_df(spark, [(0, 8), (50, 9)])
    shortlist_df = shortlist_sectors(train_df, test_df)
    expected = [(rank, label, 0.5) for rank, label in enumerate(sorted(labels), 1)]
    assert_rows_equal(
        shortlist_df.select("place", "predicted_sector", "probability"), expected * 2
    )
    assert_rows_equal(compute_hit_rates(shortlist_df, 2), [(2, *rates)])


def test_saved_model_matches_fitted_model_on_open_trips_until_overwritten(
    spark, tmp_path
):
    grid = Grid(34200, 34299, 108910, 109009, unique_sectors=True)
    routes = (
        [[(0, 0), (0, 60)]] * 9 + [[(0, 0), (0, 61)]] * 3 + [[(99, 99), (30, 99)]] * 9
    )
    history = [
        row
        for trip_idx, route in enumerate(routes)
        for row in make_trip_fixes(str(trip_idx), interpolate_cells(route))
    ]
    open_routes = {
        "east": [(0, -1), (0, 3)],
        "south": [(99, 99), (97, 99)],
        "new": [(0, 0), (0, 1)],
        "outside": [(-9, 0)],
    }
    open_fixes_df = create_valid_fixes_df(
        spark,
        [
            row
            for name, route in open_routes.items()
            for row in make_trip_fixes(name, interpolate_cells(route))
        ],
    )
    model = ShortlistModel.fit(
        create_valid_fixes_df(spark, history), grid, front=2, length=2
    )
    model.save(spark, str(tmp_path))
    predictions = collect_tuples(
        ShortlistModel.load(spark, str(tmp_path)).shortlist(open_fixes_df)
    )
    assert_rows_equal(model.shortlist(open_fixes_df), predictions)
    assert len(predictions) == 4
    assert {row[:4] for row in predictions} > {
        ("east", 3, 1, 60),
        ("east", 3, 2, 61),
        ("south", 2, 1, 3099),
    }

    ShortlistModel.fit(open_fixes_df, grid, front=2).save(spark, str(tmp_path))
    assert ShortlistModel.load(spark, str(tmp_path)).shortlist(open_fixes_df).isEmpty()
