"""Tests that medoid selection avoids shuffling a trip's path once per pairwise comparison."""

from pyspark.sql import functions as F

from tests.support import generate_synthetic_fixes, collect_tuples
from tripgrid.operators import medoids
from tripgrid.operators.paths import Paths
from tripgrid.operators.warping import with_inline_distances
from tripgrid.settings import SHARD_ROWS


def test_medoid_search_shuffles_one_row_per_block_of_trips(
    spark, configure, monkeypatch
):
    configure({SHARD_ROWS: 10})
    paths = Paths.from_fixes(generate_synthetic_fixes(spark, 30, 60))
    shuffled_dfs = []
    original_spread = medoids.spread
    members_df = paths.trips.select(
        F.length("order_id").alias("kind"), "path", F.lit(0).alias("distance")
    )

    def spy_on_spread(df, *keys):
        shuffled_dfs.append(df)
        return original_spread(df, *keys)

    monkeypatch.setattr(medoids, "spread", spy_on_spread)
    result_df = medoids.find_approximate_medoids(members_df, ["kind"], paths).select(
        "total", "order_id"
    )
    pairs_df = members_df.drop("distance").join(
        members_df.select("kind", F.col("path").alias("other")), "kind"
    )
    totals_df = (
        with_inline_distances(pairs_df).groupBy("path.id").agg(F.sum("distance"))
    )
    assert collect_tuples(result_df) == [
        min((total, order_id) for order_id, total in collect_tuples(totals_df))
    ]
    assert shuffled_dfs[0].count() == 3
