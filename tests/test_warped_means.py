"""Test that averaging matched cells shuffles little more than their numeric values."""

from tests.support import assert_rows_equal, measure_shuffle_bytes
from tripgrid.operators.templates import warp_onto_templates


def test_order_id_is_not_shuffled_per_template_position(spark, configure):
    configure({"spark.sql.shuffle.partitions": 100})
    key_exprs = (
        "sha2(string(id div 100), 512) AS order_id",
        "'lat' AS axis",
        "1L AS template_id",
    )
    cell_exprs = (
        "int(id % 100 div 2) AS template_pos",
        "int(34200 + id % 2) AS trip_cell",
    )
    warped_df = warp_onto_templates(
        spark.range(100_000).selectExpr(*key_exprs, *cell_exprs)
    )
    counts_df = warped_df.groupBy("n_matched", "warped_degrees").count()
    assert (
        measure_shuffle_bytes(
            spark, lambda: assert_rows_equal(counts_df, [(2, 34.2005, 50_000)])
        )
        < 30 * 50_000
    )
