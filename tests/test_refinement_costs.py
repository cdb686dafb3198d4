"""Tests that refinement assigns trips to templates without a cross join."""

from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    generate_synthetic_fixes,
    get_physical_plan,
    collect_tuples,
)
from tripgrid.operators import refinement
from tripgrid.operators.paths import Paths
from tripgrid.operators.templates import find_nearest_templates


def test_assigns_trips_to_nearest_template_without_join(spark, monkeypatch):
    trips = Paths.from_fixes(generate_synthetic_fixes(spark, 40, 60))
    template_fixes_df = (
        generate_synthetic_fixes(spark, 5, 80)
        .withColumn("template_id", F.xxhash64("order_id"))
        .drop("order_id")
    )
    templates = Paths.from_fixes(template_fixes_df, "template_id")
    monkeypatch.setattr(refinement, "materialize", lambda df: df)
    assignments_df = refinement._assign_to_templates(trips, templates, 5.0)
    columns = ["order_id", "template_id", "distance"]
    assert "Join" not in get_physical_plan(assignments_df)
    assert_rows_equal(
        assignments_df.select(columns),
        collect_tuples(find_nearest_templates(trips, templates).select(columns)),
    )
