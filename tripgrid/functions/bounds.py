"""Cheap lower bounds on the DTW distance between two paths, used to prune pairs before computing exact distances.

The bounds use each path's summary: its first, last, minimum and maximum cell per axis. Paths and summaries are passed
as struct column names, and the formulas are written in SQL for readability.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.travel import TRAVEL_FIELDS

ENDPOINT_FIELDS = [f"{end}_{axis}" for end in ("first", "last") for axis in AXES]
PATH_SUMMARY_FIELDS = [
    *ENDPOINT_FIELDS,
    *(f"{extreme}_{axis}" for extreme in ("min", "max") for axis in AXES),
]

NO_BOUND = 2**62


def summarize_path(path: str) -> Column:
    """Build the summary struct for a path whose cell arrays are populated."""
    exprs = {
        "first": "get({}, 0)",
        "last": "try_element_at({}, -1)",
        "min": "array_min({})",
        "max": "array_max({})",
    }
    fields = (
        f"{expr.format(f'{path}.{axis}')} AS {name}_{axis}"
        for axis in AXES
        for name, expr in exprs.items()
    )
    return F.expr(f"struct({', '.join(fields)})")


def endpoint_costs(a: str, b: str, a_length: str) -> Column:
    """Return the cost of aligning the first and last cells of two path summaries.

    The last alignment is skipped when `a` has a single cell, since it may be the same as the first.
    """
    first, last = (
        " + ".join(_squared_diff_sql(a, b, f"{end}_{axis}") for axis in AXES)
        for end in ("first", "last")
    )
    return F.expr(f"{first} + if({a_length} > 1, {last}, 0)")


def interior_lower_bound(a: str, b: str) -> Column:
    """Return a lower bound on the cost of aligning the cells between the endpoints, given two path summaries."""
    return F.expr(" + ".join(_overshoot_cost_sql(a, b, axis) for axis in AXES))


def envelope_lower_bound(a: str, a_length: str) -> Column:
    """Return a lower bound on the cost against any path whose fields lie between the `low_*` and `high_*` columns.

    `a` must contain both the summary fields and the travel fields.
    """

    def gap_sql(field: str) -> str:
        return f"greatest(low_{field} - {a}.{field}, {a}.{field} - high_{field}, 0)"

    def axis_bound_sql(axis: str) -> str:
        first, last, low, high = (
            _square_sql(gap_sql(f"{name}_{axis}"))
            for name in ("first", "last", "min", "max")
        )
        travel = " + ".join(
            gap_sql(field) for field in TRAVEL_FIELDS if field.endswith(axis)
        )
        return f"greatest({first} + if({a_length} > 1, {last}, 0), {low}, {high}, ({travel} + 1) div 2)"

    return F.expr(" + ".join(map(axis_bound_sql, AXES)))


def _square_sql(value: str) -> str:
    return f"bigint({value}) * ({value})"


def _squared_diff_sql(a: str, b: str, field: str) -> str:
    return _square_sql(f"{a}.{field} - {b}.{field}")


def _overshoot_cost_sql(a: str, b: str, axis: str) -> str:
    """Build SQL for the cost of interior extrema of one path that fall outside the other path's range."""
    costs = []
    for extreme, op in ((f"max_{axis}", ">"), (f"min_{axis}", "<")):
        inner_a, inner_b = (
            f"{side}.{extreme} NOT IN ({side}.first_{axis}, {side}.last_{axis})"
            for side in (a, b)
        )
        is_inner = f"if({a}.{extreme} {op} {b}.{extreme}, {inner_a}, {inner_b})"
        costs.append(f"if({is_inner}, {_squared_diff_sql(a, b, extreme)}, 0)")
    # Cap at the squared span: aligning one path's maximum with the other's minimum covers both extrema in one step.
    span = f"greatest({a}.max_{axis}, {b}.max_{axis}) - least({a}.min_{axis}, {b}.min_{axis})"
    return f"least({' + '.join(costs)}, {_square_sql(span)})"
