"""Measure overlap between document filters by counting what each removes at each step of every filter order.

A document's outcome under any order depends only on the set of filters it fails, encoded as a bitmask. The corpus is
therefore pre-aggregated to one weighted row per group (`part`) and bitmask. Each of these rows is evaluated against
every permutation to produce one struct of counts per order and step, and the arrays are summed element-wise per group.
Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.literals import create_literal_df, alias_columns
from tripgrid.llm.tables import settle
from tripgrid.operators.spreading import skew_join, materialize_lookup_table

# Seven filters have 5,040 permutations, so a group's 128 bitmask rows would hold 4.5 million structs in total.
MAX_FILTERS = 6

# A: too short. B: repetitive. C: excessive uppercase. D: special characters. E: exact duplicate.
STANDARD_FILTERS = "ABCDE"

_COUNT_FIELDS = ("kept", "removed", "redundant", "unique_fails")


def evaluate_standard_filters(
    docs: DataFrame, labels: DataFrame, group_col: str = "lang"
) -> DataFrame:
    """Return `doc_id`, `part`, `n_words`, a failure flag per standard filter, `good` and `toxic` for each input row.

    Words are case-sensitive and delimited by ASCII whitespace. A text fails A if it has fewer than 100 words, B if
    under 80% of them are distinct, C if over 10% of its code points are A-Z, D if it contains any of `#$%&*|`, and E
    if a row with a smaller ID in any group has the same text. Texts are compared by SHA-256 hash.

    A null text or group is treated as an empty string. Repeated rows are all retained and do not flag each other as
    duplicates. Rows with a null ID are excluded from duplicate detection and have no labels. A document is good or
    toxic if any of its `labels` rows has a `quality` or `toxic` value of 1, respectively. Texts are read once and never
    shuffled, but a very long text needs enough memory for its word array.
    """
    coalesced_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (group_col, "text")
    )
    normalized_df = docs.select(F.col("doc_id").cast("long"), *coalesced_cols).toDF(
        "doc_id", "part", "text"
    )
    n_words = F.size("words").cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    text_filters = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
        "C": 100 * n_uppercase > 10 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    tokenized_df = normalized_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    metric_cols = {
        "n_words": n_words,
        **text_filters,
        "digest": F.unhex(F.sha2("text", 256)),
    }
    metrics_df = settle(
        tokenized_df.select("doc_id", "part", *alias_columns(metric_cols))
    )

    id_ranges_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates_df = materialize_lookup_table(
        id_ranges_df.where("first_id < last_id").drop("last_id")
    )
    label_flags = {
        "good": F.col("quality").cast("double") == 1,
        "toxic": F.col("toxic").cast("double") == 1,
    }
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    doc_labels = doc_labels.agg(
        *(F.bool_or(flag).alias(name) for name, flag in label_flags.items())
    )
    return (
        skew_join(
            skew_join(metrics_df, duplicates_df, "digest", "left"),
            doc_labels,
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "part",
            "n_words",
            *text_filters,
            (F.col("doc_id") > F.col("first_id")).alias("E"),
            *label_flags,
        )
        .fillna(False)
    )


def audit_filters(
    failures: DataFrame,
    filters: Sequence[str],
    class_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` (an array) and 1-based `step`, with that step's `filter`.

    `filters` names the boolean columns that flag filter failures, and `class_cols` names the boolean columns of
    classes whose losses should be tracked. Nulls are treated as false. The following counts include zeros:

    - `kept` and `removed`: rows remaining after the step and rows removed by it;
    - `redundant`: rows that fail the step's filter but were already removed;
    - `unique_fails`: rows that fail only the step's filter;
    - `<class>_lost`: rows of that class removed by the step;
    - `shapley`: the filter's `removed` summed over all orders. Divide by the number of orders for the Shapley value.

    If `weight_col` is given, each row is weighted by that integer column, with null treated as zero. This allows
    auditing by words or bytes, where a minimum-length filter has far less impact than it does by document count.

    Duplicate rows are all counted, and a null `part` forms its own group. Empty input produces no rows.
    """
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} different filters, not {list(filters)}"
        )
    loss_cols = [f"{name}_lost" for name in class_cols]
    mask = sum(
        F.when(F.col(name), 1 << index).otherwise(0)
        for index, name in enumerate(filters)
    )
    row_weight = F.coalesce(
        F.col(weight_col) if weight_col else F.lit(1), F.lit(0)
    ).cast("long")
    class_totals = (
        F.sum(F.when(F.col(name), row_weight).otherwise(0)).alias(loss_col)
        for name, loss_col in zip(class_cols, loss_cols)
    )
    mask_counts_df = failures.groupBy("part", mask.alias("mask")).agg(
        F.sum(row_weight).alias("n_rows"), *class_totals
    )

    def add_counts(left: Column, right: Column) -> Column:
        return F.struct(
            left["bit"].alias("bit"),
            *((left[n] + right[n]).alias(n) for n in (*_COUNT_FIELDS, *loss_cols)),
        )

    def sum_removed(bit: int) -> Column:
        filter_steps = F.filter("steps", lambda step: step["bit"] == bit)
        return F.aggregate(
            filter_steps, F.lit(0).cast("long"), lambda acc, step: acc + step["removed"]
        )

    orders = _filter_permutations(failures.sparkSession, filters)
    steps = F.flatten(
        F.transform(
            "orders",
            lambda order: _accumulate_step_counts(
                order["bits"], {name: F.col(name) for name in loss_cols}
            ),
        )
    )
    step_counts_df = mask_counts_df.withColumn("orders", orders).select(
        "part", steps.alias("steps")
    )
    # Each group has one row per bitmask, so the number of filters bounds the size of the collected list.
    grouped_df = step_counts_df.groupBy("part").agg(
        F.collect_list("steps").alias("cells")
    )
    remaining_counts = F.slice("cells", 2, F.size("cells"))
    total_counts = F.aggregate(
        remaining_counts,
        F.col("cells")[0],
        lambda acc, counts: F.zip_with(acc, counts, add_counts),
    )
    shapley = F.map_from_arrays(
        F.lit(list(filters)),
        F.array(*(sum_removed(1 << n) for n in range(len(filters)))),
    )
    order = F.get(orders["names"], (F.col("place") / len(filters)).cast("int"))
    return (
        grouped_df.select("part", F.explode(F.array(total_counts)).alias("steps"))
        .select("part", "steps", shapley.alias("shapley"))
        .select("part", "shapley", F.posexplode("steps").alias("place", "counts"))
        .withColumns({"filter_order": order, "step": F.col("place") % len(filters) + 1})
        .withColumn("filter", F.element_at("filter_order", F.col("step")))
        .withColumn("shapley", F.col("shapley")[F.col("filter")])
        .select(
            "part",
            "filter_order",
            "step",
            "filter",
            *(f"counts.{n}" for n in (*_COUNT_FIELDS, *loss_cols)),
            "shapley",
        )
    )


def rank_orders_by_cost(audit: DataFrame, unit_costs: Mapping[str, float]) -> DataFrame:
    """Rank each group's filter orders from `audit_filters` by ascending `cost`, with the 1-based rank in `place`.

    All orders keep the same rows, but a filter only incurs cost for the rows that reach it. `unit_costs` gives the cost
    per row, which defaults to zero. Overlap between filters is accounted for, so the best order may differ from sorting
    by cost per row removed. Ties are broken lexicographically by `filter_order`.
    """
    cost_cases = (
        F.when(F.col("filter") == name, float(cost))
        for name, cost in unit_costs.items()
    )
    step_cost = F.coalesce(*cost_cases, F.lit(0.0)) * (F.col("kept") + F.col("removed"))
    # Sum in sorted order so that floating-point rounding does not break ties between equal costs.
    cost = F.aggregate(
        F.sort_array(F.collect_list(step_cost)), F.lit(0.0), lambda acc, x: acc + x
    )
    rank = F.row_number().over(
        Window.partitionBy("part").orderBy("cost", "filter_order")
    )
    return (
        audit.groupBy("part", "filter_order")
        .agg(cost.alias("cost"))
        .withColumn("place", rank)
    )


def _filter_permutations(spark: SparkSession, filters: Sequence[str]) -> Column:
    """Return the `names` and mask `bits` of every permutation as one constant array that Spark sends to all tasks."""
    bit_by_name = {name: 1 << index for index, name in enumerate(filters)}
    orders = [
        {"names": order, "bits": [bit_by_name[name] for name in order]}
        for order in permutations(filters)
    ]
    schema = "orders array<struct<names array<string>, bits array<int>>>"
    return create_literal_df(spark, [{"orders": orders}], schema).scalar()


def _accumulate_step_counts(
    bits: Column, class_weights: Mapping[str, Column]
) -> Column:
    """Compute per-step counts for one bitmask row and order. The accumulator holds the applied bits and counts."""
    mask, n_rows = F.col("mask"), F.col("n_rows")

    def build_step_counts(applied: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        reaches_step = mask.bitwiseAND(applied) == 0
        outcomes = (
            reaches_step & ~fails,
            reaches_step & fails,
            ~reaches_step & fails,
            mask == bit,
        )
        counts = {
            name: F.when(outcome, n_rows).otherwise(0)
            for name, outcome in zip(_COUNT_FIELDS, outcomes)
        }
        counts |= {
            name: F.when(reaches_step & fails, weight).otherwise(0)
            for name, weight in class_weights.items()
        }
        return F.struct(bit.alias("bit"), *alias_columns(counts))

    def apply_filter(state: Column, bit: Column) -> Column:
        steps = F.array_append(state["steps"], build_step_counts(state["applied"], bit))
        return F.struct(
            state["applied"].bitwiseOR(bit).alias("applied"), steps.alias("steps")
        )

    step_schema = ", ".join(
        ["bit int", *(f"`{name}` long" for name in (*_COUNT_FIELDS, *class_weights))]
    )
    initial_state = F.struct(F.lit(0), F.array()).cast(
        f"struct<applied int, steps array<struct<{step_schema}>>>"
    )
    return F.aggregate(bits, initial_state, apply_filter, lambda state: state["steps"])
