"""Test the aggregated filter audit against a brute-force run of the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_tuples,
)
from tripgrid.llm.filter_audit import (
    audit_filters,
    rank_orders_by_cost,
    evaluate_standard_filters,
)
from tripgrid.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions


def make_numbered_words(n_words, n_distinct):
    return " ".join(f"w{i % n_distinct}" for i in range(n_words))


def tables(spark, docs, labels):
    return (
        table(spark, docs, doc_id=pa.int64(), text=pa.string(), lang=pa.string()),
        table(spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    )


def get_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in docs
        ),
    }
    return {name for name, failed in checks.items() if failed}


def expected_filter_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    for partition in {lang or "" for *_, lang in docs}:
        partition_docs = [
            (doc_id, get_failed_filters(doc_id, text or "", docs))
            for doc_id, text, lang in docs
            if (lang or "") == partition
        ]
        rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                dropped_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [
                    (doc_id, failed_filters)
                    for doc_id, failed_filters in remaining
                    if name not in failed_filters
                ]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in partition_docs
                    if name in failed_filters
                ]
                dropped_per_label = (
                    sum(doc_id in labelled_ids for doc_id in dropped_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(dropped_ids),
                    len(failure_sets) - len(dropped_ids),
                    failure_sets.count({name}),
                    *dropped_per_label,
                )
                rows.append((name, (partition, "".join(order), step, *counts)))
                shapley[name] += len(dropped_ids)
        yield from ((*row, shapley[name]) for name, row in rows)


def test_audit_matches_brute_force_over_all_orders(spark, tmp_path):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, make_numbered_words(500_000, 400_000)]
    for seed in range(150):
        text = f"{make_numbered_words(rng.choice([20, 150]), rng.choice([9, 150]))} {seed % 9}{rng.choice(['', '', '#', '|'])}"
        texts.append(text.upper() if rng.random() < 0.3 else text)
    docs = [
        (doc_id, text, rng.choice(["en", "en", "de", "", None]))
        for doc_id, text in enumerate(texts, -5)
    ]
    docs += [
        docs[20],
        (None, texts[21], "en"),
        (999, make_numbered_words(100, 100), "all pass"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, 2, None]), rng.choice([0, 1, None]))
        for doc_id in [*range(100), 7, 7, None, 5000]
    ]
    for name, df in zip(("documents", "labels"), tables(spark, docs, labels)):
        pq.write_table(
            df.withColumnsRenamed({"row": "part", "size": "mask"}).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    audit_df = filter_interactions(spark, str(tmp_path))
    assert_rows_equal(audit_df, expected_filter_audit(docs, labels))
    assert "Python" not in get_physical_plan(audit_df)


def test_filter_boundary_values(spark):
    cases = {
        make_numbered_words(99, 99): "A",
        make_numbered_words(100, 80).replace(" ", "\x0b"): "",
        make_numbered_words(100, 79): "B",
        "É😀𝄞aaaaaaZ": "A",
        "É😀𝄞aaaaaZ": "AC",
        "a\xa0" * 200 + "&": "AD",
    }
    failures_df = evaluate_standard_filters(
        *tables(spark, [(doc_id, text, "en") for doc_id, text in enumerate(cases)], [])
    )
    expected = [
        (doc_id, *(name in failed_filters for name in "ABCDE"))
        for doc_id, failed_filters in enumerate(cases.values())
    ]
    assert_rows_equal(failures_df.select("doc_id", *"ABCDE"), expected)
    assert_rows_equal(
        failures_df.select("doc_id", "n_words"), enumerate([99, 100, 100, 1, 1, 1])
    )


def test_audit_supports_custom_filters(spark):
    rows = [("web", True, True), ("web", True, None), ("web", False, False)]
    failures_df = spark.createDataFrame(
        rows, "part string, spam boolean, short boolean"
    )
    assert_rows_equal(
        audit_filters(failures_df, ["spam", "short"]).drop("part"),
        [
            (["spam", "short"], 1, "spam", 1, 2, 0, 1, 3),
            (["spam", "short"], 2, "short", 1, 0, 1, 0, 1),
            (["short", "spam"], 1, "short", 2, 1, 0, 0, 1),
            (["short", "spam"], 2, "spam", 1, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(failures_df, ["spam", "spam"])


def make_random_failures_df(spark):
    """Return weighted rows and their DataFrame. Most rows that fail filter `a` also fail `b`."""
    rng = random.Random(2)
    samples = [(rng.random(), rng.random(), rng.random()) for _ in range(200)]
    rows = [
        ("web", x < 0.5, 0.05 < x < 0.6, y < 0.3, z < 0.5, rng.choice([None, 0, 1, 7]))
        for x, y, z in samples
    ]
    return rows, spark.createDataFrame(
        rows, "part string, a boolean, b boolean, c boolean, good boolean, mask int"
    )


def test_weighted_rows_match_replicated_rows(spark):
    rows, failures_df = make_random_failures_df(spark)
    replicated_df = spark.createDataFrame(
        [row for row in rows for _ in range(row[-1] or 0)], failures_df.schema
    )
    assert_rows_equal(
        audit_filters(failures_df, "abc", ["good"], "mask"),
        collect_tuples(audit_filters(replicated_df, "abc", ["good"])),
    )


@pytest.mark.parametrize("unit_costs", [{"a": 1, "b": 1.25, "c": 1}, {"c": 2}])
def test_order_costs_match_simulated_execution(spark, unit_costs):
    def compute_cost(order):
        remaining, total = rows, 0.0
        for name in order:
            total += unit_costs.get(name, 0) * len(remaining)
            remaining = [row for row in remaining if not row[1 + "abc".index(name)]]
        return total

    rows, failures_df = make_random_failures_df(spark)
    ranked_orders = enumerate(sorted(permutations("abc"), key=compute_cost), 1)
    expected = [
        ("web", list(order), compute_cost(order), rank) for rank, order in ranked_orders
    ]
    assert_rows_equal(
        rank_orders_by_cost(audit_filters(failures_df, "abc"), unit_costs), expected
    )


def test_empty_input_returns_empty_audit(spark):
    assert (
        audit_filters(
            evaluate_standard_filters(*tables(spark, [], [])), "ABCDE"
        ).collect()
        == []
    )


def test_audit_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    audit_df = filter_interactions(spark, data_dir)
    assert (
        assert_matches_sql(
            audit_df, FILTER_INTERACTIONS_SQL, data_dir, ("documents", "labels")
        )
        == 4 * 600
    )
