"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    make_corpus_with_duplicates,
    table,
    words,
)
from tests.support import assert_rows_equal
from tripgrid.llm import sparse_product
from tripgrid.llm.components import connected_components
from tripgrid.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tripgrid.llm.settings import BLOCK_ENTRIES, MAX_FAN_OUT, EDGES_PER_TASK


def expected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def expected_groups(rows, shingle_size, threshold):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] |= {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}
    del shingles[None]
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    component_ids = expected_component_ids(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (
            (None,) * 4
            if doc_id is None
            else (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        )
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "limits"),
    [
        (3, "0.9", {BLOCK_ENTRIES: 900, MAX_FAN_OUT: 8}),
        (5, "0.8", {BLOCK_ENTRIES: 3000}),
    ],
)
def test_groups_match_brute_force_connected_components(
    spark, configure, width, threshold, limits
):
    configure(limits)
    tokens = [f"w{i}" for i in range(400)]
    sliding_windows = [
        " ".join(tokens[start : start + 60]) for start in range(0, 150, 3)
    ]
    at_threshold = [
        " ".join(words(size, size + width - 1)[offset:])
        for size in (10, 20)
        for offset in (0, size // 10)
    ]
    below_threshold = [
        " ".join(words("below", 29 + width - 1)[offset:]) for offset in (0, 3)
    ]
    edited_texts = [
        apply_random_edits(generate_text("loose", 90), seed, seed % 7)
        for seed in range(60)
    ]
    texts = [
        *sliding_windows,
        *at_threshold,
        *below_threshold,
        *edited_texts,
        "Two WORDS",
        "É",
        "é",
    ]
    rows = make_corpus_with_duplicates() + list(
        zip(random.Random(2).sample(range(1000, 2000), len(texts)), texts)
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width, float(threshold), count_links=True
    )
    assert_rows_equal(groups_df, expected_groups(rows, width, threshold))


def test_size_filter_prunes_tiles_without_losing_similar_pairs(monkeypatch):
    sizes = [*range(1, 40), *range(90, 101)]
    overlap_calls = []
    original_overlaps = sparse_product.overlaps
    rows = {
        "doc_id": sizes,
        "size": sizes,
        "columns": [list(range(size)) for size in sizes],
        "n_copies": [1] * 50,
    }
    monkeypatch.setattr(sparse_product, "TILE_ROWS", 3)
    monkeypatch.setattr(
        sparse_product,
        "overlaps",
        lambda *args: overlap_calls.append(args) or original_overlaps(*args),
    )
    pair_counts = sparse_product.count_similar_pairs(
        pa.table(rows), pa.table(rows), Fraction(9, 10)
    )
    assert pair_counts["n_links"].to_pylist() == [
        sum(10 * min(a, b) >= 9 * max(a, b) for b in sizes) - 1 for a in sizes
    ]
    assert len(overlap_calls) < 17 * 17 / 4


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [(3, text), (4, other_text), (6, None), (7, ""), (None, text)]
    docs = documents(
        spark, [*expected, (9, text + " more"), (5, text), (4, other_text)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_merge_across_partitions(spark, configure):
    configure({EDGES_PER_TASK: 25})
    nodes = random.Random(3).sample(range(1000), 90)
    edges = [
        *pairwise(nodes[:30]),
        *((nodes[30], node) for node in nodes[31:80]),
        *combinations(nodes[80:84], 2),
    ]
    rows = [(max(edge), min(edge)) for edge in edges]
    expected = [
        (node, component_id)
        for node, component_id in expected_component_ids(nodes, edges).items()
        if component_id < node
    ]
    assert_rows_equal(
        connected_components(table(spark, rows, node=pa.int64(), parent=pa.int64())),
        expected,
    )
