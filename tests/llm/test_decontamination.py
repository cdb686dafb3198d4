"""Test benchmark matching against a brute-force comparison of every window with every item."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, collect_tuples
from tripgrid.llm import decontamination
from tripgrid.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    find_contamination,
)
from tripgrid.llm.settings import BENCHMARK_BYTES
from tripgrid.llm.simhash import HammingIndex, simhashes

BENCHMARK_ITEMS = [
    *((size, generate_text(f"item {size}", size)) for size in (14, 25, 26, 60)),
    (1, "Two, words"),
    (2, "…"),
    (3, None),
]


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def max_window_similarity(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").casefold()) for value in (text, item)
    )
    shingle_size = min(3, len(item_words))

    def weigh_shingles(tokens):
        shingles = Counter(zip(*(tokens[offset:] for offset in range(shingle_size))))
        return Counter(
            {
                shingle: count * len("".join(shingle).encode())
                for shingle, count in shingles.items()
            }
        )

    windows = [
        weigh_shingles(doc_words[start : start + len(item_words)])
        for start in range(max(len(doc_words) - len(item_words), 0) + 1)
    ]
    return max(
        (window & weigh_shingles(item_words)).total()
        / max((window | weigh_shingles(item_words)).total(), 1)
        for window in windows
    )


def test_simhash_sets_bits_by_majority_vote():
    hashes = np.array([0b0111, 0b0101, 0b1001 | 1 << 63, 1 << 63], np.uint64)
    assert simhashes(hashes, np.array([0, 1, 2]), np.array([3, 4, 2])).tolist() == [
        0b0101,
        1 | 1 << 63,
        0,
    ]


@pytest.mark.parametrize("radius", [0, 3, 10, 15, 19])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 400, np.uint64)
    queries = fingerprints ^ np.packbits(rng.random((400, 64)) < radius / 64).view(
        np.uint64
    )
    groups = np.arange(400) % 2
    expected = np.nonzero(
        (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (groups == 1)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, groups, radius).near(queries, 1)[:2], expected
    )


def test_max_radius_matches_brute_force(spark, configure):
    configure({BENCHMARK_BYTES: 500})
    passages = [
        apply_random_edits(text, seed, seed)
        for _, text in BENCHMARK_ITEMS[:4]
        for seed in range(9)
    ]
    texts = [
        f"{generate_text(n, n % 4 * 9)} {passage} {generate_text(-n, n % 3 * 9)}"
        for n, passage in enumerate(passages)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                BENCHMARK_ITEMS[3][1][:300],
                BENCHMARK_ITEMS[3][1][300:],
                *EDGE_CASE_TEXTS,
            ]
        ),
        (0, texts[0]),
        (None, texts[0]),
    ]
    matches_df = find_contamination(
        documents(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        MatchCriteria(radius=64),
    )
    pairs = [
        (doc_id, item_id, max_window_similarity(text, item))
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS
    ]
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "similarity"),
        [pair for pair in pairs if pair[2] >= 0.6],
    )


def test_default_radius_has_high_recall_on_edited_passages(spark):
    edited_items = [
        (item_id, item, apply_random_edits(item, seed, 1 + seed % (item_id // 6)))
        for item_id, item in BENCHMARK_ITEMS[:4]
        for seed in range(150)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 6)} {passage} {generate_text(-doc_id, 6)}")
        for doc_id, (*_, passage) in enumerate(edited_items)
    ]
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item, _) in zip(rows, edited_items)
        if max_window_similarity(text, item) >= 0.6
    }
    actual = {
        row[:2]
        for row in collect_tuples(
            find_contamination(
                documents(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
    }
    assert len(rows) / 2 < len(expected) < len(rows)
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_finds_truncated_and_block_edited_passages_meeting_threshold(spark):
    # Synthetic items, either truncated or with one block of words replaced.
    items, edited_items = [
        (item_id, generate_text(f"long {item_id}", 30 + item_id % 40))
        for item_id in range(100)
    ], []
    for item_id, item in items:
        tokens = item.split()
        prefix, block_size = " ".join(tokens[: round(0.78 * len(tokens))]), len(
            tokens
        ) // (5 + item_id % 3)
        rewritten = " ".join(
            [
                *tokens[: item_id % 20],
                generate_text(item_id, block_size),
                *tokens[item_id % 20 + block_size :],
            ]
        )
        edited_items += [
            (item_id, text)
            for text in (
                prefix,
                f"{prefix} {generate_text(item_id, 20)}",
                f"{generate_text(-item_id, 6)} {rewritten}",
            )
        ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(edited_items)]
    )
    pairs = [
        (doc_id, item_id, max_window_similarity(text, items[item_id][1]))
        for doc_id, (item_id, text) in enumerate(edited_items)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.6]
    relaxed_criteria = MatchCriteria(radius=23)
    matches_df = find_contamination(
        docs, create_benchmark_df(spark, items), relaxed_criteria
    )
    assert (
        len(edited_items) / 2 < matches_df.count() == len(expected) < len(edited_items)
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "similarity"), expected)
    assert drop_contaminated(
        docs, create_benchmark_df(spark, items), relaxed_criteria
    ).count() == len(edited_items) - len(expected)
    default_matches = {
        row[:2]
        for row in collect_tuples(
            find_contamination(docs, create_benchmark_df(spark, items))
        )
    }
    assert default_matches <= {pair[:2] for pair in expected} and len(
        default_matches
    ) >= 0.99 * len(expected)


def test_random_fingerprints_yield_almost_no_matches(monkeypatch):
    items = pa.table(
        {
            "item_id": range(200),
            "text": [generate_text(f"item {item_id}", 40) for item_id in range(200)],
        }
    )

    def count_matches():
        return sum(
            map(
                len,
                decontamination._BenchmarkIndex(items, MatchCriteria()).search(
                    items["text"].combine_chunks()
                ),
            )
        )

    assert count_matches() == 200
    random_integers = np.random.default_rng(1).integers
    monkeypatch.setattr(
        decontamination,
        "simhashes",
        lambda _, starts, ends: random_integers(0, 2**64, len(starts), np.uint64),
    )
    assert count_matches() <= 2


def test_drops_modified_benchmark_items_and_keeps_clean_documents(spark):
    item = BENCHMARK_ITEMS[3][1]
    contaminated_texts = [
        item,
        item.upper(),
        item.replace(" ", " | "),
        apply_random_edits(item, 1, 2),
        f"{generate_text(1, 20_000)}\n“{item}”",
    ]
    clean_rows = [(100 + seed, generate_text(seed, 300)) for seed in range(20)] + [
        (200, None),
        (None, item[:60]),
    ]
    docs = documents(spark, [*enumerate(contaminated_texts), *clean_rows])
    filtered_df = drop_contaminated(
        docs, create_benchmark_df(spark, [*BENCHMARK_ITEMS, (None, clean_rows[0][1])])
    )
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, "some words here")], [])]
)
def test_empty_documents_or_benchmark_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(
            documents(spark, rows), create_benchmark_df(spark, items)
        ).collect()
        == []
    )
