"""Test suffix-array and FM-index deduplication against a brute-force sliding-window scan."""

from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, make_corpus_with_duplicates
from tests.support import assert_rows_equal, collect_tuples
from tripgrid.llm.arrays import lengths_to_offsets
from tripgrid.llm.fm_index import FMIndex, HuffmanWaveletTree
from tripgrid.llm.settings import BLOCK_ENTRIES, MAX_FAN_OUT, SHARD_BYTES
from tripgrid.llm.substring_dedup import repeated_passages
from tripgrid.llm.suffix_dedup import remove_repeated_bytes, repeated_byte_spans
from tripgrid.llm.suffix_sorting import sort_suffixes

# Low enough to trigger skew handling for hot and oversized anchors, and to route entries to their block in two shuffles.
SMALL_DEDUP_LIMITS = {BLOCK_ENTRIES: 1000, MAX_FAN_OUT: 4, SHARD_BYTES: 700}


def expected_repeat_masks(sequences, window_size, within_document):
    """Return a boolean mask per document ID marking the symbols covered by a previously seen window."""
    seen_windows, masks = set(), {}
    for doc_id, symbols in sorted(sequences.items()):
        masks[doc_id], doc_windows = [False] * len(symbols), set()
        for start in range(len(symbols) - window_size + 1):
            ngram = symbols[start : start + window_size]
            if ngram in seen_windows or within_document and ngram in doc_windows:
                masks[doc_id][start : start + window_size] = [True] * window_size
            doc_windows.add(ngram)
        seen_windows |= doc_windows
    return masks


def expected_rows(rows, tokenize, detokenize, window_size, within_document):
    masks = expected_repeat_masks(
        {doc_id: tokenize(text) for doc_id, text in rows if doc_id is not None},
        window_size,
        within_document,
    )
    for doc_id, text in rows:
        symbols = tokenize(text)
        mask = masks.get(doc_id, [False] * len(symbols))
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(mask)), mask.__getitem__)
            if is_repeated
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(symbols), spans, detokenize(
            [symbol for symbol, is_repeated in zip(symbols, mask) if not is_repeated]
        )


def as_bytes(text):
    return (text or "").encode()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 30, b"abc" * 11]), max_size=40
    ),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_the_given_depth(parts, depth):
    data = b"".join(parts)
    starts = sorted(
        range(len(data) - depth + 1), key=lambda start: data[start : start + depth]
    )
    keys = [data[start : start + depth] for start in starts]
    suffixes, ties = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(starts)), depth
    )
    assert suffixes.tolist() == starts
    assert ties.tolist() == [a == b for a, b in zip(keys, [None, *keys])]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=25), min_size=1, max_size=8
    )
)
def test_matching_statistics_equal_longest_match_in_earlier_documents(texts):
    ranks = np.arange(len(texts)) // 2
    strings = list(map(bytes, texts))
    expected = [
        sum(
            any(text[start:end] in other for other in strings[: 2 * rank])
            for end in range(start + 1, len(text) + 1)
        )
        for text, rank in zip(strings, ranks)
        for start in range(len(text))
    ]
    index_args = np.concatenate(texts), lengths_to_offsets(list(map(len, texts))), ranks
    assert FMIndex(*index_args).matching_statistics(*index_args).tolist() == expected


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(0, 2) | st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_counts_occurrences_and_matches_huffman_encoded_size(values):
    tree = HuffmanWaveletTree(np.array(values))
    alphabet = np.arange(max(values) + 1)
    for end in range(len(values) + 1):
        range_starts, range_ends = tree.descend(
            alphabet, np.array([[0], [end]]).repeat(len(alphabet), axis=1)
        )
        assert (range_ends - range_starts).tolist() == [
            values[:end].count(value) for value in alphabet
        ]
    weights = [values.count(value) for value in alphabet]
    n_bits = 0
    while len(weights) > 1:
        smallest, second_smallest, *rest = sorted(weights)
        weights = [smallest + second_smallest, *rest]
        n_bits = n_bits + smallest + second_smallest
    assert sum(level.n_bits for level in tree.levels) == n_bits


@pytest.mark.parametrize(("window", "limits"), [(100, SMALL_DEDUP_LIMITS), (9, {})])
def test_repeated_byte_spans_match_brute_force(spark, configure, window, limits):
    configure(limits)
    rows = make_corpus_with_duplicates()
    assert_rows_equal(
        repeated_byte_spans(documents(spark, rows), window),
        expected_rows(rows, as_bytes, bytes, window, True),
    )


@pytest.mark.parametrize(("window", "limits"), [(50, SMALL_DEDUP_LIMITS), (3, {})])
def test_repeated_passages_match_brute_force(spark, configure, window, limits):
    configure(limits)
    rows = make_corpus_with_duplicates()
    tokenize = lambda text: tuple(as_bytes(text).split())
    detokenize = lambda words: b" ".join(words).decode()
    assert_rows_equal(
        repeated_passages(documents(spark, rows), window),
        expected_rows(rows, tokenize, detokenize, window, False),
    )


def test_removal_preserves_utf8_boundaries_and_one_full_text_per_duplicate_id(spark):
    shared_text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    docs_df = documents(
        spark,
        [
            (1, f"é{shared_text}è"),
            (2, f"©{shared_text}ê"),
            (3, None),
            (4, f"x{other_text}"),
            (4, f"y{other_text}"),
        ],
    )
    deduplicated_df = remove_repeated_bytes(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = {row[1] for row in collect_tuples(deduplicated_df)}
    assert texts - {f"é{shared_text}è", "©ê", None} in (
        {f"x{other_text}", "y"},
        {"x", f"y{other_text}"},
    )
    assert len(texts) == 5


@pytest.mark.parametrize("operator", [repeated_byte_spans, repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_short_input_has_no_repeated_spans(spark, operator, rows):
    assert_rows_equal(
        operator(documents(spark, rows)).select("doc_id", "spans"),
        [(doc_id, []) for doc_id, _ in rows],
    )
