"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import os
import random
import struct
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal
from tripgrid.llm import bpe
from tripgrid.llm.queries import token_round_trip

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\x1c",
    "\x85",
    "\xa0",
    "!",
    "42",
    "é",
    "中",
    "😀",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aeinst", max_size=200), max_size=5))
def test_merges_match_tiktoken(vocabulary, library, texts):
    pre_tokens = [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]
    ids = vocabulary.encode(pa.array(pre_tokens, pa.list_(pa.string())))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 23, "overlap": 11}])
def test_chunk_boundaries_do_not_change_token_ids(spark, vocabulary, library, sizes):
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_text(1, 12_000),
        " " * 300 + "x",
        "é" * 20,
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (7, texts[6]), (None, texts[7])]
    encoded_df = bpe.add_round_trip_digests(
        bpe.encode(documents(spark, rows), vocabulary, **sizes), vocabulary
    )

    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text_bytes).hexdigest(),
            ids,
            text_bytes,
        )

    assert_rows_equal(
        encoded_df.select("*", bpe.decode(F.col("ids"), vocabulary)),
        [build_expected_row(*row) for row in rows],
    )


def test_lists_with_unknown_ids_decode_to_null(vocabulary):
    id_lists = pa.array([None, [], [0, None], [-1], [10**6], [0]], pa.list_(pa.int32()))
    assert vocabulary.decode(id_lists).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"!",
    ]


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_matches_tiktoken(spark, library, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "".join(EDGE_CASE_FRAGMENTS),
                f"{generate_text(1, 2000)}\n" * 200,
            ]
        )
    )
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(token_round_trip(spark, str(tmp_path)), expected)
