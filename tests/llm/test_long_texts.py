"""Test that multi-megabyte texts are not truncated, by placing the content under test at the end of each text."""

import os
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal
from tripgrid.llm import queries

LONG = generate_text("long", 350_000)
OTHER = generate_text("other", 350_000)
ITEM = generate_text("item", 30)
LONG_TEXT_SUFFIX = LONG[LONG.index(" ", len(LONG) - 900) + 1 :]

# The insults are synthetic test data.
SHORT_TEXTS = {
    doc_id: generate_text(doc_id, 80) + " idiot moron" * 3 * (doc_id % 2)
    for doc_id in range(10, 70)
}
TEXTS = {
    1: LONG,
    2: f"{LONG} again",
    3: f"{OTHER} {ITEM}",
    4: f"<<{LONG_TEXT_SUFFIX}",
    5: OTHER + " idiot moron" * 999,
    **SHORT_TEXTS,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long")
    tables = {
        "documents": {"doc_id": list(TEXTS), "text": list(TEXTS.values())},
        "labels": {
            "doc_id": list(SHORT_TEXTS),
            "quality": [1] * len(SHORT_TEXTS),
            "toxic": [doc_id % 2 for doc_id in SHORT_TEXTS],
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
        "pages": {
            "page_id": [1, 2],
            "url": ["http://a.net/", "http://b.com/de/"],
            "html": [page_html(), None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def page_html():
    return f'{LONG}<a href="http://b.com/">'


def test_long_text_gets_quality_score(spark, folder):
    assert queries.quality_scores(spark, folder).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(TEXTS)


def test_detects_benchmark_item_at_end_of_text(spark, folder):
    assert_rows_equal(
        queries.benchmark_leaks(spark, folder).select("doc_id", "first_word"),
        [(3, 350_000)],
    )


def test_long_repeated_passage_is_fully_removed(spark, folder):
    report_df = queries.repeated_passages_report(spark, folder).where(
        "doc_id IN (1, 2)"
    )
    assert_rows_equal(
        report_df.drop("kept_sha256"), [(1, 350_000, 0), (2, 350_001, 350_000)]
    )


def test_long_page_is_fully_archived_and_trailing_link_affects_verdict(spark, folder):
    record = queries.archive_round_trip(spark, folder).where("page_id = 1").first()
    assert (
        record.payload_bytes > 2_000_000
        and record.payload_digest == sha1(page_html().encode()).hexdigest()
    )
    assert_rows_equal(
        queries.url_verdicts(spark, folder).select("verdict"), [("block",)] * 2
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)
def test_no_pipeline_stage_truncates_long_texts(spark, folder):
    tokens = corpus_pipeline.run_pipeline(spark, folder).where("doc_id < 10").toArrow()
    texts = (
        corpus_pipeline.bpe.load_vocabulary()
        .decode(tokens["ids"].combine_chunks())
        .cast(pa.string())
    )
    assert dict(zip(tokens["doc_id"].to_pylist(), texts.to_pylist())) == {
        1: LONG,
        4: "<<",
    }
