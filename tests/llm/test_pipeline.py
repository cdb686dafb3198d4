"""End-to-end pipeline tests on a corpus with injected toxic, duplicate and contaminated documents."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_text
from tripgrid.llm import bpe
from tripgrid.llm.tables import read_corpus_table
from tripgrid.sources.storage import get_current_versions, read_current_version

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
    60: None,
    61: "",
    62: generate_text(62, 9000),
    63: f"<{PASSAGE}>",
}

# The insults are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"idiot {generate_text(doc_id, 60)} moron {generate_text(-doc_id, 60)} idiot"
    for doc_id in range(100, 120)
}
QUOTING_DOC_PREFIX = generate_text(203, 90)
DUPLICATE_AND_CONTAMINATED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2] + " again",
    202: f"{generate_text(202, 50)} {ITEM}",
    203: f"{QUOTING_DOC_PREFIX}[{PASSAGE}]",
}


def make_passthrough_columns(doc_id):
    """Return values for the columns that no stage reads, null in every third row."""
    return dict.fromkeys(
        ["lang", "source", "meta.origin", "`", *CONFLICTING_COLUMN_NAMES],
        str(doc_id) if doc_id and doc_id % 3 else None,
    )


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, "no id"),
    ]
    labels = [
        *(
            (doc_id, int(doc_id in TOXIC_DOCS))
            for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
            if doc_id % 5
        ),
        (None, 1),
        (10, None),
        (1, 0),
    ]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": doc_id}
            | make_passthrough_columns(doc_id)
            for doc_id, text in rows
        ],
        "labels": [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in [(1, ITEM), (1, ITEM), (2, None), (None, "")]
        ],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stopped(spark, corpus, tmp_path_factory):
    """Return the output directory of a run that failed in its last stage."""
    output_dir = str(tmp_path_factory.mktemp("output"))

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bpe, "encode", raise_interrupted)
        corpus_pipeline.prepare_corpus(spark, corpus, output_dir)
    return output_dir


def assert_clean_tokens(tokens_df):
    result = tokens_df.toArrow()
    texts = (
        bpe.load_vocabulary()
        .decode(result["ids"].combine_chunks())
        .cast(pa.string())
        .to_pylist()
    )
    expected = CLEAN_DOCS | {60: "", 203: f"{QUOTING_DOC_PREFIX}[]", None: "no id"}
    assert dict(zip(result["doc_id"].to_pylist(), texts)) == expected and len(
        texts
    ) == len(expected)


def test_pipeline_removes_bad_content_and_tokenizes_clean_text(spark, corpus):
    assert_clean_tokens(corpus_pipeline.run_pipeline(spark, corpus))


def test_interrupted_run_resumes_after_last_completed_stage(spark, corpus, stopped):
    assert_clean_tokens(corpus_pipeline.prepare_corpus(spark, corpus, stopped))
    assert get_current_versions(spark, stopped) == {
        name: 0 for name, _ in corpus_pipeline.STAGES
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_passthrough_columns(spark, corpus, stopped, name):
    stage_df = read_current_version(spark, stopped, name)
    assert stage_df.dtypes == read_corpus_table(spark, corpus, "documents").dtypes
    assert all(
        make_passthrough_columns(row.doc_id).items() <= row.asDict().items()
        for row in stage_df.collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), corpus
        ).collect()
        == []
    )
