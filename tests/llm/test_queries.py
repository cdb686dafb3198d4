"""Test the named queries on the sample data and on synthetic documents."""

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, generate_text, make_corpus_with_duplicates
from tests.llm.test_jaccard import expected_groups
from tests.llm.test_repeats import expected_rows
from tests.support import assert_matches_sql, assert_rows_equal, collect_tuples
from tripgrid.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
        (queries.repeated_passages_report, queries.REPEATED_PASSAGES_REPORT_SQL),
    ],
    ids=["vectors", "archives", "passages"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    data_dir = str(sample_data / "sf0.01")
    assert (
        assert_matches_sql(
            query(spark, data_dir),
            statement,
            data_dir,
            ("documents", "embeddings", "pages"),
        )
        > 0
    )


def test_reports_all_quoted_benchmark_items(spark, sample_data):
    docs, items = (
        pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    quoted_pairs = {
        (doc["doc_id"], item["item_id"])
        for doc in docs.to_pylist()
        for item in items.to_pylist()
        if item["text"].casefold() in doc["text"].casefold()
    }
    reported_pairs = {
        row[:2]
        for row in queries.benchmark_leaks(spark, str(sample_data / "sf0.01")).collect()
    }
    assert set() < quoted_pairs <= reported_pairs and len(reported_pairs) <= 1.2 * len(
        quoted_pairs
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_recall_is_high_for_each_class(
    spark, sample_data, query, label, n_folds, fold
):
    scores = {
        row.doc_id: row for row in query(spark, str(sample_data / "sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, row in scores.items()
    )
    label_rows = pq.read_table(sample_data / "sf0.1" / "labels.parquet").to_pylist()
    for true_label in (0, 1):
        held_out_rows = [
            scores[row["doc_id"]]
            for row in label_rows
            if row[label] == true_label and scores[row["doc_id"]].held_out
        ]
        assert sum(row.predicted == true_label for row in held_out_rows) > 0.9 * len(
            held_out_rows
        )


@pytest.fixture(scope="module")
def repetitive_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("repetitive")
    pq.write_table(
        documents(spark, make_corpus_with_duplicates()).toArrow(),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def test_repeated_bytes_report_matches_brute_force(spark, repetitive_folder):
    deduplicated_rows = expected_rows(
        make_corpus_with_duplicates(),
        lambda text: (text or "").encode(),
        bytes,
        100,
        within_document=True,
    )
    assert_rows_equal(
        queries.repeated_bytes_report(spark, repetitive_folder),
        [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in deduplicated_rows
        ],
    )


def test_near_duplicate_components_match_brute_force(spark, repetitive_folder):
    expected = [
        row[:3] for row in expected_groups(make_corpus_with_duplicates(), 3, "0.9")
    ]
    assert_rows_equal(
        queries.near_duplicate_components(spark, repetitive_folder), expected
    )


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_flipping_held_out_labels_does_not_change_scores(
    spark, tmp_path_factory, query, n_folds, fold
):
    def compute_scores(flipped):
        # Every third document contains a synthetic insult.
        data_dir = tmp_path_factory.mktemp("labels")
        doc_ids = range(90)
        labels = [
            int(
                (doc_id % 3 == 0)
                ^ (flipped and zlib.crc32(b"%d" % doc_id) % n_folds == fold)
            )
            for doc_id in doc_ids
        ]
        texts = [
            generate_text(doc_id, 40) + " IDIOT!" * (5 * (doc_id % 3 == 0))
            for doc_id in doc_ids
        ]
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": texts}), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": doc_ids, "quality": labels, "toxic": labels}),
            data_dir / "labels.parquet",
        )
        return query(spark, str(data_dir))

    baseline = collect_tuples(compute_scores(flipped=False))
    assert {predicted for *_, predicted in baseline} == {0, 1}
    assert_rows_equal(compute_scores(flipped=True), baseline)
