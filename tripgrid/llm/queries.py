"""Named queries over the corpus tables in a data directory. Each applies one operator to a whole table.

Texts and token lists are reported as digests to keep results small and comparable between runs.
Queries that can be expressed in SQL are followed by a DuckDB reference query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm import bpe
from tripgrid.llm.decontamination import find_contamination
from tripgrid.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from tripgrid.llm.jaccard import find_near_duplicate_groups
from tripgrid.llm.licenses import scan_licenses
from tripgrid.llm.quality import score_quality
from tripgrid.llm.substring_dedup import repeated_passages
from tripgrid.llm.suffix_dedup import repeated_byte_spans
from tripgrid.llm.tables import read_corpus_table, settle
from tripgrid.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tripgrid.llm.url_filter import classify_urls
from tripgrid.llm.vector_search import build_index, quantize_vectors, search_top_k
from tripgrid.llm.warc import read_archives, write_archives
from tripgrid.sources.storage import new_work_folder

QUALITY_THRESHOLD = 0.3

# Allow and block rules for crawled pages, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# License notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")

_N_REMOVED_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A fifth of the documents are held out from training."""
    held_out = _is_in_fold(0, n_folds=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return _select_predictions(
        score_quality(read_corpus_table(spark, data_dir, "documents"), labels),
        held_out,
        QUALITY_THRESHOLD,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded bytes."""
    vocabulary = bpe.load_vocabulary()
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.add_round_trip_digests(encoded, vocabulary, keep_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by quantized inner product for each embedding whose id is divisible by 100."""
    vectors = settle(quantize_vectors(read_corpus_table(spark, data_dir, "embeddings")))
    return search_top_k(build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the position and similarity of the match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to a new folder on shared storage, then read back each record's metadata."""
    folder = new_work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referred AS (
    SELECT *, nullif(if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), NULL), page_id) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred"""


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 100-byte substrings that also start earlier, and hash the remaining bytes."""
    return repeated_byte_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.expr(_N_REMOVED_EXPR),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its near-duplicate group at a Jaccard threshold of 0.9."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages found in earlier documents, and hash the remaining words."""
    passages = repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return passages.select(
        "doc_id",
        "n_words",
        F.expr(_N_REMOVED_EXPR),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_REPORT_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, n_folds=4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        docs.select("doc_id", model.score(F.col("text")).alias("score")),
        held_out,
        TOXICITY_THRESHOLD,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to its host's position in the link graph."""
    rules = spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        rules.toDF("verdict", "host", "path"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `BASE_PHRASES` positions and labels, all its license labels, and its reuse score."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of the five standard filters removes at each step of all 120 permutations."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    audit = audit_filters(
        evaluate_standard_filters(docs, labels), STANDARD_FILTERS, ["good", "toxic"]
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step) WHERE len(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 100, 'A', ''), if(100 * list_unique(words) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * len(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
outcomes AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') = failed AS present
    FROM judged, steps),
counts AS (
    SELECT part, filter_order, step, letter, count(*) FILTER (present AND NOT fails) AS kept,
           count(*) FILTER (present AND fails) AS removed, count(*) FILTER (fails AND NOT present) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails, count(*) FILTER (present AND fails AND good) AS good_lost,
           count(*) FILTER (present AND fails AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts"""


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
