"""Turn raw documents into training tokens: drop toxic ones, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory, which also contains `labels` and
`benchmark`. All stages except the last preserve the input columns, so extra columns pass through unchanged.
Empty input produces empty output. Very long texts are never truncated: toxicity filtering and encoding process them
in chunks, while the other stages load each text into a single task, using tens of times its size in memory.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm import bpe
from tripgrid.llm.decontamination import drop_contaminated
from tripgrid.llm.jaccard import drop_near_duplicates
from tripgrid.llm.suffix_dedup import remove_repeated_bytes
from tripgrid.llm.tables import read_corpus_table
from tripgrid.llm.toxicity import drop_toxic, fit_toxicity
from tripgrid.session import build_session
from tripgrid.sources.storage import (
    table_exists,
    new_work_folder,
    read_current_version,
    write_table,
)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents. Null text is treated as empty."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Duplicate rows are kept once. Rows with no words or a null id never match and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and recompute `n_chars`.

    All rows are retained, even if their text becomes empty. Text is unchanged in rows with a null text or id.
    """
    return remove_repeated_bytes(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Matching uses only the text; null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, and digests of the ids and decoded text. Null text yields no tokens."""
    vocabulary = bpe.load_vocabulary()
    return bpe.add_round_trip_digests(bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", reject_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to `output_dir` as a Parquet table and read back.

    Rerunning with the same `output_dir` resumes after the last completed stage; use a new directory for new data.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    remaining_stages = STAGES
    for n_completed, (name, _) in enumerate(STAGES, 1):
        if table_exists(spark, output_dir, name):
            docs = read_current_version(spark, output_dir, name)
            remaining_stages = STAGES[n_completed:]
    for name, stage in remaining_stages:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing their outputs to a new directory on shared storage."""
    return prepare_corpus(spark, sf_dir, new_work_folder(spark, "corpus"))


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for one table per stage; a stopped run resumes from it"
    )
    args = parser.parse_args()
    prepare_corpus(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
