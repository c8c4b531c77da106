"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory, from which
it may read ``labels`` or ``benchmark``. All but the last preserve the input columns, including any
extra ones. No stage drops a row because of a null, and empty input produces empty output.
Every stage processes texts without truncation and treats null text as an empty string.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from bankspark.llm.decontamination import drop_contaminated
from bankspark.llm.frames import read_table, materialize_and_clean_up
from bankspark.llm.packing import assemble_sequences, split_documents, pack_pieces
from bankspark.llm.queries import PACKING_TOKENIZER, train_toxicity_model
from bankspark.llm.sanitisation import sanitise_documents
from bankspark.llm.simhash import drop_near_duplicates
from bankspark.llm.toxicity import drop_toxic
from bankspark.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, and drop documents that score 0.7 or more.

    Duplicates get the same outcome. Without labels, nothing is dropped. One toxic sentence is enough
    to drop a document of any length.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID in each cluster (only one if IDs tie).

    Exact duplicates share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    One match is enough to drop a document of any length. Duplicates get the same outcome.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and other texts are unchanged."""
    return sanitise_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum, and its sequence and offset.

    Texts that exceed the sequence length are split into pieces. Equal-length pieces are ordered by ID hash.
    """
    return pack_pieces(
        split_documents(docs, PACKING_TOKENIZER).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument(
        "source",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.source), pad_powers_of_two=False
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
