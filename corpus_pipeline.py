"""From raw documents to packed training sequences, by five operators of ``epilake.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. Each operator documents how it handles
nulls, empty and long texts, ties and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from epilake.llm import exact_dedup, packing, queries, secret_scan, simhash, toxicity
from epilake.session import build_session
from epilake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the labels table, then drop toxic documents."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts compare equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with verdict placeholders and recompute ``n_chars``. No rows are dropped."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into pieces and assign them to 2,048-token sequences."""
    return packing.assign_pieces_to_sequences(queries.build_training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents and labels"
    )
    parser.add_argument("output", help="new Parquet folder for the padded sequences")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.tables)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
