"""Corpus queries that apply each operator's production settings to a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from epilake.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    language_id,
    packing,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
)
from epilake.llm.tokens import DocumentEncoder
from epilake.sources.scratch import create_scratch_folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its exact-duplicate group's size and retained document."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    return simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each conversation to a valid role order and render it for training."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language from its context and a text model trained on the documents."""
    model = language_id.train_text_model(read_table(spark, folder, "documents"))
    return language_id.identify_languages(read_table(spark, folder, "pages"), model)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    pieces = build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return packing.assign_pieces_to_sequences(pieces.drop("ids"))


def piece_ids(spark: SparkSession, folder: str, tokenizer_dir: str = "") -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = _vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    return sentence_pieces.encode_documents(
        read_table(spark, folder, "documents"), model_path
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges and group, at a cosine similarity of 0.98 within its label."""
    return embedding_dedup.find_similar_vectors(
        read_table(spark, folder, "embeddings"), 0.98
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, build_toxicity_model(docs, folder))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write documents as binary token shards, then read back their metadata and checksums."""
    encoder = DocumentEncoder.from_file(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=2
    )
    output_folder = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), encoder, output_folder
    )
    return (
        token_files.read_token_files(spark, output_folder)
        .select("*", _checksum())
        .drop("ids")
    )


QUERIES = (
    exact_copies,
    near_copies,
    formatted_chats,
    page_languages,
    packed_pieces,
    piece_ids,
    similar_vectors,
    toxicity_scores,
    stored_tokens,
)


def build_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a classifier on ``docs`` using the labels in ``folder`` that are not held out."""
    labels = read_table(docs.sparkSession, folder, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(docs, labels)


def build_training_pieces(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize ``docs`` into pieces of at most 2,048 tokens, each with a checksum."""
    encoder = DocumentEncoder.from_file(
        _vocabulary_path(tokenizer_dir, "word_bpe_49k.json"), end_id=1
    )
    pieces = packing.split_into_pieces(docs, encoder)
    return pieces.select("doc_id", "start", "length", _checksum(), "doc_tokens", "ids")


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _vocabulary_path(tokenizer_dir: str, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
