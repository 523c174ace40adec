"""Jobs that run the operators with production settings on a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tillhouse.llm import toxicity
from tillhouse.llm.byte_bpe import decode_documents, encode_documents
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.mixing import DatasetMixture
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.token_ids import tokenize_documents
from tillhouse.storage.scratch import create_scratch_folder

NUM_SHARDS = 40
NUM_NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BYTE_BPE_RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def assign_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def find_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation with source weights 5, 2, 1 and a three-epoch cap."""
    return build_weighted_mix(read_table(spark, folder, "documents")).allocation()


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    rank_file = resolve_tokenizer_path(BYTE_BPE_RANK_FILE)
    return decode_documents(
        encode_documents(docs, rank_file, packed=True), rank_file
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = f"{create_scratch_folder(spark)}/tokens"
    tokens = tokenize_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOD_TOKEN_ID
    )
    write_token_files(tokens, output_path)
    stored_tokens = read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out a quarter for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), train_labels)


def build_weighted_mix(docs: DataFrame) -> DatasetMixture:
    return DatasetMixture(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
