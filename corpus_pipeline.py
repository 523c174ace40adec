"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input schema, including any extra columns. Each stage's
output is materialized as Parquet, so executor loss never causes an earlier stage to be recomputed.

Null and empty texts are treated as non-toxic, are near duplicates of each other, have a word count
of zero, and encode to no tokens. Texts are never truncated. The second stage also removes exact
duplicate rows, a null source is treated as a separate source, and empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import jobs
from tillhouse.llm.byte_bpe import encode_documents
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size, preserving document ids."""
    return jobs.build_weighted_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and return ``doc_id``, ``n_tokens`` and ``ids``."""
    return encode_documents(docs, jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANK_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized mix."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
