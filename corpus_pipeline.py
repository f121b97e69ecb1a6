"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last only filter rows and preserve every column, including extra ones. Null
text is treated as empty, long text is never truncated, null ids sort last, and empty input
produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from namesake.llm.corpus import read_corpus_table
from namesake.llm.decontamination import drop_contaminated
from namesake.llm.encoding import resolve_tokenizer_path
from namesake.llm.exact_dedup import DigestIndex, deduplicate_documents
from namesake.llm.language_id import drop_rejected, train_language_model
from namesake.llm.packing import tokenize_and_chunk, compute_group_count, pack_chunks
from namesake.llm.queries import PACKING_TOKENIZER
from namesake.llm.simhash import drop_near_copies
from namesake.plans.staging import new_scratch_path, scratch_scope
from namesake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or whose language a model trained on `docs` cannot identify.

    Rows with a null `lang` and duplicate rows add nothing to training but are still classified.
    If every `lang` is null, only documents with no letters are dropped.
    """
    return drop_rejected(docs, train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id.

    Exactly one row is kept among ties or identical rows. All empty texts count as duplicates.
    """
    return deduplicate_documents(
        docs, DigestIndex(spark, new_scratch_path(spark, "digests"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints.

    Exactly one row is kept among ties or identical rows. All texts with no words form one cluster.
    """
    return drop_near_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item, verbatim or with different parameters.

    Rows are checked independently, so empty texts are kept and duplicates get the same outcome.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum, sequence id and offset.

    Empty text yields one chunk holding only the end token, and duplicate rows are each packed.
    Chunks of equal length are placed in id order.
    """
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks, compute_group_count(docs)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of `documents` and `benchmark`"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
