"""Predefined queries, each applying one operator to the full `documents` table in a directory.

They return one flat row per document or chunk. Call the operators directly to get the underlying
spans, token ids, models and indexes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from namesake.llm.corpus import is_held_out, read_corpus_table
from namesake.llm.decontamination import flag_contaminated
from namesake.llm.encoding import resolve_tokenizer_path
from namesake.llm.exact_dedup import DigestIndex, find_duplicates
from namesake.llm.expressions import format_spans
from namesake.llm.language_id import identify_languages, train_language_model
from namesake.llm.license_templates import PROSE, UNKNOWN
from namesake.llm.licenses import scan_licenses
from namesake.llm.packing import tokenize_and_chunk, compute_group_count, pack_chunks
from namesake.llm.pii import detect_pii
from namesake.llm.pii_labelers import CERTAIN_KINDS
from namesake.llm.secret_scan import RULES, scan_secrets
from namesake.llm.simhash import find_near_duplicates
from namesake.llm.token_counts import count_tokens
from namesake.llm.toxicity import score_toxicity, train_toxicity_model
from namesake.plans.staging import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the `certain` ones."""
    detections = detect_pii(_read_documents(spark, data_dir))
    return _summarize_spans(detections, "certain", CERTAIN_KINDS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    docs = _read_documents(spark, data_dir)
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, compute_group_count(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the older and newer halves of the corpus and return each text's canonical document."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    return find_duplicates(_read_documents(spark, data_dir), index, loads=2).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most probable licence, preferring known families, or `none`."""
    best_notice = array_max(
        transform(
            "notices",
            lambda n: struct(n.family != UNKNOWN, n.probability, n.alias("notice")),
        )
    ).notice
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(best_notice.family, lit(PROSE)).alias("license"),
        best_notice.probability.alias("probability"),
        best_notice.similarity.alias("template_similarity"),
        best_notice.paragraph.alias("paragraph"),
        _array_size(col("notices")).alias("n_notices"),
        array_join(sort_array(array_distinct("notices.family")), ",").alias("families"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches."""
    return _summarize_spans(
        scan_secrets(_read_documents(spark, data_dir)), "by_rule", RULES
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        is_held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(items: Column) -> Column:
    return size(items).cast("bigint")


def _summarize_spans(
    detections: DataFrame, flag_field: str, kinds: Iterable[str]
) -> DataFrame:
    flagged_spans = F.filter("spans", lambda span: span[flag_field])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(flagged_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(flagged_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
