"""Detect benchmark questions in training texts, even with different numbers, names and units.

Both sides are split into token windows, hashed verbatim and as templates, and joined on the hash.
Matches at the same offset form an alignment. Its template windows count only if the slots are
consistent: names and units in the question must map one-to-one to those in the document. Numbers
may change freely, since equal numbers are often independent parameters.

A size-bounded Bloom filter discards nearly all document windows map-side, so the join input scales
with the amount of contamination rather than corpus size. Documents with identical matching windows
are then aligned only once, so an instruction shared by many items and many documents does not
produce a Cartesian product. Neither step introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from namesake.llm.batches import map_texts
from namesake.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_id,
    doc_key,
    text_or_empty,
    exclude_documents,
)
from namesake.llm.templates import NUMBER, WORD, Tokens
from namesake.plans.joins import balanced_join, stage_for_join
from namesake.plans.staging import StagedTable, materialize, stage

WINDOW_TOKENS = 8
# Shorter items are skipped because they are indistinguishable from common phrases.
MIN_ITEM_TOKENS = 5
# A document contains an item if it matches this many of the item's tokens, or this fraction.
MIN_MATCHED_TOKENS = 13
MIN_MATCHED_SHARE = 0.6

# A window sets two bits of one 64-bit word. The filter grows with the benchmark, up to 32 MiB.
_BLOOM_WORDS_PER_WINDOW = 8
_MAX_FILTER_ADDRESS_BITS = 22
_BLOOM_BIT_SHIFTS = (36, 30)
_WINDOWS_PER_BATCH = 50_000
# `position` counts the tokens that were hashed; `first`, `last` and `n_tokens` count verbatim ones.
_WINDOWS_SCHEMA = (
    "hash bigint, position int, first int, last int, n_tokens int, verbatim boolean, whole boolean,"
    " values array<bigint>, kinds array<tinyint>"
)


@dataclass(frozen=True)
class ContaminationMatches:
    """Benchmark items found in documents. Join the two tables on `evidence` to list every pair."""

    # Each `doc_key` with any matching window, and `evidence`, a digest of all those windows.
    documents: DataFrame
    # One row per `evidence` and matched item: `item_id`, `item_tokens`, `matched_tokens`, and
    # `reparameterised`, which is true if any slot has a different value.
    items: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
    min_share: float = MIN_MATCHED_SHARE,
) -> ContaminationMatches:
    """Find all benchmark items contained in each document.

    `benchmark` has `item_id` and `text`. Items are deduplicated by text, keeping the smallest id.
    Items shorter than `window_size` are matched in full.
    """
    items = benchmark.groupBy(text_or_empty()).agg(F.min("item_id").alias("doc_id"))
    widths = range(min(MIN_ITEM_TOKENS, window_size), window_size + 1)
    width = size("values")
    item_windows = stage(
        _extract_windows(items, widths).filter((width == window_size) | col("whole")),
        widths=collect_set(width),
    )
    doc_windows = _extract_windows(
        docs, item_windows.measures["widths"], _build_bloom_filter(item_windows)
    )
    hashes = stage(item_windows.frame.select("hash").distinct())
    matched_windows = materialize(
        _with_evidence_digest(
            balanced_join(stage_for_join(doc_windows, hashes), hashes, "hash", "semi")
        )
    )
    item_windows = item_windows.select("hash", struct("*").alias("item"))
    matches = balanced_join(
        matched_windows.drop("doc_key").distinct(), item_windows, "hash"
    )

    # Pair the item's value with the document's value for each slot in a window.
    slots = F.filter(
        arrays_zip(
            col("item.kinds").alias("kind"),
            col("item.values").alias("was"),
            col("values").alias("now"),
        ),
        lambda slot: slot.kind != WORD,
    )
    alignments = matches.groupBy(
        "evidence",
        col("item.doc_key").alias("item_key"),
        col("item.n_tokens").alias("item_tokens"),
        "verbatim",
        (col("position") - col("item.position")).alias("shift"),
    ).agg(
        _union_arrays(slots).alias("slots"),
        _union_arrays(sequence("item.first", "item.last")).alias("covered"),
    )

    required_tokens = least(lit(min_tokens), ceil(min_share * col("item_tokens")))
    matched_items = (
        alignments.filter(
            _is_one_to_one(F.filter("slots", lambda slot: slot.kind != NUMBER))
        )
        .withColumn("changed", exists("slots", lambda slot: slot.was != slot.now))
        .withColumn("token", explode("covered"))
        .groupBy("evidence", "item_key", "item_tokens")
        .agg(
            count_distinct("token").alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= required_tokens)
        .withColumn("item_key", col("item_key.doc_id"))
        .withColumnRenamed("item_key", "item_id")
    )
    return ContaminationMatches(
        matched_windows.select("doc_key", "evidence").distinct(), matched_items
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` and longest `find_contamination` match.

    Texts are searched in full. Null or empty texts are clean. Null items and items with fewer than
    `MIN_ITEM_TOKENS` tokens never match. Ties on match length are broken by the smallest `item_id`.
    Rows with a null or duplicate id are each evaluated on their own text, other columns are
    ignored, and either table may be empty.
    """
    match_details = struct(
        "item_id", "matched_tokens", "item_tokens", "reparameterised"
    )
    matches = find_contamination(docs, benchmark)
    summaries = matches.items.groupBy("evidence").agg(
        count("*").alias("n_items"),
        min_by(match_details, struct(-col("matched_tokens"), match_details)).alias(
            "longest"
        ),
    )
    flagged = balanced_join(matches.documents, summaries, "evidence").drop("evidence")
    return balanced_join(
        docs.select(doc_id(), doc_key()), flagged, "doc_key", "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "longest.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, keeping all columns."""
    matches = find_contamination(docs, benchmark)
    contaminated_digests = matches.items.select("evidence").distinct()
    contaminated_docs = balanced_join(
        matches.documents, contaminated_digests, "evidence", "semi"
    )
    return exclude_documents(docs, contaminated_docs.select("doc_key"))


def _with_evidence_digest(windows: DataFrame) -> DataFrame:
    """Make positions relative to a document's first window and add a 128-bit digest of its windows.

    Rows are deduplicated first, so no group has more windows than a single text.
    """
    fields = ("verbatim", "position", "hash", "values")
    by_doc = Window.partitionBy("doc_key")
    verbatim = col("verbatim")

    def min_position(condition: Column) -> Column:
        return F.min(when(condition, col("position"))).over(by_doc)

    def digest(seed: int) -> Column:
        return bit_xor(xxhash64(lit(seed), *fields)).over(by_doc)

    origin = when(verbatim, min_position(verbatim)).otherwise(min_position(~verbatim))
    return (
        windows.select("doc_key", *fields)
        .distinct()
        .withColumn("position", col("position") - origin)
        .withColumn("evidence", struct(digest(0).alias("high"), digest(1).alias("low")))
    )


def _union_arrays(arrays: Column) -> Column:
    """Collect the distinct elements of an alignment's arrays. The item's length bounds the size."""
    return array_distinct(flatten(collect_list(arrays)))


def _is_one_to_one(slots: Column) -> Column:
    n_old, n_new = (size(array_distinct(slots[side])) for side in ("was", "now"))
    n_pairs = size(array_distinct(arrays_zip(slots["was"], slots["now"])))
    return (n_old == n_pairs) & (n_new == n_pairs)


def _build_bloom_filter(windows: StagedTable) -> np.ndarray:
    target_words = _BLOOM_WORDS_PER_WINDOW * (windows.n_rows + 1)
    address_bits = min(target_words.bit_length(), _MAX_FILTER_ADDRESS_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {s}) & 63))" for s in _BLOOM_BIT_SHIFTS
    )
    address = shiftrightunsigned("hash", 64 - address_bits).alias("address")
    nonzero_words = (
        windows.frame.groupBy(address)
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(1 << address_bits, np.int64)
    words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    address_bits = (len(bloom_filter) - 1).bit_length()
    words = bloom_filter[(hashes >> (64 - address_bits)).view(np.int64)]
    first_probe, second_probe = (
        words >> ((hashes >> shift) & 63) for shift in _BLOOM_BIT_SHIFTS
    )
    return (first_probe & second_probe & 1).astype(bool)


def _extract_windows(
    docs: DataFrame, widths: Collection[int], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract the token windows of each text, optionally prefiltered by `bloom_filter`."""

    def extract_from_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        verbatim = Tokens.of(batch["text"])
        for tokens in (verbatim, verbatim.as_templates()):
            for width, hashes, starts in tokens.windows(widths):
                if bloom_filter is not None:
                    is_candidate = _might_contain(bloom_filter, hashes)
                    hashes = hashes[is_candidate]
                    starts = starts[is_candidate]
                for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                    batch_slice = slice(offset, offset + _WINDOWS_PER_BATCH)
                    yield _rows(
                        batch, tokens, width, hashes[batch_slice], starts[batch_slice]
                    )

    return map_texts(
        docs.select(doc_key(), text_or_empty()),
        extract_from_batch,
        f"{DOC_KEY_SCHEMA}, {_WINDOWS_SCHEMA}",
    )


def _rows(
    batch: pa.RecordBatch,
    tokens: Tokens,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    text_starts = tokens.offsets[text_indices]
    text_ends = tokens.offsets[text_indices + 1]
    origin = tokens.origins[text_starts]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "doc_key": batch["doc_key"].take(text_indices),
            "hash": hashes.view(np.int64),
            "position": (starts - text_starts).astype(np.int32),
            "first": (tokens.origins[starts] - origin).astype(np.int32),
            "last": (tokens.origins[starts + width] - 1 - origin).astype(np.int32),
            "n_tokens": (tokens.origins[text_ends] - origin).astype(np.int32),
            "verbatim": np.full(len(starts), tokens.verbatim),
            "whole": text_ends - text_starts == width,
            "values": pa.ListArray.from_arrays(
                offsets, tokens.values[token_indices].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
        }
    )
