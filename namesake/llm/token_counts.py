"""Exact token counts for budgeting training runs and finding texts that exceed a context window."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from namesake.llm.batches import map_texts
from namesake.llm.corpus import doc_id, text_or_empty
from namesake.llm.encoding import broadcast_encoder


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, in one pass with no shuffle.

    Counts match the tokenizer library's, without BOS/EOS tokens, truncation or padding. Texts are
    encoded in batches of similar byte size, long texts are split into segments, and only lengths
    are returned from Python. Null or empty texts have zero bytes and tokens. Rows with null or
    duplicate IDs are counted normally and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": get_encoder().lengths(batch["text"]),
            }
        )

    texts = docs.select(doc_id(), text_or_empty())
    return map_texts(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
