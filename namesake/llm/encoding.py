"""Batch-encode texts with a public tokenizer, matching its library's output exactly.

Texts are split at safe boundaries that no token can span. The library receives evenly sized
batches of short segments instead of long texts, and a cache avoids re-encoding common segments.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from namesake.llm.batches import (
    balanced_slices,
    lengths_to_offsets,
    segment_sums,
    from_utf8_buffers,
    to_utf8_buffers,
)

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
# Bytes of text per tokenizer call. The results take about 100 times as much memory.
BYTES_PER_CALL = 32 * 1024
# Size limit for each worker's cache of segments and token ids.
MAX_REMEMBERED_BYTES = 32 * 1024 * 1024

Encode = Callable[[list[str]], list[list[int]]]

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Synthetic texts used to detect how a tokenizer handles word boundaries.
_PROBE_TEXTS = (
    "One of the best in the world, as it is: 1 000 000 of them don't  know.\nNew line \n\nend ",
    "  def f(x):\r\n    return x + 1 \t# <|endoftext|> <s> é ́e   b ▁ ▁c 日本 語\n",
)


@dataclass(frozen=True)
class SplitBoundary:
    """A rule for splitting at `separators` that follow a visible character and do not end the text.

    The separator is `dropped` if the tokenizer ignores it or prepends it to every text itself;
    otherwise it starts the next segment.
    """

    separators: bytes
    dropped: bool

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all segments and the offsets delimiting each text's segments."""
        content, offsets = to_utf8_buffers(texts)
        is_start = np.zeros(len(content) + 1, bool)
        is_start[offsets] = True
        separators = np.frombuffer(self.separators, np.uint8)
        splits = np.flatnonzero(np.isin(content, separators, kind="sort"))
        splits = splits[
            ~is_start[splits]
            & ~is_start[splits + 1]
            & _follows_non_whitespace(content, splits)
        ]
        is_start[splits] = True
        bounds = np.flatnonzero(is_start)
        text_offsets = np.searchsorted(bounds, offsets)
        if self.dropped:
            keep_mask = np.ones(len(is_start), bool)
            keep_mask[splits] = False
            content = content[keep_mask[:-1]]
            bounds = bounds - lengths_to_offsets(~keep_mask[bounds[:-1]])
        return from_utf8_buffers(content, bounds), text_offsets


# Tried in order: whitespace is ignored; words include a leading space, which is implied at the
# start of a text; words include a leading space; no split is safe.
_SPLIT_BOUNDARIES = (
    SplitBoundary(b" \n", dropped=True),
    SplitBoundary(b" ", dropped=True),
    SplitBoundary(b" ", dropped=False),
    SplitBoundary(b"", dropped=False),
)


class BatchEncoder:
    """Encodes texts segment by segment, at the finest boundary that the tokenizer respects."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self.boundary = next(rule for rule in _SPLIT_BOUNDARIES if self._respects(rule))
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materializing its token ids."""
        token_ids, codes, text_offsets = self._look_up(texts)
        return segment_sums(
            token_ids.value_lengths().to_numpy().astype(np.int64)[codes], text_offsets
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        token_ids, codes, text_offsets = self._look_up(texts)
        ordered_ids = token_ids.take(codes)
        return ordered_ids.flatten().to_numpy(), ordered_ids.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _respects(self, boundary: SplitBoundary) -> bool:
        segments, _ = boundary.split(pa.array(_PROBE_TEXTS))
        return sum(self._encode(segments.to_pylist()), []) == sum(
            self._encode(list(_PROBE_TEXTS)), []
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct segment, each segment's index into them, and text offsets."""
        segments, text_offsets = self.boundary.split(texts)
        encoded = pc.dictionary_encode(segments)
        cache_indices = self._remember(encoded.dictionary)
        token_ids = self._ids.take(cache_indices)
        while self._segments.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since common segments tend to be seen first.
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        return token_ids, encoded.indices.to_numpy(), text_offsets

    def _remember(self, distinct_segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return each segment's cache index."""
        input_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(uncached))
        batch_slices = balanced_slices(
            pc.binary_length(uncached).to_numpy(), BYTES_PER_CALL
        )
        new_ids = [
            pa.array(self._encode(uncached[s].to_pylist()), _TOKEN_IDS_TYPE)
            for s in batch_slices
        ]
        self._segments, self._ids = (
            pa.concat_arrays([self._segments, uncached]),
            pa.concat_arrays([self._ids, *new_ids]),
        )
        return cache_indices


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], BatchEncoder]:
    """Broadcast a tokenizer file and return a function that executors call to get their encoder.

    A `.json` file is loaded with `tokenizers` and a `.model` file with `sentencepiece`. The file
    only needs to exist on the driver. Each Python worker reuses its encoder across tasks.
    """
    file = Path(path)
    if file.suffix not in _LOADERS:
        raise ValueError(f"A tokenizer file ends in .json or .model: {path}")
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"A tokenizer file has at most {MAX_TOKENIZER_BYTES} bytes: {path}"
        )
    load = _LOADERS[file.suffix]
    broadcast_state = spark.sparkContext.broadcast({"file": file.read_bytes()})

    def get_encoder() -> BatchEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = BatchEncoder(load(state["file"]))
        return state["encoder"]

    return get_encoder


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _follows_non_whitespace(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions whose preceding character is definitely not whitespace or a space marker.

    All non-ASCII whitespace and space markers start with the byte C2, E1, E2 or E3.
    """
    last, second_last, third_last = (
        content.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    maybe_whitespace = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return (last > 0x20) & ((last < 0x80) | ~maybe_whitespace)


def _load_tokenizers(file: bytes) -> Encode:
    from tokenizers import Tokenizer

    # Disable parallelism because each Spark task has only one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece(file: bytes) -> Encode:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=file)
    return lambda texts: processor.encode(texts, num_threads=1)


_LOADERS = {".json": _load_tokenizers, ".model": _load_sentencepiece}
