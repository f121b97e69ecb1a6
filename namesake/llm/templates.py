"""Convert texts to templates with typed slots for numbers, names and units, and hash their n-grams.

"Tom walks 3 km" and "Mary Lee walks 12.5 miles" share the template "NAME walks NUMBER UNIT".
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesake.llm.batches import HASH_MULTIPLIER, hash_strings, segment_ids, split_words

WORD, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time, money and more. The spelled-out ones also take a plural s.
UNIT_SYMBOLS = """
    mm cm m km ft feet inches mph mg g kg lb lbs oz ml l sec min hr usd eur kb mb gb""".split()
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    milligram gram kilogram ton pound ounce milliliter liter litre gallon quart pint cup second
    minute hour day week month year dollar cent euro yen rupee degree percent watt volt""".split()
# Words commonly capitalized at the start of a sentence, excluded from name detection.
SENTENCE_STARTERS = """
    after all an and as at before but by calculate compute did do does each every explain find for
    from given he her his how if in is it its let of on she so solve suppose that the their then
    there these they this to we what when where which while who why with write you""".split()


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts, lowercased and stripped of punctuation."""

    # The hash of each token's lowercased text, and its kind (plain word or slot type).
    values: np.ndarray
    kinds: np.ndarray
    # Per-text offsets into the token arrays.
    offsets: np.ndarray
    # Each token's start index in the verbatim tokens, followed by the last token's end index.
    origins: np.ndarray
    verbatim: bool = True

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts, tagging capitalized words as names.

        Adjacent numbers, as in 1,250.75, are merged into one token.
        """
        words = split_words(texts)
        lowercased = pc.utf8_lower(words.distinct)
        hashes = hash_strings(lowercased)
        kinds = _classify_tokens(words.distinct, lowercased)
        *collapsed, bounds = _collapse_runs(
            hashes[words.codes], kinds[words.codes], words.offsets, NUMBER
        )
        return cls(*collapsed, np.arange(len(bounds)))

    def as_templates(self) -> Tokens:
        """Convert to template tokens, collapsing each multi-word name into one slot.

        Verbatim tokens keep these words separate because capitalization may differ between texts.
        """
        return Tokens(
            *_collapse_runs(self.values, self.kinds, self.offsets, NAME), verbatim=False
        )

    def windows(
        self, widths: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (width, window hashes, start token indices) for each window width.

        Template windows must contain at least one slot and be at least half plain words.
        """
        is_slot = self.kinds != WORD
        token_hashes = self.values
        if not self.verbatim:
            token_hashes = np.where(is_slot, self.kinds.astype(np.uint64), token_hashes)
        n_remaining = self.offsets[1:][segment_ids(self.offsets)] - np.arange(
            len(token_hashes)
        )
        window_hashes = np.zeros(len(token_hashes), np.uint64)
        n_slots = np.zeros(len(token_hashes), np.int16)
        for width in range(1, min(max(widths, default=0), len(token_hashes)) + 1):
            n_windows = len(token_hashes) - (width - 1)
            window_hashes[:n_windows] += token_hashes[width - 1 :]
            window_hashes *= HASH_MULTIPLIER
            n_slots[:n_windows] += is_slot[width - 1 :]
            if width in widths:
                is_valid = self.verbatim or (n_slots > 0) & (2 * n_slots <= width)
                starts = np.flatnonzero((n_remaining >= width) & is_valid)
                yield width, window_hashes[starts], starts


def _collapse_runs(
    hashes: np.ndarray, kinds: np.ndarray, offsets: np.ndarray, kind: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive tokens of `kind` within each text.

    Returns the merged hashes, kinds and offsets, and the output tokens' boundaries in the input.
    """
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] != kind) | (kinds[:-1] != kind)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    merged_hashes = hashes[bounds[:-1]]
    tail_idx = np.flatnonzero(~is_boundary)
    run_idx = np.searchsorted(bounds, tail_idx) - 1
    np.add.at(
        merged_hashes,
        run_idx,
        hashes[tail_idx] * (2 * (tail_idx - bounds[run_idx]) + 1).view(np.uint64),
    )
    return merged_hashes, kinds[bounds[:-1]], np.searchsorted(bounds, offsets), bounds


def _classify_tokens(words: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(lowercased, pa.array(vocabulary)))

    first_chars = pc.utf8_slice_codeunits(words, 0, 1)
    is_number = is_in(NUMBER_WORDS) | _to_numpy_mask(pc.utf8_is_numeric(first_chars))
    is_unit = is_in([*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)])
    is_name = _to_numpy_mask(pc.utf8_is_title(words)) & (
        pc.utf8_length(words).to_numpy() > 1
    )
    kinds = np.select(
        [is_number, is_unit, is_name & ~is_in(SENTENCE_STARTERS)],
        [NUMBER, UNIT, NAME],
        WORD,
    )
    return kinds.astype(np.int8)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
