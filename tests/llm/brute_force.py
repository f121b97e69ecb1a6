"""Brute-force reference implementations of the corpus operators, one text or pair at a time."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    terms = (int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def find_high_confidence_pii(text: str | None) -> list[Span]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_rule_based_secrets(text: str | None) -> list[Span]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def peak_entropy(text: str, window: int) -> float:
    def entropy(substring: str) -> float:
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    return max(
        (entropy(text[i : i + window]) for i in range(len(text) - window + 1)),
        default=0.0,
    )


def fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("".join(bits) or "0", 2)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicate_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, int]:
    nodes = set(fingerprints)
    edges = (
        p
        for p in combinations(nodes, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(nodes, edges)


def first_fit(sizes: Iterable[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin index and offset using first-fit bin packing."""
    bin_loads, placements = [], []
    for size in sizes:
        bin_idx = next(
            (i for i, load in enumerate(bin_loads) if load + size <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_idx == len(bin_loads))
        placements.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += size
    return placements


def whole_text_encoder(path: str) -> Callable[[str | None], list[int]]:
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
