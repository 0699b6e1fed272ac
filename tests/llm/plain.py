"""Naive reference implementations used to verify the operators."""

import re
from collections import Counter

from xxhash import xxh64_intdigest

from tests.llm.corpora import WORD_PATTERN


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints: set[int]) -> list[set[int]]:
    """Return the connected components of unsigned fingerprints, linking pairs within Hamming distance 4."""
    components = []
    for bits in fingerprints:
        adjacent = [
            component
            for component in components
            if any((bits ^ other).bit_count() <= 4 for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{bits}.union(*adjacent)]
    return components


def reference_statistics(text: str) -> dict[str, int]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }
