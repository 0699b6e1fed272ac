"""Text statistics used by the quality rules and the quality classifier."""

import string
from collections import Counter
from itertools import islice
from operator import eq
from typing import NamedTuple

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_SPACES = string.whitespace.encode()
_DIGITS = string.digits.encode()
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
# UTF-8 continuation bytes. All other bytes start a code point.
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。！？")
_BULLETS = tuple(mark.encode() for mark in "-*•·")
_ELLIPSES = (b"...", "…".encode())


class TextStatistics(NamedTuple):
    """Document-level counts. Characters are counted as code points, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_top_word: int
    n_stutters: int
    n_letter_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    n_lines: int
    n_dup_line_words: int
    n_finished_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int


STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in TextStatistics._fields)


def measure(text: bytes) -> TextStatistics:
    """Compute statistics for UTF-8 text. All counts are 0 for empty text.

    ``n_dup_lines`` counts lines that duplicate an earlier line, ``n_top_word`` counts occurrences of the most frequent
    word, and ``n_stutters`` counts words identical to the previous word.
    """
    words = text.split()
    word_counts = Counter(words)
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    stripped_lines = [line.strip() for line in line_counts.elements()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - _count(text, _SPACES + _CONTINUATIONS),
        n_symbols=_count(text, _SYMBOLS),
        n_dup_lines=len(stripped_lines) - len(line_counts),
        n_repeat_words=_words_in_repeated_windows(words),
        n_distinct_words=len(word_counts),
        n_top_word=max(word_counts.values(), default=0),
        n_stutters=sum(map(eq, words, islice(words, 1, None))),
        n_letter_words=len(text.translate(None, _DIGITS + _PUNCTUATION).split()),
        n_capitals=_count(text, _CAPITALS),
        n_digits=_count(text, _DIGITS),
        n_punctuation=_count(text, _PUNCTUATION),
        n_lines=len(stripped_lines),
        n_dup_line_words=sum(
            (count - 1) * len(line.split())
            for line, count in line_counts.items()
            if count > 1
        ),
        n_finished_lines=sum(line.endswith(_SENTENCE_ENDS) for line in stripped_lines),
        n_bullet_lines=sum(line.startswith(_BULLETS) for line in stripped_lines),
        n_ellipsis_lines=sum(line.endswith(_ELLIPSES) for line in stripped_lines),
    )


def _count(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _words_in_repeated_windows(words: list[bytes]) -> int:
    """Count the words covered by any repeated n-gram, including its first occurrence."""
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    n_covered = covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_covered
