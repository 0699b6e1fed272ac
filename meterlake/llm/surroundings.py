"""Prefiltering of candidate duplicate passages by comparing the context windows around a shared seed.

Words are hashed to one byte. Collisions can overestimate similarity but never underestimate it.
"""

from collections.abc import Iterator

import numpy as np

from meterlake.llm.chaining import EXTENSION_X_DROP

# Extra words in a window beyond the minimum passage length, used to check whether the match continues.
LOOKAHEAD = 3 * EXTENSION_X_DROP - 1

_BAG_BATCH_SIZE = 1 << 15
_WINDOW_BATCH_SIZE = 1 << 12
_PAIR_BATCH_SIZE = 1 << 15

# With at least this many candidates per probe, slicing their bags in place is faster than gathering them by index.
_LONG_RANGE = 512


def find_similar_windows(
    left: np.ndarray, right: np.ndarray, min_words: int, seed_words: int, max_edits: int
) -> list[int]:
    """Return the indices of similar window pairs.

    A pair qualifies if it has at most ``max_edits`` edits in its first ``min_words`` words and could extend to a
    closing seed.
    """
    has_tail_match = np.zeros(len(left), bool)
    right_tails = np.ascontiguousarray(right[:, max(0, min_words - 1 - max_edits) :].T)
    for word in np.ascontiguousarray(left[:, min_words - 1 :].T):
        has_tail_match |= (right_tails == word).any(axis=0)
    candidates = np.flatnonzero(has_tail_match)
    matches = []
    for start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
        batch = candidates[start : start + _WINDOW_BATCH_SIZE]
        sides = (np.ascontiguousarray(side[batch].T) for side in (left, right))
        matches += batch[
            _within_edit_distance(*sides, min_words, seed_words, max_edits)
        ].tolist()
    return matches


def _within_edit_distance(
    left: np.ndarray, right: np.ndarray, min_words: int, seed_words: int, max_edits: int
) -> np.ndarray:
    """Return a boolean mask of the pairs that pass the edit distance check for :func:`find_similar_windows`.

    The inputs have one window per column.
    """
    width, n_pairs = left.shape
    # Each cell stores the edit distance minus its column index, which turns deletions into a running minimum.
    col_indices = np.arange(width + 1, dtype=np.min_scalar_type(-2 * width))[:, None]
    dp_row = np.zeros((width + 1, n_pairs), col_indices.dtype)
    run_lengths = np.zeros_like(dp_row)
    has_closing_seed = np.zeros(n_pairs, bool)
    min_dist = {}
    for prefix_len, word in enumerate(left, 1):
        is_equal = right == word
        dp_row[1:] = np.minimum(dp_row[1:] + 1, dp_row[:-1] - is_equal)
        dp_row[0] = prefix_len
        for shift in 1 << np.arange(width.bit_length()):
            dp_row[shift:] = np.minimum(dp_row[shift:], dp_row[:-shift])
        if prefix_len > min_words - seed_words:
            run_lengths[1:] = (run_lengths[:-1] + 1) * is_equal
            has_closing_seed |= run_lengths.max(axis=0) >= seed_words
        if prefix_len in (min_words - 1, min_words, width):
            min_dist[prefix_len] = (dp_row + col_indices).min(axis=0)
            if prefix_len == min_words - 1:
                diagonal_offset = np.maximum(
                    0, (dp_row + col_indices).argmin(axis=0) - prefix_len
                )
    can_extend = (
        min_dist[width] - min_dist[min_words - 1] - diagonal_offset
        <= (width - min_words + 1) * max_edits / min_words + EXTENSION_X_DROP
    )
    return (min_dist[min_words] <= max_edits) & (has_closing_seed | can_extend)


def word_bags(
    windows: np.ndarray, positions: np.ndarray, with_repeats: bool = False
) -> np.ndarray:
    """Encode the words of the window at each position as a 256-bit bitset, one window per column.

    ``with_repeats`` treats each additional occurrence of a word as a distinct word, to distinguish repetitive texts.
    """
    bags = np.empty((4, len(positions)), np.uint64)
    for start in range(0, len(positions), _WINDOW_BATCH_SIZE):
        batch = windows[positions[start : start + _WINDOW_BATCH_SIZE]]
        if with_repeats:
            batch, col_indices = np.sort(batch.astype(np.int32)), np.arange(
                batch.shape[1]
            )
            occurrence = col_indices - np.maximum.accumulate(
                col_indices * (np.diff(batch, prepend=-1) != 0), axis=1
            )
            batch = (
                batch + (occurrence * (batch + 257 * occurrence) * 0x9E3779B1 >> 24)
            ) & 255
        present = np.zeros(256 * len(batch), bool)
        present[(batch + np.arange(0, len(present), 256)[:, None]).ravel()] = True
        bags[:, start : start + len(batch)] = (
            np.packbits(present).view(np.uint64).reshape(-1, 4).T
        )
    return bags


def find_similar_bags(
    bags: np.ndarray,
    probes: np.ndarray,
    candidates: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    max_edits: int,
) -> Iterator[np.ndarray]:
    """Yield batches of (probe, candidate) pairs with similar word bags.

    Each probe is paired with the entries of ``candidates[low:high]`` missing at most ``max_edits`` of its words.
    """
    counts = high - low
    absent_bits = ~bags.take(candidates, axis=1)
    pair_buffer = np.empty((2, 0), np.int64)
    batch_bounds = np.flatnonzero(np.diff(np.cumsum(counts) // _BAG_BATCH_SIZE)) + 1
    for batch_probes, starts, lengths in zip(
        *(np.split(array, batch_bounds) for array in (probes, low, counts))
    ):
        if lengths.sum() >= _LONG_RANGE * len(lengths) > 0:
            ranges = zip(
                batch_probes.tolist(), starts.tolist(), (starts + lengths).tolist()
            )
            popcounts = [
                np.bitwise_count(absent_bits[:, start:stop] & bags[:, probe, None])
                for probe, start, stop in ranges
            ]
            n_missing = np.hstack(popcounts).sum(axis=0, dtype=np.uint8)
        else:
            candidate_indices = concat_ranges(starts, lengths)
            n_missing = np.zeros(len(candidate_indices), np.uint8)
            for bag_row, absent_row in zip(bags, absent_bits):
                n_missing += np.bitwise_count(
                    np.repeat(bag_row[batch_probes], lengths)
                    & absent_row[candidate_indices]
                )
        matches = np.flatnonzero(n_missing <= max_edits)
        ends = np.cumsum(lengths)
        if not len(matches):
            continue
        probe_indices = np.searchsorted(ends, matches, "right")
        pair_buffer = np.hstack(
            [
                pair_buffer,
                [
                    batch_probes[probe_indices],
                    candidates[matches + (starts + lengths - ends)[probe_indices]],
                ],
            ]
        )
        while pair_buffer.shape[1] > _PAIR_BATCH_SIZE:
            yield pair_buffer[:, :_PAIR_BATCH_SIZE]
            pair_buffer = pair_buffer[:, _PAIR_BATCH_SIZE:]
    if pair_buffer.size:
        yield pair_buffer


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = (starts - counts.cumsum() + counts).repeat(counts)
    return np.arange(len(offsets)) + offsets
