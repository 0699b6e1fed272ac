"""Collinear chaining and alignment of exact matches (anchors) between two word sequences."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from math import floor, inf
from typing import NamedTuple

# X-drop threshold: consecutive edits tolerated beyond the allowed edit rate before an alignment stops.
EXTENSION_X_DROP = 5

# Stops floating-point error from rejecting a count exactly at the rate limit, such as 10 edits in 50 words.
ROUNDING_TOLERANCE = 1e-4

# Number of words compared at once when scanning a matching run.
_STRIDE = 16


class Anchor(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two half-open word ranges aligned with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)


class FenwickMax:
    """A Fenwick tree for prefix-maximum queries over (value, index) pairs. A slot's entry can only increase."""

    def __init__(self, slots: int) -> None:
        self._nodes = [(-inf, -1)] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, slot + 1
        # Each node on the update path covers the previous one, so stop at the first that doesn't increase.
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_before(self, slot: int) -> tuple[float, int]:
        nodes, best = self._nodes, self._nodes[0]
        while slot:
            if nodes[slot] > best:
                best = nodes[slot]
            slot &= slot - 1
        return best


def find_collinear_chains(
    anchors: Iterable[Anchor], gap_cost: float
) -> list[list[Anchor]]:
    """Partition anchors into collinear chains, highest score first, in O(n log n).

    A chain's score is its matched word count minus ``gap_cost`` for each word skipped in either text. The gap cost
    separates into one term for each of the two anchors, so the best predecessor is a prefix maximum over the
    source ends of the anchors behind the sweep line.
    """
    anchors = sorted(anchors)
    ends = [start + length for start, _, length in anchors]
    source_ends = [source_start + length for _, source_start, length in anchors]
    slots = sorted(set(source_ends))
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    prefix_max = FenwickMax(len(slots))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * (
                ends[index] + source_ends[index]
            )
            prefix_max.offer(
                bisect_left(slots, source_ends[index]), (adjusted_score, index)
            )
        adjusted_score, index = prefix_max.best_before(
            bisect_right(slots, source_start)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Anchor],
    min_words: int,
    edit_share: float,
    max_gap: int,
) -> Iterator[Alignment]:
    """Yield a chain's alignments with at least ``min_words`` words and at most ``edit_share`` edits per word.

    Gaps between adjacent anchors are aligned, and the chain is split where they differ too much. Each segment is
    then extended in both directions as long as the added words offset the added edits.
    """
    previous = Alignment(0, 0, 0, 0, 0)
    segments = list(_bridge_gaps(words, source, chain, edit_share, max_gap))
    limits = [(seg.start, seg.source_start) for seg in segments[1:]] + [
        (len(words), len(source))
    ]
    for seg, (limit, source_limit) in zip(segments, limits):
        left_len, source_left_len, left_edits = _extend_alignment(
            words[previous.end : seg.start][::-1],
            source[previous.source_end : seg.source_start][::-1],
            edit_share,
        )
        right_len, source_right_len, right_edits = _extend_alignment(
            words[seg.end : limit], source[seg.source_end : source_limit], edit_share
        )
        if left_len + seg.end - seg.start + right_len >= min_words:
            previous = Alignment(
                seg.start - left_len,
                seg.end + right_len,
                seg.source_start - source_left_len,
                seg.source_end + source_right_len,
                left_edits + seg.edits + right_edits,
            )
            yield previous


def has_linkable_anchors(
    chain: Sequence[Anchor], edit_share: float, max_gap: int
) -> bool:
    """Return whether any adjacent anchors have a gap short enough, and similar enough in both texts, to bridge."""
    for (start, source_start, length), (next_start, next_source_start, _) in pairwise(
        chain
    ):
        step = next_start - start
        source_step = next_source_start - source_start
        gap = max(step, source_step) - length
        if (
            gap <= max_gap
            and abs(step - source_step)
            <= edit_share * gap + EXTENSION_X_DROP + ROUNDING_TOLERANCE
        ):
            return True
    return False


def break_even_run(edit_share: float) -> tuple[float, float]:
    """Return the matching run length that offsets one edit, and the window in which an extension must find it."""
    run_len = max(1, floor(1 / edit_share)) if edit_share else inf
    return run_len, run_len * (EXTENSION_X_DROP + 1)


def edit_distance(words: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``."""
    distinct = set(words)
    max_len = max(len(words), len(source))
    if distinct.isdisjoint(source):
        return max_len if max_len <= max_edits else None
    if max(abs(len(words) - len(source)), len(distinct.difference(source))) > max_edits:
        return None
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source), max(0, max_edits + 1))
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _bridge_gaps(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Anchor],
    edit_share: float,
    max_gap: int,
) -> Iterator[Alignment]:
    linked = [(chain[0], 0)]
    for previous, anchor in pairwise(chain):
        gap = max(
            anchor.start - previous.end, anchor.source_start - previous.source_end
        )
        edits = None
        if gap <= max_gap:
            gap_words = (
                words[previous.end : anchor.start],
                source[previous.source_end : anchor.source_start],
            )
            edits = edit_distance(
                *gap_words,
                floor(edit_share * gap + EXTENSION_X_DROP + ROUNDING_TOLERANCE),
            )
        if edits is None:
            yield from _split_by_edit_rate(linked, edit_share)
            linked = [(anchor, 0)]
        else:
            linked.append((anchor, linked[-1][1] + edits))
    yield from _split_by_edit_rate(linked, edit_share)


def _split_by_edit_rate(
    linked: Sequence[tuple[Anchor, int]], edit_share: float
) -> Iterator[Alignment]:
    """Greedily split (anchor, cumulative edits) pairs into the longest segments within the allowed edit rate.

    The rate applies to the whole segment, so later matches can offset a cluster of edits at its start.
    """
    first = 0
    while first < len(linked):
        head, prior_edits = linked[first]
        for last in reversed(range(first, len(linked))):
            tail, edits = linked[last]
            seg = Alignment(
                head.start,
                tail.end,
                head.source_start,
                tail.source_end,
                edits - prior_edits,
            )
            if seg.edits <= edit_share * seg.length + ROUNDING_TOLERANCE:
                break
        yield seg
        first = last + 1


def _extend_alignment(
    words: Sequence, source: Sequence, edit_share: float
) -> tuple[int, int, int]:
    """Return the lengths and edit count of the highest-scoring pair of prefixes."""
    if words[:1] != source[:1] and not _has_break_even_run(words, source, edit_share):
        return 0, 0, 0
    best_score, best = 0.0, (0, 0, 0)
    for edits, wavefront in enumerate(_wavefronts(words, source)):
        for diag, offset in wavefront.items():
            score = edit_share * min(offset, offset + diag) - edits
            if score > best_score or not edits:
                best_score = score
                best = (offset, offset + diag, edits)
        if edits >= best[2] + EXTENSION_X_DROP or edits >= edit_share * min(
            len(words), len(source)
        ):
            break
    return best


def _has_break_even_run(words: Sequence, source: Sequence, edit_share: float) -> bool:
    """Return whether the sequences' leading windows share a run of words long enough to offset one edit."""
    run_len, window = break_even_run(edit_share)
    if run_len > min(len(words), len(source)) or set(words[:window]).isdisjoint(
        source[:window]
    ):
        return False
    runs, source_runs = (
        zip(*[s[i:] for i in range(run_len)])
        for s in (list(words[:window]), list(source[:window]))
    )
    return not set(runs).isdisjoint(source_runs)


def _wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into ``words`` on each diagonal, for 0, 1, 2, ... edits.

    A diagonal is the position in ``source`` minus the position in ``words``.
    """
    wavefront = {0: 0}
    while True:
        for diag, offset in wavefront.items():
            stop = min(len(words), len(source) - diag)
            if offset < stop and words[offset] == source[offset + diag]:
                while (end := offset + _STRIDE) <= stop and words[offset:end] == source[
                    offset + diag : end + diag
                ]:
                    offset = end
                while offset < stop and words[offset] == source[offset + diag]:
                    offset += 1
                wavefront[diag] = offset
        yield wavefront
        previous, wavefront = wavefront, dict(wavefront)
        for diag, offset in previous.items():
            for new_diag, new_offset in (
                (diag, offset + 1),
                (diag - 1, offset + 1),
                (diag + 1, offset),
            ):
                if (
                    wavefront.get(new_diag, -1)
                    < new_offset
                    <= min(len(words), len(source) - new_diag)
                ):
                    wavefront[new_diag] = new_offset
