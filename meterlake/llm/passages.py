"""Substring deduplication: find passages that are exact or near duplicates of a passage in an earlier document.

Every word k-mer is a seed, and documents that share seeds are compared by seed-chain-align: all exact matches between
the two are chained, and every chain is aligned.

The first pass compares a document with the "first holder" of each of its seeds, i.e. the earliest document containing
it. The cost therefore scales with the text size rather than quadratically with the number of copies of a passage.
A first holder may contain only a fragment, so a second pass checks the context of each shared seed that no passage
covers yet (a probe) against its occurrences in all earlier documents, and aligns the documents that match.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import compress
from math import floor
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlake.functions.expressions import columns
from meterlake.llm.batches import TEXT_BYTES, flat_map, map_slices
from meterlake.llm.chaining import (
    ROUNDING_TOLERANCE,
    Alignment,
    Anchor,
    align_chain,
    find_collinear_chains,
    has_linkable_anchors,
    break_even_run,
)
from meterlake.llm.frames import store
from meterlake.llm.surroundings import (
    LOOKAHEAD,
    find_similar_windows,
    find_similar_bags,
    concat_ranges,
    word_bags,
)
from meterlake.operators.combine import broadcast_if_small

# Bytes of input text per seed bucket. A task holds one bucket in memory at a time.
_BUCKET_BYTES = 4 * 1024 * 1024
# Number of probes in a bucket above which its search is sharded across tasks.
_PROBES_PER_SHARE = 1 << 15
# Maximum number of window-pair alignment results cached per search.
_VERDICT_CACHE_SIZE = 1 << 16
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SEEDS_SCHEMA = "bucket int, doc_ids binary, seeds binary, positions binary"
_MATCHES_SCHEMA = "bucket int, doc_ids binary, positions binary, first_holders binary"
_CANDIDATE_SPANS_SCHEMA = (
    "doc_id long, positions binary, first_holders binary, sources array<long>"
)
_CONTEXT_WINDOWS_SCHEMA = "bucket int, doc_ids binary, sizes binary, words binary, roles binary, hashes binary, probes int"
_PASSAGES_SCHEMA = (
    "doc_id long, start_word int, end_word int, source_doc_id long, source_start_word int, source_end_word int, "
    "edits int, identity double"
)

# Bit flags for a seed that also occurs in an earlier document: an uncovered word lies within the seed itself, or
# within the ``min_words`` window that starts at it.
_UNEXPLAINED, _BEFORE_UNEXPLAINED = 1, 2


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a duplicate passage.

    A passage has at least ``min_words`` words, matches its source with at least ``min_identity``, and starts and ends
    with a seed of ``seed_words`` unedited words. Four is the longest seed that an identity of 0.8 guarantees.
    Chaining applies a penalty of ``gap_cost`` per skipped word, and no passage spans more than ``max_gap`` words
    without a seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    gap_cost: float = 0.05
    max_gap: int = 200

    def __post_init__(self) -> None:
        if not 0 < 2 * self.seed_words <= self.min_words:
            raise ValueError("a passage must have room for two seeds")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.random.RandomState(0).randint(
            0, 2**64, self.min_words, np.uint64
        ) | np.uint64(1)

    @property
    def max_edits(self) -> int:
        """The maximum number of edits allowed in a minimum-length passage."""
        return floor(self.min_words * (1 - self.min_identity) + ROUNDING_TOLERANCE)

    @property
    def margin(self) -> int:
        """The number of context words on each side of a seed used to compare its occurrences."""
        return self.min_words + LOOKAHEAD - self.seed_words

    def hashes(self, word_hashes: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of each sliding window of ``length`` words."""
        if len(word_hashes) < length:
            return np.empty(0, np.int64)
        return np.correlate(
            word_hashes.astype(np.uint64), self._multipliers[:length]
        ).view(np.int64)


def find_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a smaller ``doc_id``.

    Columns: ``doc_id``, ``start_word``, ``end_word`` (zero-based, end exclusive), the same three for the source, the
    number of word ``edits`` between the two and their ``identity``. Matching is ASCII case-insensitive.

    Every word in an exact match of ``min_words`` words with an earlier document is covered by some passage. A near
    duplicate is found if its source is the first holder of its seeds, or if one of its seeds that no other passage
    covers starts or ends a span of ``min_words`` words that meets ``min_identity``. Passages may overlap, but none is
    fully covered by longer ones. Duplicates within a document are ignored, and null, empty and short texts produce no
    passages. Rows with a null id are dropped; for duplicate ids, the lexicographically greatest text is used.
    """
    texts = _deduplicate_by_doc_id(documents)
    buckets = (
        1
        + texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0] // _BUCKET_BYTES
    )
    spans = _find_candidate_spans(texts, rules, buckets)
    initial_pairs = spans.selectExpr("doc_id", "explode(sources) AS source_id")
    passages = store(_align_document_pairs(texts, initial_pairs, rules))
    additional_pairs = store(
        _find_additional_sources(texts, spans, passages, rules, buckets).subtract(
            initial_pairs
        )
    )
    passages = passages.union(_align_document_pairs(texts, additional_pairs, rules))
    passages_by_doc = passages.groupBy("doc_id").agg(
        *columns(passages="collect_list(struct(*))")
    )
    return flat_map(
        passages_by_doc.select("passages"), _drop_covered_passages, _PASSAGES_SCHEMA
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages and return ``doc_id``, ``text`` and ``removed_words`` for each document.

    Null and duplicate ids are handled as in :func:`find_passages`. Each word is removed together with its trailing
    whitespace, and the rest of the text is unchanged.
    """
    ranges_by_doc = passages.groupBy("doc_id").agg(
        *columns(cuts="collect_list(array(start_word, end_word))")
    )
    texts = _deduplicate_by_doc_id(documents).join(ranges_by_doc, "doc_id", "left")
    return flat_map(
        texts, _remove_passage_words, "doc_id long, text string, removed_words long"
    )


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text"
    ).where("doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return store(texts.groupBy("doc_id").agg(*columns(text="max(text)")))


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.lower().split()), np.uint32)


def _find_candidate_spans(
    texts: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """For each document, find the seeds that could be in a passage or its source, and the first holders to align with.

    Seeds are shuffled as packed arrays of truncated hashes. A hash collision can only cause an unnecessary comparison,
    since documents are compared by their words.
    """
    seeds = map_slices(texts, partial(_bucket_seeds, rules, buckets), _SEEDS_SCHEMA)
    matches = store(
        seeds.groupBy("bucket").applyInArrow(
            lambda rows: _find_bucket_matches(buckets, rows), _MATCHES_SCHEMA
        )
    )
    find_spans = partial(
        _find_bucket_spans,
        rules,
        to_arrow_type(DataType.fromDDL(_CANDIDATE_SPANS_SCHEMA)),
    )
    return store(
        matches.groupBy("bucket").applyInArrow(
            lambda rows: find_spans(rows), _CANDIDATE_SPANS_SCHEMA
        )
    )


def _hash_to_buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (ids * 0x1E3779B97F4A7C15 >> 32) % buckets


def _pack_buckets(bucket_ids: np.ndarray, *fields: np.ndarray) -> list[pa.Array]:
    """Pack fields into binary columns with one row per bucket, so Spark shuffles them without per-item overhead."""
    order = _stable_order(bucket_ids)
    sizes = np.bincount(bucket_ids)
    arrays = (_as_bytes(field[order], sizes[sizes > 0]) for field in fields)
    return [pa.array(np.flatnonzero(sizes), pa.int32()), *arrays]


def _as_bytes(items: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``items`` into consecutive groups of the given ``sizes`` and return one binary value per group."""
    offsets = pa.array(np.append(0, sizes.cumsum()) * items.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(items)]
    )


def _fields(rows: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Decode the binary columns after ``bucket`` into arrays of the given dtypes."""
    return [
        np.frombuffer(b"".join(column.to_pylist()), dtype)
        for column, dtype in zip(rows.columns[1:], dtypes)
    ]


def _unpack_buckets(rows: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Decode packed rows into document ids and the remaining fields, sorted by document id."""
    fields = _fields(rows, np.int64, *dtypes)
    order = np.argsort(fields[0], kind="stable")
    return [field[order] for field in fields]


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit keys using a plain sort, which is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _group_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of each item's group."""
    return np.maximum.accumulate(is_start * np.arange(len(is_start)))


def _bucket_seeds(
    rules: PassageRules, buckets: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in parts:
        hashes = [
            rules.hashes(_hash_words(text), rules.seed_words)
            for text in batch["text"].to_pylist()
        ]
        counts = np.array(list(map(len, hashes)))
        hashes = np.concatenate(hashes)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        positions = concat_ranges(0, counts).astype(np.int32)
        yield _pack_buckets(
            (hashes >> 32) % buckets, doc_ids, hashes.astype(np.int32), positions
        )


def _find_bucket_matches(buckets: int, rows: pa.Table) -> pa.Table:
    """Find seeds that occur in multiple documents, attach their first holders and re-bucket them by document id."""
    doc_ids, seeds, positions = _unpack_buckets(rows, np.int32, np.int32)
    order = _stable_order(seeds)
    starts = np.flatnonzero(_changes(seeds[order]))
    sizes = np.diff(starts, append=len(seeds))
    first_ids = np.empty_like(doc_ids)
    last_ids = np.empty_like(doc_ids)
    first_ids[order], last_ids[order] = (
        np.repeat(doc_ids[order[idx]], sizes) for idx in (starts, starts + sizes - 1)
    )
    shared = np.flatnonzero(first_ids < last_ids)
    doc_ids, positions, first_ids = (
        doc_ids[shared],
        positions[shared],
        first_ids[shared],
    )
    bucket_ids = _hash_to_buckets(doc_ids, buckets)
    return pa.table(
        _pack_buckets(bucket_ids, doc_ids, positions, first_ids),
        ["bucket", "doc_ids", "positions", "first_holders"],
    )


def _candidate_span_mask(
    rules: PassageRules, positions: np.ndarray, words: int
) -> np.ndarray:
    """Return a mask of the seeds that could be in a passage of ``words`` words built from these seeds alone.

    ``positions`` must be ascending. An edit breaks at most ``seed_words`` seeds, which bounds the number of seeds that
    can be missing between a passage's first and last seed.
    """
    index = np.arange(len(positions))
    seed_length = rules.seed_words
    max_miss_rate = seed_length * (1 - rules.min_identity)
    # Offset each segment's scores below the previous segment's, so spans can't cross a gap longer than max_gap.
    segments = np.zeros(len(positions), np.int64)
    (positions[1:] - positions[:-1] > rules.max_gap + seed_length).cumsum(
        out=segments[1:]
    )
    scores = (
        index
        - (1 - max_miss_rate) * positions
        - segments * (max_miss_rate + 1) * (int(positions[-1]) + seed_length + 1)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    last = (-suffix_max).searchsorted(
        max_miss_rate * seed_length + ROUNDING_TOLERANCE - scores, "right"
    ) - 1
    return (
        np.maximum.accumulate(
            np.where(positions[last] + seed_length - positions >= words, last, -1)
        )
        >= index
    )


def _find_bucket_spans(
    rules: PassageRules, row_type: pa.StructType, rows: pa.Table
) -> pa.Table:
    doc_ids, *fields = _unpack_buckets(rows, np.int32, np.int64)
    starts = np.flatnonzero(_changes(doc_ids))
    spans = []
    min_seeds = (
        rules.min_words
        + 1
        - rules.seed_words * (1 + rules.min_words * (1 - rules.min_identity))
        - ROUNDING_TOLERANCE
    )
    for doc_id, positions, first_ids in zip(
        doc_ids[starts].tolist(), *(np.split(field, starts[1:]) for field in fields)
    ):
        selected = np.argsort(positions)
        selected = selected[
            _candidate_span_mask(
                rules, positions[selected], rules.min_words - rules.max_edits
            )
        ]
        if len(selected):
            positions, first_ids = positions[selected], first_ids[selected]
            earlier_ids, seed_counts = np.unique(
                first_ids[first_ids < doc_id], return_counts=True
            )
            sources = [
                source_id
                for source_id in earlier_ids[seed_counts >= min_seeds].tolist()
                if _candidate_span_mask(
                    rules, positions[first_ids == source_id], rules.min_words
                ).any()
            ]
            spans.append((doc_id, positions.tobytes(), first_ids.tobytes(), sources))
    return pa.Table.from_struct_array(pa.array(spans, row_type))


def _find_additional_sources(
    texts: DataFrame,
    spans: DataFrame,
    passages: DataFrame,
    rules: PassageRules,
    buckets: int,
) -> DataFrame:
    """Return candidate pairs of a ``doc_id`` and an earlier ``source_id`` for text that ``passages`` doesn't cover.

    A frequent phrase skews its bucket. Skewed buckets are replicated to several tasks, each of which receives every
    occurrence and searches one shard of the probes.
    """
    ranges_by_doc = passages.groupBy("doc_id").agg(
        *columns(cuts="collect_list(array(start_word, end_word))")
    )
    joined = texts.join(spans.drop("sources"), "doc_id").join(
        ranges_by_doc, "doc_id", "left"
    )
    contexts = store(
        map_slices(
            joined,
            partial(_bucket_context_windows, rules, buckets),
            _CONTEXT_WINDOWS_SCHEMA,
        )
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shards = (
        contexts.groupBy("bucket")
        .agg(
            *columns(
                shares=f"least({parallelism}, 1 + sum(probes) DIV {_PROBES_PER_SHARE})"
            )
        )
        .selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    )
    replicated = contexts.drop("probes").join(broadcast_if_small(shards), "bucket")
    return replicated.groupBy("bucket", "share").applyInArrow(
        lambda rows: _find_bucket_pairs(rules, rows), "doc_id long, source_id long"
    )


def _bucket_context_windows(
    rules: PassageRules, buckets: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield runs of shared seeds with their context, encoded as one byte per word and bucketed by first holder."""
    padding = np.zeros(rules.margin, np.uint32)
    for batch in parts:
        word_hashes, covered_ranges, seeds, offset = [padding], [], [], rules.margin
        for doc_id, text, packed_positions, first_ids, doc_ranges in zip(
            *batch.to_pydict().values()
        ):
            words = _hash_words(text)
            positions = np.frombuffer(packed_positions, np.int32) + offset
            word_hashes += [words, padding]
            covered_ranges += [
                (offset + start, offset + end) for start, end in doc_ranges or ()
            ]
            remaining = offset + len(words) - positions
            seeds.append(
                (
                    np.full(len(positions), doc_id),
                    positions,
                    remaining,
                    np.frombuffer(first_ids, np.int64),
                )
            )
            offset += len(words) + rules.margin
        word_hashes, (doc_ids, positions, remaining, first_ids) = np.concatenate(
            word_hashes
        ), map(np.concatenate, zip(*seeds))
        is_uncovered = np.ones(len(word_hashes), bool)
        for start, end in covered_ranges:
            is_uncovered[start:end] = False
        prefix_sum = np.append(0, np.cumsum(is_uncovered))
        flags = _UNEXPLAINED * (
            prefix_sum[positions + rules.seed_words] > prefix_sum[positions]
        )
        flags += _BEFORE_UNEXPLAINED * (
            (prefix_sum[positions + rules.min_words] > prefix_sum[positions])
            & (remaining >= rules.min_words)
        )
        flags = (flags * (first_ids < doc_ids)).astype(np.uint8)
        hashes = rules.hashes(word_hashes, rules.min_words)[positions].astype(np.uint32)
        # Zero is reserved for the padding between documents.
        words = (word_hashes % 255 + (word_hashes > 0)).astype(np.uint8)

        starts = np.flatnonzero(
            _changes(first_ids) | _changes(positions - np.arange(len(positions)))
        )
        sizes = np.diff(starts, append=len(positions)).astype(np.int32)
        bucket_ids = _hash_to_buckets(first_ids[starts], buckets)
        order = _stable_order(bucket_ids)
        bucket_ids = bucket_ids[order]
        starts = starts[order]
        sizes = sizes[order]
        lengths = sizes + rules.seed_words - 1 + 2 * rules.margin
        bucket_starts = np.flatnonzero(_changes(bucket_ids))
        seed_idx = concat_ranges(starts, sizes)
        context_idx = concat_ranges(positions[starts] - rules.margin, lengths)
        run_counts = np.diff(bucket_starts, append=len(bucket_ids))
        seeds = np.add.reduceat(sizes, bucket_starts)
        fields = (
            doc_ids[starts],
            sizes,
            words[context_idx],
            flags[seed_idx],
            hashes[seed_idx],
        )
        counts = (
            run_counts,
            run_counts,
            np.add.reduceat(lengths, bucket_starts),
            seeds,
            seeds,
        )
        probe_counts = np.add.reduceat(
            flags[seed_idx] & _UNEXPLAINED, seeds.cumsum() - seeds, dtype=np.int32
        )
        yield [bucket_ids[bucket_starts], *map(_as_bytes, fields, counts), probe_counts]


def _find_bucket_pairs(rules: PassageRules, rows: pa.Table) -> pa.Table:
    doc_ids, sizes, words, flags, hashes = _fields(
        rows, np.int64, np.int32, np.uint8, np.uint8, np.uint32
    )
    lengths = sizes + rules.seed_words - 1 + 2 * rules.margin
    order = np.argsort(doc_ids, kind="stable")
    seed_idx = concat_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])
    positions = concat_ranges(
        (np.cumsum(lengths) - lengths + rules.margin)[order], sizes[order]
    )
    doc_ids = np.repeat(doc_ids[order], sizes[order])
    seeds = np.zeros(len(positions), np.uint32)
    for offset in range(rules.seed_words):
        seeds = seeds * 257 + words[positions + offset]
    order = _stable_order(seeds)
    doc_ids = doc_ids[order]
    positions = positions[order]
    seeds = np.cumsum(_changes(seeds[order]))
    flags = flags[seed_idx[order]]
    hashes = hashes[seed_idx[order]]

    order = _stable_order(hashes)
    exact_source_ids = np.empty_like(doc_ids)
    exact_source_ids[order] = doc_ids[
        order[_group_start_indices(_changes(hashes[order]) | _changes(seeds[order]))]
    ]
    is_exact = (flags & _BEFORE_UNEXPLAINED > 0) & (exact_source_ids < doc_ids)
    in_shard = (
        _hash_to_buckets(doc_ids, rows["shares"][0].as_py()) == rows["share"][0].as_py()
    )
    pairs = set(
        zip(
            doc_ids[is_exact & in_shard].tolist(),
            exact_source_ids[is_exact & in_shard].tolist(),
        )
    )

    is_probe = (flags & _UNEXPLAINED > 0) & ~is_exact
    has_probe = np.bincount(seeds, is_probe)[seeds] > 0
    doc_ids = doc_ids[has_probe]
    positions = positions[has_probe]
    seeds = seeds[has_probe]
    is_probe = is_probe[has_probe]
    in_shard = in_shard[has_probe]
    if len(seeds):
        starts_passage = _build_passage_predicate(rules)
        for text, starts in (
            (words, positions),
            (words[::-1].copy(), len(words) - rules.seed_words - positions),
        ):
            for idx, probe_mask, candidate_mask in _plan_searches(
                rules, text, starts, doc_ids, seeds, is_probe
            ):
                probe_mask = probe_mask & in_shard[idx]
                idx, *masks = (
                    field[probe_mask | candidate_mask]
                    for field in (idx, probe_mask, candidate_mask)
                )
                pairs.update(
                    _find_matching_sources(
                        rules,
                        starts_passage,
                        text,
                        starts[idx],
                        doc_ids[idx],
                        seeds[idx],
                        *masks,
                    )
                )
    return pa.table(
        list(np.array(list(pairs), np.int64).reshape(-1, 2).T), ["doc_id", "source_id"]
    )


def _plan_searches(
    rules: PassageRules,
    words: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    seeds: np.ndarray,
    is_probe: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield subsets of the seed occurrences, with their probe and candidate masks, that avoid redundant comparisons.

    A probe that directly follows another skips candidates with the same preceding word, since the previous probe
    already checks those. Duplicate windows within a document are deduplicated.
    """
    is_after_probe = np.zeros(len(words), bool)
    is_after_probe[positions[is_probe] + 1] = True
    follows_probe = is_probe & is_after_probe[positions]
    prev_words = words[positions - 1]
    prev_word_by_seed = np.zeros(seeds[-1] + 1, np.uint8)
    prev_word_by_seed[seeds[follows_probe]] = prev_words[follows_probe]
    has_same_prev = prev_words == prev_word_by_seed[seeds]
    follows_probe &= has_same_prev
    windows = sliding_window_view(words, rules.seed_words + rules.margin)
    for probe_mask, candidate_mask in (
        (is_probe & ~follows_probe, np.ones_like(follows_probe)),
        (follows_probe, ~has_same_prev),
    ):
        has_both = (
            np.bincount(seeds, probe_mask) * np.bincount(seeds, candidate_mask)
        )[seeds] > 0
        selected = np.flatnonzero(has_both & (probe_mask | candidate_mask))
        repeat_idx = np.flatnonzero(
            ~(_changes(seeds[selected]) | _changes(doc_ids[selected]))
        )
        fields = (
            field[selected[repeat_idx], None].view(np.uint8)
            for field in (doc_ids, probe_mask, candidate_mask)
        )
        keys = np.hstack([*fields, windows[positions[selected[repeat_idx]]]])
        unique_idx = np.unique(keys.view(f"V{keys.shape[1]}"), return_index=True)[1]
        selected = np.delete(selected, np.delete(repeat_idx, unique_idx))
        yield selected, probe_mask[selected], candidate_mask[selected]


def _find_matching_sources(
    rules: PassageRules,
    starts_passage: Callable[[bytes, bytes], bool],
    words: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    seeds: np.ndarray,
    is_probe: np.ndarray,
    is_candidate: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(doc_id, source_id)`` for earlier documents whose context after a seed is similar to a probe's.

    The search for a probe stops at the first match that forms a passage. Seed occurrences must be sorted by seed and
    then by document.
    """
    windows = sliding_window_view(words, rules.seed_words + rules.margin)
    bags = word_bags(windows[:, : rules.min_words], positions)
    is_repetitive = is_probe & (
        2 * np.bitwise_count(bags).sum(axis=0) < rules.min_words
    )
    needs_recount = np.bincount(seeds, is_repetitive)[seeds] > 0
    bags[:, needs_recount] = word_bags(
        windows[:, : rules.min_words], positions[needs_recount], with_repeats=True
    )
    is_new_seed = _changes(seeds)
    candidates = np.flatnonzero(is_candidate)
    ranks = np.cumsum(is_candidate) - is_candidate
    low = ranks[_group_start_indices(is_new_seed)]
    high = ranks[_group_start_indices(is_new_seed | _changes(doc_ids))]
    is_pending = is_probe & (words[positions + rules.min_words - 1] > 0)
    step = 4
    # Pairs that were emitted for full alignment but did not resolve a probe.
    unconfirmed_pairs = set()
    text, width = words.tobytes(), windows.shape[1]
    # Scan candidates in exponentially growing batches, so a heavily duplicated seed is resolved by the first few.
    while len(probes := np.flatnonzero(is_pending & (low < high))):
        stops = np.minimum(low[probes] + step, high[probes])
        for probe_idx, source_idx in find_similar_bags(
            bags, probes, candidates, low[probes], stops, rules.max_edits
        ):
            probe_idx, source_idx = (
                probe_idx[is_pending[probe_idx]],
                source_idx[is_pending[probe_idx]],
            )
            paired_windows = (
                windows[positions[probe_idx]],
                windows[positions[source_idx]],
            )
            similar = find_similar_windows(
                *paired_windows, rules.min_words, rules.seed_words, rules.max_edits
            )
            probe_idx = probe_idx[similar]
            source_idx = source_idx[similar]
            pairs = zip(doc_ids[probe_idx].tolist(), doc_ids[source_idx].tolist())
            for pair, probe, start, source_start in zip(
                pairs,
                probe_idx.tolist(),
                positions[probe_idx].tolist(),
                positions[source_idx].tolist(),
            ):
                if pair not in unconfirmed_pairs and is_pending[probe]:
                    yield pair
                    if starts_passage(
                        text[start : start + width],
                        text[source_start : source_start + width],
                    ):
                        is_pending[probe] = False
                    else:
                        unconfirmed_pairs.add(pair)
        low, step = low + step, 4 * step


def _build_passage_predicate(rules: PassageRules) -> Callable[[bytes, bytes], bool]:
    """Build a predicate that checks whether two windows' best chain is a passage starting at their first word.

    The search continues if it returns false. The result depends only on which words match between the windows, so it
    is cached to align each match pattern once.
    """

    @lru_cache(_VERDICT_CACHE_SIZE)
    def aligns_from_start(words: bytes, source: bytes) -> bool:
        # Zero marks words that are missing from the other window, so it must not match itself.
        probe_words, source_words = (
            np.frombuffer(window, np.uint8).astype(np.uint32)
            for window in (words, source)
        )
        source_words[source_words == 0] = 256
        return any(
            alignment.start == 0
            for alignment in _alignments(
                rules, probe_words, _SourceIndex(rules, source_words), chains=1
            )
        )

    def starts_passage(words: bytes, source: bytes) -> bool:
        if words[: rules.min_words] == source[: rules.min_words]:
            return True
        canonical_ids = bytearray(256)
        unshared = b"\0" + words.translate(None, source)
        for canonical_id, word in enumerate(
            dict.fromkeys(words.translate(None, unshared)), 1
        ):
            canonical_ids[word] = canonical_id
        return aligns_from_start(
            words.translate(canonical_ids, b"\0"),
            source.translate(canonical_ids, b"\0"),
        )

    return starts_passage


def _align_document_pairs(
    texts: DataFrame, pairs: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align each pair and return the passages that ``doc_id`` duplicates from ``source_id``."""
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("source_id", "source"), "source_id"
    )
    return map_slices(
        text_pairs.select("doc_id", "source_id", "text", "source"),
        partial(_align_partition, rules),
        _PASSAGES_SCHEMA,
    )


class _SourceIndex:
    """A sorted index of a source text's seeds, built once and reused for every text compared with it."""

    def __init__(self, rules: PassageRules, word_hashes: np.ndarray) -> None:
        self.words = memoryview(word_hashes)
        self.seeds, self.numbers = np.unique(
            rules.hashes(word_hashes, rules.seed_words), return_inverse=True
        )
        padded = np.concatenate([[2**32 + 1], word_hashes, [2**32 + 1]])
        positions = np.arange(len(self.numbers))
        # Seed keys and positions, sorted by seed and then by the preceding (before) or following (after) word.
        self.before, self.after = (
            self._sorted((self.numbers << 33) + padded[positions + shift])
            for shift in (0, rules.seed_words + 1)
        )

    @staticmethod
    def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = keys.argsort()
        return keys[order], order


def _find_exact_matches(
    rules: PassageRules,
    words: np.ndarray,
    source: _SourceIndex,
    shared_positions: np.ndarray,
    seed_ids: np.ndarray,
) -> np.ndarray:
    """Find all maximal exact matches (runs) of at least ``seed_words`` words.

    Only match endpoints are enumerated, which keeps periodic texts tractable. ``shared_positions`` locates the seeds
    that also occur in the source, and ``seed_ids`` gives their ids in the source index. The result has three rows:
    start positions, source start positions and lengths.
    """
    padded = np.concatenate([[2**32], words, [2**32]])
    min_keys = seed_ids << 33
    bounds = np.empty((len(shared_positions), 4), np.int64)
    bounds[:, 0], bounds[:, 3] = (
        source.before[0].searchsorted(key) for key in (min_keys, min_keys + 2**33)
    )

    def find_endpoints(
        adjacent_words: np.ndarray, keys: np.ndarray, order: np.ndarray
    ) -> np.ndarray:
        bounds[:, 1], bounds[:, 2] = (
            keys.searchsorted(min_keys + adjacent_words, side)
            for side in ("left", "right")
        )
        low, high = bounds.reshape(-1, 2).T
        positions = shared_positions.repeat(2).repeat(high - low)
        return np.sort(
            (order[concat_ranges(low, high - low)] - positions << 32) + positions
        )

    start_keys = find_endpoints(padded[shared_positions], *source.before)
    end_keys = find_endpoints(
        padded[shared_positions + rules.seed_words + 1], *source.after
    )
    starts = start_keys & 0xFFFFFFFF
    return np.array(
        [starts, starts + (start_keys >> 32), end_keys - start_keys + rules.seed_words]
    )


def _drop_redundant_runs(runs: np.ndarray, min_words: int) -> np.ndarray:
    """Drop runs already covered by runs of at least ``min_words`` words. In periodic text, this is most of them."""
    if runs[2].max(initial=0) < min_words:
        return runs
    starts, _, lengths = runs = runs.take(
        np.lexsort((runs[1], (runs[0] << 32) - runs[2])), axis=1
    )
    ends = starts + lengths
    is_long = lengths >= min_words
    extends_coverage = np.concatenate(
        [[True], ends[1:] > np.maximum.accumulate(ends * is_long)[:-1]]
    )
    covering_runs = []
    long_idx = np.flatnonzero(extends_coverage & is_long)
    for index, start, end in zip(
        long_idx.tolist(), starts[long_idx].tolist(), ends[long_idx].tolist()
    ):
        while len(covering_runs) > 1 and start <= covering_runs[-2][1]:
            covering_runs.pop()
        covering_runs.append((index, end))
    keep_mask = extends_coverage & ~is_long
    keep_mask[[index for index, _ in covering_runs]] = True
    return runs.compress(keep_mask, axis=1)


def _may_suffice(
    rules: PassageRules,
    runs: np.ndarray,
    source: _SourceIndex,
    shared_positions: np.ndarray,
    seed_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of runs that could form a passage alone: long enough, or near shared seeds in both texts."""
    break_even_length, max_distance = break_even_run(1 - rules.min_identity)
    is_long = runs[2] >= rules.min_words
    if break_even_length < rules.seed_words or is_long.all():
        return np.ones_like(is_long)
    is_shared = np.zeros(len(source.seeds), bool)
    is_shared[seed_ids] = True
    offsets = np.array(
        [
            [-max_distance],
            [1 - rules.seed_words],
            [0],
            [max_distance + 1 - rules.seed_words],
        ]
    )
    offsets = offsets + runs[2] * [[0], [0], [1], [1]]
    can_extend = True
    for positions, starts in (
        (shared_positions, runs[0]),
        (np.flatnonzero(is_shared[source.numbers]), runs[1]),
    ):
        bounds = positions.searchsorted(starts + offsets)
        can_extend = can_extend & (bounds[::2] < bounds[1::2])
    return is_long | can_extend[0] | can_extend[1]


def _alignments(
    rules: PassageRules,
    words: np.ndarray,
    source: _SourceIndex,
    chains: int | None = None,
) -> Iterator[Alignment]:
    if not len(source.seeds):
        return
    seeds = rules.hashes(words, rules.seed_words)
    seed_ids = source.seeds.searchsorted(seeds)
    shared_positions = np.flatnonzero(source.seeds.take(seed_ids, mode="clip") == seeds)
    if (
        not len(shared_positions)
        or not (
            in_span := _candidate_span_mask(rules, shared_positions, rules.min_words)
        ).any()
    ):
        return
    runs = _find_exact_matches(
        rules, words, source, shared_positions, seed_ids[shared_positions]
    )
    runs = _drop_redundant_runs(
        runs.compress(in_span[shared_positions.searchsorted(runs[0])], axis=1),
        rules.min_words,
    )
    anchors = list(map(Anchor._make, runs.T.tolist()))
    standalone_anchors = set(
        compress(
            anchors,
            _may_suffice(
                rules, runs, source, shared_positions, seed_ids[shared_positions]
            ).tolist(),
        )
    )
    # Memoryview slices are zero-copy, so the cost per chain is independent of the text length.
    covered = bytearray(len(words))
    words = memoryview(words)
    max_edit_rate = 1 - rules.min_identity
    for chain in find_collinear_chains(anchors, rules.gap_cost)[:chains]:
        if standalone_anchors.isdisjoint(chain) and (
            len(chain) == 1
            or not has_linkable_anchors(chain, max_edit_rate, rules.max_gap)
        ):
            continue
        if 0 in covered[chain[0].start : chain[-1].end]:
            for alignment in align_chain(
                words,
                source.words,
                chain,
                rules.min_words,
                max_edit_rate,
                rules.max_gap,
            ):
                covered[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
                yield alignment


def _align_partition(
    rules: PassageRules, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    get_source_index = lru_cache(1)(
        lambda source: _SourceIndex(rules, _hash_words(source))
    )
    for batch in parts:
        rows = []
        for doc_id, source_id, text, source in zip(
            *batch.sort_by("source_id").to_pydict().values()
        ):
            for alignment in _alignments(
                rules, _hash_words(text), get_source_index(source)
            ):
                start, end, source_start, source_end, edits = alignment
                rows.append(
                    (
                        doc_id,
                        start,
                        end,
                        source_id,
                        source_start,
                        source_end,
                        edits,
                        1 - edits / alignment.length,
                    )
                )
        yield list(zip(*rows))


def _drop_covered_passages(passages: pa.Scalar) -> Iterator[tuple]:
    """Drop a document's passages that are fully covered by longer ones. Ties go to the earliest source."""
    rows = sorted(
        passages.as_py(),
        key=lambda row: (row["start_word"] - row["end_word"], *row.values()),
    )
    covered = np.zeros(max(row["end_word"] for row in rows), bool)
    for row in rows:
        if not (span_covered := covered[row["start_word"] : row["end_word"]]).all():
            span_covered[:] = True
            yield tuple(row.values())


def _remove_passage_words(*values: pa.Scalar) -> Iterator[tuple]:
    doc_id, text, ranges = (value.as_py() for value in values)
    words = _WORD_AND_SPACE.findall(text)
    remove_mask = np.zeros(len(words), bool)
    for start, end in ranges or ():
        remove_mask[start:end] = True
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    cleaned_text = leading_whitespace + b"".join(
        word for word, is_removed in zip(words, remove_mask) if not is_removed
    )
    yield doc_id, cleaned_text.decode(errors="replace"), int(remove_mask.sum())
