"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, and each segment is the key of one hash table. Search radii are chosen so
that the sum of (radius + 1) over the segments exceeds the maximum distance, which guarantees that matching
fingerprints are within the radius in at least one segment. Probing that small Hamming ball in every table therefore
finds every match (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing").
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.functions.expressions import explode_rows, columns
from meterlake.llm.batches import apply_text_udf, map_slices
from meterlake.llm.components import connected_components, to_star_edges
from meterlake.llm.frames import ROW_KEY, fetch_rows, store

HASH_SEED = 42

_MAX_BUFFERED_LINKS = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    Two texts match if the fingerprints of their ``shingle_words``-word shingles differ in at most ``max_distance``
    bits.

    The other two settings only affect performance. Fewer ``segments`` mean more lookups but fewer false positives per
    lookup; two outperform three once there are a few billion distinct fingerprints. Each hash bucket is split into
    blocks of about ``block_size`` fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 2 <= self.segments <= 64:
            raise ValueError("a fingerprint has 2 to 64 segments")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows share a component. Rows with a
    null id are assigned a component as usual; ``component_id`` is null only if every member's id is null.
    """
    rows = _with_roots(documents, settings, "doc_id")
    component_ids = store(
        rows.groupBy("root").agg(*columns(component_id="min(doc_id)"))
    )
    return rows.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, choosing the smallest id (nulls last)."""
    rows = _with_roots(documents, settings, "doc_id", f"{ROW_KEY} AS row_key")
    canonical_keys = rows.groupBy("root").agg(
        *columns(row_key="min(struct(doc_id IS NULL, doc_id, row_key)).row_key")
    )
    return fetch_rows(documents, canonical_keys).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. Text shorter than ``shingle_words`` is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        (xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def hamming_components(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    Only distinct fingerprints are indexed, so exact duplicates add no cost here. Each lookup is verified against a
    bucket one bounded block at a time, and each task emits a spanning forest of its edges instead of all pairs.
    """
    distinct_df = store(fingerprints.select("fingerprint").distinct())
    tables = list(_segment_tables(settings))
    segment_keys = ", ".join(key for key, _ in tables)
    entries = distinct_df.selectExpr(
        "fingerprint", f"explode(array({segment_keys})) AS key"
    )
    hot_keys = (
        entries.groupBy("key")
        .agg(*columns(blocks=f"ceil(count(*) / {settings.block_size})"))
        .filter("blocks > 1")
    )
    blocks = (
        entries.join(store(hot_keys), "key", "left")
        .groupBy("key", F.expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))"))
        .agg(*columns(members="collect_list(fingerprint)"))
        .select("key", "members")
    )
    hamming_balls = explode_rows(
        {"own": key, "ball": f"array({', '.join(f'{mask}L' for mask in masks)})"}
        for key, masks in tables
    )
    # Hamming distance is symmetric, so only the larger key of a pair needs to look up the smaller one.
    lookups = (
        distinct_df.selectExpr("fingerprint", hamming_balls)
        .selectExpr("fingerprint", "own", "explode(ball) AS flips")
        .filter("own ^ flips <= own")
        .selectExpr("fingerprint", "own ^ flips AS key")
    )
    candidates = (
        lookups.join(store(blocks), "key")
        .filter("members != array(fingerprint)")
        .select("fingerprint", "members")
    )
    edges = map_slices(
        candidates,
        partial(_verify_links, settings.max_distance),
        "node long, other long",
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_roots(documents: DataFrame, settings: SimHash, *id_exprs: str) -> DataFrame:
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=settings.shingle_words), "long"
    )
    rows = store(
        documents.select(*map(F.expr, id_exprs), fingerprint_col.alias("fingerprint"))
    )
    joined_df = rows.join(hamming_components(rows, settings), "fingerprint", "left")
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _segment_tables(settings: SimHash) -> Iterator[tuple[str, list[int]]]:
    """Yield each segment's SQL key expression and the XOR masks that enumerate its Hamming ball."""
    n_segments = settings.segments
    distance_budget = settings.max_distance + 1
    for segment in range(min(n_segments, distance_budget)):
        start_bit = 64 * segment // n_segments
        width = 64 * (segment + 1) // n_segments - start_bit
        radius = (
            distance_budget // n_segments + (segment < distance_budget % n_segments) - 1
        )
        bit_flips = (
            bits
            for distance in range(radius + 1)
            for bits in combinations(range(width), distance)
        )
        key = f"{segment << 32}L | (shiftrightunsigned(fingerprint, {start_bit}) & {(1 << width) - 1}L)"
        yield key, [sum(1 << bit for bit in bits) for bits in bit_flips]


def _verify_links(max_distance: int, parts: Iterator[pa.RecordBatch]) -> Iterator[list]:
    edge_buffer, n_buffered = [], 0
    for batch in parts:
        members = batch["members"]
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), members.value_lengths().to_numpy()
        )
        candidates = members.flatten().to_numpy()
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        edge_buffer.append(np.stack([probes[is_match], candidates[is_match]]))
        n_buffered += edge_buffer[-1].shape[1]
        if n_buffered >= _MAX_BUFFERED_LINKS:
            yield list(to_star_edges(np.hstack(edge_buffer)))
            edge_buffer, n_buffered = [], 0
    if n_buffered:
        yield list(to_star_edges(np.hstack(edge_buffer)))
