"""Pack tokenized documents into fixed-length training sequences using first-fit decreasing bin packing.

A document is split into chunks only if it exceeds the sequence length. Chunks are hash-partitioned into groups of
bounded size, each packed independently. A few thousand random chunks pack almost as efficiently as the whole corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.llm.batches import TEXT_BYTES, map_slices
from meterlake.llm.frames import store_and_measure
from meterlake.llm.tokens import Vocabulary
from meterlake.operators.combine import broadcast_if_small

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``capacity`` tokens per sequence, EOS token ``end_id``, about ``group_size`` chunks a group."""

    capacity: int = 1024
    end_id: int = 0
    group_size: int = 4096
    seed: int = 0


class CapacityTournamentTree:
    """A tournament tree of remaining bin capacities. Each internal node stores the maximum of its two children."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(0, bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log bins). Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"no bin has room for {length}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items first-fit in input order and return the bin index and offset of each."""
    return list(map(CapacityTournamentTree(len(lengths), capacity).place, lengths))


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, split them into chunks and assign each chunk to a sequence.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``start`` is the chunk's position in its document and ``offset`` its position in its sequence, which has no gaps.
    Every token belongs to exactly one chunk. Null or empty text produces only the EOS token. Duplicate rows and rows
    with a null id are treated as separate documents. Ties in length are broken by ``doc_id``, then ``start``.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")
    chunks, metrics = store_and_measure(
        map_slices(
            texts, partial(_tokenize_and_split, vocabulary, packing), _PIECES_SCHEMA
        ),
        rows="count(*)",
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            first_fit(group["length"].to_pylist(), packing.capacity), np.int64
        ).T
        sequence_ids = (group["group_no"].to_numpy() << 32) + bins
        packed = group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return packed.drop_columns("group_no")

    grouped = _assign_hash_groups(chunks, metrics["rows"], packing).groupBy("group_no")
    return grouped.applyInArrow(
        pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    Returns one row per sequence: ``sequence_id``, ``tokens`` (unpadded length), ``ids``, ``doc_ids`` and ``offsets``.
    ``ids`` is padded to ``capacity`` unless its length is a power of two, since those can be batched separately.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        *columns(
            tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    pad_length_expr = f"int(if(bit_count(tokens) = 1, 0, {capacity} - tokens))"
    padding_expr = f"unhex(repeat('{np.array(pad_id, TOKEN_ID).tobytes().hex()}', {pad_length_expr}))"
    return sequences.selectExpr(
        "sequence_id",
        "tokens",
        f"aggregate(pieces.ids, x'', (joined, ids) -> joined || ids) || {padding_expr} AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, packing: PackingConfig, parts: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    encode = vocabulary.encoder()
    for batch in parts:
        chunks = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = np.append(
                encode(text.decode(errors="replace")), packing.end_id
            ).astype(TOKEN_ID)
            for start in range(0, len(token_ids), packing.capacity):
                chunk = token_ids[start : start + packing.capacity]
                chunks.append(
                    (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
                )
        yield list(zip(*chunks))


def _assign_hash_groups(
    chunks: DataFrame, num_chunks: int, packing: PackingConfig
) -> DataFrame:
    """Add ``group_no`` by hashing each chunk's key. Groups skewed by duplicate rows are redistributed by row id."""
    num_groups = max(1, -(-num_chunks // packing.group_size))
    hashed = chunks.withColumn(
        "group_no",
        F.expr(f"pmod(xxhash64({packing.seed}L, doc_id, start), {num_groups})"),
    )
    skewed = (
        hashed.groupBy("group_no")
        .count()
        .filter(F.col("count") > 2 * packing.group_size)
    )
    fallback_expr = (
        f"pmod(xxhash64({packing.seed}L, monotonically_increasing_id()), {num_groups})"
    )
    joined = hashed.withColumn("anywhere", F.expr(fallback_expr)).join(
        broadcast_if_small(skewed), "group_no", "left"
    )
    return joined.selectExpr(
        *chunks.columns, "if(count IS NULL, group_no, anywhere) AS group_no"
    )
