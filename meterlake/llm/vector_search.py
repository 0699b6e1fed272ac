"""Exact top-k search by integer inner product over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so equal or similar vectors cannot cause skew.
Queries are batched into blocks. The search is split into tiles of a few blocks by a few trees, so task size does not
grow with the index or the query count, and tile results are merged by rank. Nothing is collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.llm.batches import flat_map
from meterlake.llm.frames import store, store_and_measure
from meterlake.llm.mtree import NO_SCORE, MTree

_INDEX_SCHEMA = (
    "tree long, ids array<long>, vectors array<long>, pages array<struct<"
    "member: array<long>, child: array<long>, radius: array<double>, parent_distance: array<double>>>"
)


@dataclass(frozen=True)
class Tile:
    """Per-task search limits: up to ``blocks`` blocks of about ``block_size`` queries against up to ``trees`` trees.

    Larger tiles use more memory, shuffle less and prune more. Tile size never changes the result.
    """

    block_size: int = 2048
    blocks: int = 16
    trees: int = 4


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops null vectors, those with a null or non-finite component, and those whose norm is so large (about 3e9 after
    scaling) that their scores would overflow 64 bits.
    """
    squared_norm = f"aggregate(embedding, 0d, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid = embeddings.select("vec_id", "embedding").filter(f"{squared_norm} < 9e18")
    return valid.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def build_index(
    vectors: DataFrame, tree_size: int = 8192, page_size: int = 96
) -> DataFrame:
    """Build and materialize an index with one M-tree of about ``tree_size`` vectors per row.

    ``vectors`` has ``vec_id`` and an integer array ``vector`` without null components, as :func:`quantize` returns.
    Rows with a null id or vector are dropped. The rest are deduplicated by id, keeping the maximum vector.
    """
    if page_size < 2:
        raise ValueError("a page holds two entries or more")
    groups, _ = _group_vectors(vectors, tree_size)
    return store(flat_map(groups, partial(_build_tree_row, page_size), _INDEX_SCHEMA))


def top_k(
    index: DataFrame, queries: DataFrame, k: int, tile: Tile = Tile()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's ``k`` largest inner products.

    ``queries`` follows the input rules of :func:`build_index`. Self-matches by id are excluded and ties go to the
    smaller id. A query returns fewer rows if there are fewer than ``k`` candidates. Shorter vectors are zero-padded.
    """
    max_tree_id = index.agg(F.max("tree")).first()[0] or 0
    blocks, block_count = _group_vectors(queries, tile.block_size)
    index_shards = max_tree_id // tile.trees + 1
    query_shards = -(-block_count // tile.blocks)
    probes = blocks.selectExpr(
        "members",
        f"group_no % {query_shards} AS band",
        f"{_explode_range(index_shards)} AS grove",
    )
    forest = index.selectExpr(
        "ids",
        "vectors",
        "pages",
        f"{_explode_range(query_shards)} AS band",
        f"tree % {index_shards} AS grove",
    )
    tiles = probes.groupBy("band", "grove").cogroup(forest.groupBy("band", "grove"))
    hits = tiles.applyInArrow(
        lambda query_blocks, trees: _search_tile(k, query_blocks, trees),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _explode_range(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"


def _group_vectors(vectors: DataFrame, group_size: int) -> tuple[DataFrame, int]:
    """Hash vectors into groups of about ``group_size``. Return (``group_no``, ``members``) rows and the group count."""
    non_null = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    ).dropna()
    unique, metrics = store_and_measure(
        non_null.groupBy("vec_id").agg(*columns(vector="max(vector)")), rows="count(*)"
    )
    group_count = max(1, -(-metrics["rows"] // group_size))
    grouped = unique.groupBy(
        *columns(group_no=f"pmod(xxhash64(vec_id), {group_count})")
    )
    return (
        grouped.agg(
            *columns(members="sort_array(collect_list(struct(vec_id, vector)))")
        ),
        group_count,
    )


def _as_matrix(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return ids.to_numpy(), matrix


def _build_tree_row(
    page_size: int, number: pa.Scalar, members: pa.ListScalar
) -> Iterator[tuple]:
    tree = MTree.build(*_as_matrix(members), page_size)
    pages = list(zip(tree.member, tree.child, tree.radius, tree.parent_distance))
    yield number.as_py(), tree.ids, tree.vectors.ravel(), pages


def _deserialize_tree(
    ids: pa.ListScalar, vectors: pa.ListScalar, pages: pa.ListScalar
) -> MTree:
    entries = (
        field.flatten().to_numpy().reshape(len(pages), -1)
        for field in pages.values.flatten()
    )
    return MTree(
        ids.values.to_numpy(), vectors.values.to_numpy().reshape(len(ids), -1), *entries
    )


def _search_tile(k: int, query_blocks: pa.Table, trees: pa.Table) -> pa.Table:
    """Search a tile's trees sequentially for each query block, using the hits so far to prune the next tree."""
    forest = list(
        map(_deserialize_tree, trees["ids"], trees["vectors"], trees["pages"])
    )
    results = [np.empty((3, 0), np.int64)]
    for members in query_blocks["members"] if forest else ():
        (query_ids, queries), hits = _as_matrix(members), None
        for tree in forest:
            hits = tree.search(query_ids, queries, k, hits)
        is_hit = hits.scores != NO_SCORE
        results.append(
            np.stack(
                [
                    query_ids.repeat(is_hit.sum(axis=1)),
                    hits.ids[is_hit],
                    hits.scores[is_hit],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
