"""Exact near-duplicate grouping of embeddings by two-level dual-tree traversal of cover trees.

1. Sample a bounded number of seed vectors and assign each vector to a *cell* of its nearest seed:
   the core cell if it is within half the link radius, otherwise the outer cell. Seeds only
   partition the work; each cell's radius is computed from all of its vectors.
2. Traverse a cover tree of the cells against itself. Each cell pair is either pruned as too distant,
   fully linked without comparing its vectors, or kept as a candidate to search. The second case
   keeps the cost linear for a very large group of duplicates.
3. Split cells into bounded-size pages, each with its own cover tree. Tasks then traverse the trees
   of the candidate page pairs.

There are no false negatives. Pruning depends on the data: vectors distributed uniformly in many
dimensions are nearly equidistant, so the cost is quadratic in their number, as it is for any exact
metric tree.
"""

from collections.abc import Iterator
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import settings
from orderlake.llm.batches import struct_array
from orderlake.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    find_pairs_within_radius,
    cosines_to_distances,
)
from orderlake.llm.links import LINK_SUMMARY_SCHEMA, LinkSummary, merge_summaries
from orderlake.llm.tables import deterministic_sample, deduplicate_by_id
from orderlake.operators.frames import union_all
from orderlake.sources.scratch import materialize

# Vectors per page for up to _PAGE_WIDTH dimensions. Pages hold fewer higher-dimensional vectors.
PAGE_VECTORS = settings.Setting("spark.orderlake.llm.pageVectors", 4096)
_PAGE_WIDTH = 256

# Each seed has two cells, so this bounds the cells and cell pairs held in the calling process.
MAX_SEEDS = 512

_NODE_ARRAYS = {"centres": "<i4", "radii": "<f8", "child_offsets": "<i4"}
_PAGE_TYPE = f"struct<{', '.join(f'{name}: binary' for name in ['ids', 'vectors', *_NODE_ARRAYS])}>"


def group_similar_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) linked by cosine similarity >= ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of direct neighbours),
    ``component_id`` (minimum id in its connected component) and ``kept`` (true for that id).

    Similarity is computed in double precision. Null, empty and zero vectors, and those with a null
    or non-finite element, have no links. Vectors of different dimensions never link. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must be between 0 and 1.")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v")
    )
    df = deduplicate_by_id(df, "id")
    valid_df = df.filter(_is_finite_nonzero(F.col("v")))
    # Safe to collect: the number of distinct dimensions is at most the largest dimension.
    dimension_counts = valid_df.groupBy(F.size("v")).count().collect()
    summaries = [
        _build_link_summaries(
            valid_df.filter(F.size("v") == width), width, count, threshold
        )
        for width, count in dimension_counts
        if count > 1
    ]
    empty_df = vectors.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA).limit(0)
    components = merge_summaries(union_all([empty_df, *summaries]))
    component_id = F.coalesce("component_id", "id")
    return df.join(components, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_link_summaries(
    df: DataFrame, width: int, count: int, threshold: float
) -> DataFrame:
    spark = df.sparkSession
    link_radius = float(cosines_to_distances(threshold))
    page_size = max(PAGE_VECTORS.get(spark) * _PAGE_WIDTH // max(width, _PAGE_WIDTH), 1)
    sample = deterministic_sample(df, "id", min(-(-count // page_size), MAX_SEEDS))
    seeds = _normalize_vectors(_to_matrix(sample.toArrow()["v"].combine_chunks()))

    @F.arrow_udf("cell long, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        cosines = _normalize_vectors(_to_matrix(vectors)) @ seeds.T
        distance = cosines_to_distances(cosines.max(axis=1))
        is_outer = distance > link_radius / 2 - ROUNDING_TOLERANCE
        return struct_array(
            cell=2 * cosines.argmax(axis=1) + is_outer, distance=distance
        )

    assigned = df.withColumn("place", assign_cell("v")).select("id", "v", "place.*")
    assigned = materialize(assigned, "placed-vectors")
    cells = assigned.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.ceil(F.count("*") / page_size).alias("pages"),
        F.max("distance").alias("radius"),
        F.min("id").alias("least_id"),
    )
    cells = cells.toArrow().sort_by("cell")
    cell_links, candidate_pairs = _pair_cells(cells, seeds, link_radius)
    guaranteed_links = assigned.join(
        F.broadcast(spark.createDataFrame(cell_links)), "cell"
    )
    with_page_counts = assigned.join(
        F.broadcast(spark.createDataFrame(cells.select(["cell", "pages"]))), "cell"
    )
    verified_links = _search_cell_pairs(
        _build_pages(with_page_counts),
        spark.createDataFrame(candidate_pairs),
        threshold,
    )
    return verified_links.unionByName(guaranteed_links.select(*verified_links.columns))


def _pair_cells(
    cells: pa.Table, seeds: np.ndarray, link_radius: float
) -> tuple[pa.Table, pa.Table]:
    """Return each cell's guaranteed links and the candidate cell pairs that need a search."""
    cell, size, pages, radius, min_id = (column.to_numpy() for column in cells.columns)
    tree = CoverTree.build(seeds[cell // 2], radius)
    a, b, cosines = map(
        np.concatenate, zip(*find_pairs_within_radius(tree, tree, link_radius))
    )
    smaller_first = (size[a] < size[b]) | (size[a] == size[b]) & (a <= b)
    a = a[smaller_first]
    b = b[smaller_first]
    cosines = cosines[smaller_first]
    seed_distance = np.where(a == b, 0, cosines_to_distances(cosines))
    fully_linked = (
        seed_distance + radius[a] + radius[b] + ROUNDING_TOLERANCE <= link_radius
    )
    cross_cell = LinkSummary(min_id, size)
    cross_cell.add(a[fully_linked & (a != b)], b[fully_linked & (a != b)])
    n_links = cross_cell.n_links + np.isin(
        np.arange(len(cell)), a[fully_linked & (a == b)]
    ) * (size - 1)
    cell_links = pa.table(
        {"cell": cell, "anchor": cross_cell.anchors(), "n_links": n_links}
    )
    a, b = a[~fully_linked], b[~fully_linked]
    pairs = {
        "cell_a": cell[a],
        "pages_a": pages[a],
        "cell_b": cell[b],
        "pages_b": pages[b],
    }
    return cell_links.filter(n_links > 0), pa.table(pairs)


def _build_pages(vectors: DataFrame) -> DataFrame:
    """Materialize one row per page with its cover tree, so each tree is built only once.

    Vectors are stored in their input form, which is typically half the size of the normalized one.
    """

    def build_page(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vectors = _to_matrix(rows["v"].combine_chunks())
        tree = CoverTree.build(_normalize_vectors(vectors))
        nodes = {
            name: getattr(tree, name).astype(dtype)
            for name, dtype in _NODE_ARRAYS.items()
        }
        arrays = {"ids": rows["id"].to_numpy(), "vectors": vectors, **nodes}
        serialized = struct_array(
            **{name: pa.array([_serialize_array(a)]) for name, a in arrays.items()}
        )
        return pa.table(
            {"cell": rows["cell"][:1], "page": rows["page"][:1], "tree": serialized}
        )

    paged = vectors.select(
        "id", "v", "cell", F.pmod(F.hash("id"), "pages").alias("page")
    )
    pages = paged.groupBy("cell", "page").applyInArrow(
        build_page, f"cell long, page long, tree {_PAGE_TYPE}"
    )
    return materialize(pages, "cover-trees")


def _search_cell_pairs(
    pages: DataFrame, cell_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Search the candidate cell pairs and return link summaries.

    Side ``a`` is the smaller cell; only its pages are shuffled once per pair.
    """

    def explode_pages(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"pages_{side}") - 1))

    def pages_with_suffix(side: str) -> DataFrame:
        return pages.toDF(*(f"{name}_{side}" for name in pages.columns)).hint("merge")

    same_cell = F.col("cell_a") == F.col("cell_b")
    same_page = same_cell & (F.col("page_a") == F.col("page_b"))
    return (
        cell_pairs.withColumn("page_a", explode_pages("a"))
        .join(pages_with_suffix("a"), ["cell_a", "page_a"])
        .withColumn("page_b", explode_pages("b"))
        .filter(~same_cell | (F.col("page_a") <= F.col("page_b")))
        .join(pages_with_suffix("b"), ["cell_b", "page_b"])
        .select("tree_a", "tree_b", same_page.alias("same"))
        .mapInArrow(
            partial(_search_page_pairs, threshold=threshold), LINK_SUMMARY_SCHEMA
        )
    )


def _search_page_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_page, right_page, same_page in zip(*batch.columns):
            (left_ids, left_tree), (right_ids, right_tree) = _read_page(
                left_page
            ), _read_page(right_page)
            summary = LinkSummary(
                left_ids if same_page.as_py() else np.append(left_ids, right_ids)
            )
            for a, b, cosines in find_pairs_within_radius(
                left_tree, right_tree, cosines_to_distances(threshold)
            ):
                b = b if same_page.as_py() else b + len(left_ids)
                is_link = (cosines >= threshold) & (a < b)
                summary.add(a[is_link], b[is_link])
            yield summary.rows()


def _serialize_array(array: np.ndarray) -> bytes:
    with BytesIO() as buffer:
        np.save(buffer, array)
        return buffer.getvalue()


def _read_page(page: pa.StructScalar) -> tuple[np.ndarray, CoverTree]:
    ids, vectors, *nodes = (
        np.load(BytesIO(serialized)) for serialized in page.as_py().values()
    )
    return ids, CoverTree(_normalize_vectors(vectors), *nodes)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, scaling by the largest magnitude first to avoid overflow and underflow."""
    points = vectors.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
