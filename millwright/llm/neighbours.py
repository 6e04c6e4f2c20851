"""Exact top-k inner product search, using dual cover trees per block under a shared top-level index.

Every vector is assigned to a top-level cell, and neighbouring cells form blocks. A query first searches its
home block, the block of its best-scoring cell. Its kth score there is used to prune other cells by their
radii, and it is routed only to the blocks of the remaining cells. Unclustered data allows no pruning.
"""

from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.numbers import floor_div, deterministic_uniform
from millwright.llm.batches import (
    arrow_schema,
    to_list_array,
    map_slices,
    to_padded_matrix,
)
from millwright.llm.cover_tree import (
    UNSET,
    Cells,
    CoverTree,
    DualTreeSearch,
    select_cell_centres,
)
from millwright.llm.staging import StagingStore, keep, scratch
from millwright.operators.frames import join_lookup

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_VECTORS_SCHEMA = "vec_id long, vector array<long>"
_SAMPLED_PER_CELL = 4
_CELLS_PER_BLOCK = 4


class SearchMetrics:
    """Accumulators for query-to-block ``visits`` and inner ``products`` computed. Retried tasks count again."""

    def __init__(self, spark: SparkSession):
        self.visits, self.products = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with floor(scale * x) for each component x of ``embedding``.

    Embeddings that are null, or contain a null, NaN or infinity, are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    block_rows: int = 8192,
    leaf_size: int = 8,
    sample_rows: int = 8192,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to k best vectors per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id, vector or component are ignored, and
    duplicate ids are deduplicated by keeping the smallest vector. Short vectors are zero-padded, and
    scores are clamped to the range of a long. If either input is empty, so is the result.

    Cell centres are chosen from a sample of about ``sample_rows`` vectors, but the cells cover all vectors.
    A task holds about ``block_rows`` vectors and as many queries, even if many are identical. None of these
    sizes affects the result.
    """
    spark = vectors.sparkSession
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    with scratch(spark) as store:
        queries, vectors = store(_deduplicate_vectors(queries)), store(
            _deduplicate_vectors(vectors)
        )
        hits = spark.createDataFrame([], _HITS_SCHEMA)
        if not vectors.isEmpty():
            index = _BlockIndex(vectors, store, block_rows, sample_rows)
            search = partial(
                index.search,
                k=k,
                leaf_size=leaf_size,
                effort=effort or SearchMetrics(spark),
            )
            home_hits = store(
                search(
                    queries.withColumn("floor", F.lit(None).cast("long")), at_home=True
                )
            )
            kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
            min_scores = home_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
                kth_score
            )
            hits = home_hits.union(
                search(queries.join(min_scores, "vec_id", "left"), at_home=False)
            )
        return keep(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


class _BlockIndex:
    """Vectors partitioned into blocks. Cells are laid out contiguously, so a large cell spans several blocks."""

    def __init__(
        self, vectors: DataFrame, store: StagingStore, block_rows: int, sample_rows: int
    ):
        num_vectors, dim, min_id = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.min("vec_id")
        ).first()
        is_sampled = (
            deterministic_uniform(0, "vec_id") < sample_rows / num_vectors
        ) | (F.col("vec_id") == min_id)
        sample = _to_matrix(
            vectors.filter(is_sampled).toArrow().sort_by("vec_id"), dim
        ).astype(np.float64)
        target_cells = max(
            isqrt(num_vectors), _CELLS_PER_BLOCK * num_vectors // block_rows
        )
        centres = select_cell_centres(
            sample, min(target_cells, sample_rows // _SAMPLED_PER_CELL)
        )

        def assign_cells(batch: pa.RecordBatch) -> tuple:
            points = _to_matrix(batch, dim)
            cell = np.argmin(
                np.square(centres).sum(axis=1) / 2 - points @ centres.T, axis=1
            )
            return *batch.columns, cell, np.linalg.norm(points - centres[cell], axis=1)

        assigned = store(
            map_slices(
                vectors, assign_cells, f"{_VECTORS_SCHEMA}, cell long, distance double"
            )
        )
        self._cells = cells = Cells(
            centres, np.zeros(len(centres)), np.zeros(len(centres), np.int64)
        )
        for cell, radius, size in (
            assigned.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
        ):
            cells.radius[cell], cells.size[cell] = radius, size
        self._store, self._block_rows = store, block_rows
        self._per_block = ceil(num_vectors / ceil(num_vectors / block_rows))

        cell_offsets = F.from_json(
            F.lit(str([0, *cells.size.cumsum().tolist()])), "array<long>"
        )
        start, end = (cell_offsets[F.col("cell") + step] for step in (0, 1))
        block = floor_div(
            start + F.pmod(F.xxhash64("vec_id"), end - start), self._per_block
        )
        self._blocks = assigned.select("vec_id", "vector", block.alias("block"))

    def search(
        self,
        queries: DataFrame,
        at_home: bool,
        k: int,
        leaf_size: int,
        effort: SearchMetrics,
    ) -> DataFrame:
        """Return each query's top hits that score at least its ``floor``.

        Searches the query's home block if ``at_home`` is true, otherwise every other unpruned block.
        """
        dim = self._cells.centre.shape[1]
        schema = arrow_schema(_HITS_SCHEMA)

        def search_block(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            if not query_table.num_rows or not vector_table.num_rows:
                return schema.empty_table()
            query_tree, data_tree = (
                CoverTree(_to_matrix(table, dim), leaf_size)
                for table in (query_table, vector_table)
            )
            query_ids = query_table["vec_id"].to_numpy()
            vector_ids = vector_table["vec_id"].to_numpy()
            min_scores = query_table["floor"].fill_null(UNSET).to_numpy()
            tree_search = DualTreeSearch(
                query_tree, query_ids, data_tree, vector_ids, k, min_scores
            )
            effort.visits.add(query_table.num_rows)
            effort.products.add(tree_search.products_computed)
            return pa.table(list(tree_search.results()), schema=schema)

        routed_queries = self._store(self._routed(queries, at_home)).withColumn(
            "block", F.explode("block")
        )
        num_salts = F.ceil(F.count("*") / self._block_rows).alias("lane")
        salt_counts = self._store(routed_queries.groupBy("block").agg(num_salts))

        def group_by_salted_block(df: DataFrame, salt: Column) -> GroupedData:
            joined = join_lookup(
                df, salt_counts, keys=["block"], spread_by="vec_id", count=True
            )
            return joined.withColumn("lane", salt).groupBy("block", "lane")

        query_groups = group_by_salted_block(
            routed_queries, F.pmod(F.xxhash64("vec_id"), F.col("lane"))
        )
        vector_groups = group_by_salted_block(
            self._blocks, F.explode(F.sequence(F.lit(0), F.col("lane") - 1))
        )
        return query_groups.cogroup(vector_groups).applyInArrow(
            search_block, _HITS_SCHEMA
        )

    def _routed(self, queries: DataFrame, at_home: bool) -> DataFrame:
        cells = self._cells
        non_empty_cells = Cells(*(column[cells.size > 0] for column in cells))
        ends = non_empty_cells.size.cumsum()
        first_block = (ends - non_empty_cells.size) // self._per_block
        last_block = (ends - 1) // self._per_block

        def assign_blocks(batch: pa.RecordBatch) -> tuple:
            points = _to_matrix(batch, non_empty_cells.centre.shape[1]).astype(
                np.float64
            )
            home_blocks = (first_block + last_block)[
                np.argmax(points @ non_empty_cells.centre.T, axis=1)
            ] // 2
            if at_home:
                return *batch.columns, to_list_array(
                    home_blocks, np.ones_like(home_blocks)
                )
            candidate_cells = non_empty_cells.within_reach(
                points, batch["floor"].fill_null(UNSET).to_numpy()
            )
            candidate_blocks = (
                _expand_ranges(first_block[idx], last_block[idx])
                for idx in candidate_cells
            )
            return *batch.columns, [
                blocks[blocks != home]
                for blocks, home in zip(candidate_blocks, home_blocks)
            ]

        return map_slices(
            queries, assign_blocks, f"{_VECTORS_SCHEMA}, floor long, block array<long>"
        )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    typed_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(batch: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return to_padded_matrix(pa.table(batch)["vector"].combine_chunks(), dim)


def _expand_ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct integers in the inclusive ranges from ``first[i]`` to ``last[i]``."""
    sizes = last - first + 1
    return np.unique(
        np.repeat(last + 1 - sizes.cumsum(), sizes) + np.arange(sizes.sum())
    )
