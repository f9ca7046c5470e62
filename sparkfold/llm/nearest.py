"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

Every vector is centred, scaled to length one, rotated at random and reduced to the signs of its
coordinates. Two numbers stay beside these packed bits: the length before scaling, and how
well the signs agree with the rotated vector. They turn the product of a query with the signs
into an unbiased estimate of the exact inner product, and bound its error. Vectors whose
estimate plus error stays under a query's present k-th best are passed over; only the others
are compared exactly.

Queries and vectors meet block by block, each pair of blocks in a task of its own, and a task
sends on only its best per query. Every query meets every vector's code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkfold.llm.saved import saved
from sparkfold.llm.vectors import is_usable, matrix, summed, usual_length
from sparkfold.tables import read_table

QUERY_BLOCK, VECTOR_BLOCK = 4096, 4096  # rows that one task compares with each other, on average
CHUNK = 1 << 16  # pairs that are estimated or compared at once, times 16 for estimates


def random_rotation(length: int, bits: int, seed: int = 7) -> np.ndarray:
    """Orthonormal columns that take vectors of ``length`` to ``bits`` coordinates."""
    normal = np.random.default_rng(seed).standard_normal((bits, length))
    return np.linalg.qr(normal)[0]


def encode(rows: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths from the centre, and agreement of the signs with the rotated rows."""
    rest = rows - centre
    sizes = np.sqrt(np.einsum("ij,ij->i", rest, rest))
    turned = rest / np.where(sizes > 0, sizes, 1)[:, None] @ rotation.T
    agreement = np.abs(turned).sum(1) / np.sqrt(len(rotation))
    return np.packbits(turned > 0, axis=1), sizes, np.where(sizes > 0, agreement, 1)


def _code_column(length: int, centre: np.ndarray, rotation: np.ndarray):
    @F.arrow_udf("signs binary, size double, agreement double")
    def encoded(column: pa.Array) -> pa.Array:
        signs, sizes, agreement = encode(matrix(column, length), centre, rotation)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(signs.shape[1]), len(column), [None, pa.py_buffer(signs)])
        return pa.StructArray.from_arrays([packed.cast(pa.binary()), pa.array(sizes), pa.array(agreement)],
                                          ["signs", "size", "agreement"])
    return encoded


def exact_products(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (q, r), each summed in the same order wherever it stands."""
    return np.concatenate([np.einsum("ij,ij->i", queries[q[a:a + CHUNK]], rows[r[a:a + CHUNK]])
                           for a in range(0, len(q), CHUNK)] or [np.zeros(0)])


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  codes: tuple[np.ndarray, np.ndarray, np.ndarray], centre: np.ndarray, rotation: np.ndarray,
                  k: int, sureness: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query the ``k`` best rows other than those of its own id: query, row and inner product."""
    packed, sizes, agreement = codes
    bits = len(rotation)
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    scale = (sizes / (agreement * np.sqrt(bits))).astype(np.float32)
    spread = sizes * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement * sureness / np.sqrt(bits - 1)
    found = []
    step = max(CHUNK * 16 // len(rows), 1)
    for a in range(0, len(queries), step):
        own = queries[a:a + step]
        estimate = (own @ rotation.T).astype(np.float32) @ signs.T * scale + (own @ centre)[:, None]
        estimate[query_ids[a:a + step, None] == ids] = -np.inf
        reach = estimate + np.sqrt(np.einsum("ij,ij->i", own, own))[:, None] * spread
        # The k best estimates, compared exactly, give a bar that the final k-th best cannot be under.
        bar = np.full(len(own), -np.inf)
        if len(rows) > k:
            first = np.argpartition(estimate, -k, axis=1)[:, -k:]
            q = np.repeat(np.arange(len(own)), k)
            scores = exact_products(own, rows, q, first.ravel()).reshape(-1, k)
            bar = np.where(np.take_along_axis(estimate, first, 1) > -np.inf, scores, -np.inf).min(1)
            np.put_along_axis(reach, first, np.inf, 1)
        q, r = np.nonzero((reach >= bar[:, None]) & (estimate > -np.inf))
        scores = exact_products(own, rows, q, r)
        order = np.lexsort((ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[kept] + a, r[kept], scores[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _search(length: int, centre: np.ndarray, rotation: np.ndarray, k: int, sureness: float):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        if not len(query_ids) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        packed = np.frombuffer(b"".join(vectors["signs"].to_pylist()), np.uint8).reshape(len(ids), -1)
        codes = packed, vectors["size"].to_numpy(), vectors["agreement"].to_numpy()
        q, r, scores = best_of_block(matrix(queries["v"], length), query_ids, matrix(vectors["v"], length), ids,
                                     codes, centre, rotation, k, sureness)
        return pa.table({"query_id": query_ids[q], "id": ids[r], "score": scores})
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vector_id: str = "vec_id",
                       vector: str = "embedding", bits: int = 256, sureness: float = 3.0) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest vectors of every query.

    Nearest means of largest inner product, in double precision; ties go to the smaller id.
    ``is_query`` marks the rows that are queries, and every row is searched but those with the
    query's own id. An id that repeats with different vectors is searched for by its least vector. Null
    ids, null and empty vectors, those of zeros only, with null or non-finite entries, or of
    another length than most take no part. More ``bits`` give closer estimates. The error bound
    holds for a share of the vectors that ``sureness`` sets, in standard deviations; a vector
    beyond it can be missed.
    """
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & is_usable(F.col("v")) & F.exists("v", lambda x: x != 0))
    length = usual_length(rows, "v")
    if not length:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("v") == length)
    totals = summed(rows, "v", length, (length + 1,), lambda m: np.append(m.sum(0), len(m)))
    centre, rotation = totals[:-1] / totals[-1], random_rotation(length, max(bits, -(-length // 8) * 8))
    index = saved(rows.withColumn("code", _code_column(length, centre, rotation)("v"))
                      .select("id", "v", "is_query", "code.*"), "one_bit_codes")
    queries = index.where("is_query").groupBy("id").agg(F.min("v").alias("v"))
    query_blocks, vector_blocks = queries.count() // QUERY_BLOCK + 1, int(totals[-1]) // VECTOR_BLOCK + 1

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its side, once for every block of the other side."""
        return (side.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    right = dealt(index.drop("is_query"), "vector_block", vector_blocks, "query_block", query_blocks)
    found = (left.groupBy("query_block", "vector_block").cogroup(right.groupBy("query_block", "vector_block"))
                 .applyInArrow(_search(length, centre, rotation, k, sureness), "query_id long, id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
