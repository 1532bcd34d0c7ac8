"""Exact nearest vectors by inner product, with score bounds per dimension (MaxScore).

Each dimension is a query term and its column of values the term's postings. In one block of
vectors a term adds something between a lowest and a highest amount; the distance between the two
is its bound. Terms are taken by falling bound. The last ones, whose bounds together can't lift a
vector from the lowest possible score to the k-th best one found so far, are non-essential. The
essential terms are scored for the whole slice of vectors. The others follow a few at a time,
for the vectors that could still reach the k-th best score. As that score rises, fewer terms are essential.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Mean vectors in a block of candidates and of queries: a pair of blocks takes a few megabytes.
BLOCK, QUERY_BLOCK = 8192, 1024
#: Vectors of a block that are scored between two updates of the k-th best score.
SLICE = 2048
#: Non-essential terms that are added between two looks at which vectors can still compete.
PROBED = 8


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of every component; rows with a null or non-finite part, or without a vec_id, go."""
    finite = F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    )
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms")
    )


def _packed(rows: DataFrame, per_block: int, prefix: str) -> tuple[DataFrame, int]:
    """Rows gathered in hashed blocks of about ``per_block``, all of one dimension, and the number of blocks."""
    blocks = max(1, -(-rows.count() // per_block))
    packed = (
        rows.groupBy(F.size("terms").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(f"{prefix}_block"))
        .agg(F.sort_array(F.collect_list(F.struct("vec_id", "terms"))).alias("rows"))
        .select("size", f"{prefix}_block", F.col("rows.vec_id").alias(f"{prefix}_ids"), F.flatten("rows.terms").alias(f"{prefix}_terms"))
    )
    return packed, blocks


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """The k best (score, id) of one block; ``columns`` holds a row per term, ``ids`` ascend."""
    ends = np.stack([query * low, query * high])
    least, bound = ends.min(0), np.abs(ends[1] - ends[0])
    order = np.argsort(bound)[::-1]
    # What the terms from each place of the order on can add at most, in bounds and in score.
    lift, rest = (np.append(np.cumsum(x[order][::-1])[::-1], 0.0) for x in (bound, least + bound))
    scores, found = np.zeros(0), np.zeros(0, np.int64)
    worst = -np.inf
    for at in range(0, len(ids), SLICE):
        part, names = columns[:, at : at + SLICE], ids[at : at + SLICE]
        essential = int(np.count_nonzero(least.sum() + lift[:-1] >= worst))
        score = query[order[:essential]] @ part[order[:essential]]
        alive = np.flatnonzero((score + rest[essential] >= worst) & (names != own))
        score = score[alive]
        for done in range(essential, len(order), PROBED):
            if not len(alive):
                break
            terms = order[done : done + PROBED]
            if 4 * len(alive) > len(names):  # most are left: adding for all is faster than picking
                score = score + (query[terms] @ part[terms])[alive]
            else:
                score = score + query[terms] @ part[np.ix_(terms, alive)]
            competes = score + rest[min(done + PROBED, len(order))] >= worst
            alive, score = alive[competes], score[competes]
        scores, found = np.concatenate([scores, score]), np.concatenate([found, names[alive]])
        top = np.lexsort((found, -scores))[:k]
        scores, found = scores[top], found[top]
        if len(top) == k:
            worst = scores[-1]
    return scores, found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and terms (whole numbers), as ``quantized`` gives them. A
    query never finds its own vec_id; ties go to the smaller vec_id; with fewer other
    vectors all come back. Only vectors of a query's own length count; a zero-length
    vector scores 0 with others of its kind. Repeated vectors are ranked like any
    others. Scores are exact while they stay below 2**53.
    """
    candidates, c_blocks = _packed(vectors, BLOCK, "c")
    asked, q_blocks = _packed(queries, QUERY_BLOCK, "q")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch["size"][i].as_py()
                ids, wanted = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("c_ids", "q_ids"))
                # Whole numbers in float64: products are exact and use the vector units.
                columns, query = (
                    batch[c][i].values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                    if size else np.zeros((len(n), 1))
                    for c, n in (("c_terms", ids), ("q_terms", wanted))
                )
                columns = np.ascontiguousarray(columns.T)
                low, high = columns.min(1), columns.max(1)
                out = [best_in_block(q, own, ids, columns, low, high, k) for q, own in zip(query, wanted, strict=True)]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(wanted, [len(s) for s, _ in out]),
                        "vec_id": np.concatenate([f for _, f in out]),
                        "score": np.concatenate([s for s, _ in out]).astype(np.int64),
                    }
                )

    # Each pair of blocks has a key of its own, so that pairs spread over all tasks.
    pairs = asked.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))).join(
        candidates.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))),
        ["size", "q_block", "c_block"],
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
