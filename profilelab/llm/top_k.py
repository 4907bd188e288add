"""Exact top-k search by inner product in three phases with a uniform threshold.

Vectors are cut into slices, so the score of a pair is a sum over slices.
First, each slice lists its best partial scores for every query; scoring these
few pairs in full gives a cutoff that the true k-th score can't fall below.
A pair that reaches the cutoff must reach an equal share of it in some slice, so
in the second phase each slice gives all pairs that do.  The third scores these
in full and keeps the best.  The slices of a block of vectors lie together, so
pairs are scored where they are found and only the best ones are sent on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profilelab.session import scratch_path, ship_package
from profilelab.sources.tables import read_table, store_step

K, SLICES = 5, 2
#: Queries and candidates that meet in one task at a time, and the queries that are scored together there.
QUERY_BLOCK, CANDIDATE_BLOCK, AT_ONCE = 20_000, 20_000, 128


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices; floating-point arithmetic serves where it is exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < 2**53 else left @ right.T


def k_best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores; ties go to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def at_sites(queries: DataFrame, candidates: DataFrame, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
    """Pairs that ``chosen`` marks in some slice, with their full score: the ``k`` best of each query and block of candidates.

    Blocks of queries meet blocks of candidates, so a task holds two blocks
    whatever the size of the tables.  ``chosen`` gets a slice's partial scores
    (a row for each query) and the queries' cutoffs.
    """
    ship_package(queries.sparkSession)
    n_queries, n_candidates = (-(-df.count() // size) for df, size in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    keys = ["dimensions", "query_block", "candidate_block"]

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(left) and len(right):
            ids, vectors = right["vec_id"].to_numpy(), np.stack(right["vector"])
            width = -(-vectors.shape[1] // SLICES)
            for start in range(0, len(left), AT_ONCE):
                part = left.iloc[start:start + AT_ONCE]
                query, sides, cutoff = part["vec_id"].to_numpy(), np.stack(part["vector"]), part["cutoff"].to_numpy()
                total, marked = np.zeros((len(query), len(ids)), dtype=np.int64), np.zeros((len(query), len(ids)), dtype=bool)
                for first in range(0, SLICES * width, width) if width else [0]:
                    partial = products(sides[:, first:first + width], vectors[:, first:first + width])
                    marked |= chosen(partial, cutoff)
                    total += partial
                rows, columns = np.nonzero(marked & (total >= cutoff[:, None]) & (query[:, None] != ids))
                pairs = query[rows], ids[columns], total[rows, columns]
                kept = k_best(*pairs, k)
                found.append(pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), (values[kept] for values in pairs), strict=True))))
        return pd.concat(found)

    left, right = (df.withColumn("dimensions", F.size("vector")) for df in (queries, candidates))
    left = left.withColumn("query_block", block(n_queries)).withColumn("candidate_block", every(n_candidates))
    right = right.withColumn("candidate_block", block(n_candidates)).withColumn("query_block", every(n_queries))
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(meet, "query_id bigint, vec_id bigint, score bigint")


def best(scored: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores, ranked; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, other than the query itself.

    Both tables have ``vec_id`` and an integer array ``vector``.  Rows with a
    null id or vector are left out, and of rows with one id the smallest vector
    counts.  A query only meets vectors of its own length, and a query with
    fewer partners gets them all.
    """
    path = scratch_path(vectors.sparkSession, "vectors")
    present = [df.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")) for df in (queries, vectors)]
    queries, vectors = (store_step(df, f"{path}/{name}") for df, name in zip(present, ("queries", "all"), strict=True))
    # Of equal vectors only the first k, and one more in place of the query itself, can come into any list.
    same = Window.partitionBy("vector_hash", "vector").orderBy("vec_id")
    candidates = store_step(vectors.withColumn("vector_hash", F.xxhash64("vector")).withColumn("nth", F.row_number().over(same))
                            .where(F.col("nth") <= k + 1).select("vec_id", "vector"), f"{path}/candidates")

    def locally_best(scores: np.ndarray, _: np.ndarray) -> np.ndarray:
        """The k highest partial scores of each query, and one more in place of the query itself."""
        marked, n = np.zeros(scores.shape, dtype=bool), min(k + 1, scores.shape[1])
        np.put_along_axis(marked, np.argpartition(scores, -n, axis=1)[:, -n:], True, axis=1)
        return marked

    no_cutoff = F.lit(-(2**62))
    lists = at_sites(queries.withColumn("cutoff", no_cutoff), candidates, locally_best, k)
    cutoffs = store_step(best(lists, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")), f"{path}/cutoffs")
    with_cutoff = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", no_cutoff))
    enough = at_sites(with_cutoff, candidates, lambda scores, cutoff: scores >= -(-cutoff // SLICES)[:, None], k)
    return best(enough, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the embeddings table for every fiftieth of its vectors, in whole numbers so that results are exact."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return search(vectors.where(F.col("vec_id") % 50 == 0), vectors)
