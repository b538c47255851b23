"""Approximate nearest neighbours by cosine, with a permutation index.

A few hundred vectors of the table serve as pivots. Every vector is represented by
its nearest pivots in order, and near vectors order them alike. The table is dealt
into segments of a bounded number of rows. Each segment posts its vectors under
their pivots, with the pivot's place. A query reads the lists of its own pivots,
adds up how well the places agree (Spearman's footrule distance, where an absent
pivot counts as placed last), and ranks the best share of the segment by exact
cosine, then the next share, until one brings nothing nearer. Every row is in the index, and the best of all segments are the answer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.llm.storage import corpus_table, stored, work_folder

PIVOTS = 256
PLACES = 64

# Pivots are chosen among this many rows, taken by a hash of their id.
PIVOT_SAMPLE = 4096

SEGMENT_ROWS = 16_384
QUERY_ROWS = 4_096

# The share of a segment that is ranked by exact cosine in one step, and the least number of rows.
RANKED_SHARE = 0.1
LEAST_RANKED = 500

_FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('Infinity')) "
                  f"AND exists({vector}, x -> x <> 0)")


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Distinct vectors of unit length, from a sample of the table."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    if not sample:
        return np.zeros((0, 0))
    x = np.array(sample, np.float64)
    first = np.sort(np.unique(x, axis=0, return_index=True)[1])[:PIVOTS]
    return x[first] / np.linalg.norm(x[first], axis=1, keepdims=True)


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :PLACES]


class Segment:
    """The inverted file of some vectors. Equal vectors are one entry, so that many
    copies of one don't take the places of others among the candidates."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        self.x, entry = np.unique(x[order], axis=0, return_inverse=True)
        self.ids = ids[np.argsort(entry.ravel(), kind="stable")]
        self.first_id = np.append(0, np.cumsum(np.bincount(entry.ravel())))
        self.norms = np.sqrt((self.x * self.x).sum(axis=1))
        near = nearest_pivots(self.x, pivots)
        self.places = near.shape[1]
        order = np.argsort(near.ravel(), kind="stable")
        self.rows, self.at = np.divmod(order, self.places)
        self.begins = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def search(self, query_id: int, q: np.ndarray, near: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """The ``k`` rows nearest to ``q`` of those whose pivots agree best with ``near``."""
        lists = [slice(self.begins[p], self.begins[p + 1]) for p in near]
        rows = np.concatenate([self.rows[s] for s in lists])
        # A pivot that both have brings the footrule distance down by twice this.
        gain = self.places - np.concatenate([np.maximum(self.at[s], place) for place, s in enumerate(lists)])
        agree = np.bincount(rows, gain, len(self.x)).astype(np.int16)
        order = np.argsort(-agree, kind="stable")
        step = max(LEAST_RANKED, int(RANKED_SHARE * len(order)))
        best, score = np.empty(0, np.int64), np.empty(0)
        # Entries that hold only rows of the query's id are left out in the end.
        enough = k + np.count_nonzero(self.ids == query_id)
        # Many vectors may be about as near as the nearest, more than one step
        # holds, so steps go on until one brings nothing better.
        for start in range(0, len(order), step):
            more = order[start:start + step]
            cosine = (self.x[more] * q).sum(axis=1) / (self.norms[more] * np.sqrt((q * q).sum()))
            if len(score) >= enough and cosine.max() <= score[-1]:
                break
            best, score = np.append(best, more), np.append(score, cosine)
            top = np.lexsort((self.ids[self.first_id[best]], -score))[:enough]
            best, score = best[top], score[top]
        found = []
        for t in range(len(best)):
            rows = self.ids[self.first_id[best[t]]:self.first_id[best[t] + 1]]
            found += [(-float(score[t]), int(i)) for i in rows[rows != query_id][:k]]
        return [(query_id, i, -s) for s, i in sorted(found)[:k]]


def _searched(pivots, k):
    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        x = np.array(table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False), np.float64).reshape(len(ids), -1)
        found = []
        if (~asks).any() and asks.any():
            segment = Segment(ids[~asks], x[~asks], pivots)
            ids, x = ids[asks], x[asks]
            order = np.lexsort((*x.T[::-1], ids))
            query_ids, first = np.unique(ids[order], return_index=True)
            queries = x[order][first]
            for query_id, q, near in zip(query_ids.tolist(), queries, nearest_pivots(queries, pivots)):
                found += segment.search(query_id, q, near, k)
        columns = list(zip(*found)) or [()] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (``vec_id``
    long, ``vector``): ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the
    cosine). Ties go to the smaller id.

    Vectors that are null, zero, or have a component that is null or not finite
    take no part, nor do those of another length than most, nor rows without id. Rows
    that share an id are all candidates, but not for each other, and ask once, with the
    vector that comes first in order.
    """
    folder = work_folder(vectors.sparkSession, "nearest-vectors")
    good = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
                                 is_query.alias("is_query"))
                  .where(F.col("vec_id").isNotNull() & usable("vector")), f"{folder}/vectors")
    sizes = good.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, rows, asked = most or (0, 0, 0)
    good = good.where(F.size("vector") == size)
    pivots = choose_pivots(good)
    segments, blocks = -(-rows // SEGMENT_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    # Each segment meets each block of queries in one task.
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = good.select("vec_id", "vector", F.lit(False).alias("asks"), spread(segments).alias("segment"), every(blocks).alias("block"))
    queries = good.where("is_query").select("vec_id", "vector", F.lit(True).alias("asks"), spread(blocks).alias("block"), every(segments).alias("segment"))
    found = rows.unionByName(queries).groupBy("segment", "block").applyInArrow(_searched(pivots, k), _FOUND)
    turn = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one of a tables folder."""
    vectors = corpus_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
