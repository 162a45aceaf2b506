"""Nearest neighbours with a permutation index.

A vector is described by its nearest pivots, in order. Each part of the table posts its
vectors in the inverted files of their pivots; a query reads the files of its own
pivots, ranks what it finds by footrule distance (how far the shared pivots
moved) and measures the true distance of the best. Every vector is indexed, once; only the pivots
come from a bounded sample. Queries stream by every part and never meet in one place.

Vectors that are null, zero, or hold a null or non-finite component take no part,
nor do those whose length is not the sample's most common one. Equal vectors share one
entry in a part and are returned in the order of their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketframe.llm.parts import part_of, search_parts
from marketframe.llm.tables import read, sampled

PIVOTS, NEAREST_PIVOTS = 128, 32
#: Vectors drawn, by hash, to choose pivots from.
SAMPLE = 4096
#: Best-ranked entries measured per query in each part: this share of them, and at least so many.
MEASURED_SHARE, MEASURED_LEAST = 0.2, 1000
#: Vectors indexed together.
PART = 10_000


def usable(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def choose_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Distinct sample vectors, far from each other."""
    sample = np.unique(sample, axis=0)
    far, chosen = np.full(len(sample), np.inf), [len(sample) // 2]
    while len(chosen) < min(pivots, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        # halfway between the farthest vector, often an outlier, and a typical one
        chosen.append(int(np.argsort(far)[(len(far) + np.count_nonzero(far == 0)) * 3 // 4 if len(far) > 4 * pivots else -1]))
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    apart = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(apart, axis=1, kind="stable")[:, :NEAREST_PIVOTS]


class Part:
    """The distinct vectors of one part of the table, posted in the files of their pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.pivots = pivots
        self.vectors, entry = np.unique(vectors[order], axis=0, return_inverse=True)
        by_entry = np.argsort(entry.ravel(), kind="stable")
        self.ids = ids[order][by_entry]
        self.starts = np.searchsorted(entry.ravel()[by_entry], np.arange(len(self.vectors) + 1))
        ranked = nearest_pivots(self.vectors, pivots)
        self.length = ranked.shape[1]
        self.posted = np.argsort(ranked.ravel(), kind="stable")
        self.files = np.searchsorted(ranked.ravel()[self.posted], np.arange(len(pivots) + 1))
        self.measured = min(len(self.vectors), max(MEASURED_LEAST, int(MEASURED_SHARE * len(self.vectors))))

    def nearest(self, query: int, vector: np.ndarray, own: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """(query, id, distance) of the ``k`` nearest found to a vector whose nearest pivots are ``own``."""
        # a pivot that only one of the two has counts as if it came just after the last
        saved = np.zeros(len(self.vectors))
        for place, pivot in enumerate(own):
            at = self.posted[self.files[pivot] : self.files[pivot + 1]]
            other = at % self.length
            saved[at // self.length] += 2 * self.length - place - other - np.abs(place - other)
        best = np.argpartition(-saved, self.measured - 1)[: self.measured]
        distance = np.sqrt(((self.vectors[best] - vector) ** 2).sum(1))
        limit = np.sort(distance)[min(k, len(distance) - 1)]
        rows = []
        for e, d in zip(best[distance <= limit], distance[distance <= limit]):
            same = self.ids[self.starts[e] : min(self.starts[e] + k + 1, self.starts[e + 1])]
            rows += [(float(d), int(i)) for i in same if i != query]
        return [(query, i, d) for d, i in sorted(rows)[:k]]


def nearest(table: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of ``table`` (vec_id, embedding) to each query row."""
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("embedding"))
    some = sampled(rows.select("vec_id", "embedding"), 2 * SAMPLE)
    sample = some.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"].to_pylist()
    sizes = [len(v) for v in sample]
    size = max(sorted(set(sizes)), key=sizes.count, default=0)
    pivots = choose_pivots(np.array([v for v in sample if len(v) == size])) if size else np.zeros((0, 0))
    rows = rows.where(F.size("embedding") == (size or -1))
    parts = -(-rows.count() // PART) or 1
    queries = rows.where("asks").select("vec_id", "embedding")

    def answer(part: Part, asked: pa.Table) -> list[tuple]:
        vectors = _matrix(asked["embedding"].combine_chunks())
        each = zip(asked["vec_id"].to_pylist(), vectors, nearest_pivots(vectors, pivots))
        return [found for query, vector, own in each for found in part.nearest(query, vector, own, k)]

    found = search_parts(
        rows.withColumn("part", part_of("vec_id", parts)), queries, parts,
        lambda own: Part(own["vec_id"].to_numpy(), _matrix(own["embedding"].combine_chunks()), pivots), answer,
        "query_id long, vec_id long, score double",
    )
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to each one whose id ends in 00."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
