"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of rounded components, thus whole numbers. They are found by a vertical
scan. A part of the table holds its vectors by dimension, and each anchor reads the dimensions in the
order of its own components' size. After every few, the least and greatest that the others can still
add bound each row's score, and rows whose bounds leave them no chance are dropped. What is left at
the end has its exact score. One scan finds the positives, a second one the negatives in the window
that each positive opens.

Parts are of bounded size, dealt by a hash of the id. Every part gets all its own rows once and the
anchors in a stream, so no task holds all anchors.

Rows with a null id, label or vector, with a null or non-finite component, or with one of 2**24 or more after scaling
take no part, nor do vectors whose length is not the table's most common one. Of rows with the same
id, which should be equal, one counts. An anchor without positives has no result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketframe.llm.parts import part_of, search_parts
from marketframe.llm.tables import kept

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's: high enough to be hard, low enough not to be a missed positive.
LOWEST, HIGHEST = 50, 95
#: Dimensions read between two looks at the bounds.
STEP = 8
#: A table is dealt out over so many parts, but none gets fewer rows than ``PART_ROWS`` or more than ``PART_VALUES`` components.
PARTS, PART_ROWS, PART_VALUES = 64, 8192, 1 << 23

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Part:
    """Some rows of the table, by dimension; rows of one label lie together, ordered by id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        _, once = np.unique(ids, return_index=True)
        order = once[np.argsort(labels[once], kind="stable")]
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.least, self.greatest = self.columns.min(1), self.columns.max(1)

    def of_label(self, label: str) -> slice:
        return slice(np.searchsorted(self.labels, label), np.searchsorted(self.labels, label, "right"))

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the bitmap ``candidates`` that ``keep`` leaves, with their scores.

        ``keep`` gets the least and the greatest score that each row can have, and tells which rows still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        # what the dimensions from each place on can add
        low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
        rows, scores = np.flatnonzero(candidates), np.zeros(np.count_nonzero(candidates), self.columns.dtype)
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            scores = scores + anchor[read] @ self.columns[read][:, rows]
            to = at + len(read)
            alive = keep(scores + low[to], scores + high[to])
            rows, scores = rows[alive], scores[alive]
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` highest scores, ties by smaller id."""
        return [(int(self.ids[rows[i]]), int(scores[i])) for i in np.lexsort((self.ids[rows], -scores))[:k]]


def highest(k: int) -> Keep:
    """Keep what may be among the ``k`` highest."""
    return lambda low, high: high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)


def highest_within(windows: list[tuple[int, int]], k: int) -> Keep:
    """Keep what may be among the ``k`` highest from the first to the second number of any of ``windows``."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        alive = np.zeros(len(low), bool)
        for least, most in windows:
            sure = low[(low >= least) & (high <= most)]
            bound = max(least, np.partition(sure, -k)[-k]) if len(sure) >= k else least
            alive |= (high >= bound) & (low <= most)
        return alive

    return keep


def find_positives(part: Part, anchor: dict, vector: np.ndarray, k: int) -> list[tuple]:
    candidates = np.zeros(len(part.ids), bool)
    candidates[part.of_label(anchor["label"])] = True
    candidates &= part.ids != anchor["vec_id"]
    return [(None, None, *found) for found in part.best(*part.scan(vector, candidates, highest(k)), k)]


def find_negatives(part: Part, anchor: dict, vector: np.ndarray, k: int, lowest: int, most: int) -> list[tuple]:
    candidates = np.ones(len(part.ids), bool)
    candidates[part.of_label(anchor["label"])] = False
    windows = [(-(-lowest * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
    rows, scores = part.scan(vector, candidates, highest_within([w for w in windows if w[0] <= w[1]], k))
    out = []
    for positive, (low, high) in zip(anchor["positives"], windows):
        inside = (scores >= low) & (scores <= high)
        out += [(positive["id"], positive["score"], *found) for found in part.best(rows[inside], scores[inside], k)]
    return out


_POSITIVES = "array<struct<id:bigint,score:bigint>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _search(rows: DataFrame, anchors: DataFrame, parts: int, dtype: type, find: Callable[..., list[tuple]]) -> DataFrame:
    """What ``find`` gives for each anchor in each part of ``rows``."""

    def matrix(of: pa.Table) -> np.ndarray:
        return of["vector"].combine_chunks().flatten().to_numpy().reshape(len(of), -1).astype(dtype)

    def index(own: pa.Table) -> Part:
        return Part(own["vec_id"].to_numpy(), np.array(own["label"].to_pylist()), matrix(own))

    def answer(part: Part, asked: pa.Table) -> list[tuple]:
        each = zip(asked.select(["vec_id", "label", "positives"]).to_pylist(), matrix(asked))
        return [(anchor["vec_id"], *found) for anchor, vector in each for found in find(part, anchor, vector)]

    known = anchors.select("vec_id", "label", "vector", "positives")
    return search_parts(rows.withColumn("positives", F.lit(None).cast(_POSITIVES)), known, parts, index, answer, _FOUND)


def mine(table: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, most: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """Hard negatives of ``table`` (vec_id, label, embedding): (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best ``positives`` other rows of the same label. For each, the best ``negatives`` rows of other
    labels are returned that score from ``lowest`` to ``most`` percent of it.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < 1 << 24, F.lit(False)) & ~F.isnan(x))
    rows = (
        table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                vector.cast("array<int>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    )
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), largest.alias("largest")).orderBy(F.desc("n"), "size").head()
    size, n, largest = common if common else (0, 0, 0)
    part_rows = max(1, min(max(n // PARTS, PART_ROWS), PART_VALUES // max(size, 1)))
    parts = -(-n // part_rows) or 1
    # whole numbers below 2**53 are exact as doubles, which multiply faster
    dtype = float if (largest or 0) ** 2 * size < 1 << 53 else int
    rows = kept(rows.where(F.size("vector") == (size or -1)).withColumn("part", part_of("vec_id", parts)))
    anchors = rows.where("asks").dropDuplicates(["vec_id"]).withColumn("positives", F.lit(None).cast(_POSITIVES))

    found = _search(rows, anchors, parts, dtype, lambda part, a, v: find_positives(part, a, v, positives))
    first = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = kept(found.withColumn("n", first).where(F.col("n") <= positives).select("anchor_id", F.struct(F.col("vec_id").alias("id"), "score").alias("p")))
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("p").alias("positives"))
    anchors = anchors.drop("positives").join(known, "vec_id")

    found = _search(rows, anchors, parts, dtype, lambda part, a, v: find_negatives(part, a, v, negatives, lowest, most))
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
