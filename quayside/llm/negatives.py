"""Hard negatives by an inverted multi-index.

Rows are dealt into shards. In each shard two codebooks, one for either half of the vectors, part the rows into cells.
An anchor's inner product with the rows of a cell is at most the sum of two half scores: that of each half's centre plus
the reach of its radius. A heap walks the cells from the highest bound down, and the search ends once no cell left can
change what is asked for. Two searches follow each other: for an anchor's best rows of its own label, and then, below
the score of each of these, for the best rows of other labels.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Centres of a codebook, rows that they are fitted to, and rows of visited cells that are scored at once.
CENTRES, FITTED, SCORED = 16, 4096, 2048
#: Rows of a shard, at most about.
SHARD = 100_000
#: Up to this magnitude whole numbers are exact as doubles.
EXACT = 2.0**53


class HalfSpace:
    """A codebook for one half of the vectors: centres, the place of each row, and how far each centre's rows reach."""

    def __init__(self, points: np.ndarray):
        sample = points[:FITTED]
        centres = np.unique(sample[:CENTRES], axis=0)
        for _ in range(5):
            nearest = self.nearest(sample, centres)
            centres = np.array([sample[nearest == at].mean(axis=0) if (nearest == at).any() else centre for at, centre in enumerate(centres)])
        self.centres, self.places = centres, self.nearest(points, centres)
        self.radii = np.zeros(len(centres))
        np.maximum.at(self.radii, self.places, np.linalg.norm(points - centres[self.places], axis=1))

    @staticmethod
    def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

    def bounds(self, half: np.ndarray) -> np.ndarray:
        """The highest score that a row of each centre can have with half a vector."""
        return self.centres @ half + np.linalg.norm(half) * self.radii


class MultiIndex:
    """The rows of a shard by cell, a cell being a pair of half-space centres."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        self.halves = HalfSpace(vectors[:, :self.middle]), HalfSpace(vectors[:, self.middle:])
        cells = self.halves[0].places * len(self.halves[1].centres) + self.halves[1].places
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cells[order], np.arange(len(self.halves[0].centres) * len(self.halves[1].centres) + 1))
        self.reach = np.linalg.norm(vectors, axis=1).max()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Each cell's bound with the range of its rows, the highest bound first."""
        first, second = self.halves[0].bounds(anchor[:self.middle]), self.halves[1].bounds(anchor[self.middle:])
        rows, columns = np.argsort(-first), np.argsort(-second)
        high, low, width = first[rows].tolist(), second[columns].tolist(), len(second)
        rows, columns, ends = rows.tolist(), columns.tolist(), self.ends
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, row, column = heapq.heappop(heap)
            cell = rows[row] * width + columns[column]
            yield -bound, ends[cell], ends[cell + 1]
            if column + 1 < width:
                heapq.heappush(heap, (-high[row] - low[column + 1], row, column + 1))
            if column == 0 and row + 1 < len(high):
                heapq.heappush(heap, (-high[row + 1] - low[0], row + 1, 0))

    def scored(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Rows with their scores, cell after cell, each time with a bound on the scores of all rows still to come."""
        largest = np.linalg.norm(anchor) * self.reach
        chosen, held = [], 0
        for bound, start, end in self.cells(anchor):
            if held >= SCORED:
                yield bound + 1e-9 * largest, *self.scores(anchor, np.concatenate(chosen), largest)
                chosen, held = [], 0
            if end > start:
                chosen.append(np.arange(start, end))
                held += end - start
        if held:
            yield -np.inf, *self.scores(anchor, np.concatenate(chosen), largest)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
        if largest < EXACT:
            return rows, (self.vectors[rows] @ anchor).astype(np.int64)
        return rows, self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)


class Best:
    """The highest scores found so far, ties by the smaller id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.size:
            better = scores >= self.scores[-1]
            scores, ids = scores[better], ids[better]
        if len(scores):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            order = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[order], ids[order]

    def certain(self, bound: float) -> bool:
        """Whether rows that score at most ``bound`` can't get in."""
        return len(self.scores) == self.size and self.scores[-1] > bound


def same_label(index: MultiIndex, anchor: int, label: int, vector: np.ndarray, size: int) -> Best:
    """The best other rows of the anchor's label."""
    best = Best(size)
    for bound, rows, scores in index.scored(vector):
        fits = (index.labels[rows] == label) & (index.ids[rows] != anchor)
        best.add(scores[fits], index.ids[rows[fits]])
        if best.certain(bound):
            break
    return best


def other_labels(index: MultiIndex, label: int, vector: np.ndarray, tops: list[int], percent: int, size: int) -> list[Best]:
    """For each top score the best rows of other labels from ``percent`` of it up to itself."""
    found = [Best(size) for _ in tops]
    for bound, rows, scores in index.scored(vector):
        fits = index.labels[rows] != label
        ids, scores = index.ids[rows[fits]], scores[fits]
        for top, best in zip(tops, found):
            inside = (scores <= top) & (scores >= -(-percent * top // 100))
            best.add(scores[inside], ids[inside])
        if all(best.certain(bound) or top < 0 or 100 * bound < percent * top for top, best in zip(tops, found)):
            break
    return found


def padded(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    """Vectors as whole numbers, ``scale`` times each component rounded down; shorter ones end with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def search(rows: DataFrame, anchors: DataFrame, shards: int, scale: float, width: int,
           find: Callable[[MultiIndex, dict, np.ndarray], list[tuple]], result: str) -> DataFrame:
    """What ``find`` gives for every anchor in every shard, where all rows of the shard are indexed before the first anchor."""
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    parts = dealt.unionByName(asked, allowMissingColumns=True).repartitionById(shards, F.col("shard")).sortWithinPartitions(
        F.col("positives").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = [], None
        for batch in batches:
            asking = batch.column("positives").is_valid().to_numpy(zero_copy_only=False)
            first = int(asking.argmax()) if asking.any() else len(asking)
            if first:
                part = batch.slice(0, first)
                held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), padded(part.column("vector"), scale, width)))
            if first == len(asking) or not held and index is None:
                continue
            if index is None:
                index, held = MultiIndex(*map(np.concatenate, zip(*held))), []
            part = batch.slice(first)
            found = [row for anchor, vector in zip(part.select(["id", "label", "positives"]).to_pylist(), padded(part.column("vector"), scale, width))
                     for row in find(index, anchor, vector)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)

    names = result.split()
    return parts.select("id", "label", "vector", "positives").mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def mine_hard_negatives(rows: DataFrame, asked: Column, scale: float = 256, positives: int = 5, negatives: int = 5,
                        percent: int = 80, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives of the rows for which ``asked`` holds: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product of two vectors whose components are ``scale`` times the given ones, rounded down. An
    anchor's positives are its best other rows of the same label. The negatives of a positive are the best rows of
    another label that score at most as high and at least ``percent`` percent of it; ties go to the smaller key. All
    rows are searched, and what is returned is exact.

    Rows without a key, a label or a vector, or with a component that is null or not finite, take no part. Of rows with
    equal keys the one with the smallest label and vector counts. Shorter vectors count as if they ended with zeros.
    Scores have to fit into 64 bits. Every shard gets a copy of each anchor; neither is held by the driver.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    content = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    chosen = usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(content).alias("row"), F.bool_or(asked).alias("asked"))
    anchors, chosen = chosen.where("asked").select("id", "row.*"), chosen.select("id", "row.*")
    size = chosen.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    spark, width = rows.sparkSession, max(size.width or 0, 2)
    shards = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), size.rows // 1000), size.rows // SHARD)

    def nearest(index: MultiIndex, anchor: dict, own: np.ndarray) -> list[tuple]:
        best = same_label(index, anchor["id"], anchor["label"], own, positives)
        return [(anchor["id"], *found) for found in zip(best.ids.tolist(), best.scores.tolist())]

    def below(index: MultiIndex, anchor: dict, own: np.ndarray) -> list[tuple]:
        pairs = [(x["id"], x["score"]) for x in anchor["positives"]]
        found = other_labels(index, anchor["label"], own, [score for _, score in pairs], percent, negatives)
        return [(anchor["id"], *pair, *negative) for pair, best in zip(pairs, found) for negative in zip(best.ids.tolist(), best.scores.tolist())]

    def first(found: DataFrame, size: int, by: list[str], score: str, other: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    none = F.array().cast("array<struct<id:bigint,score:bigint>>")
    near = search(chosen, anchors.withColumn("positives", none), shards, scale, width, nearest, "anchor_id id score")
    known = first(near, positives, ["anchor_id"], "score", "id").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    far = search(chosen, anchors.join(known, "id"), shards, scale, width, below, "anchor_id positive_id positive_score negative_id negative_score")
    return first(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
