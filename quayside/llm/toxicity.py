"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

A text's features are its distinct words, word pairs and pairs with one word skipped, hashed into a fixed
number of places. Weights are learnt with the FTRL-proximal method: every coordinate has a learning rate of its
own, and an L1 penalty keeps all but the telling ones at exactly 0. What is left is small enough to travel with
the tasks, whatever the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import with_text_columns

BITS = 20
#: ASCII signs and digits separate words like spaces do.
SIGNS = bytes(at if at > 127 or chr(at).isalpha() else 32 for at in range(256))


def features(text: str) -> np.ndarray:
    """The places of all words, neighbouring pairs and pairs around one skipped word, repeats included."""
    words = text.encode().lower().translate(SIGNS).split()
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    first, second = single * np.uint64(0x9E3779B97F4A7C15), single * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([first, first[:-1] + second[1:], (first[:-2] ^ second[2:]) * np.uint64(0x165667B19E3779F9)])
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def learn(texts: list[str], labels: list[int], passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after several passes over the texts in their order; the last place holds the bias."""
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = [np.append(np.unique(features(text)), 1 << BITS) for text in texts]

    def weights(at) -> np.ndarray:
        z = sums[at]
        found = -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares[at])) / rate + l2)
        return np.where(np.abs(z) > l1, found, 0.0)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            own = weights(at)
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, own.sum())))) - label
            grown = squares[at] + error * error
            sums[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * own
            squares[at] = grown
    return weights(slice(None))


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", passes: int = 4, rate: float = 0.3,
                   l1: float = 6.0, l2: float = 1.0) -> dict[int, float]:
    """Learn weights from labelled texts; one task reads them, so hand over a sample of bounded size.

    Rows without a label are left out. The result maps places to weights other than 0, the bias at place
    ``2 ** BITS``; it is empty without rows, and every text then scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(crc32((value or "").encode()), value or "", int(mark)) for batch in batches
                       for value, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())})
        found = learn([row[1] for row in rows], [row[2] for row in rows], passes, rate, l1, l2)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["place", "weight"])

    rows = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("int")).repartition(1)
    return {row.place: row.weight for row in rows.mapInArrow(run, "place bigint, weight double").collect()}


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int = 12_000, key: str = "doc_id") -> DataFrame:
    """Documents with their labels, at most ``rows`` of them, chosen by a hash of the key.

    Only the chosen labels are sent to the documents, so no text moves before it is needed.
    """
    chosen = labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    return docs.join(F.broadcast(chosen), key)


def score_toxicity(docs: DataFrame, weights: dict[int, float], text: str = "text") -> DataFrame:
    """Append ``score``, the likelihood of a toxic text from 0 to 1.

    A null or empty text gets the score of the bias alone; repeated rows score alike; a column named ``score``
    is replaced.
    """
    def start():
        table = np.zeros((1 << BITS) + 1)
        table[list(weights)] = list(weights.values())
        telling, bias = table != 0, table[-1]

        def score(value: str) -> float:
            at = features(value)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + table[np.unique(at[telling[at]])].sum()))))

        return lambda texts: [list(map(score, texts))]

    return with_text_columns(docs, {"score": "double"}, start, text)
