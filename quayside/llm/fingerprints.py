"""Document fingerprints by consistent weighted sampling.

A text's terms are its neighbouring word pairs, weighted by how often they occur. Each sample draws one term, with
gamma-distributed values that depend on the term and the sample alone, so that two texts draw the same term at the
same weight level with a probability equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.shingles import ODD, mixed
from quayside.llm.text import ARROW, with_text_columns

SAMPLES = 128
EMPTY = np.zeros(SAMPLES, np.uint16)
#: An odd factor for each sample. It gives every term a value of its own, from which the sample's draws follow.
FACTORS = np.random.default_rng(20240229).integers(0, 1 << 64, (SAMPLES, 1), np.uint64) | np.uint64(1)
#: Terms that are drawn for at once.
BLOCK = 512
#: Bytes of text that a task compares, at most about.
TASK_BYTES = 64 << 20


def exponential(values: np.ndarray) -> np.ndarray:
    """Draws from Exp(1) that grow with the 64-bit values."""
    return -np.log1p(-((values >> np.uint64(11)) + 0.5) * 2.0**-53)


def weighted_draws(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of what each sample compares, and the weight level, for terms by their values.

    Step r and cost c are Gamma(2, 1) and shift b is U(0, 1). They are put together from exponential draws: r as the sum
    of r(1 - b) and rb, and c so that a term of weight 1 compares by the draw of its value alone.
    """
    single = exponential(values)
    cost = single + exponential(mixed(values + ODD[0]))
    before, after = exponential(mixed(values + ODD[1])), np.log(cost / single)
    step = before + after
    level = np.floor((np.log(weights) + before) / step)
    return np.log(cost) - step * level - after, level


def fingerprint(text: str) -> np.ndarray:
    """The samples of a text as 16-bit values; all 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return EMPTY
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    terms, weights = np.unique(mixed(np.concatenate([ODD[:1], hashed[:-1]]) * ODD[1] + hashed), return_counts=True)
    often = weights > 1
    once, many, weights = terms[~often], terms[often], weights[often]
    chosen, level, value = np.zeros(SAMPLES, np.uint64), np.zeros(SAMPLES), np.full(SAMPLES, np.inf)
    if len(once):
        chosen = np.min([(FACTORS * once[at:at + BLOCK]).min(axis=1) for at in range(0, len(once), BLOCK)], axis=0)
        value = np.log(exponential(chosen))
    samples = np.arange(SAMPLES)
    for at in range(0, len(many), BLOCK):
        values = FACTORS * many[at:at + BLOCK]
        found, levels = weighted_draws(values, weights[at:at + BLOCK])
        least = found.argmin(axis=1)
        better = found[samples, least] < value
        value, chosen, level = (np.where(better, new[samples, least], old) for new, old in ((found, value), (values, chosen), (levels, level)))
    return ((mixed(chosen + level.astype(np.uint64) * ODD[0]) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal samples, an estimate of the generalised Jaccard similarity."""
    return float((one == other).mean())


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``fingerprint``, 128 samples of 16 bits as hexadecimal text.

    Equal texts have equal fingerprints; so have texts that differ in white space or the case of A-Z only. A null or
    empty text has a fingerprint of zeros, which no text with words shares. A column of this name is replaced.
    """
    return with_text_columns(docs, {"fingerprint": "string"}, lambda: lambda texts: [[fingerprint(x).tobytes().hex() for x in texts]], text)


class Marked:
    """A text with its fingerprint."""

    def __init__(self, text: str):
        self.text, self.fingerprint = text, fingerprint(text)


def compare_with_next(docs: DataFrame, compare: Callable[[Marked, Marked], tuple], columns: dict[str, str],
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and what ``compare`` gives for it and the next document in key order.

    The first document follows the last; a single one follows itself. Keys are whole numbers; rows without one come first,
    and rows with equal keys follow each other by a hash of their text. A null text counts as an empty one.

    Documents are dealt out by ranges of the key, and each range ends with a copy of the next one's first document.
    Every text thus moves once, and a task holds two documents at a time.
    """
    number = F.col(key).cast("long")
    placed = docs.select(number.alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(number, F.lit(-1 << 63)).alias("place"))
    size = placed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    shares = [at / (4 * width) for at in range(1, 4 * width)]
    # Ranges are cut by doubles, which never turn the order of whole numbers around; within a range the numbers themselves count.
    placed = placed.withColumn("about", F.col("place").cast("double"))
    bounds = sorted(set(placed.select(F.percentile_approx("about", shares, 80 * width)).first()[0] or [0.0]))
    placed = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="about", outputCol="range").transform(placed).drop("about")
    heads = sorted(map(tuple, placed.groupBy("range").agg(F.min("place")).collect()))
    copies = docs.sparkSession.createDataFrame([(place, heads[at - 1][0]) for at, (_, place) in enumerate(heads)], "place bigint, previous double")
    own = F.struct("range", F.lit(False).alias("copied"))
    copy = F.when(F.col("previous").isNotNull(), F.struct(F.col("previous").alias("range"), F.lit(True).alias("copied")))
    dealt = placed.join(F.broadcast(copies), "place", "left").withColumn("to", F.explode(F.array_compact(F.array(own, copy))))
    ordered = dealt.select("key", "text", "place", "to.*").repartition(width, "range").sortWithinPartitions(
        "range", "copied", "place", F.xxhash64("text"), "text").select("key", "text", "copied")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for name, value, copied in zip(*(batch.column(at).to_pylist() for at in range(3))):
                if copied and held is None:
                    continue
                marked = Marked(value)
                if held:
                    rows.append((held[0], *compare(held[1], marked)))
                held = None if copied else (name, marked)
            yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind) for at, kind in enumerate(types)], names=names)
            rows = []

    names, types = [key, *columns], [pa.int64(), *map(ARROW.get, columns.values())]
    return ordered.mapInArrow(run, ", ".join(f"`{name}` {kind.replace('long', 'bigint')}" for name, kind in {key: "long", **columns}.items()))
