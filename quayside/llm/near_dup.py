"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping.

Documents with equal shingle sets form one class, and only classes go on. Signatures are cut into bands; classes
that agree in a band share a bucket. Small buckets are compared in full. In a large one each member is compared
with the bucket's most popular member, the one that shares most buckets with others and so lies in the midst of its
copies; members that stay apart from it then meet the next most popular ones. What is still apart is searched for
exactly: two linked sets share one of their rarest shingles, which few others hold. Links are confirmed on the full
sets and contracted to groups. The work thus grows with the rows, not with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.shingles import ODD, mixed, shingles
from quayside.llm.text import with_text_columns

#: Places of a signature, in bands of ROWS. Two sets of similarity 0.8 miss each other in 7 of 100,000 cases.
BANDS, ROWS = 24, 5
#: Members up to which a bucket is compared in full, and members that the rest of a larger bucket meets.
SMALL, PIVOTS = 32, 16
#: Shingles are counted by their first so many bits. The counts only order them, so shared places lose no link.
COUNTED_BITS = 18


def super_min_hash(elements: np.ndarray, places: int) -> np.ndarray:
    """A SuperMinHash signature: per place the least rank that any element gives it.

    Every element visits the places in a random order of its own, the j-th of them with a rank between j and
    j + 1. Once each place holds a rank below the next round's, no later visit can change anything.
    """
    best = np.full(places, np.inf)
    rows = np.arange(len(elements))
    state, orders = elements, None
    for visit in range(places):
        state = mixed(state + ODD[0])
        pick = visit + ((state & np.uint64(0xFFFFF)) * np.uint64(places - visit) >> np.uint64(20)).astype(np.int64)
        rank = visit + (state >> np.uint64(20)) * 2.0**-44
        if visit == 0:
            place, first = pick, pick
        else:
            if orders is None:
                orders = np.tile(np.arange(places, dtype=np.int16), (len(elements), 1))
                orders[rows, first] = 0
            place = orders[rows, pick]
            orders[rows, pick] = orders[:, visit]
        np.minimum.at(best, place, rank)
        if best.max() <= visit + 1:
            break
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of a signature."""
    parts = signature.view(np.uint64).reshape(BANDS, ROWS)
    return reduce(lambda keys, at: mixed(keys * ODD[0] + parts[:, at]), range(ROWS), np.arange(BANDS, dtype=np.uint64))


def sign(docs: DataFrame, size: int, text: str) -> DataFrame:
    """Append ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands`` (empty without words)."""
    def start():
        def row(value: str) -> tuple[int, bytes, list[int]]:
            found = shingles(value, size)
            bands = band_keys(super_min_hash(found, BANDS * ROWS)).view(np.int64).tolist() if len(found) else []
            return len(found), blake2b(found.tobytes(), digest_size=16).digest(), bands

        return lambda texts: list(map(list, zip(*map(row, texts))))

    return with_text_columns(docs, {"n_shingles": "long", "set_key": "binary", "bands": "array<long>"}, start, text)


def contract(links: DataFrame) -> DataFrame:
    """The least member of each node's group, from links ``a``, ``b``: columns ``node`` and ``root``.

    Every round each node joins its least neighbour, and the links between the joined nodes are what is left for
    the next one, as in union-find where a root hangs below a smaller one. Long chains shrink by half or more.
    """
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
        least = ends.groupBy(F.col("x.a").alias("at")).agg(F.least(F.col("at"), F.min("x.b")).alias("to")).checkpoint()
        labels = labels.join(least, F.col("root") == F.col("at"), "left").select("node", F.coalesce("to", "root").alias("root"))
        for end in ("a", "b"):
            links = links.join(least, F.col(end) == F.col("at")).drop(end, "at").withColumnRenamed("to", end)
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return labels.checkpoint()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have at least ``percent`` hundredths of their union in common."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class_id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b").checkpoint()


def ordered_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Each pair once, the smaller id first, without those whose set sizes alone rule out a link."""
    likely = F.least("x.size", "y.size") * 100 >= percent * F.greatest("x.size", "y.size")
    return pairs.where(likely & (F.col("x.class_id") != F.col("y.class_id"))).select(
        F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")).distinct()


def places_of(values: np.ndarray) -> np.ndarray:
    """Where the shingles are counted."""
    return (values.view(np.uint64) >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall on each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            total += np.bincount(places_of(batch.column(0).flatten().to_numpy()), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

    table = sets.select("shingles").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[table["place"].to_numpy()] = table["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Replace ``shingles`` by ``size`` and ``rarest``: so many, rarest first, that each linked set holds one of them."""
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    kept = [field for field in sets.schema.fields if field.name != "shingles"]

    def rarest(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, shared.value[places_of(values)]))
        return values[order[:len(values) * (100 - percent) // 100 + 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [value.values.to_numpy() for value in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), pa.array(map(len, found), pa.int64()), pa.array(map(rarest, found), pa.list_(pa.int64()))],
                names=[*(field.name for field in kept), "size", "rarest"])

    return sets.mapInArrow(run, StructType([*kept, *StructType.fromDDL("size bigint, rarest array<bigint>").fields]))


def search(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different ``root`` that can be linked and of which one at least is ``apart``.

    In a common order of all shingles, let two linked sets first agree at one place of each. All that they share lies
    from there on, so neither place can be late. In the smaller set it is so early that the shingles of a
    form that unlinked texts have in common come after it.
    """
    listed = rarest_shingles(sets.join(members, "class_id"), count_shingles(sets), percent)
    held = listed.select(F.struct("class_id", "root", "apart", "size").alias("set"), F.posexplode("rarest").alias("at", "shingle")).select(
        "shingle", "set", (F.col("set.size") - F.col("at")).alias("rest")).checkpoint()
    early = held.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("set.size"))

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        x, y = F.col("x.set"), F.col("y.set")
        enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (x["size"] + y["size"])
        ordered = F.struct(x["size"], x["class_id"]) < F.struct(y["size"], y["class_id"])
        return smaller.alias("x").join(larger.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & ordered & enough & (x["root"] != y["root"])).select(
            F.least(x["class_id"], y["class_id"]).alias("a"), F.greatest(x["class_id"], y["class_id"]).alias("b"))

    return meet(early.where("set.apart"), held).union(meet(early.where("not set.apart"), held.where("set.apart"))).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``size``-word shingles have at least ``percent`` hundredths of their
    union in common; a group is all that links reach. ``component_id`` is the least key of the group and ``kept``
    marks the document that bears it. A text without words has 0 shingles and a group of its own; so has a row
    without a key. Repeated rows get the same result each. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    signed = sign(texts, size, "text").drop("text").checkpoint()
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("size")).checkpoint()

    entries = classes.select(F.struct("class_id", "size").alias("member"), F.explode("bands").alias("bucket"))
    counted = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(counted, "bucket").checkpoint()
    popular = shared.groupBy("member.class_id").agg(F.sum("n").alias("popularity"))
    large = shared.where(F.col("n") > SMALL).withColumn("class_id", F.col("member.class_id")).join(popular, "class_id").select(
        "bucket", "member", F.struct("popularity", -F.col("class_id")).alias("rank")).checkpoint()

    lists = shared.where(F.col("n") <= SMALL).groupBy("bucket").agg(F.sort_array(F.collect_list("member")).alias("all"))
    within = lists.select("all", F.posexplode("all").alias("at", "x")).select(
        "x", F.explode(F.slice("all", F.col("at") + 2, SMALL)).alias("y"))
    centres = large.groupBy("bucket").agg(F.max_by("member", "rank").alias("y"))
    pairs = ordered_pairs(within.unionByName(large.withColumnRenamed("member", "x").join(centres, "bucket").select("x", "y")), percent).checkpoint()

    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(large.select("member.class_id")).distinct()
    sets = shingle_sets(texts.join(compared, "doc_id", "left_semi"), size).checkpoint()
    links = confirm(pairs, sets, percent)
    groups = contract(links)

    def rooted() -> DataFrame:
        """The members of large buckets with their groups so far, and the group of each bucket's most popular member."""
        found = large.join(groups, F.col("member.class_id") == F.col("node"), "left").select(
            "bucket", "member", "rank", F.coalesce("root", "member.class_id").alias("root"))
        return found.join(found.groupBy("bucket").agg(F.max_by("root", "rank").alias("main")), "bucket")

    if not large.isEmpty():
        ranked = Window.partitionBy("bucket").orderBy(F.desc("rank"))
        pivots = rooted().withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= PIVOTS)
        apart = rooted().where("root <> main").select("bucket", F.col("member").alias("x"), F.col("root").alias("own"))
        further = ordered_pairs(apart.join(pivots.select("bucket", F.col("member").alias("y"), "root"), "bucket").where("own <> root"), percent)
        found = confirm(further.join(pairs, ["a", "b"], "left_anti"), sets, percent)
        if not found.isEmpty():
            links = links.union(found)
            groups = contract(links)
        members = rooted().groupBy("member.class_id").agg(F.first("root").alias("root"), F.max(F.col("root") != F.col("main")).alias("apart")).checkpoint()
        if not members.where("apart").isEmpty():
            found = confirm(search(members, sets, percent), sets, percent)
            if not found.isEmpty():
                groups = contract(links.union(found))

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        F.col("set_key").alias("key_of_set"), F.coalesce("root", "class_id").alias("group_id"))
    return signed.join(named, (F.col("set_key") == F.col("key_of_set")) & F.col("doc_id").isNotNull(), "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("group_id", "doc_id"), F.lit(True)).alias("kept"))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The full set of each document, once per key: ``class_id`` and ``shingles``."""
    def start():
        return lambda texts: [[shingles(value, size).view(np.int64) for value in texts]]

    return with_text_columns(docs.dropDuplicates(["doc_id"]), {"shingles": "array<long>"}, start).select(
        F.col("doc_id").alias("class_id"), "shingles")
