"""Language-model scores from Brown classes.

Frequent words are put into classes by exchange clustering: one word after the other moves to the class whose neighbours
are most like its own. Every further word then joins the class that fits best between the classes found around it, all
over the corpus. A text's probability is the product of class transitions and of each word's probability in its class.
Words seen once stand for those never seen: they share one class, which transitions look past.

Counting covers the whole corpus and is spread over it. Only statistics of frequent words, bounded by the constants
below whatever the corpus, reach the driver and travel with the tasks; counts and classes of all other words are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import ROWS
from quayside.session import fresh_dir

#: Words that travel with the tasks, those that open the classes by exchange, and those that count as neighbours there.
CARRIED, CLUSTERED, NEIGHBOURS = 400_000, 8192, 128
CLASSES, SWEEPS = 48, 4
#: Added to the counts of words seen once or never, and to class transitions in proportion to the class's share.
WORD_PRIOR, CLASS_PRIOR = 0.1, 5.0
#: The token after a text's last word. No word holds a line break.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z as small letters, and the end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """Each token of the texts with its count: ``word`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
                if len(seen) > 500_000:
                    yield flushed()
        yield flushed()

    return docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Frequent words by falling count, the counts, and each word's class."""

    end_class, rare_class, width = CLASSES, CLASSES + 1, CLASSES + 2

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.words, self.counts = words, counts
        self.classes = np.full(len(words), self.rare_class)

    @cached_property
    def places(self) -> dict[bytes, int]:
        return {word: at for at, word in enumerate(self.words)}

    @cached_property
    def class_at(self) -> np.ndarray:
        """The class at each place, and at -1 that of all other words. For use in tasks, where classes no longer change."""
        return np.append(self.classes, self.rare_class)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name not in ("places", "class_at")}

    def look_up(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """All tokens of the texts in a row, their places or -1, and where in the row each text ends."""
        found = [tokens(text) for text in texts]
        words = list(chain.from_iterable(found))
        return words, np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words)), np.cumsum([*map(len, found)]) - 1


def frequent_words(counts: DataFrame, carried: int) -> Lexicon:
    """The most frequent words, at most ``carried`` of them and none over 64 bytes long, and the end."""
    level = F.floor(8 * F.log2("n"))
    short = counts.where(F.octet_length("word") <= 64)
    sizes, total, least = sorted(map(tuple, short.groupBy(level).count().collect()), reverse=True), 0, 1 << 62
    for at, size in sizes:
        total += size
        if total > carried:
            break
        least = at
    table = short.where((level >= least) | (F.col("word") == F.lit(END))).toArrow().to_pydict()
    rows = sorted(zip(table["n"], table["word"]), key=lambda row: (-row[0], row[1]))
    return Lexicon([word for _, word in rows], np.array([n for n, _ in rows], np.float64))


def summed(docs: DataFrame, lexicon, count) -> tuple[np.ndarray, np.ndarray]:
    """Sum what ``count`` finds in batches of texts: codes with their number of times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), 8 * ROWS):
                found = count(lexicon.value, texts[at:at + 8 * ROWS])
                total = found if total is None else total + found
        if total is not None:
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], names=["code", "n"])

    table = docs.select("text").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return table["code"].to_numpy(), table["n"].to_numpy()


def neighbour_counts(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    """How often each clustered word has each of the most frequent words before and after it."""
    at = lexicon.look_up(texts)[1]
    left, right = at[:-1], at[1:]
    after = (left >= 0) & (left < lexicon.clustered) & (right >= 0) & (right < NEIGHBOURS)
    before = (right >= 0) & (right < lexicon.clustered) & (left >= 0) & (left < NEIGHBOURS)
    codes = np.concatenate([left[after] * 2 * NEIGHBOURS + right[after], right[before] * 2 * NEIGHBOURS + NEIGHBOURS + left[before]])
    return np.bincount(codes, minlength=lexicon.clustered * 2 * NEIGHBOURS)


def exchange(words: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each row of neighbour counts, rows by falling frequency.

    The most frequent words open the classes. Then, sweep by sweep, every word leaves its class and joins the one
    where the likelihood of all neighbours given their classes grows most.
    """
    def gain(counts: np.ndarray) -> np.ndarray:
        sums = counts.sum(axis=-1)
        return (counts * np.log(counts + 1e-9)).sum(axis=-1) - sums * np.log(sums + 1e-9)

    own = np.full(len(words), -1)
    totals = np.zeros((min(classes, len(words)), words.shape[1]))
    own[:len(totals)] = range(len(totals))
    totals += words[:len(totals)]
    worth = gain(totals)
    for sweep in range(sweeps):
        moved = 0
        for at in range(0 if sweep else len(totals), len(words)):
            row, was = words[at], own[at]
            if was >= 0:
                totals[was] -= row
                worth[was] = gain(totals[was])
            used = np.flatnonzero(row)
            best = int((gain(totals + row) - worth).argmax()) if len(used) else max(was, 0)
            totals[best] += row
            worth[best] = gain(totals[best])
            own[at], moved = best, moved + (best != was)
        if not moved:
            break
    return own


def histories(lexicon: Lexicon, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class, and the class of the last token before it that isn't rare; texts begin after an end."""
    own = lexicon.class_at[at]
    last = np.maximum.accumulate(np.where(own != lexicon.rare_class, np.arange(1, len(own) + 1), 0))
    before = np.append(lexicon.end_class, own)[np.append(0, last[:-1])]
    return own, before


def transitions(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    """How often each class follows each other one, over the lexicon's words."""
    at = lexicon.look_up(texts)[1]
    own, before = histories(lexicon, at)
    return np.bincount((before * lexicon.width + own)[at >= 0], minlength=lexicon.width ** 2)


def count_surroundings(docs: DataFrame, lexicon) -> DataFrame:
    """The classes around each word that has none yet: ``place``, ``word``, ``code`` and ``n``.

    A code stands for the last class before the word and the next one after it. Words of the lexicon are named by their
    place, others by themselves with the place -1. Rows with the place after the lexicon's last one count which class
    follows which among the words that have one. The lexicon's words seen once are left out: they stay rare.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        size, codes_of_one = len(known.words), known.width ** 2
        moves, listed, others = np.zeros(codes_of_one, np.int64), [], Counter()
        wanted = np.append((known.classes == known.rare_class) & (known.counts > 1), False)

        def made(places, words, codes, times) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(words, pa.binary()), pa.array(codes, pa.int64()), pa.array(times, pa.int64())],
                                              names=["place", "word", "code", "n"])

        def flushed() -> Iterator[pa.RecordBatch]:
            codes, times = np.unique(np.concatenate([np.zeros(0, np.int64), *listed]), return_counts=True)
            yield made(codes // codes_of_one, pa.nulls(len(codes), pa.binary()), codes % codes_of_one, times)
            words, codes = zip(*others) if others else ((), ())
            yield made(np.full(len(words), -1), words, codes, list(others.values()))
            listed.clear()
            others.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                words, at, _ = known.look_up(batch.column(0)[start:start + ROWS].to_pylist())
                own, before = histories(known, at)
                around = before * known.width + histories(known, at[::-1])[1][::-1]
                moves += np.bincount((before * known.width + own)[own != known.rare_class], minlength=codes_of_one)
                listed.append((at * codes_of_one + around)[wanted[at]])
                beyond = np.flatnonzero(at < 0)
                others.update(zip([words[place] for place in beyond], around[beyond].tolist()))
                if len(others) > 300_000 or sum(map(len, listed)) > 4_000_000:
                    yield from flushed()
        yield from flushed()
        codes = np.flatnonzero(moves)
        yield made(np.full(len(codes), size), pa.nulls(len(codes), pa.binary()), codes, moves[codes])

    found = docs.select("text").mapInArrow(run, "place bigint, word binary, code bigint, n bigint")
    return found.groupBy("place", "word", "code").agg(F.sum("n").alias("n"))


def join_classes(surroundings: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The class ``own`` of each word, with its count ``n``, its ``place`` and the codes ``around`` it.

    A word joins the class that the classes around it have most often between them, compared with chance. So many
    codes exist at most, whatever the corpus, that a word's list stays short.
    """
    width, rare = lexicon.width, lexicon.rare_class
    moves = np.zeros(width * width)
    for row in surroundings.where(F.col("place") == len(lexicon.words)).collect():
        moves[row.code] = row.n
    moves = moves.reshape(width, width)
    share = (moves.sum(axis=0) + 1e-3) / (moves.sum() + 1e-3 * width)
    chance = np.log((moves + CLASS_PRIOR * share) / (moves.sum(axis=1, keepdims=True) + CLASS_PRIOR) / share)
    fit = (chance[:, None, :] + chance.T[None, :, :]).reshape(width * width, width)[:, :CLASSES]
    fit[:, moves.sum(axis=0)[:CLASSES] == 0] = -1e9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                around = part.column("around")
                rows = np.repeat(np.arange(len(part)), around.value_lengths().to_numpy())
                codes, times = (around.flatten().field(name).to_numpy() for name in ("code", "n"))
                table = np.bincount(rows * len(fit) + codes, times, len(part) * len(fit)).reshape(len(part), -1)
                total = table.sum(axis=1).astype(np.int64)
                own = np.where(total > 1, (table @ fit).argmax(axis=1), rare)
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("word"), around, pa.array(total), pa.array(own)],
                                                 names=["place", "word", "around", "n", "own"])

    listed = surroundings.where(F.col("place") < len(lexicon.words)).groupBy("place", "word").agg(F.collect_list(F.struct("code", "n")).alias("around"))
    return listed.mapInArrow(run, "place bigint, word binary, around array<struct<code: bigint, n: bigint>>, n bigint, own bigint")


def train_class_model(docs: DataFrame, carried: int = CARRIED, clustered: int = CLUSTERED) -> tuple[Lexicon, DataFrame]:
    """Learn classes, transitions and counts from ``text``: a lexicon to send along, and ``word``, ``n``, ``own`` (the class)
    and ``emission`` (log10 of the share in it) of all words beyond it.

    Null texts count as empty ones, that is as an end alone.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "word-counts")
    count_words(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    lexicon = frequent_words(counts, carried)
    lexicon.n_tokens, lexicon.n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon.clustered = min(clustered, int((lexicon.counts > 1).sum()))
    table = np.zeros(lexicon.clustered * 2 * NEIGHBOURS)
    codes, times = summed(docs, spark.sparkContext.broadcast(lexicon), neighbour_counts)
    table[codes] = times
    lexicon.classes[:lexicon.clustered] = exchange(table.reshape(-1, 2 * NEIGHBOURS))
    if END in lexicon.places:
        lexicon.classes[lexicon.places[END]] = lexicon.end_class

    path = fresh_dir(spark, "word-classes")
    count_surroundings(docs, spark.sparkContext.broadcast(lexicon)).write.parquet(f"{path}/around")
    join_classes(spark.read.parquet(f"{path}/around"), lexicon).write.parquet(f"{path}/own")
    joined = spark.read.parquet(f"{path}/own")
    listed = joined.where("place >= 0").select("place", "own").toArrow()
    lexicon.classes[listed["place"].to_numpy()] = listed["own"].to_numpy()
    others = joined.where("place < 0")

    width, rare = lexicon.width, lexicon.rare_class
    moves = np.zeros(width * width)
    codes, times = summed(docs, spark.sparkContext.broadcast(lexicon), transitions)
    moves[codes] = times
    around = others.select("own", F.inline("around")).groupBy(F.floor(F.col("code") / width).alias("before"), "own").agg(F.sum("n").alias("n"))
    for before, own, n in around.collect():
        moves[before * width + own] += n
    moves = moves.reshape(width, width)
    share = (moves.sum(axis=0) + 1e-3) / (moves.sum() + 1e-3 * width)
    lexicon.moves = np.log10((moves + CLASS_PRIOR * share) / (moves.sum(axis=1, keepdims=True) + CLASS_PRIOR))

    mass = np.bincount(lexicon.classes, lexicon.counts, width)
    n_rare = int((lexicon.classes == rare).sum())
    for own, n, words in others.groupBy("own").agg(F.sum("n"), F.count("*")).collect():
        mass[own] += n
        n_rare += words * (own == rare)
    mass[rare] += WORD_PRIOR * (n_rare + 1)
    mass = np.log10(np.maximum(mass, WORD_PRIOR))
    lexicon.rare_mass = float(mass[rare])
    lexicon.emissions = np.log10(lexicon.counts + WORD_PRIOR * (lexicon.classes == rare)) - mass[lexicon.classes]
    emission = F.log10(F.col("n") + F.when(F.col("own") == rare, WORD_PRIOR).otherwise(0.0)) - F.get(F.lit(mass.tolist()), F.col("own").cast("int"))
    return lexicon, others.select("word", "n", "own", emission.alias("emission"))


def score_texts(docs: DataFrame, lexicon: Lexicon, others: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its words drawn one by one with
    0.1 added to each count. An empty or null text is an end alone. Repeated rows are scored each. Words beyond the
    lexicon meet their counts and classes in a join; every document also sends a row that meets none, so none is lost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    base_mass = float(np.log10(lexicon.n_tokens + WORD_PRIOR * (lexicon.n_words + 1)))
    names = ["row", "doc_id", "word", "before", "n_tokens", "n_known", "base", "score"]

    def padded(values: pa.Array, times: int) -> pa.Array:
        return pa.concat_arrays([values, pa.nulls(times, values.type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        logs, emissions = np.append(np.log10(known.counts + WORD_PRIOR), 0.0), np.append(known.emissions, 0.0)
        for batch in batches:
            keys, texts, rows = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_numpy()
            for start in range(0, len(keys), ROWS):
                part = slice(start, start + ROWS)
                words, at, ends = known.look_up(texts[part])
                own, before = histories(known, at)
                found = at >= 0
                score = np.where(found, known.moves[before, own] + emissions[at], 0.0)
                starts = np.concatenate([[0], ends[:-1] + 1])
                missing = np.flatnonzero(~found)
                ids = rows[part]
                sums = [ends - starts + 1, *(np.add.reduceat(values, starts) for values in (found.astype(np.int64), logs[at], score))]
                columns = [pa.array(np.concatenate([ids, ids[np.searchsorted(ends, missing)]])), padded(keys[part], len(missing)),
                           pa.array([*(b" %d" % row for row in ids), *(words[place] for place in missing)], pa.binary()),
                           pa.concat_arrays([pa.nulls(len(ids), pa.int32()), pa.array(before[missing].astype(np.int32))]),
                           *(padded(pa.array(values), len(missing)) for values in sums)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    parts = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, "row bigint, doc_id bigint, word binary, before int, n_tokens bigint, n_known bigint, base double, score double")
    move = F.get(F.lit(lexicon.moves.ravel().tolist()), (F.col("before") * lexicon.width + F.coalesce("own", F.lit(lexicon.rare_class))).cast("int"))
    unseen = F.lit(float(np.log10(WORD_PRIOR)) - lexicon.rare_mass)
    met = parts.join(others, "word", "left").select(
        "row", "doc_id", "n_tokens", F.coalesce("n_known", (F.col("n") > 0).cast("int"), F.lit(0)).alias("n_known"),
        F.coalesce("base", F.log10(F.coalesce("n", F.lit(0)) + F.lit(WORD_PRIOR))).alias("base"),
        F.coalesce("score", move + F.coalesce("emission", unseen)).alias("score"))
    return met.groupBy("row").agg(*(F.max(name).alias(name) if name == "doc_id" else F.sum(name).alias(name) for name in met.columns[1:])).select(
        "doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * base_mass).alias("base_score"), "score")
