"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant. Every way to get there is a path through a lattice of places in the conversation and states of that order.
Dijkstra's search runs from both ends of it; where the two meet, the cheapest path is put together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.text import ROWS

#: What each edit costs, and what a turn that is cut short adds unless it is deleted.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: States of the order, each with the roles that may follow and the state after them; a conversation may end in ENDS.
ORDER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
FOLLOWING = ("su", "ua", "au")
WHITE = r"\x20\x09-\x0D"


def edits(turn: tuple[str, str], state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of a turn, which is given by its role's initial and its fault's."""
    initial, fault = turn
    yield DELETE, "D", state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for role, after in ORDER[state].items():
            if role == initial:
                yield extra, "K", after
            if role in ROLES:
                yield REROLE + extra, "R", after


def inserts(state: int) -> Iterator[tuple[int, str, int]]:
    return ((INSERT, "I", after) for role, after in ORDER[state].items() if role in ROLES)


def sooner_ahead(one: tuple | None, other: tuple | None) -> bool:
    """Whether one chain of letters, first letter first, sorts before another."""
    while one is not other and one and other:
        if one[0] != other[0]:
            return one[0] < other[0]
        one, other = one[1], other[1]
    return one is None and other is not None


def sooner_behind(one: tuple | None, other: tuple | None) -> bool:
    """The same for chains that hold their last letter first, with their length."""
    verdict = (one[2] if one else 0) < (other[2] if other else 0)
    while one is not other:
        ahead = (one[2] if one else 0) - (other[2] if other else 0)
        if not ahead and one[0] != other[0]:
            verdict = one[0] < other[0]
        one, other = one[1] if ahead >= 0 else one, other[1] if ahead <= 0 else other
    return verdict


class Search:
    """Dijkstra's search from one end of the lattice. A label is a cost and the least chain of letters with that cost."""

    def __init__(self, ends: list[tuple[int, int]], step, sooner, forwards: bool):
        self.labels: dict[tuple[int, int], tuple[int, tuple | None]] = dict.fromkeys(ends, (0, None))
        self.settled: set[tuple[int, int]] = set()
        self.step, self.sooner, self.sign = step, sooner, 1 if forwards else -1
        self.heap = [(0, self.sign * place, place, state) for place, state in ends]

    def least(self) -> float:
        while self.heap and self.heap[0][2:] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def advance(self) -> tuple[int, int]:
        """Settle the nearest node. Of equally near ones that with fewer turns behind it comes first, so its chain is final."""
        cost, _, *node = heapq.heappop(self.heap)
        node = tuple(node)
        self.settled.add(node)
        chain = self.labels[node][1]
        for extra, letter, after in self.step(*node):
            known = self.labels.get(after)
            if known and known[0] < cost + extra:
                continue
            longer = (letter, chain, (chain[2] if chain else 0) + 1)
            if known is None or known[0] > cost + extra:
                heapq.heappush(self.heap, (cost + extra, self.sign * after[0], *after))
            elif not self.sooner(longer, known[1]):
                continue
            self.labels[after] = cost + extra, longer
        return node


def letters(chain: tuple | None) -> str:
    out = []
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return "".join(out)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of a repair and the letters of its edits in order, the ASCII-least of equally cheap ones."""
    def ahead(place: int, state: int) -> Iterator[tuple[int, str, tuple[int, int]]]:
        for cost, letter, after in inserts(state):
            yield cost, letter, (place, after)
        if place < len(turns):
            for cost, letter, after in edits(turns[place], state):
                yield cost, letter, (place + 1, after)

    def behind(place: int, state: int) -> Iterator[tuple[int, str, tuple[int, int]]]:
        for before in ORDER:
            for cost, letter, after in inserts(before):
                if after == state:
                    yield cost, letter, (place, before)
            if place:
                for cost, letter, after in edits(turns[place - 1], before):
                    if after == state:
                        yield cost, letter, (place - 1, before)

    front = Search([(0, 0)], ahead, sooner_behind, True)
    back = Search([(len(turns), state) for state in ENDS], behind, sooner_ahead, False)
    best = float("inf")
    while (forth := front.least()) + (rest := back.least()) <= best:
        own, other = (front, back) if forth <= rest else (back, front)
        node = own.advance()
        if node in other.labels:
            best = min(best, own.labels[node][0] + other.labels[node][0])
    crossings = [node for node, (cost, _) in front.labels.items()
                 if (node not in front.settled or node[0] == len(turns)) and node in back.labels and cost + back.labels[node][0] == best]
    return int(best), min(letters(front.labels[node][1])[::-1] + letters(back.labels[node][1]) for node in crossings)


def mark_faults(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Append ``fault``, a turn's first one: ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (it ends
    in no ``.``, ``!`` or ``?``) or null. Null roles and texts count as one space. A column of this name is replaced."""
    said, spoken = F.coalesce(F.col(text), F.lit(" ")), F.coalesce(F.col(role), F.lit(" "))
    earlier = F.row_number().over(Window.partitionBy(key, spoken, said).orderBy(F.asc_nulls_first(turn))) > 1
    return rows.withColumn("fault", F.when(~F.regexp_like(said, F.lit(f"[^{WHITE}]")), "blank").when(earlier, "duplicate")
                           .when(~F.regexp_like(said, F.lit(rf"[.!?][{WHITE}]*\z")), "truncated"))


def _streamed(rows: DataFrame, listed: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's turns twice in a row, first without their texts, so that a task can plan before it reads them."""
    marked = mark_faults(rows.select(key, turn, role, text), key, turn, role, text).select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"), F.coalesce(F.substring("fault", 1, 1), F.lit("-")).alias("fault"))
    tie = F.struct("role", F.substring("text", 1, 64).alias("start"), F.xxhash64("text").alias("hash"))
    twice = marked.withColumn("tie", tie).withColumn("full", F.explode(F.array(F.lit(1), F.lit(2))))
    twice = twice.withColumn("text", F.when(F.col("full") == 2, F.col("text")))
    if listed is not None:
        twice = twice.unionByName(listed.select(F.col(key).alias("key")).distinct().withColumn("full", F.lit(0)), allowMissingColumns=True)
    return twice.repartition("key").sortWithinPartitions("key", "full", F.asc_nulls_first("turn"), "tie", F.col("fault") == "d").select(
        "key", "full", "turn", "role", "text", "fault")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each conversation its key, its turns without texts, cost, letters, and an iterator over edit, role and text."""
    def repaired(letters: str, rows: Iterator[tuple]) -> Iterator[tuple]:
        state = 0
        for letter in letters:
            _, _, _, role, text, _ = next(rows) if letter != "I" else (None,) * 6
            if letter == "D":
                continue
            initial = role[0] if letter == "K" else next(x for x in ORDER[state] if x in ROLES)
            state = ORDER[state][initial]
            yield letter, role if letter == "K" else ROLES[initial], text or ""

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, group in groupby(rows, itemgetter(0)):
        turns, texts = [], iter(())
        for full, part in groupby(group, itemgetter(1)):
            if full == 1:
                turns = [(turn, role[:1], fault) for _, _, turn, role, _, fault in part]
            elif full == 2:
                texts = part
                break
        cost, found = cheapest_edits([turn[1:] for turn in turns])
        yield key, turns, cost, found, repaired(found, texts)


def packed(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches."""
    while held := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def repair_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: key, ``place`` from 0, ``edit`` (K kept, R given another role, I inserted), role and text.

    Turns are taken by their number, those without one first, equal ones by role and text. Rows without a key form one
    conversation. A conversation of which nothing is left has no rows. See ``repair_report`` for what is held in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = ((name, place, *turn) for name, _, _, _, turns in _repairs(batches) for place, turn in enumerate(turns))
        yield from packed(done, schema)

    result = StructType([rows.schema[key]]).add("place", "long").add("edit", "string").add(role, "string").add(text, "string")
    schema = to_arrow_schema(result)
    return _streamed(rows, None, key, turn, role, text).mapInArrow(run, result)


def repair_report(rows: DataFrame, listed: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation on its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between the first and last turn, ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault, ``illegal`` neighbours whose roles can't follow each other. ``cost`` and ``audit`` tell the
    repair: K keeps a turn, R gives it another role, D deletes it, I inserts an empty one. ``repaired_sha256`` is the
    digest of the repaired turns as lines of role, colon and text, so that a later run can tell which ones changed.

    Conversations of ``listed`` without any row are reported with zeros, an empty audit and the digest of nothing.
    Nulls and equal turns are treated as in ``repair_turns``. A task holds a few hundred bytes per turn of one
    conversation at a time, and one text; texts pass through it in order.
    """
    def reported(name: object, turns: list[tuple], cost: int, audit: str, repaired: Iterator[tuple]) -> tuple:
        digest = sha256()
        for place, (_, spoken, said) in enumerate(repaired):
            digest.update(f"{chr(10) * (place > 0)}{spoken}:{said}".encode())
        numbers = {number for number, _, _ in turns if number is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(one[1] + other[1] not in FOLLOWING for one, other in zip(turns, turns[1:]))
        return name, gaps, *map([fault for *_, fault in turns].count, "bdt"), illegal, cost, audit, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed((reported(*found) for found in _repairs(batches)), schema)

    result = StructType([rows.schema[key]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        result = result.add(name, "long")
    result = result.add("audit", "string").add("repaired_sha256", "string")
    schema = to_arrow_schema(result)
    return _streamed(rows, listed, key, turn, role, text).mapInArrow(run, result)
