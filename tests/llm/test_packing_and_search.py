"""Packing, hard negatives and conversation repair against plain versions."""
import math
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.conversations import cheapest_edits, mark_faults, repair_report, repair_turns
from quayside.llm.negatives import mine_hard_negatives
from quayside.llm.packing import cut_documents, pack, plan_sequences


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(odd_docs, no_docs, definition, workdir):
    library = Tokenizer.from_str(definition)
    cut_documents(odd_docs, definition, size=64).write.parquet(workdir)
    placed = pack(odd_docs.sparkSession.read.parquet(workdir), size=64).collect()
    whole = Counter()
    for key in {row.doc_id for row in placed}:
        own = sorted((row for row in placed if row.doc_id == key), key=lambda row: row.piece)
        times = odd_docs.where(F.col("doc_id").eqNullSafe(F.lit(key))).count()
        assert [row.piece for row in own] == sorted([*range(len(own) // times)] * times)
        own = own[::times]
        assert [row.start for row in own] == [64 * row.piece for row in own] and all(row.length == 64 for row in own[:-1])
        text = odd_docs.where(F.col("doc_id").eqNullSafe(F.lit(key))).first().text or ""
        assert np.frombuffer(b"".join(row.token_ids for row in own), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
        whole[times] += 1
    assert whole == {1: odd_docs.count() - 2, 2: 1}
    for sequence in {row.sequence_id for row in placed}:
        end = 0
        for row in sorted((row for row in placed if row.sequence_id == sequence), key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64
    assert pack(cut_documents(no_docs, definition)).count() == 0


def fewest(lengths: list[int], size: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in range(len(rooms)):
            if rooms[room] >= lengths[at]:
                place(at + 1, [*rooms[:room], rooms[room] - lengths[at], *rooms[room + 1:]])
        place(at + 1, [*rooms, size - lengths[at]])

    place(0, [])
    return best


def test_plans_use_every_piece_once_and_few_sequences():
    random = np.random.default_rng(5)
    more = 0
    for _ in range(60):
        lengths = sorted(random.integers(1, 21, 9).tolist(), reverse=True)
        plan = plan_sequences(Counter(lengths), 20)
        used = Counter()
        for need, times in plan:
            assert sum(need.elements()) <= 20
            used.update({length: count * times for length, count in need.items()})
        assert used == Counter(lengths)
        more += sum(times for _, times in plan) - fewest(lengths, 20)
    assert more <= 3
    many = Counter((random.lognormal(5.5, 1, 200_000).astype(int) % 2048 + 1).tolist())
    assert sum(times for _, times in plan_sequences(many)) <= math.ceil(sum(many.elements()) / 2048) + 1


def test_a_frequent_length_is_numbered_in_groups(spark, monkeypatch):
    monkeypatch.setattr("quayside.llm.packing.NUMBERED", 50)
    pieces = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.when(F.col("id") < 900, 7).otherwise(11).cast("long").alias("length"))
    placed = pack(pieces, size=18)
    assert placed.select("sequence_id", "offset").distinct().count() == 1000
    assert placed.agg(F.countDistinct("sequence_id")).first()[0] == 100 + 400


def hard_negatives(rows: list[tuple]) -> set[tuple]:
    """All pairs, straight from the definition."""
    rows = {key: (label, np.floor(256 * np.array(vector, np.float64)).astype(np.int64)) for key, label, vector in rows}
    found = set()
    for anchor, (label, own) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-int(own @ vector), key) for key, (_, vector) in rows.items() if key != anchor)
        for score, positive in [pair for pair in scores if rows[pair[1]][0] == label][:5]:
            inside = [pair for pair in scores if rows[pair[1]][0] != label and 80 * -score <= 100 * -pair[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, key, -score, -other) for rank, (other, key) in enumerate(inside, 1)}
    return found


def test_hard_negatives_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(11)
    centres = random.normal(size=(6, 8))
    vectors = (centres[random.integers(0, 6, 2500)] + random.normal(size=(2500, 8)) / 4).astype(np.float32)
    vectors[::3] = vectors[0]  # one vector holds a third of all rows
    rows = [(key, int(random.integers(0, 3)), vector.tolist()) for key, vector in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 8), (5001, None, [1.0] * 8), (5002, 1, None), (5003, 1, [None] + [1.0] * 7), (5004, 1, [float("nan")] * 8),
           (5010, 1, [float("inf")] * 8), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == hard_negatives(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    large = [(at, at % 2, [1e6 * (at + 1), 1.0]) for at in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(large, "vec_id bigint, label int, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert set(map(tuple, found.collect())) == hard_negatives(large)


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair, by trying all edits that keep roles in order."""
    best = (4 * len(turns), "D" * len(turns))

    def go(at: int, order: str, cost: int, letters: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", order):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", order):
            best = min(best, (cost, letters))
        if inserted < 2:
            for role in "ua":
                go(at, order + role, cost + 3, letters + "I", inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, order, cost + 4, letters + "D", 0)
            if fault not in "bd":
                for letter, role, price in (("K", initial, 0), ("R", "u", 3), ("R", "a", 3)):
                    go(at + 1, order + role, cost + price + 3 * (fault == "t"), letters + letter, 0)

    go(0, "", 0, "", 0)
    return best


def test_the_cheapest_edits_equal_those_of_an_exhaustive_search():
    for length in range(4):
        for turns in product([("u", "-"), ("a", "-"), ("s", "-"), ("u", "t"), ("a", "d"), ("x", "-")], repeat=length):
            assert cheapest_edits(list(turns)) == every_repair(list(turns)), turns
    random = np.random.default_rng(2)
    for _ in range(60):
        turns = [("usa "[a], "-tbd"[b]) for a, b in zip(random.integers(0, 4, 5), random.integers(0, 4, 5) * random.integers(0, 2, 5))]
        assert cheapest_edits(turns) == every_repair(turns), turns
    cost, letters = cheapest_edits([("u", "-"), ("a", "-")] * 20_000 + [("u", "-")])
    assert (cost, letters) == (3, "K" * 40_001 + "I")


def test_conversations_are_repaired_as_reported(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes"),
            (2, None, None, "What now?"), (2, 3, "assistant", " \t"), (None, 0, "user", None), (3, 0, "user", "Hi."), (3, 1, "assistant", "Hi! ")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("audit", F.lit(1))
    faults = {(row.conv_id, row.turn, row.text): row.fault for row in mark_faults(turns).collect() if row.fault != "duplicate"}
    assert faults[1, 4, "Yes"] == "truncated" and faults[2, 3, " \t"] == faults[None, 0, None] == "blank" and faults[3, 1, "Hi! "] is None
    listed = spark.createDataFrame([(9,), (1,), (9,)], "conv_id bigint")
    report = {row.conv_id: row for row in repair_report(turns, listed).collect()}
    assert set(report) == {1, 2, 3, 9, None}
    assert report[1][1:8] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert report[2][1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert report[3][1:8] == (0, 0, 0, 0, 0, 0, "KK") and report[9][1:8] == (0, 0, 0, 0, 0, 0, "")
    done = repair_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("lines"))
    digests = {row.conv_id: row.digest for row in done.select("conv_id", F.sha2(F.array_join("lines.line", "\n"), 256).alias("digest")).collect()}
    empty = report[9].repaired_sha256
    assert all(row.repaired_sha256 == digests.get(key, empty) for key, row in report.items())
    assert repair_report(turns.limit(0)).count() == repair_turns(turns.limit(0)).count() == 0
