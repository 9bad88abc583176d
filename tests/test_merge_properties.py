"""Random batches equal a plain model of the merge rules, loaded one after another or as the files of one batch."""
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.plans.change_ingest import ingest_batch, read_keyed
from tests.test_merge import ROW, SPEC

ROW_STRATEGY = st.tuples(
    st.sampled_from(["P1", "P2", None]),          # plant
    st.sampled_from(["A", "B", None]),            # article
    st.sampled_from([1, 2, 3]),                   # day
    st.integers(min_value=0, max_value=4),        # order (small range: many ties)
    st.integers(min_value=0, max_value=9),        # qty
    st.sampled_from([None, "true", "TRUE", "false"]),
)
# Rows of one batch that tie in identity and order may replace each other either way, so a batch has none.
BATCHES = st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=12, unique_by=lambda row: row[:4]), min_size=1, max_size=3)


FILE = "F_S_DLT_2024010{}000000_0.csv"


def stamp(order):
    return f"202401010000{order:02d}000000001"


def model(batches):
    """Per batch: winner per identity by key; applied when >= stored; tombstones
    ('true' exactly) delete; all-null keys dropped."""
    table = {}
    for i, batch in enumerate(batches):
        winners = {}
        for plant, article, day, order, qty, flag in batch:
            if plant is None and article is None:
                continue
            ident = (day, plant, article)
            rank = (stamp(order), qty, flag is not None, flag or "")
            if ident not in winners or rank > winners[ident][0]:
                winners[ident] = (rank, qty, flag)
        for ident, (rank, qty, flag) in winners.items():
            if ident in table and rank[0] < table[ident][0]:
                continue
            if flag == "true":
                table.pop(ident, None)
            else:
                table[ident] = (rank[0], qty)
    return {(p, a, d, q) for (d, p, a), (_, q) in table.items()}


def frame(spark, batches, first=1):
    """All rows of some batches, each batch with a file name of its own."""
    return spark.createDataFrame([(stamp(o), 1, p, a, d, q, f, FILE.format(at)) for at, batch in enumerate(batches, first)
                                  for (p, a, d, o, q, f) in batch], ROW)


def state(spark, batch, table):
    return {tuple(r) for r in read_keyed(spark, SPEC, batch, table).select("plant", "article", "day", "qty").collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(BATCHES)
def test_sequential_batches_match_model(spark, workdir, batches):
    table = f"{workdir}/{uuid.uuid4().hex}"
    for at, batch in enumerate(batches, 1):
        ingest_batch(spark, SPEC, frame(spark, [batch], at), table)
    assert state(spark, frame(spark, batches), table) == model(batches)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=12, unique_by=lambda row: row[:4]), min_size=2, max_size=8))
def test_files_of_one_batch_match_model(spark, workdir, batches):
    table = f"{workdir}/{uuid.uuid4().hex}"
    ingest_batch(spark, SPEC, frame(spark, batches[:1]), table)
    ingest_batch(spark, SPEC, frame(spark, batches[1:], 2), table, files_in_order=True)
    assert state(spark, frame(spark, batches), table) == model(batches)
