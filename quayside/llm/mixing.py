"""Mix sources, languages and topics to target weights.

Documents fall into cells by source, language and topic. Iterative proportional fitting rakes the cells' token weights:
it scales them to one margin's targets after the other until all hold at once. A cell's sampling probability is its
raked weight over its present one, scaled so that cells short of documents are kept whole. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 8
#: Marks of a topic in a text. The topic with the most marks wins; without any a text is general.
TOPICS = {"licensing": ("Licen", "licen", "opyright"), "contact": ("@", "+", "password", "token"), "tables": (" | ",)}
Targets = dict[str, dict[str, float]]
#: Cells up to which their probabilities are sent to every task; more are joined by a shuffle.
SENT_CELLS = 200_000


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The topic whose marks take up most of a text's bytes, ``general`` without marks or text."""
    def marked(marks: tuple[str, ...]) -> Column:
        left = reduce(lambda rest, mark: F.replace(rest, F.lit(mark), F.lit("")), marks, text)
        return F.coalesce(F.octet_length(text) - F.octet_length(left), F.lit(0))

    return F.greatest(F.struct(F.lit(0).alias("size"), F.lit("general").alias("name")),
                      *(F.struct(marked(marks).alias("size"), F.when(marked(marks) > 0, F.lit(name)).otherwise("general").alias("name"))
                        for name, marks in topics.items()))["name"]


def group_of(column: str, shares: dict[str, float]) -> Column:
    """The value itself if it has a target of its own, else ``other``; nulls are ``other`` too."""
    return F.when(F.col(column).isin(*shares), F.col(column)).otherwise("other") if shares else F.lit("other")


def flattened(margin: str, power: float) -> Column:
    """The present token share of each value of a margin, to ``power``: large shares come down, small ones go up."""
    return F.pow(F.sum("tokens").over(Window.partitionBy(margin)) / F.sum("tokens").over(Window.partitionBy(F.lit(1))), F.lit(power))


def rake(cells: DataFrame, targets: dict[str, dict[str, float] | Column], rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``: shares of the whole that meet every margin's targets.

    Targets are shares by value, what they leave of 1 going to ``other``, or a column in proportion to them. Targets of
    groups without tokens are spread over the rest. Cells are few and slim, one for each source, language and topic that
    occur together, and are raked side by side in one partition.
    """
    whole = Window.partitionBy(F.lit(1))
    cells = cells.coalesce(1).withColumn("weight", F.col("tokens") / F.sum("tokens").over(whole))
    for margin, shares in targets.items():
        if isinstance(shares, dict):
            shares = F.create_map(*(F.lit(x) for pair in {**shares, "other": max(0.0, 1 - sum(shares.values()))}.items() for x in pair))[F.col(margin)]
        cells = cells.withColumn(f"goal_{margin}", shares).withColumn(f"part_{margin}", F.col(f"goal_{margin}") / F.count("*").over(Window.partitionBy(margin)))
        cells = cells.withColumn(f"goal_{margin}", F.col(f"goal_{margin}") / F.sum(f"part_{margin}").over(whole)).drop(f"part_{margin}")
    for _ in range(rounds):
        for margin in targets:
            sums = F.sum("weight").over(Window.partitionBy(margin))
            cells = cells.withColumn("weight", F.when(sums > 0, F.col("weight") * F.col(f"goal_{margin}") / sums).otherwise(0.0))
    return cells.drop(*(f"goal_{margin}" for margin in targets))


def mix(docs: DataFrame, targets: Targets | None = None, power: float = 0.9, seed: int = 0, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS,
        shortfall: float = 0.05) -> DataFrame:
    """Sample documents so that tokens meet the targets of ``source``, ``lang`` and ``topic``.

    Without targets, the present shares of all values are flattened by ``power``: large sources lose weight to small ones.

    Returns the rows drawn, with ``topic``, ``n_tokens`` and ``probability`` added (columns of these names are replaced). A row is drawn
    by a hash of its key, so a run draws what the last one drew, and repeated rows are drawn together. Texts without words
    have no tokens; they are kept with their cell's probability. Documents are never repeated, so a rare cell with a high
    target would thin out all others. The scarcest cells, with at most ``shortfall`` of the target together, are therefore
    kept whole and may stay below their share; all others keep their proportions. Null sources and languages count as ``other``.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    marked = docs.withColumn("topic", topic_of(F.col(text)))
    margins = tuple(targets or ("source", "lang", "topic"))
    counted = marked.groupBy(*margins).agg(F.sum(words).alias("tokens")).checkpoint()
    grouping = {f"group_{margin}": group_of(margin, targets[margin]) if targets else F.coalesce(margin, F.lit("other")) for margin in margins}
    groups = list(grouping)
    marked = marked.withColumns(grouping)
    cells = counted.withColumns(grouping).groupBy(*groups).agg(F.sum("tokens").alias("tokens"))
    raked = rake(cells, {group: targets[margin] if targets else flattened(group, power) for margin, group in zip(margins, groups)}, rounds)
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    scarcest = F.sum("weight").over(Window.partitionBy(F.lit(1)).orderBy(F.desc("ratio"), *groups))
    full = F.max(F.when(F.col("scarcest") > shortfall, F.col("ratio"))).over(Window.partitionBy(F.lit(1)))
    chances = raked.withColumn("ratio", ratio).withColumn("scarcest", scarcest).withColumn("full", full).select(
        *groups, F.least(F.lit(1.0), F.col("ratio") / F.col("full")).alias("probability")).checkpoint()
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    chances = F.broadcast(chances) if chances.count() <= SENT_CELLS else chances
    return marked.drop("probability").join(chances, groups).where(drawn < F.col("probability")).withColumn("n_tokens", words).drop(*groups)
