"""URL filter by the ratio of two character language models.

Rules decide the URLs that they fit. From these the filter learns two variable-order Markov models, one of accepted
and one of rejected URLs. A longer context counts once it is frequent enough to be trusted and leans on the next
shorter one. The log-likelihood difference per character, held against a threshold calibrated on URLs that took no
part in learning, decides the rest. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest run of characters, a context of three and the character that follows.
LONGEST = 4
#: A run is kept if it holds at least one in so many places, so each length has at most that many runs.
PLACES = 20_000
#: How many characters' worth of evidence the shorter context lends to the longer one.
BACKING = 5.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, its A-Z as small letters, and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host, path = (F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", group) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule is a host, which covers its subdomains, and a path start."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append((rule, ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)))
    return (F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(rule)) for rule, fit in fits)),
            F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(rules[rule])) for rule, fit in fits)))


def runs(spelling: Column) -> Column:
    """All runs of 1 to ``LONGEST`` characters."""
    def of(size: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(spelling), F.lit(1))), lambda at: at + size <= F.length(spelling) + 1)
        return F.transform(starts, lambda at: F.substring(spelling, at, F.lit(size)))

    return F.flatten(F.array(*map(of, range(1, LONGEST + 1))))


def learn_ratios(labelled: DataFrame) -> DataFrame:
    """What each run adds to the log-likelihood difference: ``run`` and ``gain``.

    ``labelled`` has each ``spelling`` with the numbers of its accepted (``yes``) and rejected (``no``) URLs.

    A run's gain is its own log ratio less that of the run without its first character. The gains of all runs that
    end at a place therefore add up to the ratio under the longest known context. Every part of a kept run is at
    least as frequent and so kept too. At most ``LONGEST * PLACES`` rows.
    """
    counted = labelled.select("yes", "no", F.explode(runs(F.col("spelling"))).alias("run")).groupBy("run").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    counted = counted.withColumn("size", F.length("run")).checkpoint()
    totals = counted.where("size = 1").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.count("*").alias("letters")).first()
    all_yes, all_no, letters = (totals[name] or 0 for name in ("yes", "no", "letters"))
    kept = counted.where((F.col("yes") + F.col("no")) * PLACES >= all_yes + all_no)

    level = kept.where("size = 1").select("run", "yes", "no", *(
        ((F.col(side) + 1) / (total + letters + 1)).alias(f"p_{side}") for side, total in (("yes", all_yes), ("no", all_no)))
    ).withColumn("gain", F.log(F.col("p_yes") / F.col("p_no"))).checkpoint()
    gains = level.select("run", "gain")
    for size in range(2, LONGEST + 1):
        context = level.select(F.col("run").alias("context"), F.col("yes").alias("all_yes"), F.col("no").alias("all_no"))
        shorter = level.select(F.col("run").alias("shorter"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
        longer = kept.where(F.col("size") == size).join(context, F.substring("run", 1, size - 1) == F.col("context")).join(
            shorter, F.substring("run", 2, size - 1) == F.col("shorter"))
        level = longer.select("run", "yes", "no", "q_yes", "q_no", *(
            ((F.col(side) + BACKING * F.col(f"q_{side}")) / (F.col(f"all_{side}") + BACKING)).alias(f"p_{side}") for side in ("yes", "no"))
        ).withColumn("gain", F.log(F.col("p_yes") * F.col("q_no") / F.col("p_no") / F.col("q_yes"))).checkpoint()
        gains = gains.unionByName(level.select("run", "gain"))
    return gains


def calibrate(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs, both kinds of error weighing the same.

    It lies midway between the neighbouring scores, and is 0 unless both kinds are there.
    """
    step = F.floor(F.col("score") * 100)
    steps = sorted(map(tuple, scored.where("abs(score) < 20").groupBy(step).agg(
        F.sum("yes"), F.sum("no")).collect()))
    yes, no = (sum(row[at] for row in steps) for at in (1, 2))
    best, threshold, passed_yes, passed_no = 1.0, 0.0, 0, 0
    for (at, here_yes, here_no), (following, *_) in zip(steps, steps[1:]) if yes and no else ():
        passed_yes, passed_no = passed_yes + here_yes, passed_no + here_no
        if (error := passed_yes / yes + 1 - passed_no / no) < best:
            best, threshold = error, (at + 1 + following) / 200
    return threshold


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its key, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    ``rules`` maps a host and path start, such as ``org/``, to ``allow`` or ``block``. URLs that no rule fits are
    allowed if their score reaches the calibrated threshold. A null URL or one without ``://`` has an empty host and
    path; repeated rows get the same verdict; without rules or rows to learn from every score is 0 and allowed. Other
    columns are ignored.
    """
    host, path = url_parts(F.col(url))
    split = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    spelling = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    judged = split.select("*", rule.alias("rule"), verdict.alias("ruled"), spelling.alias("spelling"))

    spellings = judged.groupBy("spelling").agg(
        F.count_if(F.col("ruled") == "allow").alias("yes"), F.count_if(F.col("ruled") == "block").alias("no")).withColumn(
        "learns", F.crc32(F.col("spelling").cast("binary")) % 5 != 0).checkpoint()
    ratios = learn_ratios(spellings.where("learns and yes + no > 0"))
    scored = spellings.select("*", F.explode(runs(F.col("spelling"))).alias("run")).join(F.broadcast(ratios), "run", "left").groupBy("spelling").agg(
        F.first("yes").alias("yes"), F.first("no").alias("no"), F.first("learns").alias("learns"),
        (F.coalesce(F.sum("gain"), F.lit(0.0)) / F.length("spelling")).alias("score")).checkpoint()
    threshold = calibrate(scored.where("not learns and yes + no > 0"))
    return judged.join(scored.select("spelling", "score"), "spelling").select(
        key, "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
