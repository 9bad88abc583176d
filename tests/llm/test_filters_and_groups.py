"""URL verdicts, quality, personal data, near duplicates, mixing and archives against plain versions."""
import hashlib
import re
import time
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.archive import read_archive, write_archive
from quayside.llm.mixing import mix, rake
from quayside.llm.near_dup import BANDS, ROWS, near_duplicates, super_min_hash
from quayside.llm.pii import find_personal_data, find_spans, redact
from quayside.llm.quality import Measured, judge_quality, measure_quality, rank_rules
from quayside.llm.shingles import shingles
from quayside.llm.url_filter import judge_urls


def test_rules_decide_urls_and_the_model_decides_the_rest(spark):
    hosts = {"good.org": "garden", "bad.com": "casino"}
    random = np.random.default_rng(2)
    names = ["".join(random.choice(list(ascii_lowercase), 6)) for _ in range(700)]
    urls = [f"https://{names[at]}.{host}/{word}/{at}" for at in range(300) for host, word in hosts.items()]
    unknown = [f"http://{names[-at]}.net/{'garden' if at % 2 else 'casino'}/{at}?q#x" for at in range(100)]
    odd = [None, "", "no scheme", "HTTP://A.B.Org?x", "x://Sub.GOOD.org/garden/é\n1", "https://good.org/secret/a", "https://good.org/secret/a"]
    pages = spark.createDataFrame(list(enumerate([*urls, *unknown, *odd])), "page_id bigint, url string").withColumn("score", F.lit("x"))
    rules = {"good.org/": "allow", "bad.com/": "block", "good.org/secret/": "block"}
    rows = sorted(judge_urls(pages, rules).collect())
    assert len(rows) == pages.count()
    assert all(row.verdict == ("block" if row.page_id % 2 else "allow") and row.rule for row in rows[:600])
    assert np.mean([row.verdict == ("allow" if "garden" in row.path else "block") for row in rows[600:700]]) > 0.95
    assert [(row.host, row.path, row.rule) for row in rows[700:]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.b.org", "", None), ("sub.good.org", "/garden/é\n1", "good.org/"),
        ("good.org", "/secret/a", "good.org/secret/"), ("good.org", "/secret/a", "good.org/secret/")]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {row.verdict for row in judge_urls(pages, {}).collect()} == {"allow"}


def test_urls_that_differ_in_digits_alone_keep_their_own_labels(spark):
    urls = [f"https://{host}/en/{at * 37 % 9000 + 1000}" for host in ("good.org", "other.net") for at in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = judge_urls(pages, {"good.org/": "allow", "good.org/en/1": "block"}).where("rule is null").collect()
    assert len(rows) == 600
    assert np.mean([row.verdict == ("block" if row.path.startswith("/en/1") else "allow") for row in rows]) > 0.95


def test_quality_counts_and_verdicts(odd_docs, no_docs):
    good = " ".join(f"word{at}" for at in range(40))
    doc = Measured(f"{good}\n{good}\n\n \nshort line #")
    assert (len(doc.words), doc.repeated_lines, doc.repeated_words, doc.symbols) == (83, 1, 80, 1)
    assert Measured("a b c d e x a b c d e f b c d e f").repeated_words == 16
    assert Measured(" é\tb\n").word_chars == 2
    rows = measure_quality(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(row.base_failed and not row.kept for row in rows if not row.text or len(row.text) < 20)
    assert [row.kept for row in rows if row.doc_id == 5] == [True, True]
    order = rank_rules(odd_docs)
    assert sorted(order) == list(range(len(order)))
    verdicts = [{(row.doc_id, row.kept) for row in judge_quality(odd_docs, order=at).collect()} for at in (order, order[::-1])]
    assert verdicts[0] == verdicts[1]
    assert measure_quality(no_docs).count() == 0


BASIC = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, item: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", item)]
    if kind == "ip":
        return all(int(part) <= 255 for part in item.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(digit * (1 + at % 2) - 9 * (digit * (1 + at % 2) > 9) for at, digit in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_anchors_find_what_patterns_find(odd_docs, no_docs):
    random = np.random.default_rng(11)
    # Made-up addresses and numbers, cut and joined at random.
    parts = ["4111 1111 1111 1111", "1.2.3.4", "+1 (555) 123-4567", "a.b@c.de", "@", ".", " ", "-", "0", "9", "+", "é", "٣", "text"]
    for _ in range(5000):
        text = "".join(random.choice(parts, random.integers(1, 12)))
        plain = [(kind, found.start(), found.end()) for kind, pattern in BASIC.items() for found in re.finditer(pattern, text) if valid(kind, found[0])]
        assert [span for span in find_spans(text) if span[0] in BASIC] == plain, text
    text = 'see https://x.example/u?a=1, token = "ab12cd34ef56", IBAN GB82 WEST 1234 5698 7654 32.'  # made-up credentials
    assert redact(text, find_spans(text)) == 'see [url], token = "[credential]", IBAN [iban].'
    rows = find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(row.redacted == (row.text or "") for row in rows if not row.spans)
    assert find_personal_data(no_docs).count() == 0


def test_long_digits_and_repeated_cues_take_linear_time():
    # Addresses and tokens made up for the test.
    zeros = "0" * 5000
    assert find_spans(f"at {zeros}.1.1.{zeros}9 now") == [("ip", 3, 5003 + 4 + 5002), *[x for x in find_spans(f"at {zeros}.1.1.{zeros}9 now") if x[0] != "ip"]]
    began = time.process_time()
    assert find_spans("token=" * 170_000) == []
    text = "token=a," * 120_000 + "token=abcdef7"
    assert find_spans(text) == [("credential", len(text) - 7, len(text))]
    assert time.process_time() - began < 10


def test_signatures_estimate_similarity_with_less_spread_than_independent_hashes():
    random = np.random.default_rng(13)
    errors = []
    for _ in range(300):
        values = np.unique(random.integers(0, 2**63, 60, np.uint64))
        signatures = [super_min_hash(part, BANDS * ROWS) for part in (values[:45], values[15:])]
        errors.append((signatures[0] == signatures[1]).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.9 * np.sqrt(0.25 / (BANDS * ROWS))


def plain_groups(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {key: frozenset(shingles(text or "", size).tolist()) for key, text in texts.items()}
    root = {key: key for key in texts}
    for one, other in combinations(sorted(texts), 2):
        if sets[one] and 100 * len(sets[one] & sets[other]) >= percent * len(sets[one] | sets[other]) and root[one] != root[other]:
            low, high = sorted((root[one], root[other]))
            root = {key: low if value == high else value for key, value in root.items()}
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark, size, percent):
    random = np.random.default_rng(17)
    texts = {}
    for family, members in enumerate([1, 2, 5, 60, 20]):
        base = [f"f{family}w{place}" for place in random.integers(0, 10_000, 120)]
        for _ in range(members):
            words = list(base)
            for at in random.integers(0, 120, random.integers(0, 6)):
                words[at] = f"new{random.integers(0, 10_000)}"
            texts[len(texts) * 7 % 1009] = " ".join(words)
    texts |= {2000: None, 2001: " ", 2002: "two words", 2003: "Two  words", 2004: "x " * 30}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = near_duplicates(docs, size, percent).collect()
    assert {row.doc_id: row.component_id for row in rows} == plain_groups(texts, size, percent)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_close_pairs_among_many_texts_of_one_form_are_found(spark):
    form = [f"form{place}" for place in range(90)]
    texts = {2 * pair + own: " ".join([*form, *(f"pair{pair}w{at}" for at in range(3)), *(f"own{pair}w{own}w{at}" for at in range(7))])
             for pair in range(300) for own in range(2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates(docs, 1, 85).collect()} == {at: at - at % 2 for at in texts}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {row.doc_id: row.component_id for row in rows if row.doc_id in (3, 4, 0)} == {3: 3, 4: 3, 0: 0}
    assert [row.kept for row in rows if row.doc_id is None] == [True]
    assert near_duplicates(no_docs).count() == 0


def test_raked_weights_meet_all_margins_and_the_sample_follows(spark, odd_docs, no_docs):
    random = np.random.default_rng(19)
    rows = [(at, ["s1", "s2", None][at % 3], "en" if random.random() < 0.7 else "de", "one two three four") for at in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string")
    targets = {"source": {"s1": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    drawn = mix(docs, targets).collect()
    assert {row.n_tokens for row in drawn} == {4}
    assert np.mean([row.source == "s1" for row in drawn]) == pytest.approx(0.5, abs=0.03)
    assert np.mean([row.lang == "en" for row in drawn]) == pytest.approx(0.5, abs=0.03)
    cells = spark.createDataFrame([("a", "x", 10), ("a", "other", 30), ("other", "x", 20), ("other", "other", 5)], "m string, n string, tokens bigint")
    weights = {(row.m, row.n): row.weight for row in rake(cells, {"m": {"a": 0.3}, "n": {"x": 0.6}}, rounds=12).collect()}
    assert weights["a", "x"] + weights["a", "other"] == pytest.approx(0.3, abs=1e-3)
    assert weights["a", "x"] + weights["other", "x"] == pytest.approx(0.6, abs=1e-3)
    assert weights["a", "x"] * weights["other", "other"] / weights["a", "other"] / weights["other", "x"] == pytest.approx(10 * 5 / 30 / 20)
    odd = mix(odd_docs, targets | {"topic": {"general": 0.9}})
    assert {row.doc_id for row in odd.collect()} <= {*range(11), None}
    assert mix(no_docs, targets).count() == mix(no_docs).count() == 0


def test_without_targets_large_sources_lose_weight(spark):
    docs = spark.createDataFrame([(at, "big" if at % 4 else f"s{at % 3}", "en", "one two") for at in range(8000)], "doc_id bigint, source string, lang string, text string")
    drawn = [row.source for row in mix(docs, power=0.5).collect()]
    shares = {source: drawn.count(source) / len(drawn) for source in ("big", "s0", "s1", "s2")}
    flat = {"big": 0.75 ** 0.5, **dict.fromkeys(("s0", "s1", "s2"), (0.25 / 3) ** 0.5)}
    assert shares == pytest.approx({source: part / sum(flat.values()) for source, part in flat.items()}, abs=0.02)


def test_without_targets_a_language_with_few_tokens_gains_weight(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 300).alias("source"),
                                      F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 1000 < 5, "few").otherwise("en").alias("lang"), F.lit("one two").alias("text"))
    drawn = {row.lang: row["count"] for row in mix(docs, power=0.5, shortfall=0.0).groupBy("lang").count().collect()}
    assert drawn["rare"] >= 10 and drawn["rare"] / sum(drawn.values()) > 5 / 1000 and drawn["few"] / sum(drawn.values()) > 15 / 1000


def test_archived_records_come_back_byte_for_byte(spark, workdir):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a.example/x\r\ny", page), (1, None, page), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (3, "http://a.example/x", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("digest", F.lit("clashing name"))
    write_archive(pages, workdir, "2024-04-01T00:00:00Z")
    records = read_archive(spark, workdir).orderBy("page_id").collect()
    assert [(row.page_id, row.record_type, row.refers_to) for row in records] == [
        (1, "response", None), (2, "response", None), (3, "revisit", 1), (3, "revisit", 1), (4, "response", None), (5, "response", None), (6, "response", None)]
    texts = {row[0]: (row[2] or "").encode() for row in rows}
    for row in records:
        assert row.payload == texts[row.page_id] and row.payload_digest == hashlib.sha256(row.payload).hexdigest() and row.payload_bytes == len(row.payload)
        head, body = row.record.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert body == (b"" if row.record_type == "revisit" else row.payload) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(body) - 4 and fields["WARC-Payload-Digest"].endswith(row.payload_digest)
    assert spark.read.parquet(f"{workdir}/payloads").count() == 3
    write_archive(pages.limit(0), f"{workdir}-empty", "2024-04-01T00:00:00Z")
    assert read_archive(spark, f"{workdir}-empty").count() == 0
