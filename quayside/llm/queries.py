"""Queries over the corpus tables: each applies one operator to a whole table and derives its digest columns."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.archive import read_archive, write_archive
from quayside.llm.bpe import encode_documents
from quayside.llm.class_lm import score_texts, train_class_model
from quayside.llm.fingerprints import Marked, compare_with_next, likeness
from quayside.llm.mixing import mix
from quayside.llm.near_dup import near_duplicates
from quayside.llm.packing import cut_documents, pack
from quayside.llm.pii import find_personal_data
from quayside.llm.quality import measure_quality
from quayside.llm.text import share_of
from quayside.llm.toxicity import sample_labelled, score_toxicity, train_toxicity
from quayside.llm.url_filter import judge_urls
from quayside.session import fresh_dir

#: The vocabulary file that documents are encoded with, in the folder of public tokenizers.
VOCABULARY = "word_bpe_49k.json"
BASE_KINDS = ("email", "ip", "card", "phone")
#: Verdicts for hosts with their subdomains and the start of a path; the longest rule wins.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def vocabulary(folder: str | None = None) -> str:
    """The definition of the vocabulary, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded text."""
    done = encode_documents(documents(spark, sf_dir), vocabulary())
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether the cascade keeps it."""
    return measure_quality(documents(spark, sf_dir)).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; the rows of one of four shares are held out from learning."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = train_toxicity(sample_labelled(docs, labels.where(share_of("doc_id", 4) != 2).select("doc_id", "toxic")))
    return score_toxicity(docs, weights).select(
        "doc_id", (share_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document under three-word shingles and a similarity of 0.85."""
    return near_duplicates(documents(spark, sf_dir), size=3, percent=85)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the basic kinds' spans, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    found = find_personal_data(documents(spark, sf_dir))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def fingerprint_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last quarter is taken from the next document's start."""
    def compare(own: Marked, following: Marked) -> tuple:
        cut = len(own.text) // 4
        edited = Marked(own.text[:len(own.text) - cut] + following.text[:cut])
        return (len(own.text), sha256(edited.text.encode()).hexdigest(), own.fingerprint.tobytes().hex(), edited.fingerprint.tobytes().hex(),
                likeness(own.fingerprint, edited.fingerprint), likeness(own.fingerprint, following.fingerprint))

    columns = {"n_chars": "long", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string",
               "near_edited": "double", "near_next": "double"}
    return compare_with_next(documents(spark, sf_dir), compare, columns)


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the class model learnt from nine of ten shares."""
    docs = documents(spark, sf_dir)
    model, counts = train_class_model(docs.where(share_of("doc_id", 10) != 0))
    scored = score_texts(docs, model, counts)
    return scored.select("doc_id", (share_of("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have flatter shares of tokens than in the corpus."""
    return mix(documents(spark, sf_dir, "doc_id", "source", "lang", "text")).drop("text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record as read back from a new archive."""
    folder = fresh_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder, "2024-04-01T00:00:00Z")
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    folder = fresh_dir(spark, "pieces")
    pieces = cut_documents(documents(spark, sf_dir), vocabulary())
    pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids").write.parquet(folder)
    return pack(spark.read.parquet(folder))
