"""The corpus pipeline: from raw documents to token ids, one written table after the other.

Each stage takes what the one before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import encode_documents
from quayside.llm.mixing import mix
from quayside.llm.near_dup import near_duplicates
from quayside.llm.pii import find_personal_data
from quayside.llm.quality import judge_quality
from quayside.llm.queries import vocabulary
from quayside.session import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return judge_quality(docs.select(*COLUMNS)).where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, a similarity of 0.8 or more."""
    extra = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.select(*COLUMNS).join(extra, "doc_id", "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    found = find_personal_data(docs.select(*COLUMNS))
    return found.select("doc_id", F.col("redacted").alias("text"), "lang", "source", F.length("redacted").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have flatter shares of tokens."""
    return mix(docs.select(*COLUMNS)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's text."""
    return encode_documents(docs.select("doc_id", "source", "lang", "text"), vocabulary()).select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table is written under the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
