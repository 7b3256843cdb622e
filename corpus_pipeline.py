"""Turn a raw documents table into packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns it was given; the last returns the packed sequences. Stages
work on all rows of their predecessor and can be run apart, from stored results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.language import UNKNOWN, fit_languages, predict_language
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.neardup import near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.pii import redact
from shelfwise.llm.tables import corpus_table
from shelfwise.sources.versioned import shared_dir

# Documents that share at least this many hundredths of their five-word shingles are copies.
COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any language (null, empty or without letters) and set ``lang`` to the one found."""
    found = predict_language(docs, fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies, that of the smallest id."""
    copies = near_duplicates(docs, percent=COPY_PERCENT).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; every document stays."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order in which every stretch holds the sources at their target weights."""
    mixed = mix_sources(docs)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, "mix_order").sortWithinPartitions("mix_order").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and pack the documents into training sequences, in the order of the mix.

    The order is worked out anew, since stored files may be read in any order.
    """
    return pack_documents(mix_by_source(spark, docs, sf_dir))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", redact_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``; each result is stored in the shared folder before the next reads it."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
