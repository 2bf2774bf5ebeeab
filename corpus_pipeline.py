"""Build a training corpus from raw documents, one stage after the other.

Each stage takes the documents that the one before kept, as (doc_id, text, lang, source, n_chars), and its
result is written before the next begins. The last stage returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon.llm.mixing import repeat_documents
from daycarbon.llm.near_duplicates import drop_near_duplicates
from daycarbon.llm.packing import VOCABULARY, pack_documents
from daycarbon.llm.quality_classifier import keep_good_documents
from daycarbon.llm.quality_rules import keep_regular_documents
from daycarbon.llm.tables import read, stored
from daycarbon.llm.tokens import vocabulary


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labels, finds more likely bad than good."""
    return keep_good_documents(docs, read(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those whose statistics are unlike good ones."""
    return keep_regular_documents(docs, read(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences: their token ids piece by piece, with a checksum of each."""
    return pack_documents(docs, vocabulary(VOCABULARY)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
