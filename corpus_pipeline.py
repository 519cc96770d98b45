"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns them with
the same columns; only the last returns sequences.  Results are stored between
stages, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotsketch.llm import jobs, packing, passages, pii, quality, simhash
from hotsketch.llm.components import stored

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Replace the text, and the character count where there is one."""
    docs = docs.withColumn("text", text)
    return (docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs).select(*columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality.quality_score(jobs.quality_classifier(docs, sf_dir)) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of an earlier document.  A character that a cut
    divides goes too; a document of which nothing is left stays, empty."""
    rest = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cleaned = passages.remove_repeated_passages(docs, length=50, carry=rest)
    fields = ["rest.*"] if rest else []
    return with_text(cleaned.select("doc_id", "kept", *fields), passages.whole_characters("kept"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return with_text(docs, pii.masked("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("quality", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
