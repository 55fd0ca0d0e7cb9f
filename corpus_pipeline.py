"""From raw documents to packed training sequences, in stages that each write and reread a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import language, minhash, packing, quality, secrets
from tableprep.session import new_run_dir
from tableprep.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.assess_quality(docs).where("kept").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text fits no known language, or none better than the others; fill in missing labels.

    The labelled documents teach the languages. If none has a label, every document with a letter stays, unlabelled.
    """
    samples = language.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, samples).where(f"lang_pred != '{language.UNKNOWN}' and lang_score >= 0.5")
    most = language.most_bits(docs)
    if most is not None:  # where the text confirms its label, it may quote passages in other languages
        found = found.where(F.col("lang_bits") <= most * F.when(F.col("lang") == F.col("lang_pred"), 1.5).otherwise(1.0))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = minhash.text_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secrets.redact(secrets.find_secrets(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place their pieces in sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", keep=["doc_id"]))


STAGES = [("quality", keep_good), ("language", keep_languages), ("near duplicates", keep_one_of_each), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result has one row per packed piece."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}-{name.replace(' ', '-')}")
    return docs
