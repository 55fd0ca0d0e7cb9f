"""The operators on whole tables, with the settings for production and results that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import alignment, bpe, compression, infill, language, minhash, neighbours, packing, quality, secrets, sharding, vectors, warc
from tableprep.session import new_run_dir
from tableprep.sources.tables import read_table


def text_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def id_remainder(n: int) -> Column:
    """A split of documents that stays the same however they are stored."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    found = secrets.find_secrets(text_of(spark, sf_dir)).withColumn("spans", F.coalesce("spans", F.array().cast(
        "array<struct<start:bigint,rank:int,end:bigint,kind:string,before:bigint>>")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = listed(F.filter("spans", lambda s: s["rank"] < 3))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_compression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a model of the corpus predicts each document, beside a plain word-frequency score."""
    docs = text_of(spark, sf_dir).withColumn("held_out", F.coalesce(id_remainder(7) == 2, F.lit(False)))
    return compression.score_texts(docs, F.col("held_out"), keep=["doc_id", "held_out"])


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of a label."""
    return vectors.vector_duplicates(read_table(spark, sf_dir, "embeddings"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by rules whose accuracy is estimated from the corpus."""
    return quality.assess_quality(text_of(spark, sf_dir), keep=["doc_id"]).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(id_remainder(5) == 0, F.lit(False)))
    samples = language.language_samples(docs.where(~F.col("held_out")))
    return language.identify_language(docs.drop("lang"), samples, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_bits")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with equal texts in the same shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = text_of(spark, sf_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                          F.sha2(text, 256).alias("digest"))
    return sharding.shard_groups(sized, "digest", "size", 16, ["doc_id", "digest"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as tokens, packed into training sequences of 2,048."""
    pieces = packing.token_pieces(text_of(spark, sf_dir), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", keep=["doc_id"])
    pieces = pieces.withColumn("ids_crc32", F.crc32("piece_ids")).drop("piece_ids")
    return packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    coded = bpe.encode_texts(text_of(spark, sf_dir), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", keep=["doc_id"], decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives, normalised, and read back through their index."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    run = new_run_dir(spark, "page-archives")
    index = warc.normalise_archives(warc.write_archives(pages, f"{run}/plain"), f"{run}/indexed")
    return warc.read_records(index).select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                           F.col("refers_to").cast("long").alias("refers_to"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return minhash.text_duplicates(text_of(spark, sf_dir))


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged to train filling in the middle, and restored from the result, as digests."""
    moved = infill.fill_in_middle(text_of(spark, sf_dir), keep=["doc_id"])
    return infill.restore_texts(moved, keep=[c for c in moved.columns if c != "infill_text"]).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.col("infill_sha256").alias("output_sha256"), "restored_sha256")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in two vocabularies, with how well and how often their tokens match each other."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(text_of(spark, sf_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", keep=["doc_id"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document by its nearest labelled neighbours, learned from four fifths of the labels."""
    docs = text_of(spark, sf_dir).withColumn("held_out", F.coalesce(id_remainder(5) == 0, F.lit(False)))
    model = neighbours.fit_neighbours(docs, read_table(spark, sf_dir, "labels").where(id_remainder(5) != 0))
    return neighbours.score_quality(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
