"""Ready-to-run jobs over a folder with the tables ``documents``, ``embeddings`` and ``labels`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm import (
    fingerprints,
    language_model,
    lexical_search,
    mixing,
    near_copies,
    packing,
    quality,
    repeated_bytes,
    repeated_words,
    similar_vectors,
    token_files,
    toxicity,
)
from matchlake.llm.tokens import tokenizer_file
from matchlake.plans.workspace import run_folder


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprints.compare_with_edited(spark.read.parquet(f"{folder}/documents.parquet"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as directly addressable codes and digest what is read back."""
    path = run_folder(spark, "tokens")
    token_files.write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file())
    return token_files.token_digests(token_files.read_documents(spark, path))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; ``held_out`` marks the other third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = quality.fit(quality.sample_labelled(docs, labels))
    scored = quality.score(docs.select("doc_id", "text"), model)
    predicted = (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, F.col("quality_score").alias("score"), predicted)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that brings small sources forward."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mixing.interleave(docs, mixing.softened_weights(docs))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document is like those labelled as good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return language_model.score(docs, spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label, at a cosine of 0.93 or more."""
    return similar_vectors.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.93)


def class_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, at a likeness of 0.8 or more in five-word shingles."""
    return near_copies.near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return repeated_bytes.remove_repeated(spark.read.parquet(f"{folder}/documents.parquet")).drop("row", "kept")


def remove_seen_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the sequences of 13 words that an earlier document has."""
    return repeated_words.remove_seen(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; ``held_out`` marks the other third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = toxicity.fit(toxicity.sample_labelled(docs, labels))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, F.col("toxicity").alias("score"), predicted)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for the text of each benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.rank(spark.read.parquet(f"{folder}/documents.parquet"), items)
