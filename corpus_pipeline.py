"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept and the folder of the input tables. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm import mixing, near_copies, packing, quality, repeated_bytes
from matchlake.llm.tokens import tokenizer_file
from matchlake.plans.workspace import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to ``labels``, accepts. Their texts stay as they are."""
    model = quality.fit(quality.sample_labelled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return quality.score(rows, model).where("quality_score >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the smallest ``doc_id``. Repeated rows count as one."""
    gone = near_copies.near_copy_classes(docs, keyed=True).where("not kept").select("doc_id", "text_key")
    rows = docs.select("doc_id", near_copies.text_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(gone, ["doc_id", "text_key"], "left_anti").select("row.*").dropDuplicates(["doc_id", "text"])


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long strings that occur more than once; ``n_chars`` follows the text."""
    cut = repeated_bytes.remove_repeated(docs, carried=docs.columns)
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cut.select([new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, laid out so that small sources come forward to their target weights."""
    return mixing.in_mixed_order(mixing.interleave(docs, mixing.softened_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences, which follow the order of the mix."""
    return packing.pack(docs, tokenizer_file(), order=packing.file_order())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-string removal", cut_repeated_strings),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
