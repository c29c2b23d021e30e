"""A training corpus from raw documents: judged, freed of copies and personal data, packed.

``run(spark, folder)`` applies all stages to the folder's ``documents``. Each
stage is written before the next one reads it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm import jaccard, jobs, repeats, surrogates, weak_labels
from feedwright.session import join_path, new_work_dir


#: Bytes that must repeat for a passage to be cut: a little less than 50 words take.
PASSAGE = 250


def accept_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts. It judges NULL and empty texts like texts without words."""
    return weak_labels.score_quality(docs).where("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of each class of near-duplicates.

    Rows are told apart by id and text together, so ids may repeat or be missing. A
    NULL text, and one without words, is a copy only of rows with the same id and text.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"), F.md5("text").alias("digest"))
    first = jaccard.similar_documents(keyed.select("row_key", "row.text"), "row_key").where("doc_id = class_id")
    kept = keyed.join(first.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key", "digest"]).select("row.*")


@F.arrow_udf(T.StringType())
def _whole_characters(texts: pa.Array) -> pa.Array:
    """Bytes as text, without what is left of characters that were cut in half."""
    return pa.array([t.decode("utf-8", "ignore") for t in texts.to_pylist()], pa.string())


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of ``row`` with another text and its length. NULL texts stay NULL."""
    text = F.when(F.col("row.text").isNotNull(), text)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts without the passages that occur elsewhere; a text that is one such passage becomes empty."""
    cut = repeats.remove_repeats(docs.select(F.struct("*").alias("row"), "text"), length=PASSAGE)
    return _with_text(cut.withColumn("kept", _whole_characters("kept")), F.col("kept"), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts with surrogates in place of personal data; NULL and empty texts stay as they are."""
    changed = surrogates.replace_personal_data(docs, "demonstration key")
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenised documents packed into full sequences. A NULL or empty text still has its closing token."""
    return jobs.pack_texts(docs)


STAGES = [
    ("accept_quality", accept_quality),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeats", cut_repeats),
    ("hide_personal_data", hide_personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs, folder = jobs.documents(spark, base), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
