"""Ready-to-run corpus jobs over a folder that holds the tables ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import (
    byte_bpe,
    collocations,
    decision_list,
    jaccard,
    length_histogram,
    packing,
    repeats,
    shared_lines,
    surrogates,
    text_stats,
    weak_labels,
)
from feedwright.session import join_path

#: Statistics that quality rules may set thresholds on, as shares of words or characters.
RULE_STATISTICS = {
    "n_words": "n_words",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_upper / greatest(word_chars, 1)",
    "echo_share": "n_next_same / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(join_path(base, "documents.parquet"))


def replace_personal_data(spark: SparkSession, base: str, key: str = "demonstration key") -> DataFrame:
    """All documents with personal data replaced by surrogates; pass a secret ``key`` of your own."""
    return surrogates.replace_personal_data(documents(spark, base), key)


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score and whether it is accepted."""
    return weak_labels.score_quality(documents(spark, base)).select("doc_id", "quality_score", "accepted")


def encode_documents(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Every text encoded to byte-level BPE ids and decoded again, as digests of both."""
    ids = byte_bpe.encode(F.coalesce("text", F.lit("")), rank_file)
    encoded = documents(spark, base).select("doc_id", ids.alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), rank_file).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces with their place in as few full sequences as possible."""
    return pack_texts(documents(spark, base), tokenizer_file)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def apply_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics of every document and whether fixed and learned quality rules keep it.

    The learned rules come from the documents that ``labels`` judges.
    """
    counts = text_stats.word_statistics(documents(spark, base))
    shares = counts.select("doc_id", *(F.expr(e).cast("double").alias(n) for n, e in RULE_STATISTICS.items()))
    labels = spark.read.parquet(join_path(base, "labels.parquet")).select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = decision_list.learn_rules(shares.join(labels, "doc_id"), list(RULE_STATISTICS))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counts.withColumns({f"_{n}": F.expr(e).cast("double") for n, e in RULE_STATISTICS.items()})
    renamed = [tuple(decision_list.Condition(f"_{c.statistic}", c.above, c.threshold) for c in rule) for rule in rules]
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & decision_list.first_match(renamed).isNull()).alias("kept"),
    )


def token_length_histogram(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Exact histogram of encoded document lengths with totals for every context limit."""
    tokens = byte_bpe.count_tokens(F.coalesce("text", F.lit("")), rank_file)
    return length_histogram.length_histogram(documents(spark, base).select(tokens.alias("n_tokens")))


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every text once passages that occur elsewhere are cut, as counts and a digest."""
    cut = repeats.remove_repeats(documents(spark, base).select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def link_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return jaccard.similar_documents(documents(spark, base))


def mine_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.find_collocations(documents(spark, base))


def keep_first_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every text without lines that an earlier document has too, as counts and a digest."""
    docs = documents(spark, base).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = shared_lines.drop_shared_lines(docs)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
