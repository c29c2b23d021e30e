"""Quality classifier learned without labels, from heuristics that overlap and disagree.

Each heuristic votes good, bad or not at all. Expectation-maximisation over the
counts of vote patterns estimates how far each heuristic can be trusted, and
gives every pattern its probability of being good. Those probabilities train a
linear scorer on hashed word shapes, which judges every document, also where
all heuristics are silent.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedwright.llm.text_stats import SYMBOLS, count_capitals, count_characters, count_next_same, words
from feedwright.session import checkpoint_dir

HASHED_FEATURES = 4096

#: Documents the scorer is trained on at most, up to chance, chosen by the hash of id and text.
TRAINING_DOCUMENTS = 20_000

#: Neutral entries beside the words of each text.
NEUTRAL_WORDS = 20

#: Documents scored below this are rejected.
THRESHOLD = 0.5

_ROUNDS = 100


def with_shapes(documents: DataFrame, text: str, *columns: Column) -> DataFrame:
    """The given columns and ``shapes``: every word's form instead of its letters.

    ``A`` and ``a`` stand for runs of letters, ``0`` for digits, and other
    characters for themselves, without one mark at the end of a word. A word
    said twice in a row counts as ``=``. Some neutral entries join them, so that
    a text of two or three words isn't judged by those alone.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"(?<=\p{L})[.,;:?!](?!\S)", "")
    forms = F.regexp_replace(F.regexp_replace(F.regexp_replace("plain", r"\p{Lu}{2,}", "A"), r"\p{L}{2,}", "a"), r"\p{N}+", "0")
    said = documents.select(*columns, plain.alias("plain")).withColumns(
        {"said": F.transform(words(F.col("plain")), lambda w: F.xxhash64(w)), "forms": words(forms)}
    )
    same = F.zip_with("said", F.concat(F.array(F.lit(None).cast("long")), "said"), lambda word, last: word == last)
    shapes = F.zip_with("forms", same, lambda form, again: F.when(again, "=").otherwise(F.coalesce(form, F.lit(""))))
    neutral = F.array_repeat(F.lit(""), NEUTRAL_WORDS)
    known = F.when(F.size("forms") > 0, F.concat(shapes, neutral)).otherwise(F.array().cast("array<string>"))
    return said.select(*said.columns[: len(columns)], known.alias("shapes"))


def with_votes(documents: DataFrame, text: str, *columns: Column) -> DataFrame:
    """The given columns and ``votes``: 1 good, -1 bad, 0 none, from cheap counts over the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = documents.select(
        *columns,
        F.transform(words(whole), lambda w: F.xxhash64(w)).alias("_words"),
        F.length(whole).alias("_chars"),
        count_capitals(whole).alias("_capitals"),
        count_characters(whole, SYMBOLS).alias("_symbols"),
        count_characters(whole, "!?=~+_").alias("_marks"),
    )
    n, some = F.size("_words"), F.greatest(F.size("_words"), F.lit(1))
    vote = lambda value, good, bad: F.when(value >= bad, -1).when((value <= good) & (n >= 10), 1).otherwise(0)
    votes = (
        vote(count_next_same("_words") / some, 0.02, 0.2),
        vote(F.col("_capitals") / F.greatest("_chars", F.lit(1)), 0.06, 0.3),
        vote(F.col("_symbols") / some, 0.05, 0.4),
        vote((F.col("_symbols") + F.col("_marks")) / some, 0.05, 0.5),
        vote(1 - F.size(F.array_distinct("_words")) / some, 0.5, 0.85),
    )
    return counted.select(*counted.columns[: len(columns)], F.array(*votes).alias("votes"))


def label_model(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``patterns`` has a row of votes for each pattern seen, ``counts`` how often.
    Returns each pattern's probability of being good, and each labeller's
    accuracy where it votes. A labeller may be right about bad documents and
    blind to other faults, so it has one accuracy for each class; silence says
    nothing. The search starts from one bad vote outweighing the good ones.
    """
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    for _ in range(_ROUNDS):
        weights = np.stack([(1 - good) * counts, good * counts])
        yes, no = weights @ (patterns > 0) + 1, weights @ (patterns < 0) + 1
        evidence = np.log(np.stack([no, yes]) / (yes + no))
        odds = np.log(weights[1].sum() + 1) - np.log(weights[0].sum() + 1)
        for vote, chance in ((-1, evidence[0]), (1, evidence[1])):
            odds = odds + (patterns == vote) @ (chance[1] - chance[0])
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        moved, good = np.abs(updated - good).max(), updated
        if moved < 1e-6:
            break
    voted = counts[:, None] * (patterns != 0)
    right = voted * np.where(patterns > 0, good[:, None], 1 - good[:, None])
    return good, right.sum(0) / np.maximum(voted.sum(0), 1)


def score_quality(
    documents: DataFrame, text: str = "text", training_documents: int = TRAINING_DOCUMENTS, doc_id: str = "doc_id"
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted`` to every row of ``documents``.

    Any columns of those names are replaced. A NULL text counts as empty; equal
    texts get equal scores. A text without words, or a table too uniform to
    learn from, is accepted with score 1: there is no ground to reject it.
    """
    kept = documents.drop("quality_score", "accepted")
    counted = with_votes(documents, text).groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    model = _train(documents, text, counted, training_documents, doc_id) if counted else None
    if model is None:
        return kept.withColumns({"quality_score": F.lit(1.0), "accepted": F.lit(True)})
    scored = model.transform(with_shapes(kept, text, F.struct("*").alias("row")))
    score = F.when(F.size("shapes") == 0, 1.0).otherwise(vector_to_array("probability")[1])
    # A filter on the score can't move below explode, where it would work out the score anew.
    scored = scored.select("row.*", F.explode(F.array(score)).alias("quality_score"))
    return scored.withColumn("accepted", F.col("quality_score") >= THRESHOLD)


def _train(documents: DataFrame, text: str, counted: list[Row], most: int, doc_id: str) -> PipelineModel | None:
    """The scorer, or None if the votes leave only one class to learn."""
    good, _ = label_model(np.array([r.votes for r in counted]), np.array([r.n for r in counted], float))
    posterior = documents.sparkSession.createDataFrame(
        [(r.votes, float(p)) for r, p in zip(counted, good)], "votes array<int>, good double"
    )
    share = min(1.0, most / sum(r.n for r in counted))
    # Copies of a text are drawn one by one, those without an id by their place in the table.
    own = F.coalesce(F.col(doc_id).cast("string"), F.monotonically_increasing_id().cast("string"))
    chosen = documents.where(F.pmod(F.xxhash64(own, text), F.lit(1_000_000)) < 1_000_000 * share)
    labelled = with_shapes(with_votes(chosen, text, F.col(text).alias("text")), "text", F.col("votes")).join(F.broadcast(posterior), "votes")
    outcome = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")),
    ))
    checkpoint_dir(documents.sparkSession)
    labelled = labelled.select("shapes", "good").checkpoint().where(F.size("shapes") > 0)
    training = labelled.select("shapes", outcome.alias("o")).select("shapes", "o.*").where("weight > 0.001")
    if training.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="shapes", outputCol="hashed", numFeatures=HASHED_FEATURES),
        Normalizer(inputCol="hashed", outputCol="features", p=1.0),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60),
    ]).fit(training)
