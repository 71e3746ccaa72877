"""Classify text by its most predictive phrase (n-gram) using a decision list (Yarowsky, 1994).

Training counts phrase-label pairs and keeps one rule per phrase. The model is therefore a table of
any size with any number of labels, and inference is one equi-join that yields a row per phrase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    explode,
    lit,
    sha2,
    sqrt,
    transform,
    unhex,
)

from registrail.functions.text import words
from registrail.operators.keyed import evaluate_once, latest_per_key, join_lookup

MAX_PHRASE_WORDS = 3


def text_id(text: Column | str) -> Column:
    """Return a compact hash key shared by texts with the same token sequence."""
    return unhex(sha2(array_join(words(text), " "), 256))


def with_phrases(
    df: DataFrame, text_col: str, longest: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Add a ``phrases`` column with the distinct n-grams of up to ``longest`` words in ``text_col``.

    The empty phrase is always included; its rule is the fallback for texts with no known words.
    """
    tokens = col("_words")

    def build_ngrams(n: int) -> Column:
        return transform(
            tokens, lambda _, i: array_join(F.slice(tokens, i + 1, n), " ")
        )

    ngrams = [array(lit("")), tokens, *[build_ngrams(n) for n in range(2, longest + 1)]]
    tokenized = evaluate_once(df, _words=words(text_col))
    return evaluate_once(tokenized, phrases=array_distinct(concat(*ngrams))).drop(
        "_words"
    )


def score_phrase_labels(
    examples: DataFrame, text_col: str, longest: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Compute a confidence score for each (``phrase``, ``label``) pair in the examples."""
    weighted = examples.groupBy(text_col, "label").agg(count("*").alias("examples"))
    pair_counts = (
        with_phrases(weighted, text_col, longest)
        .select(explode("phrases").alias("phrase"), "label", "examples")
        .groupBy("phrase", "label")
        .agg(F.sum("examples").alias("hits"))
    )
    phrase_totals = pair_counts.groupBy("phrase").agg(F.sum("hits").alias("total"))
    confidence = _wilson_lower_bound(col("hits"), col("total"))
    counts = join_lookup(_prevent_broadcast(pair_counts), phrase_totals, ["phrase"])
    return counts.select("phrase", "label", confidence.alias("confidence"))


def select_best_rules(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Select the highest-confidence label for each phrase within each ``group_cols`` group."""
    return latest_per_key(scores, [*group_cols, "phrase"], ["confidence", "label"])


def with_label(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    group_cols: Sequence[str] = (),
    longest: int = MAX_PHRASE_WORDS,
) -> DataFrame:
    """Add the ``label`` and ``phrase`` of the highest-confidence matching rule; null if none match."""
    keyed = df.withColumn("_text_id", text_id(text_col))
    distinct_texts = keyed.select(*group_cols, "_text_id", text_col).distinct()
    matches = (
        with_phrases(distinct_texts, text_col, longest)
        .select(*group_cols, "_text_id", explode("phrases").alias("phrase"))
        .transform(_prevent_broadcast)
        .join(rules, [*group_cols, "phrase"])
    )
    order_by = [col("phrase") != "", "confidence", "label", "phrase"]
    best_matches = latest_per_key(matches, [*group_cols, "_text_id"], order_by)
    return join_lookup(keyed, best_matches, [*group_cols, "_text_id"], "left").select(
        *df.columns, "label", "phrase"
    )


def _prevent_broadcast(phrases: DataFrame) -> DataFrame:
    """Hint a sort-merge join: Spark sizes exploded phrases by their input, a large underestimate."""
    return phrases.hint("merge")


def _wilson_lower_bound(hits: Column, total: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes low-support phrases."""
    margin = z * sqrt(hits * (1 - hits / total) + z * z / 4)
    return (hits + z * z / 2 - margin) / (total + z * z)
