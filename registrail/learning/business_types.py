"""Predict a business's legal form from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from registrail.learning.phrases import (
    select_best_rules,
    score_phrase_labels,
    with_label,
)
from registrail.schemas import TEXT, columns
from registrail.sources.tables import Table

# Unigrams such as "Ltd" or "Society" are enough to identify a legal form.
MAX_PHRASE_WORDS = 1


class BusinessTypeModel:
    """Legal form classifier based on unigram rules, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(phrase=TEXT, label=TEXT, confidence=DoubleType())
        self.rules = Table(spark, path, schema, ["phrase"])

    def train(self, businesses: DataFrame) -> BusinessTypeModel:
        """Train on rows that have both a name and a type, and save the rules."""
        examples = businesses.select(
            "name", col("business_type_slug").alias("label")
        ).dropna()
        self.rules.replace(
            select_best_rules(score_phrase_labels(examples, "name", MAX_PHRASE_WORDS))
        )
        return self

    def predict(self, businesses: DataFrame) -> DataFrame:
        """Add a ``predicted_type`` for each name; null only if the model has no rules."""
        labeled = with_label(
            businesses, "name", self.rules.read(), longest=MAX_PHRASE_WORDS
        )
        return labeled.select(*businesses.columns, col("label").alias("predicted_type"))
