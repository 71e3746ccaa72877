"""Estimate the probability that a question fails on its first attempt, before calling the LLM."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, lit, zeroifnull

from registrail.learning.phrases import with_phrases
from registrail.schemas import ATTEMPT_KEY, columns
from registrail.sources.scratch import materialize_with_metrics
from registrail.sources.tables import TableContent, Table

NUM_FEATURES = 2**16
REGULARIZATION_STRENGTH = 2.0
MAX_ITERATIONS = 30


def get_first_attempts(query_log: DataFrame) -> DataFrame:
    """Return the distinct first attempts in a query log, with a ``failed`` flag."""
    return (
        query_log.filter(col("attempt") == 1)
        .select(
            *ATTEMPT_KEY,
            "logged_at",
            "country",
            "question",
            (~col("ok")).alias("failed"),
        )
        .distinct()
    )


class FailureModel:
    """Logistic regression on a question's unigrams, bigrams and country, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Table(spark, path, columns(), [])

    def train(self, attempts: DataFrame) -> FailureModel:
        """Train on ``get_first_attempts`` output and save. Single-class data gives a constant model."""
        grouped = attempts.groupBy(
            "country", "question", col("failed").cast("int").alias("label")
        )
        examples, metrics = materialize_with_metrics(
            grouped.count(),
            tries=zeroifnull(F.sum("count")),
            failures=zeroifnull(F.sum(col("count") * col("label"))),
        )
        model_paths = []
        if 0 < metrics["failures"] < metrics["tries"]:
            estimator = LogisticRegression(
                weightCol="count",
                regParam=REGULARIZATION_STRENGTH / metrics["tries"],
                standardization=False,
                maxIter=MAX_ITERATIONS,
            )
            model_paths = [self._versions.new_folder()]
            estimator.fit(_with_features(examples)).save(model_paths[0])
        failure_rate = (
            metrics["failures"] / metrics["tries"] if metrics["tries"] else 0.5
        )
        self._versions.publish(
            self._versions.latest(),
            TableContent(),
            {"model": model_paths},
            metrics,
            {"failure_share": failure_rate},
        )
        return self

    def score(self, questions: DataFrame) -> DataFrame:
        """Add the failure probability as ``risk`` to rows with a question and a country."""
        version = self._versions.latest()
        if not version.outputs.get("model"):
            return questions.withColumn(
                "risk", lit(version.progress.get("failure_share", 0.5))
            )
        # Use the saved model: a newly fitted one references its session, which tasks cannot serialize.
        model = LogisticRegressionModel.load(version.outputs["model"][0])
        scored = model.transform(_with_features(questions))
        return scored.select(
            *questions.columns, vector_to_array("probability")[1].alias("risk")
        )


def _with_features(questions: DataFrame) -> DataFrame:
    country_term = concat(lit("country:"), col("country"))
    tokenized = with_phrases(questions, "question", longest=2)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(
        tokenized.withColumn("terms", array_append("phrases", country_term))
    )
