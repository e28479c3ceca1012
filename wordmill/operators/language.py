"""Language identification from word profiles.

Each language's profile is the multinomial distribution of its words in
labelled documents, learnt with Spark ML's naive Bayes over hashed word
counts. Training aggregates counts per label across the cluster; prediction
is a per-row map, so neither side is limited by one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import words_of

# Hash space for word features; collisions between rare words barely move a
# profile at this size.
NUM_FEATURES = 1 << 18


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("_words", F.coalesce(words_of(text), F.array().cast("array<string>")))


def train_language_model(train: DataFrame, text: str = "text", label: str = "lang", smoothing: float = 1.0):
    """Fit a word-profile language model on labelled documents."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    tf = HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        rawPredictionCol="_raw",
        probabilityCol="_probability",
        smoothing=smoothing,
        modelType="multinomial",
    )
    return Pipeline(stages=[indexer, tf, nb]).fit(_with_words(train, text))


def predict_language(model, docs: DataFrame, text: str = "text", out: str = "predicted") -> DataFrame:
    """Add column ``out`` with the predicted language of each document."""
    indexer, tf, nb = model.stages
    to_label = IndexToString(inputCol="_prediction", outputCol=out, labels=indexer.labels)
    scored = to_label.transform(nb.transform(tf.transform(_with_words(docs, text))))
    return scored.drop("_words", "_features", "_raw", "_probability", "_prediction")
