"""A classifier of the arrival-delay category from the other figures of a route-month."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis import schema as S
from tamis.runtime import checkpointed

# Inputs known before arrival: calendar, service, schedule and departure figures.
FEATURES = ["month", "journey_time", "n_sched", "n_cancel", "n_dep", "dep_late", "dep_all"]


def train_delay_classifier(cleaned: DataFrame, seed: int = 7, num_trees: int = 40, max_depth: int = 8):
    """Fit a random forest on the rows with a delay category; returns the fitted pipeline model."""
    # Every step of the fit reads the rows, some several times, so their columns are written once.
    labelled = checkpointed(cleaned.filter(F.col("delay_category").isNotNull())
                            .select(*[F.col(c).cast("double").alias(c) for c in FEATURES], "service", "delay_category"))
    imputer = Imputer(inputCols=FEATURES, outputCols=[f"{c}_f" for c in FEATURES], strategy="median")
    service = StringIndexer(inputCol="service", outputCol="service_ix", handleInvalid="keep")
    label = StringIndexer(inputCol="delay_category", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in FEATURES] + ["service_ix"], outputCol="features",
                                handleInvalid="keep")
    # With the node of each row kept, a level of the trees doesn't search for it from their roots again.
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, cacheNodeIds=True)
    pipe = Pipeline(stages=[imputer, service, label, assembler, forest])
    model = pipe.fit(labelled)
    labels = model.stages[2].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return model, back


def predict_delay_category(model, back, rows: DataFrame) -> DataFrame:
    """Predicted delay category of each row."""
    scored = model.transform(rows.withColumns({c: F.col(c).cast("double") for c in FEATURES}))
    return back.transform(scored)


def held_out_evaluation(cleaned: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on a random split and predict the held-out route-months: their keys, true and predicted
    category."""
    # A random split sorts the rows by all their columns.
    used = {"date", *S.LABEL_COLUMNS, *FEATURES, "delay_category"}
    labelled = cleaned.filter(F.col("delay_category").isNotNull()).select(*[c for c in cleaned.columns if c in used])
    train, test = labelled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model, back = train_delay_classifier(train, seed=seed)
    pred = predict_delay_category(model, back, test)
    return pred.select("date", "service", "dep_station", "arr_station", "delay_category", "predicted_category")
