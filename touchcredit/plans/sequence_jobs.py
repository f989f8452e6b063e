"""Named queries and the end-to-end job of the learned sequence model.

Training writes its model under the session's shared folder, keyed by the
content of the journeys and the training settings. Later scoring, evaluation
and saliency jobs over the same journeys load the stored model instead of
training again; once the data change, they train anew.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import sequence_model as sm
from touchcredit.operators.sequences import sequence_length_cap, stratified_split, training_set_summary
from touchcredit.plans.queries import stored_journeys
from touchcredit.workspace import run_dir, shared_dir

log = logging.getLogger(__name__)

TRAINING = {"epochs": 50, "batch_size": 32, "lr": 1e-3, "seed": 42, "test_fraction": 0.2}


def model_path(journeys: DataFrame, settings: dict | None = None) -> str:
    """Where the model trained on ``journeys`` with ``settings`` is stored."""
    row = F.xxhash64("user_id", "channel_list", "has_conversion")
    content = journeys.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    key = hashlib.sha1(repr((tuple(content), sorted((settings or TRAINING).items()))).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(journeys.sparkSession), "touchcredit", "sequence_model", key)


def train_and_store(journeys: DataFrame, settings: dict | None = None) -> sm.SequenceModel:
    settings, spark = settings or TRAINING, journeys.sparkSession
    model = sm.fit_sequence_model(journeys, run_dir(spark, "sequence_training"), **settings)
    sm.save_model(spark, model, model_path(journeys, settings))
    return model


def fitted_model(journeys: DataFrame, settings: dict | None = None) -> sm.SequenceModel:
    """The stored model for these journeys, trained first when there is none."""
    try:
        return sm.load_model(journeys.sparkSession, model_path(journeys, settings))
    except FileNotFoundError:
        return train_and_store(journeys, settings)


def evaluated(journeys: DataFrame, split: DataFrame, model: sm.SequenceModel) -> DataFrame:
    """Held-out metrics; the scores are stored once for the passes that read them."""
    path = f"{run_dir(journeys.sparkSession, 'scores')}/scores"
    scores = sm.score_journeys(journeys, model)
    scores.write.parquet(path)
    return sm.evaluate_predictions(split, journeys.sparkSession.read.schema(scores.schema).parquet(path))


def fit_sequence_model_query(spark: SparkSession, root: str) -> DataFrame:
    """Trains the model afresh and returns its per-epoch history."""
    return sm.history_frame(spark, train_and_store(stored_journeys(spark, root)))


def sequence_model_store_query(spark: SparkSession, root: str) -> DataFrame:
    """Saves the fitted model to a new location, reloads it and lists what was stored."""
    model = fitted_model(stored_journeys(spark, root))
    path = run_dir(spark, "sequence_model_copy")
    sm.save_model(spark, model, path)
    reloaded = sm.load_model(spark, path)
    same = all((reloaded.params[k] == model.params[k]).all() for k in model.params)
    if not same or reloaded.max_len != model.max_len:
        raise RuntimeError("reloaded sequence model differs from the saved one")
    return sm.stored_weights(spark, path).withColumn("max_len", F.lit(reloaded.max_len))


def score_journeys_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversion probability of every journey under the stored (or freshly trained) model."""
    journeys = stored_journeys(spark, root)
    return sm.score_journeys(journeys, fitted_model(journeys))


def evaluate_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss, accuracy and ROC AUC of the model on the test split."""
    journeys = stored_journeys(spark, root)
    split = stratified_split(journeys, TRAINING["test_fraction"], TRAINING["seed"])
    return evaluated(journeys, split, fitted_model(journeys))


def touch_saliency_query(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-norm sensitivity of each converting journey's probability to each kept touch."""
    journeys = stored_journeys(spark, root)
    return sm.touch_saliency(journeys, fitted_model(journeys))


def sequence_attribution_query(spark: SparkSession, root: str) -> DataFrame:
    """Channel shares of summed touch saliency over converting journeys."""
    return sm.sequence_attribution(touch_saliency_query(spark, root))


def sequence_model_training_job(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end learned job: features, split, weighted training, evaluation, stored
    model and saliency-based channel shares. The split summary, training
    history, held-out metrics and shares are written under a new run folder;
    the shares, read back, are returned."""
    journeys = stored_journeys(spark, root)
    out = run_dir(spark, "sequence_model_training")
    split = stratified_split(journeys, TRAINING["test_fraction"], TRAINING["seed"])
    model = train_and_store(journeys)
    tables = {
        "training_set_summary": training_set_summary(split, sequence_length_cap(journeys)),
        "history": sm.history_frame(spark, model),
        "evaluation": evaluated(journeys, split, model),
        "sequence_shares": sm.sequence_attribution(sm.touch_saliency(journeys, model)),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").option("header", True).csv(f"{out}/{name}")
    log.info("sequence model training written to %s", out)
    shares = spark.read.option("header", True).schema("channel string, lstm_deep_learning double").csv(f"{out}/sequence_shares")
    return shares.orderBy(F.col("lstm_deep_learning").desc())
