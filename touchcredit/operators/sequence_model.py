"""Training, storing, scoring and explaining the sequence model on Spark.

Training is data-parallel: the training rows are stored once, each with the
number of its shard, which follows from a hash of the user. The number of
shards depends on the rows alone, so a larger cluster trains the same model.
Every epoch each shard starts from the broadcast weights and optimizer state,
runs mini-batch Adam over its rows in NumPy, and returns its weights; the
executors sum them in two steps, weighted by row count, and the driver
divides once (federated averaging). Only one weight vector and scalar
metrics reach the driver, never journeys. Validation scores come from a
``mapInPandas`` pass and the metrics from Spark aggregations.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.constants import CHANNEL_IDS, KNOWN_CHANNELS, OTHER_CHANNEL
from touchcredit.operators import lstm
from touchcredit.sources.tables import is_missing_path
from touchcredit.operators.sequences import (
    class_weights,
    kept_steps,
    max_sequence_length,
    pad_right,
    sequence_features,
    stratified_split,
)

# Rows that one training shard holds on average; a hash deals them out, so shards differ by a few percent.
ROWS_PER_SHARD = 5_000
# What a shard returns: its loss, weights and optimizer moments, times its rows.
STATE = "shard int, rows long, loss double, t long, state binary"


@dataclass
class SequenceModel:
    """Fitted weights with the sequence cap and channel encoding they were trained with."""

    params: dict[str, np.ndarray]
    max_len: int
    encoding: dict[str, int] = field(default_factory=lambda: dict(CHANNEL_IDS))
    history: list[dict] = field(default_factory=list)


# ---------------------------------------------------------------- data

def training_rows(journeys: DataFrame, max_len: int, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """(user_id, features, label, split) for every journey, features carried through the split."""
    with_features = journeys.select(
        "user_id", "has_conversion", F.flatten(pad_right(kept_steps(max_len), max_len)).alias("features")
    )
    split = stratified_split(with_features, test_fraction, seed, carry=("features",))
    return split.select("user_id", "features", F.col("label").cast("float").alias("label"), "split")


def _to_array(features: pd.Series, max_len: int) -> np.ndarray:
    """Flat padded features as (journeys, steps, 2)."""
    return np.stack(features.to_numpy()).astype(float).reshape(len(features), max_len, 2)


def _vector_bytes(arr: np.ndarray) -> bytes:
    return np.asarray(arr, dtype=np.float64).tobytes()


def _bytes_vector(buf: bytes) -> np.ndarray:
    return np.frombuffer(buf, dtype=np.float64)


# ---------------------------------------------------------------- training

def with_shards(rows: DataFrame, n_rows: int, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Adds the shard each row trains in, from a hash of its user."""
    return rows.withColumn("shard", F.pmod(F.xxhash64("user_id"), F.lit(max(1, math.ceil(n_rows / rows_per_shard)))).cast("int"))


def _epoch_fn(bc, max_len: int, lr: float, seed: int, epoch: int, batch_size: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("user_id", ignore_index=True)
        shared = bc.value
        like = lstm.unflatten(np.zeros(shared["size"]), {k: np.zeros(s) for k, s in shared["shapes"].items()})
        params = lstm.unflatten(_bytes_vector(shared["params"]), like)
        state = {
            "t": shared["t"],
            "m": lstm.unflatten(_bytes_vector(shared["m"]), like),
            "v": lstm.unflatten(_bytes_vector(shared["v"]), like),
        }
        x = _to_array(pdf["features"], max_len)
        y = pdf["label"].to_numpy(dtype=float)
        w = pdf["weight"].to_numpy(dtype=float)
        shard = int(pdf["shard"].iloc[0])
        params, state, loss = lstm.local_epoch(
            params, state, x, y, w, lr, seed=[seed, epoch, shard], batch_size=batch_size
        )
        vector = np.concatenate([lstm.flatten(values) for values in (params, state["m"], state["v"])])
        return pd.DataFrame(
            {"shard": [shard], "rows": [len(y)], "loss": [len(y) * loss], "t": [state["t"]], "state": [_vector_bytes(len(y) * vector)]}
        )

    return run


def summed_states(states: DataFrame, n_shards: int) -> DataFrame:
    """One row: the sums of rows, loss and state over all shards, and the highest t.

    Shards are summed in groups first, so that a task holds the vectors of about the
    square root of all shards. Shuffles part the steps: a core then runs one Python
    process at a time, where steps in one task would keep one each.
    """

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(_bytes_vector, pdf["state"]))
        return pd.DataFrame(
            {"shard": [0], "rows": [pdf["rows"].sum()], "loss": [pdf["loss"].sum()], "t": [pdf["t"].max()], "state": [_vector_bytes(total)]}
        )

    groups = F.pmod("shard", F.lit(math.ceil(math.sqrt(n_shards))))
    return states.groupBy(groups).applyInPandas(add, STATE).groupBy("shard").applyInPandas(add, STATE)


def _score_fn(bc, max_len: int):
    def run(batches):
        shared = bc.value
        like = {k: np.zeros(s) for k, s in shared["shapes"].items()}
        params = lstm.unflatten(_bytes_vector(shared["params"]), like)
        for pdf in batches:
            if pdf.empty:
                continue
            prob = lstm.predict(params, _to_array(pdf["features"], max_len))
            yield pd.DataFrame({"user_id": pdf["user_id"], "label": pdf["label"], "probability": prob.astype(float)})

    return run


def _broadcast_model(spark: SparkSession, params, state=None):
    shapes = {k: tuple(v.shape) for k, v in params.items()}
    flat = lstm.flatten(params)
    payload = {"shapes": shapes, "size": flat.size, "params": _vector_bytes(flat)}
    if state is not None:
        payload.update(
            t=state["t"], m=_vector_bytes(lstm.flatten(state["m"])), v=_vector_bytes(lstm.flatten(state["v"]))
        )
    return spark.sparkContext.broadcast(payload)


def score_features(features: DataFrame, params: dict[str, np.ndarray], max_len: int) -> DataFrame:
    """(user_id, label, probability) for rows of (user_id, features, label), dropout off."""
    bc = _broadcast_model(features.sparkSession, params)
    return features.select("user_id", "features", "label").mapInPandas(
        _score_fn(bc, max_len), schema="user_id string, label float, probability double"
    )


def prediction_metrics(scored: DataFrame) -> DataFrame:
    """One row: rows, cross-entropy loss (clipped at 1e-7) and accuracy at 0.5."""
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    hit = ((F.col("probability") > 0.5).cast("double") == y).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("test_journeys"), F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy")
    )


def roc_auc(scored: DataFrame) -> float:
    """Exact ROC AUC (ties count one half) through MLlib's distributed sort of scores."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col("probability").cast("double"), F.col("label").cast("double"))
    return float(evaluator.evaluate(data))


def fit_sequence_model(
    journeys: DataFrame,
    work_dir: str,
    epochs: int = 50,
    batch_size: int = 32,
    lr: float = 1e-3,
    seed: int = 42,
    test_fraction: float = 0.2,
    early_stop_patience: int = 5,
    lr_patience: int = 3,
    lr_factor: float = 0.5,
    min_lr: float = 1e-6,
    max_len: int | None = None,
) -> SequenceModel:
    """Trains the classifier with class weights, early stopping and learning-rate decay.

    The test split doubles as validation data: the best epoch by validation
    AUC is restored, so test metrics afterwards are validation metrics.
    """
    spark = journeys.sparkSession
    max_len = max_len or max_sequence_length(journeys)
    rows = training_rows(journeys, max_len, test_fraction, seed)
    split = rows.select("user_id", F.col("label").cast("int").alias("label"), "split")
    weights = {r["label"]: r["weight"] for r in class_weights(split).collect()}
    weight = F.when(F.col("label") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))
    train = rows.filter(F.col("split") == "train").select("user_id", "features", "label", weight.alias("weight"))
    n_train = train.count()
    train_path, test_path = f"{work_dir}/train", f"{work_dir}/test"
    with_shards(train, n_train).write.mode("overwrite").parquet(train_path)
    rows.filter(F.col("split") == "test").select("user_id", "features", "label").write.mode("overwrite").parquet(
        test_path
    )
    train_table = spark.read.parquet(train_path)
    test_table = spark.read.parquet(test_path)

    params = lstm.init_params(seed=seed)
    state = {"t": 0, "m": {k: np.zeros_like(v) for k, v in params.items()},
             "v": {k: np.zeros_like(v) for k, v in params.items()}}
    best = (-1.0, params)
    best_loss, since_auc, since_loss = math.inf, 0, 0
    history = []
    for epoch in range(epochs):
        bc = _broadcast_model(spark, params, state)
        states = train_table.groupBy("shard").applyInPandas(_epoch_fn(bc, max_len, lr, seed, epoch, batch_size), STATE)
        _, total, loss_sum, steps, summed = summed_states(states, math.ceil(n_train / ROWS_PER_SHARD)).collect()[0]
        bc.unpersist()
        size = lstm.flatten(params).size
        mean = _bytes_vector(summed) / total
        params = lstm.unflatten(mean[:size], params)
        state = {"t": steps, "m": lstm.unflatten(mean[size : 2 * size], params),
                 "v": lstm.unflatten(mean[2 * size :], params)}
        train_loss = loss_sum / total
        scored = score_features(test_table, params, max_len).persist()
        metrics = prediction_metrics(scored).first()
        auc = roc_auc(scored)
        scored.unpersist()
        history.append({"epoch": epoch + 1, "loss": train_loss, "val_loss": metrics["loss"],
                        "val_accuracy": metrics["accuracy"], "val_auc": auc, "learning_rate": lr})
        if auc > best[0]:
            best, since_auc = (auc, {k: v.copy() for k, v in params.items()}), 0
        else:
            since_auc += 1
        if metrics["loss"] < best_loss:
            best_loss, since_loss = metrics["loss"], 0
        else:
            since_loss += 1
            if since_loss >= lr_patience:
                lr, since_loss = max(lr * lr_factor, min_lr), 0
        if since_auc >= early_stop_patience:
            break
    return SequenceModel(params=best[1], max_len=max_len, history=history)


def history_frame(spark: SparkSession, model: SequenceModel) -> DataFrame:
    return spark.createDataFrame(
        [(h["epoch"], h["loss"], h["val_loss"], h["val_accuracy"], h["val_auc"], h["learning_rate"]) for h in model.history],
        "epoch int, loss double, val_loss double, val_accuracy double, val_auc double, learning_rate double",
    )


# ---------------------------------------------------------------- store

def save_model(spark: SparkSession, model: SequenceModel, path: str) -> None:
    """Stores weights as a Parquet table (name, shape, values) next to its metadata."""
    rows = [(k, list(model.params[k].shape), model.params[k].ravel().tolist()) for k in lstm.PARAM_NAMES]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/weights")
    meta = json.dumps({"max_len": model.max_len, "encoding": model.encoding, "history": model.history})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> SequenceModel:
    """Reloads a stored model; an error when the path holds none."""
    try:
        weights = spark.read.parquet(f"{path}/weights").collect()
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    except AnalysisException as err:
        if is_missing_path(err):
            raise FileNotFoundError(f"no stored sequence model at {path}") from err
        raise
    params = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"]) for r in weights}
    return SequenceModel(params=params, max_len=int(meta["max_len"]), encoding=meta["encoding"], history=meta["history"])


def stored_weights(spark: SparkSession, path: str) -> DataFrame:
    """The stored parameter table with each tensor's size."""
    return spark.read.parquet(f"{path}/weights").select("name", "shape", F.size("values").alias("size"))


# ---------------------------------------------------------------- scoring and saliency

def score_journeys(journeys: DataFrame, model: SequenceModel) -> DataFrame:
    """Conversion probability of every journey, with its stored max_len."""
    features = sequence_features(journeys, model.max_len).withColumn("features", F.flatten("features"))
    return score_features(features, model.params, model.max_len)


def evaluate_predictions(split: DataFrame, scores: DataFrame) -> DataFrame:
    """Held-out loss, accuracy and ROC AUC: one row."""
    test = split.filter(F.col("split") == "test").select("user_id")
    scored = scores.join(test, "user_id")
    auc = roc_auc(scored)
    return prediction_metrics(scored).select("test_journeys", "loss", "accuracy", F.lit(auc).alias("auc"))


def _saliency_fn(bc, max_len: int):
    def run(batches):
        shared = bc.value
        like = {k: np.zeros(s) for k, s in shared["shapes"].items()}
        params = lstm.unflatten(_bytes_vector(shared["params"]), like)
        for pdf in batches:
            if pdf.empty:
                continue
            _, sal = lstm.input_saliency(params, _to_array(pdf["features"], max_len))
            yield pd.DataFrame({"user_id": pdf["user_id"], "channels": pdf["channels"], "saliency": list(sal)})

    return run


def touch_saliency(journeys: DataFrame, model: SequenceModel) -> DataFrame:
    """(user_id, step, channel, saliency) for every kept step of every converting journey."""
    converting = journeys.filter(F.col("has_conversion") == 1)
    feats = converting.select(
        "user_id",
        F.flatten(pad_right(kept_steps(model.max_len), model.max_len)).alias("features"),
        F.slice("channel_list", F.greatest(F.size("channel_list") - model.max_len, F.lit(0)) + 1, model.max_len).alias("channels"),
    )
    bc = _broadcast_model(journeys.sparkSession, model.params)
    per_journey = feats.mapInPandas(
        _saliency_fn(bc, model.max_len), schema="user_id string, channels array<string>, saliency array<double>"
    )
    touches = per_journey.select("user_id", "saliency", F.posexplode("channels").alias("step", "channel"))
    return touches.select("user_id", "step", "channel", F.get("saliency", F.col("step")).alias("saliency"))


def sequence_attribution(saliency: DataFrame) -> DataFrame:
    """Channel shares of summed saliency; unknown channels count as 'other'."""
    known = F.col("channel").isin(*KNOWN_CHANNELS)
    channel = F.when(known, F.col("channel")).otherwise(F.lit(OTHER_CHANNEL))
    sums = saliency.groupBy(channel.alias("channel")).agg(F.sum("saliency").alias("_s")).filter(F.col("_s") > 0)
    share = F.col("_s") / F.sum("_s").over(Window.partitionBy())
    return sums.select("channel", share.alias("lstm_deep_learning")).orderBy(F.col("lstm_deep_learning").desc())

