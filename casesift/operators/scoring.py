"""Score documents with a saved model or with multiple weight vectors at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    posexplode,
)

from casesift.functions.logistic import THRESHOLD, predict, sigmoid
from casesift.operators.features import DOCUMENT, build_presence_features


def score_features(
    features_df: DataFrame, model_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace ``indices`` with ``n_features``, ``margin``, ``probability`` and ``prediction``.

    The remaining columns must form a unique key. Rows without indices get null scores. Features
    coming directly from a ``groupBy`` are already partitioned by key, so this adds no shuffle.
    Indices are sorted, so identical word sets produce exactly equal margins.
    """
    key_cols = [name for name in features_df.columns if name != "indices"]
    margin = col("margin")
    return (
        features_df.select(*key_cols, explode_outer("indices").alias("pos"))
        .join(model_df.select("pos", "weight"), "pos", "left")
        .groupBy(*key_cols)
        .agg(
            count("weight").cast("int").alias("n_features"),
            F.sum("weight").alias("margin"),
        )
        .withColumns(
            {"probability": sigmoid(margin), "prediction": predict(margin, threshold)}
        )
    )


def score_texts(
    df: DataFrame,
    model_df: DataFrame,
    key_cols: Sequence[str] = DOCUMENT,
    threshold: float = THRESHOLD,
    keep_empty: bool = False,
) -> DataFrame:
    """Group texts by ``key_cols`` and score each group.

    Groups with no in-vocabulary words are dropped, or get null scores if ``keep_empty`` is set.

    Features only record word presence, so scoring feed messages by ``message_id`` needs no separate
    deduplication step: redelivered messages collapse into the same word set.
    """
    return score_features(
        build_presence_features(df, model_df, key_cols, keep_empty), model_df, threshold
    )


def margins_by_run(features_df: DataFrame, weights: Sequence[np.ndarray]) -> DataFrame:
    """Score features with multiple weight vectors in one pass.

    Replaces ``indices`` with one row per vector: ``run`` (its index in ``weights``) and ``margin``.
    Each vector has the length of a dictionary, so together they are small enough to broadcast.
    """
    key_cols = [name for name in features_df.columns if name != "indices"]
    weight_cols = {
        f"weight_{run_idx}": vector for run_idx, vector in enumerate(weights)
    }
    positions = np.arange(max(map(len, weights), default=0), dtype=np.int32)
    weights_df = features_df.sparkSession.createDataFrame(
        pa.table({"pos": positions, **weight_cols})
    )
    return (
        features_df.select(*key_cols, explode("indices").alias("pos"))
        .join(broadcast(weights_df), "pos")
        .groupBy(*key_cols)
        .agg(
            array(*[F.sum(name) for name in weight_cols])
            .cast("array<double>")
            .alias("margins")
        )
        .select(*key_cols, posexplode("margins").alias("run", "margin"))
    )
