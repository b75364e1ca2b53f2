"""Model persistence and a registry that tracks the active model.

A model is a table of ``word``, ``pos`` and ``weight``. It includes its own vocabulary, so scoring
never has to rebuild a dictionary and cannot pair a weight with the wrong word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
)

from casesift.operators.features import MAX_BROADCAST_WORDS
from casesift.sources.storage import (
    latest_version,
    list_versions,
    new_version_path,
    path_exists,
)

MODEL_SCHEMA = "word string, pos int, weight double"


class ClassifierSettings(NamedTuple):
    """Hyperparameters, labeling rule and decision threshold of a saved classifier."""

    case_prefix: str
    dictionary_size: int
    penalty: float
    start_rate: float
    growth: float
    shrink: float
    max_iterations: int
    tolerance: float
    threshold: float


SETTINGS_SCHEMA = (
    "case_prefix string, dictionary_size int, penalty double, start_rate double, growth double, "
    "shrink double, max_iterations int, tolerance double, threshold double"
)


def save_settings(
    spark: SparkSession, run_dir: str, settings: ClassifierSettings
) -> None:
    settings_df = spark.createDataFrame([settings], SETTINGS_SCHEMA).repartition(1)
    settings_df.write.parquet(new_version_path(f"{run_dir}/settings"))


def load_settings(spark: SparkSession, run_dir: str) -> ClassifierSettings | None:
    """Return the settings of a run, or None if it has not started."""
    version = latest_version(spark, f"{run_dir}/settings")
    return version and ClassifierSettings(
        *spark.read.schema(SETTINGS_SCHEMA).parquet(version.path).first()
    )


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load and validate a model, and return it with a broadcast hint.

    Words and positions must be non-null and unique, and weights must be finite. A duplicate would
    be counted twice, and a NaN weight would flag every document containing its word, because Spark
    orders NaN above all numbers.

    Every job broadcasts its model, so models with more than ``MAX_BROADCAST_WORDS`` words are also
    rejected; use the jobs in ``plans.wide`` for those. ``path`` is either a model table or a
    registry, which resolves to its active model.
    """
    if path_exists(spark, f"{path}/in_use") and (
        name := get_active_model_name(spark, path)
    ):
        path = list_registered_models(spark, path)[name]
    model = spark.read.schema(MODEL_SCHEMA).parquet(path)
    n_rows, n_words, n_positions, n_finite = model.agg(
        count("*"),
        count_distinct("word"),
        count_distinct("pos"),
        count_if(F.abs("weight") < float("inf")),
    ).first()
    if n_words < n_rows or n_positions < n_rows:
        raise ValueError(
            f"the model has missing or repeated words or positions: {path}"
        )
    if n_finite < n_rows:
        raise ValueError(f"the model has weights that are not finite: {path}")
    if n_rows > MAX_BROADCAST_WORDS:
        raise ValueError(
            f"the model has more than {MAX_BROADCAST_WORDS} words; prune it: {path}"
        )
    return broadcast(model)


def collect_weights(model: DataFrame) -> np.ndarray:
    """Collect the weights to the driver in position order, for further training or reporting."""
    rows = (
        model.select("pos", "weight")
        .limit(MAX_BROADCAST_WORDS + 1)
        .toArrow()
        .sort_by("pos")
    )
    if rows.num_rows > MAX_BROADCAST_WORDS:
        raise ValueError(f"a weight vector holds at most {MAX_BROADCAST_WORDS} words")
    if not np.array_equal(rows["pos"].to_numpy(), np.arange(rows.num_rows)):
        raise ValueError("the model's positions must run from 0 without gaps")
    return rows["weight"].to_numpy()


def weights_to_model(dictionary: DataFrame, weights: np.ndarray) -> DataFrame:
    """Build a model by joining a weight vector to the dictionary on position."""
    positions = np.arange(len(weights), dtype=np.int32)
    table = pa.table({"pos": positions, "weight": weights})
    weights_df = dictionary.sparkSession.createDataFrame(table)
    return dictionary.select("pos", "word").join(broadcast(weights_df), "pos")


def list_registered_models(spark: SparkSession, registry: str) -> dict[str, str]:
    """Return a name-to-path mapping of the committed models in a registry, oldest first."""
    return {
        version.tag: version.path
        for version in list_versions(spark, f"{registry}/models")
    }


def register_model(model: DataFrame, registry: str, name: str) -> None:
    """Add a model to a registry under a new name, without activating it."""
    registered_models = list_registered_models(model.sparkSession, registry)
    if name in registered_models:
        raise FileExistsError(f"the registry already holds a model named {name}")
    path = new_version_path(f"{registry}/models", len(registered_models), name)
    model.select("word", "pos", "weight").write.parquet(path)


def put_in_use(spark: SparkSession, registry: str, name: str, reason: str) -> None:
    """Activate a registered model. Pass an earlier one to roll back; models are never deleted."""
    if name not in list_registered_models(spark, registry):
        raise LookupError(f"the registry holds no complete model named {name}")
    last_activation = latest_version(spark, f"{registry}/in_use")
    next_version = last_activation.number + 1 if last_activation else 0
    spark.range(1, numPartitions=1).select(
        lit(name).alias("model"),
        lit(reason).alias("reason"),
        current_timestamp().alias("switched_at"),
    ).write.parquet(new_version_path(f"{registry}/in_use", next_version, name))


def publish_model(
    spark: SparkSession, model_path: str, registry: str, name: str
) -> None:
    """Validate a stored model, copy it into a registry under a new name, and activate it."""
    register_model(load_model(spark, model_path), registry, name)
    put_in_use(spark, registry, name, f"published from {model_path}")


def get_active_model_name(spark: SparkSession, registry: str) -> str | None:
    """Return the name of the active model, or None if no model has been activated."""
    last_activation = latest_version(spark, f"{registry}/in_use")
    return last_activation.tag if last_activation else None
