"""Spark ML stages for the classifier that can be saved, loaded and chained in a ``Pipeline``.

    pipeline = Pipeline(stages=[LineParser(), CaseClassifier(penalty=100)])
    pipeline.fit(train_lines).save(path)
    predictions = PipelineModel.load(path).transform(test_lines)

Param names use camelCase to follow Spark ML conventions.
"""

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from casesift.functions.logistic import THRESHOLD
from casesift.functions.text import CASE_PREFIX
from casesift.operators.descent import (
    PENALTY,
    RATE_GROWTH,
    RATE_SHRINK,
    SHORT_RUN_ITERATIONS,
    SHORT_RUN_RATE,
    TrainingRun,
    run_gradient_descent,
    build_training_set,
)
from casesift.operators.features import DICTIONARY_SIZE, DOCUMENT, parse_corpus
from casesift.operators.scoring import score_texts
from casesift.sources.models import load_model, weights_to_model


def make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class LineParser(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces a column of raw corpus lines with parsed ``doc_id``, ``label`` and ``text``."""

    inputCol = make_param(
        "inputCol", "the column of raw lines", TypeConverters.toString
    )
    casePrefix = make_param(
        "casePrefix", "how the id of a case begins", TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, inputCol: str = "line_text", casePrefix: str = CASE_PREFIX):
        super().__init__()
        self._setDefault(inputCol="line_text", casePrefix=CASE_PREFIX)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getOrDefault(self.inputCol)
        prefix = self.getOrDefault(self.casePrefix)
        return parse_corpus(dataset, input_col, prefix)


class ClassifierParams(Params):
    """Training and scoring params, shared by the estimator and the fitted model."""

    dictionarySize = make_param(
        "dictionarySize", "the most words to weigh", TypeConverters.toInt
    )
    penalty = make_param(
        "penalty", "the factor of the squared weights", TypeConverters.toFloat
    )
    startRate = make_param(
        "startRate", "the first rate times the documents", TypeConverters.toFloat
    )
    growth = make_param(
        "growth", "the rate's factor after a falling cost", TypeConverters.toFloat
    )
    shrink = make_param("shrink", "the rate's factor otherwise", TypeConverters.toFloat)
    maxIter = make_param("maxIter", "the most iterations", TypeConverters.toInt)
    threshold = make_param(
        "threshold", "the probability that flags a case", TypeConverters.toFloat
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            dictionarySize=DICTIONARY_SIZE,
            penalty=PENALTY,
            startRate=SHORT_RUN_RATE,
            growth=RATE_GROWTH,
            shrink=RATE_SHRINK,
            maxIter=SHORT_RUN_ITERATIONS,
            threshold=THRESHOLD,
        )


class CaseClassifier(
    Estimator, ClassifierParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Builds a dictionary and fits its weights from ``doc_id``, ``label`` and ``text`` columns.

    Accepts any ``ClassifierParams`` as keyword arguments. Rows with the same ID form one document.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "CaseClassifierModel":
        get_param = self.getOrDefault
        dictionary_df, examples_df, n_words, n_docs = build_training_set(
            dataset, get_param(self.dictionarySize)
        )
        run = TrainingRun(
            np.zeros(n_words),
            n_docs,
            rate=get_param(self.startRate) / max(n_docs, 1),
            penalty=get_param(self.penalty),
            growth=get_param(self.growth),
            shrink=get_param(self.shrink),
        )
        run_gradient_descent(examples_df, [run], get_param(self.maxIter))
        weights_df = weights_to_model(dictionary_df, run.weights).checkpoint()
        return self._copyValues(CaseClassifierModel(weights_df.hint("broadcast")))


class CaseClassifierModel(Model, ClassifierParams, MLReadable, MLWritable):
    """Groups rows by ``doc_id`` and scores documents containing at least one word in ``weights``.

    Output columns match those written by ``score_corpus``; ``label`` is preserved if present. A
    saved model stores its params under ``metadata`` and its weights table under ``data``.
    """

    def __init__(self, weights: DataFrame):
        super().__init__()
        self.weights = weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key_cols = [name for name in DOCUMENT if name in dataset.columns]
        return score_texts(
            dataset, self.weights, key_cols, self.getOrDefault(self.threshold)
        )

    def write(self) -> MLWriter:
        return ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ModelReader()


class ModelWriter(MLWriter):
    def __init__(self, model: CaseClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        # Write the metadata last so its presence indicates a complete save.
        self.model.weights.select("word", "pos", "weight").write.parquet(f"{path}/data")
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)


class ModelReader(MLReader):
    def load(self, path: str) -> CaseClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = CaseClassifierModel(load_model(self.sparkSession, f"{path}/data"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
