"""Preprocessing as ``pyspark.ml`` pipeline stages, for use upstream of any MLlib estimator."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from riskframe.functions.vectors import feature_vector
from riskframe.models.terms import Term, get_features_from_terms
from riskframe.operators.preprocessing import collect_terms
from riskframe.roles import ICU_ROLES, ColumnRoles, require_columns


class Preprocessor(
    Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits exact medians, missing-value indicators, scales and categories for ``inputCols``.

    If ``inputCols`` is empty, uses every column that the default roles classify as a feature.
    """

    codeCols = Param(
        Params._dummy(),
        "codeCols",
        "numeric columns that are codes",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        codeCols: Sequence[str] = ICU_ROLES.codes,
        outputCol: str = "features",
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols), codeCols=list(codeCols), outputCol=outputCol
        )

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        roles = ColumnRoles(codes=tuple(self.getOrDefault(self.codeCols)))
        inputs = self.getInputCols() or dataset.columns
        require_columns(dataset, inputs)
        features = roles.features(
            dataset, [name for name in dataset.columns if name not in inputs]
        )
        [fitted_terms] = collect_terms(dataset, features)
        return PreprocessorModel(
            [entry.term for entry in fitted_terms], self.getOutputCol()
        )


class PreprocessorModel(
    Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a sparse vector column of term values; ``terms`` describes each element's source."""

    termsJson = Param(
        Params._dummy(), "termsJson", "the fitted terms", TypeConverters.toString
    )

    def __init__(self, terms: Sequence[Term] = (), outputCol: str = "features"):
        super().__init__()
        self._set(termsJson=json.dumps(terms), outputCol=outputCol)

    @property
    def terms(self) -> list[Term]:
        return [
            Term(*fields) for fields in json.loads(self.getOrDefault(self.termsJson))
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = self.terms
        require_columns(dataset, get_features_from_terms(terms).names)
        return dataset.withColumn(self.getOutputCol(), feature_vector(terms))
