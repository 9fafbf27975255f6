"""Encode term values as sparse MLlib vectors, for use with any ``pyspark.ml`` estimator."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.functions.batches import Batch, pack_features
from riskframe.models.design import Encoder
from riskframe.models.terms import Term, get_features_from_terms


def feature_vector(terms: Sequence[Term]) -> Column:
    """Encode a row of raw features as a sparse vector of the values of ``terms``."""
    features = get_features_from_terms(terms)
    encoder = Encoder(terms, features)
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def to_vectors(numbers: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = []
        for rows, design in encoder.chunks(Batch.read(numbers, texts)):
            stay_indices, term_indices, values = design.nonzero()
            offsets = np.searchsorted(stay_indices, np.arange(len(rows) + 1))
            field_arrays = (
                np.zeros(len(rows), np.int8),
                np.full(len(rows), encoder.width, np.int32),
                pa.ListArray.from_arrays(
                    offsets, term_indices.astype(np.int32), vector_fields[2].type
                ),
                pa.ListArray.from_arrays(offsets, values, vector_fields[3].type),
            )
            chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=vector_fields)
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(to_vectors, VectorUDT())(*pack_features(features))
