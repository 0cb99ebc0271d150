"""A ``pyspark.ml`` stage that encodes features for any MLlib classifier.

Inside a ``Pipeline`` under ``CrossValidator``, scaling and levels are refitted for every fold. Unlike MLlib's
built-in stages, it uses the population standard deviation, keeps every level and encodes nulls as all zeros.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import quoted
from rarefit.operators.encoding import Encoder, with_sparse_vectors


class FeatureEncoder(
    Estimator,
    HasInputCols,
    HasOutputCol,
    HasHandleInvalid,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Assembles ``inputCols`` into one vector, standardizing numeric columns and one-hot encoding string columns.

    ``handleInvalid`` controls how unseen levels are handled: 'error' fails the job, and 'keep' encodes them as zeros.
    """

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "features",
        handleInvalid: str = "error",
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols), outputCol=outputCol, handleInvalid=handleInvalid
        )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        if self.getHandleInvalid() not in ("error", "keep"):
            raise ValueError(
                f"handleInvalid must be 'error' or 'keep', not {self.getHandleInvalid()!r}"
            )
        features = Features.of(dataset.select(*map(quoted, self.getInputCols())).schema)
        terms = [term._asdict() for term in Encoder.fit(dataset, features).terms]
        state_json = json.dumps(
            {"names": features.names, "numeric": features.numeric, "terms": terms}
        )
        return self._copyValues(FeatureEncoderModel())._set(learned=state_json)


class FeatureEncoderModel(
    Model, HasOutputCol, HasHandleInvalid, DefaultParamsReadable, DefaultParamsWritable
):
    learned = Param(
        Params._dummy(),
        "learned",
        "the scaling and levels, as JSON",
        TypeConverters.toString,
    )

    def encoder(self) -> Encoder:
        state = json.loads(self.getOrDefault(self.learned))
        return Encoder.from_terms(
            Features(tuple(state["names"]), tuple(state["numeric"])), state["terms"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.encoder()
        encoded_df = encoder.encode(dataset, "*")
        if self.getHandleInvalid() == "error":
            error_message = F.concat(
                F.lit("unseen level in "), F.array_join(encoder.unseen_columns(), ", ")
            )
            validated_codes = F.when(
                encoder.has_unseen(), F.raise_error(error_message)
            ).otherwise(F.col("codes"))
            encoded_df = encoded_df.withColumn("codes", validated_codes)
        return with_sparse_vectors(
            encoded_df, encoder.indicator_count, self.getOutputCol()
        )
