"""Base class and scoring helpers shared by all classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.values import quoted
from rarefit.operators.encoding import ENCODED, Encoder


class Classifier(ABC):
    """A fitted model and the encoder for its input features."""

    encoder: Encoder

    @abstractmethod
    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``numbers`` and ``codes`` with the positive-class ``probability`` and a 0/1 ``prediction``."""

    def score(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Encode and score raw rows, retaining ``passthrough_cols``. Unseen levels are treated as missing."""
        return self.predict(self.encoder.encode(df, *passthrough_cols))

    def append_scores(self, df: DataFrame, outcome: str = "label") -> DataFrame:
        """Append ``predicted_<outcome>`` and ``probability_<outcome>`` to ``df``, which may have any column names."""
        return self.score(
            df, F.struct(*map(quoted, df.columns)).alias("original")
        ).select(
            "original.*",
            F.col("prediction").alias(f"predicted_{outcome}"),
            F.col("probability").alias(f"probability_{outcome}"),
        )


def map_encoding(
    encoded_df: DataFrame,
    output_col: str,
    data_type: str,
    func: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """Replace ``numbers`` and ``codes`` with the column that ``func`` computes from them for each Arrow batch."""
    passthrough_cols = [
        column for column in encoded_df.columns if column not in ENCODED
    ]
    # mapInArrow fails on column names containing dots, so temporarily alias the passthrough columns by position.
    aliased_df = encoded_df.selectExpr(
        *(f"{quoted(column)} AS _{i}" for i, column in enumerate(passthrough_cols)),
        *ENCODED,
    )

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                output_col, func(batch.select(ENCODED))
            ).drop_columns(list(ENCODED))

    schema = (
        aliased_df.drop(*ENCODED)
        .withColumn(output_col, F.lit(None).cast(data_type))
        .schema
    )
    return aliased_df.mapInArrow(apply_to_partition, schema).toDF(
        *passthrough_cols, output_col
    )
