"""Load and validate a labelled CSV or Parquet table as the input to a study."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rarefit.features import Features
from rarefit.functions.values import column, encode_label, quoted
from rarefit.operators.sampling import with_content_key
from rarefit.sources.csv_files import read_csv
from rarefit.sources.folders import checkpoint

ROW_KEY = "row_key"

# Reserved names for the columns that a study adds alongside the features.
WORKING_COLUMNS = (
    ROW_KEY,
    "label",
    "reason",
    "stratum",
    "position",
    "sample_no",
    "fold",
    "side",
)


def read_input(
    spark: SparkSession, path: str, types: Mapping[str, str], multi_line: bool = False
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in .parquet, otherwise as CSV with a header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).withColumns(
            {name: column(name).cast(dtype) for name, dtype in types.items()}
        )
    return read_csv(spark, path, types, multi_line=multi_line)


@dataclass(frozen=True)
class StudyInput:
    """A dataset with a unique ``row_key``, a ``label`` (0, 1 or null) and the ``features`` columns."""

    rows: DataFrame
    features: Features

    @classmethod
    def of(
        cls,
        df: DataFrame,
        outcome: str,
        positive: str = "Yes",
        negative: str = "No",
        key: str | None = None,
        ignored: Collection[str] = (),
    ) -> StudyInput:
        """Use all columns except ``outcome``, ``key`` and ``ignored`` as features (string, numeric or boolean).

        Without a ``key`` column, keys are derived from row content, so the study does not depend on row order.
        """
        features = Features.of(df.schema, exclude=[outcome, key, *ignored])
        if not features.names:
            raise ValueError("the table has no feature columns")
        if conflicts := [
            name for name in features.names if name.lower() in WORKING_COLUMNS
        ]:
            raise ValueError(
                f"rename or ignore the columns {conflicts}: a study adds columns of these names"
            )
        selected_columns = [
            encode_label(outcome, positive, negative).alias("label"),
            *map(quoted, features.names),
        ]
        if key is None:
            return cls(
                checkpoint(with_content_key(df.select(*selected_columns), ROW_KEY)),
                features,
            )
        keyed = checkpoint(df.select(column(key).alias(ROW_KEY), *selected_columns))
        if (
            not keyed.groupBy(ROW_KEY)
            .count()
            .filter(f"count > 1 OR {ROW_KEY} IS NULL")
            .isEmpty()
        ):
            raise ValueError(
                f"{key} is null or repeated in some rows, so it cannot be the key"
            )
        return cls(keyed, features)
