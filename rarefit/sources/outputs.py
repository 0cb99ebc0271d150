"""Read and write the tables and CSV reports in a job's output directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefit.functions.values import nan_as_null_sql, quoted
from rarefit.runtime import run_concurrently, task_count
from rarefit.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from rarefit.sources.folders import new_folder

ROWS_PER_CSV_FILE = 1_000_000


@dataclass(frozen=True)
class ReportLayout:
    """The layout of a small CSV report: its directory name, sort column and column headers."""

    name: str
    order: str
    headings: Mapping[str, str]


# Study reports. The first column holds the row label and has an empty header, like the index in a pandas export.
CLASSIFICATION_REPORT = ReportLayout(
    "classification_report",
    order="name",
    headings={
        "name": "",
        "precision": "precision",
        "recall": "recall",
        "f1_score": "f1-score",
        "support": "support",
    },
)
CONFUSION_MATRIX = ReportLayout(
    "confusion_matrix",
    order="actual",
    headings={"actual": "", "pred_0": "0", "pred_1": "1"},
)
IMPORTANCES = ReportLayout(
    "permutation_importance",
    order="rank_no",
    headings={"feature": "", "importance": "Permutation Importance"},
)
COEFFICIENTS = ReportLayout(
    "feature_coefficients",
    order="rank_no",
    headings={"feature": "", "coefficient": "Coefficient"},
)


@dataclass(frozen=True)
class Outputs:
    """Named outputs in one directory. A rerun overwrites each output and leaves the rest of the directory untouched."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, out_dir: str | None, job_name: str) -> Outputs:
        """Use ``out_dir`` if given, otherwise a new shared directory named after the job."""
        return cls(
            spark, str(out_dir).rstrip("/") if out_dir else new_folder(spark, job_name)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> Outputs:
        return Outputs(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, returning a DataFrame with truncated lineage."""
        _overwrite_writer(df, partition_by).parquet(self.path(name))
        written = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written.select(*map(quoted, df.columns)) if partition_by else written

    def write_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Run ``write_table`` for several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.write_table, *table) for table in tables.items()]
        )

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a directory of CSV files with headers and return its path.

        Null, NaN and empty strings are all written as empty fields. Files are kept small because a CSV file
        with multiline fields is not splittable on read.
        """
        column_exprs = (
            f"{nan_as_null_sql(field, data_type)} AS {quoted(field)}"
            for field, data_type in df.dtypes
        )
        writer = _overwrite_writer(df.selectExpr(*column_exprs)).option(
            "maxRecordsPerFile", ROWS_PER_CSV_FILE
        )
        writer.csv(self.path(name), **WRITE_OPTIONS)
        return self.path(name)

    def write_report(
        self, layout: ReportLayout, df: DataFrame, per: Sequence[str] = ()
    ) -> None:
        """Write one sorted CSV file, or one for each ``per`` partition. Reports have one row per class or feature."""
        repartitioned = (
            df.repartition(task_count(self.spark), *per) if per else df.repartition(1)
        )
        report = repartitioned.sortWithinPartitions(*per, layout.order).select(
            *per,
            *(F.col(name).alias(header) for name, header in layout.headings.items()),
        )
        _overwrite_writer(report, per).csv(self.path(layout.name), **WRITE_OPTIONS)

    def read_report(self, layout: ReportLayout, schema: StructType) -> DataFrame:
        """Read a report's files into one DataFrame with the original column names and types."""
        options = READ_OPTIONS | {
            "enforceSchema": True,
            "multiLine": True,
            "lineSep": "\n",
        }
        return self.spark.read.csv(self.path(layout.name), schema, **options).select(
            *schema.names
        )


def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites the entire output, even if the session uses dynamic partition overwrite."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
