"""Read CSV files that share a header row, using declared or inferred column types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefit.functions.csv_fields import is_integer, is_number
from rarefit.functions.values import column, quoted
from rarefit.runtime import create_small_dataframe

# Use RFC 4180 instead of Spark's defaults, which escape with backslashes, trim spaces and drop NUL characters.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "lineSep": "\n"}
READ_OPTIONS = {**_DIALECT, "enforceSchema": False, "mode": "FAILFAST"}

FIRST_ROWS = 100

# Tokens that spreadsheets and DataFrame libraries commonly write for missing values.
DEFAULT_NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``Outputs.write_csv``. Only empty fields are null; the string "NA" is preserved."""
    return spark.read.csv(path, schema, multiLine=True, lineSep="\n", **READ_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with ``types`` declared by column name; other column types are inferred from all of their values.

    Mismatched headers across files raise an error. With ``multi_line``, quoted fields may contain
    line breaks, but each file is then read by a single task, so keep such files small.
    """
    raw_df = spark.read.csv(path, multiLine=multi_line, **READ_OPTIONS)
    declared_types = dict(types or {})
    columns = raw_df.columns
    if missing_columns := sorted(set(declared_types) - set(raw_df.columns)):
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    if na_values:
        # Use one set lookup per field; ``replace`` would generate a branch for every NA value and column.
        raw_df = raw_df.select(
            *(
                F.when(~column(name).isin(*na_values), column(name)).alias(name)
                for name in columns
            )
        )
    dtypes = (
        infer_types(
            raw_df, [name for name in raw_df.columns if name not in declared_types]
        )
        | declared_types
    )
    return raw_df.selectExpr(
        *(
            f"cast({quoted(name)} AS {dtypes[name]}) AS {quoted(name)}"
            for name in raw_df.columns
        )
    )


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each string column's type: bigint if all values are non-null integers, else double if numeric or null.

    Any other column, and every column of an empty table, is string. One non-numeric value rules out both numeric
    types, so the first rows resolve most columns and the full scan parses and checks only the rest.
    """
    candidates = [
        (name, data_type) for name in columns for data_type in ("double", "bigint")
    ]
    for df in (
        create_small_dataframe(
            raw_df.sparkSession, raw_df.take(FIRST_ROWS), raw_df.schema
        ),
        raw_df,
    ):
        if candidates:
            type_checks = (
                F.bool_and(_fits(column(name), data_type))
                for name, data_type in candidates
            )
            candidates = list(compress(candidates, df.select(*type_checks).first()))
    return dict.fromkeys(columns, "string") | dict(candidates)


def _fits(value: Column, data_type: str) -> Column:
    """Check whether ``value`` parses as ``data_type``.

    Stricter than a cast, which would read codes such as "1d" and "1f" as numbers. "Infinity" and "-Infinity" are
    accepted as doubles because Spark writes infinite values that way.
    """
    if data_type == "bigint":
        return value.isNotNull() & is_integer(value)
    return value.isNull() | is_number(value) | value.isin("Infinity", "-Infinity")
