"""Expressions for labels, finite numbers, ratios, dates and constants."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000

# Sums of squares may overflow for finite values above OVERFLOW_THRESHOLD; dividing by OVERFLOW_SCALE prevents this.
OVERFLOW_THRESHOLD = 1e140
OVERFLOW_SCALE = 2.0**560


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Build a SQL string literal. Text with special characters is hex-encoded so parser settings cannot alter it."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w ,()/-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )


def array_sql(items: Iterable[str], item_type: str) -> str:
    """Build SQL for a possibly empty array with the given element type."""
    items_sql = ", ".join(f"cast({item} AS {item_type})" for item in items)
    return (
        f"array({items_sql})" if items_sql else f"cast(array() AS array<{item_type}>)"
    )


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping special characters."""
    return F.col(quoted(name))


def constant(value: list | tuple | dict, data_type: str) -> Column:
    """Return a nested value as one literal. Catalyst constant-folds it, so a long list adds no nodes to the plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def finite_sql(name: str) -> str:
    """Build a SQL predicate checking that the column is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return (
        f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf'))"
    )


def nan_as_null_sql(name: str, data_type: str) -> str:
    """Build SQL that replaces NaN with null in a floating-point column and leaves other types unchanged."""
    return (
        f"nanvl({quoted(name)}, NULL)"
        if data_type in ("float", "double")
        else quoted(name)
    )


def is_finite(name: str) -> Column:
    """True where the column is not null, NaN or infinite; never null."""
    return F.expr(finite_sql(name))


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(f"if({finite_sql(name)}, double({quoted(name)}), NULL)")


def encode_label(name: str, positive: str = "Yes", negative: str = "No") -> Column:
    """Encode the positive label as 1, the negative label as 0 and anything else as null, using exact matching."""
    label = column(name).cast("string")
    return F.when(label == positive, 1).when(label == negative, 0)


def mean_sql(name: str) -> str:
    """Build SQL for a group's mean. If all values are equal, it returns that value without rounding error."""
    return _statistic_sql("avg", name, if_equal=f"min(double({quoted(name)}))")


def deviation_sql(name: str) -> str:
    """Build SQL for a group's population standard deviation; exactly 0 if all values are equal."""
    return _statistic_sql("stddev_pop", name, if_equal="0D")


def _statistic_sql(agg_func: str, name: str, if_equal: str) -> str:
    """Build aggregate SQL. If squares could overflow, rescale by ``OVERFLOW_SCALE`` and zero out negligible values."""
    value = f"double({quoted(name)})"
    scaled = f"if(abs({value}) > 1e100, {value} / {OVERFLOW_SCALE}, {value} * 0)"
    return f"""CASE WHEN min({value}) = max({value}) THEN {if_equal}
        WHEN greatest(-min({value}), max({value})) > {OVERFLOW_THRESHOLD} THEN {agg_func}({scaled}) * {OVERFLOW_SCALE}
        ELSE {agg_func}({value}) END"""


def exact_mean(name: str) -> Column:
    return F.expr(mean_sql(name))


def exact_deviation(name: str) -> Column:
    return F.expr(deviation_sql(name))


def scaling_divisor(stddev: Column) -> Column:
    """Return the divisor for standardization: the standard deviation, or 1 for a constant column."""
    return F.when(stddev == 0, 1.0).otherwise(stddev)


def sigmoid_probability(
    margin: Column, sigmoid_a: Column | float, sigmoid_b: Column | float
) -> Column:
    """Convert a margin to the probability of class 1 using sigmoid calibration (Platt scaling)."""
    return 1.0 / (1.0 + F.exp(margin * sigmoid_a + sigmoid_b))


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date in UTC, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight = micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))
    return F.date_from_unix_date(
        F.call_function("div", midnight, F.lit(MICROSECONDS_PER_DAY)).cast("int")
    )
