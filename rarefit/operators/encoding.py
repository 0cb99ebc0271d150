"""Standardization and one-hot encoding, fitted by aggregation and applied as a projection.

Models read each row as two compact arrays. ``numbers`` holds the standardized numeric values. ``codes`` holds
the index of the active indicator for each categorical column, or -1 for a null or unseen value. Row size
is independent of cardinality, which keeps shuffles and caches small.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.values import (
    array_sql,
    constant,
    finite_or_null,
    quoted,
    text_sql,
)
from rarefit.operators.profiling import (
    column_name_expr,
    scaling_statistics,
    unpivot_levels,
)
from rarefit.runtime import collect_bounded, create_small_dataframe

ENCODED = ("numbers", "codes")
MAX_FEATURES = 100_000
TERM_SCHEMA = "feature_no int, feature string, column_name string, level_name string, center double, spread double"

# Above this limit, generating one expression per indicator would exceed the JVM's method size limit for compilation.
MAX_UNROLLED_INDICATORS = 64

# Spark map lookups are linear scans, so a column's levels are hash-bucketed into maps of about this size.
LEVELS_PER_MAP = 16


class EncodedFeature(NamedTuple):
    """A standardized numeric feature, or the one-hot indicator for ``level_name``."""

    feature: str
    column_name: str
    level_name: str | None
    center: float
    spread: float


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder with a center and scale per numeric column, and sorted levels per categorical column."""

    features: Features
    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    levels: tuple[tuple[str, ...], ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> Encoder:
        """Fit an encoder on the finite numeric values and distinct non-null levels in ``df``."""
        levels_df = unpivot_levels(df, features.categorical).distinct()
        terms_df = levels_df.select(
            column_name_expr(features.categorical), "level_name"
        )
        if features.numeric:
            scaling_df = scaling_statistics(df, features.numeric).selectExpr(
                "column_name", "mean AS center", "spread"
            )
            terms_df = terms_df.unionByName(scaling_df, allowMissingColumns=True)
        return cls.from_terms(
            features, collect_bounded(terms_df, MAX_FEATURES, "encoded features")
        )

    @classmethod
    def from_terms(cls, features: Features, terms: Iterable[Mapping]) -> Encoder:
        """Build from records with ``EncodedFeature`` fields. Numeric columns without statistics are left unscaled."""
        scaling = dict.fromkeys(features.numeric, (0.0, 1.0))
        levels = defaultdict(set)
        for term in terms:
            if term["level_name"] is not None:
                levels[term["column_name"]].add(term["level_name"])
            elif term.get("center") is not None:
                scaling[term["column_name"]] = (term["center"], term["spread"])
        return cls(
            features,
            centers=tuple(scaling[name][0] for name in features.numeric),
            spreads=tuple(scaling[name][1] for name in features.numeric),
            levels=tuple(tuple(sorted(levels[name])) for name in features.categorical),
        )

    def unscaled(self) -> Encoder:
        """Return a copy with the same levels but no numeric scaling, which tree models do not need."""
        return replace(
            self, centers=(0.0,) * len(self.centers), spreads=(1.0,) * len(self.spreads)
        )

    @property
    def terms(self) -> list[EncodedFeature]:
        """The encoded features in order: numerics, then indicators by column and level."""
        numeric_stats = zip(self.features.numeric, self.centers, self.spreads)
        return [
            EncodedFeature(name, name, None, center, scale)
            for name, center, scale in numeric_stats
        ] + [
            EncodedFeature(f"{name}_{level}", name, level, 0.0, 1.0)
            for name, levels in zip(self.features.categorical, self.levels)
            for level in levels
        ]

    @property
    def feature_names(self) -> list[str]:
        return [term.feature for term in self.terms]

    @property
    def offsets(self) -> list[int]:
        """The first code of each categorical column, followed by the total number of indicators."""
        return list(accumulate(map(len, self.levels), initial=0))

    @property
    def indicator_count(self) -> int:
        return self.offsets[-1]

    @property
    def width(self) -> int:
        return len(self.centers) + self.indicator_count

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``terms`` as a DataFrame whose records ``from_terms`` can use to rebuild this encoder."""
        return create_small_dataframe(
            spark,
            [(index, *term) for index, term in enumerate(self.terms)],
            TERM_SCHEMA,
        ).coalesce(1)

    def numbers(self) -> Column:
        scaled_exprs = (
            f"(double({quoted(name)}) - double('{center!r}')) / double('{scale!r}')"
            for name, center, scale in zip(
                self.features.numeric, self.centers, self.spreads
            )
        )
        return F.expr(array_sql(scaled_exprs, "double"))

    def codes(self) -> Column:
        return F.expr(
            array_sql(
                (f"coalesce({lookup}, -1)" for lookup in self._lookup_sql()), "int"
            )
        )

    def unseen_columns(self) -> Column:
        """Return the names of categorical columns with an unseen non-null value, in table order."""
        name_exprs = (
            f"if({predicate}, {text_sql(n)}, NULL)"
            for n, predicate in zip(self.features.categorical, self._unseen_sql())
        )
        return F.array_compact(F.expr(array_sql(name_exprs, "string")))

    def has_unseen(self) -> Column:
        """Check for unseen levels. Uses a loop, as inlining alongside ``codes`` exceeds the JVM's method size limit."""
        return F.exists(
            F.expr(array_sql(self._unseen_sql(), "boolean")),
            lambda is_unseen: is_unseen,
        )

    def status(self) -> Column:
        """Return 'bad_number' for a non-finite numeric value, else 'unseen_level' for an unseen level, else 'ok'."""
        return (
            F.when(~self.features.all_finite(), "bad_number")
            .when(self.has_unseen(), "unseen_level")
            .otherwise("ok")
        )

    def encode(self, df: DataFrame, *passthrough: Column | str) -> DataFrame:
        """Select the ``passthrough`` columns along with the encoded ``numbers`` and ``codes``."""
        return df.select(
            *passthrough, self.numbers().alias("numbers"), self.codes().alias("codes")
        )

    def indicators(self, data_type: str = "int") -> Column:
        """Expand ``codes`` into a single array of one-hot indicators."""
        if self.indicator_count <= MAX_UNROLLED_INDICATORS:
            return F.expr(array_sql(self._indicator_sql(data_type), data_type))
        column_indices = constant(
            [index for index, levels in enumerate(self.levels) for _ in levels],
            "array<int>",
        )
        return F.transform(
            column_indices,
            lambda index, code: (F.col("codes")[index] == code).cast(data_type),
        )

    def dense(self) -> Column:
        """Build a dense array of all encoded features from ``numbers`` and ``codes``."""
        return F.concat("numbers", self.indicators("double"))

    def active_names(self) -> Column:
        """Map ``codes`` to the names of the active indicators."""
        names = constant(self.feature_names[len(self.centers) :], "array<string>")
        return F.transform(F.array_remove("codes", -1), lambda code: names[code])

    def widen(self, encoded_df: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` columns and one column per encoded feature.

        Spark column names are case-insensitive, so a name that differs from an earlier one only in case gets a
        suffix: ``smoking_Yes`` is followed by ``smoking_yes#2``.
        """
        names, seen = [], set()
        for base_name in (*passthrough, *self.feature_names):
            candidates = (
                base_name if suffix == 1 else f"{base_name}#{suffix}"
                for suffix in count(1)
            )
            names.append(
                next(name for name in candidates if name.casefold() not in seen)
            )
            seen.add(names[-1].casefold())
        numeric_exprs = (f"numbers[{index}]" for index in range(len(self.centers)))
        return encoded_df.selectExpr(
            *map(quoted, passthrough), *numeric_exprs, *self._indicator_sql("int")
        ).toDF(*names)

    def _indicator_sql(self, data_type: str) -> list[str]:
        """Build one 0/1 SQL expression per indicator from ``codes``.

        Codes are never null. ``coalesce`` marks them non-nullable, so Spark skips per-indicator null checks and flags.
        """
        return [
            f"{data_type}(coalesce(codes[{index}], -1) = {code})"
            for index, (start, end) in enumerate(zip(self.offsets, self.offsets[1:]))
            for code in range(start, end)
        ]

    def _lookup_sql(self) -> list[str]:
        """Build SQL that maps each categorical column to its code or null, using constant maps that Spark compiles."""
        lookups = []
        for name, levels, offset in zip(
            self.features.categorical, self.levels, self.offsets
        ):
            value_sql, buckets = f"string({quoted(name)})", [
                [] for _ in range(len(levels) // LEVELS_PER_MAP + 1)
            ]
            for code, level in enumerate(levels, offset):
                buckets[zlib.crc32(level.encode()) % len(buckets)].append(
                    f"{text_sql(level)}, {code}"
                )
            maps_sql = array_sql(
                (f"map({', '.join(entries)})" for entries in buckets),
                "map<string, int>",
            )
            bucket_sql = (
                f"int(crc32(binary(coalesce({value_sql}, ''))) % {len(buckets)})"
                if len(buckets) > 1
                else "0"
            )
            lookups.append(f"element_at({maps_sql}[{bucket_sql}], {value_sql})")
        return lookups

    def _unseen_sql(self) -> list[str]:
        names = map(quoted, self.features.categorical)
        return [
            f"({name} IS NOT NULL AND {lookup} IS NULL)"
            for name, lookup in zip(names, self._lookup_sql())
        ]


def fit_levels_and_count_classes(
    df: DataFrame, features: Features
) -> tuple[Encoder, list[int]]:
    """Fit an encoder without numeric scaling and count the rows with ``label`` 0 and 1, in a single scan."""
    names = (*features.categorical, "label")
    counts_df = unpivot_levels(df, names).groupBy("column_no", "level_name").count()
    terms_df = counts_df.select(column_name_expr(names), "level_name", "count")
    terms = collect_bounded(terms_df, MAX_FEATURES, "encoded features")
    label_counts = {
        term["level_name"]: term["count"]
        for term in terms
        if term["column_name"] == "label"
    }
    return Encoder.from_terms(features, terms), [
        label_counts.get("0", 0),
        label_counts.get("1", 0),
    ]


def with_sparse_vectors(
    encoded_df: DataFrame, num_indicators: int, output_col: str = "features"
) -> DataFrame:
    """Replace ``numbers`` and ``codes`` with a sparse MLlib vector in ``output_col``."""
    tokens = F.col("codes").cast("array<string>")
    vectors_df = encoded_df.withColumns(
        {"numbers": array_to_vector("numbers"), "codes": tokens}
    )
    if not num_indicators:
        return vectors_df.withColumnRenamed("numbers", output_col).drop("codes")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(code) for code in range(num_indicators)], "codes", "indicators"
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "indicators"], outputCol=output_col
    )
    return assembler.transform(vectorizer.transform(vectors_df)).drop(
        "numbers", "codes", "indicators"
    )


def standardize(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Standardize columns using ``scaling_statistics`` output. Missing values or statistics produce null."""
    scaled_cols = {
        stats["column_name"]: (
            finite_or_null(stats["column_name"]) - F.lit(stats["mean"])
        )
        / F.lit(stats["spread"])
        for stats in collect_bounded(stats_df, len(df.columns), "columns to scale")
    }
    return df.withColumns(scaled_cols)
