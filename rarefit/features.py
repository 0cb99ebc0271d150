"""Which columns of a table a model may look at, and how it reads each."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from rarefit.functions.values import finite_sql


@dataclass(frozen=True)
class Features:
    """Feature columns in table order. Those not named in ``numeric`` are categorical text."""

    names: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, exclude: Collection[str] = ()) -> Features:
        """Roles by type alone: text is categorical; numbers are numeric, and so are booleans, as 0 and 1.

        A column of any other type is an error unless it is excluded, so that no answer is lost in silence.
        """
        if others := [name for name in cls.unsupported(schema) if name not in exclude]:
            raise ValueError(
                f"convert or ignore the columns {others}: a feature must be text, a number or a boolean"
            )
        fields = [field for field in schema if field.name not in exclude]
        return cls(
            names=tuple(field.name for field in fields),
            numeric=tuple(
                field.name
                for field in fields
                if not isinstance(field.dataType, StringType)
            ),
        )

    @staticmethod
    def unsupported(schema: StructType) -> list[str]:
        """The columns whose types cannot be features."""
        supported = (BooleanType, NumericType, StringType)
        return [
            field.name for field in schema if not isinstance(field.dataType, supported)
        ]

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.numeric)

    def numeric_only(self) -> Features:
        return Features(self.numeric, self.numeric)

    def categorical_only(self) -> Features:
        return Features(self.categorical, ())

    @property
    def types(self) -> dict[str, str]:
        """The type that each feature is stored as."""
        return {
            name: "double" if name in self.numeric else "string" for name in self.names
        }

    def all_finite(self) -> Column:
        """True where no numeric feature is null, NaN or infinite; never null."""
        return F.expr(" AND ".join(finite_sql(name) for name in self.numeric) or "true")
