"""Small table-shaping steps used around the jobs: combining extracts, tagging a
batch, choosing columns and ordering a final output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_extracts(frames: list[DataFrame]) -> DataFrame:
    """Union all, aligned by column name; a column missing from an extract is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def tag_batch(df: DataFrame, **values: str) -> DataFrame:
    """Add constant columns, e.g. the SEASON and SEASON_TYPE an extract was requested for."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def exclude_columns(df: DataFrame, fragment: str = "_RANK") -> DataFrame:
    """Drop every column whose name contains ``fragment``."""
    return df.drop(*[c for c in df.columns if fragment in c])


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep the numeric columns (ids included)."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def ordered(df: DataFrame, keys: list[str], descending: list[str] = ()) -> DataFrame:
    """Order an output by ``keys``: ascending keys put NULL last, descending ones too.

    Ordering is a global sort, so it belongs only at the very end of a report.
    """
    return df.orderBy(*[F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_last()
                        for k in keys])


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort)."""
    return ordered(df, keys).limit(n)
