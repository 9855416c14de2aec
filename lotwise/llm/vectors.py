"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that have a direction: not NULL, not all zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """``id, vector`` (doubles, without negative zeros), ``dim`` and ``more`` of the rows with a usable vector."""
    return df.filter(is_usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double") + 0.0).alias("vector"),
        F.size(vector_col).alias("dim"), *more)


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
