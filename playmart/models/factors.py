"""Matrix factorisation of implicit feedback. The factors stay distributed throughout."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import with_row_index

_MAX_ID = 2**31 - 1


def matrix_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Map the distinct values of `key` to the 32-bit integer ids that ALS requires."""
    ids = with_row_index(rows.select(key).distinct(), [key], name)
    overflow_error = F.raise_error(F.lit(f"more than {_MAX_ID} values of {key}"))
    return ids.withColumn(
        name,
        F.when(F.col(name) <= _MAX_ID, F.col(name))
        .otherwise(overflow_error)
        .cast("int"),
    )


def fit_implicit_als(
    ratings: DataFrame,
    rank: int,
    confidence: float,
    regularisation: float,
    iterations: int = 6,
) -> ALSModel:
    """Fit implicit ALS to (row id, column id, strength) entries. Missing entries count as low-confidence negatives."""
    n_blocks = ratings.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=regularisation,
        implicitPrefs=True,
        alpha=confidence,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=0,
    )
    return als.fit(ratings.toDF("user", "item", "rating"))
