"""Song recommendations using collaborative filtering on play counts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.factors import fit_implicit_als, matrix_ids
from playmart.models.store import save_model
from playmart.operators.joins import skew_join
from playmart.operators.nearest import top_inner_products
from playmart.runtime import run_concurrently, literal_rows, materialize
from playmart.warehouse import TableSpec, Warehouse

RECOMMENDATIONS = TableSpec(
    "recommendations",
    {"user_id": "bigint", "place": "int", "song_id": "string", "score": "double"},
)


def train_and_recommend(
    warehouse: Warehouse, songplays: DataFrame, k: int = 10, rank: int = 10
) -> DataFrame:
    """Train and save an ALS model, and return the top `k` unplayed songs for each listener.

    The tables that map users and songs to model ids are saved alongside the model.
    """
    spark = warehouse.spark
    interactions = songplays.dropna(subset="song_id").groupBy(
        F.col("user_id").cast("bigint").alias("user_id"), "song_id"
    )
    # Log-scale play counts so that one heavily repeated song doesn't dominate a user's preferences.
    interactions = materialize(
        interactions.agg(F.log1p(F.count("*")).alias("strength")), "listens"
    )
    if interactions.isEmpty():
        return literal_rows(spark, [], **RECOMMENDATIONS.columns)

    users, songs = run_concurrently(
        spark,
        [
            partial(matrix_ids, interactions, "user_id", "query"),
            partial(matrix_ids, interactions, "song_id", "item"),
        ],
    )
    ratings = skew_join(
        skew_join(interactions, users, ["user_id"]), songs, ["song_id"]
    ).select("query", "item", "strength")
    ratings = materialize(ratings, "listen-matrix")

    version_dir = save_model(
        warehouse,
        "recommendations",
        fit_implicit_als(ratings, rank, confidence=2.0, regularisation=0.1),
    )
    users.toDF("id", "user_id").write.parquet((version_dir / "user_ids").uri)
    songs.toDF("id", "song_id").write.parquet((version_dir / "song_ids").uri)

    # The fitted factors are only cached, so reload the saved model to avoid retraining if an executor is lost.
    model = ALSModel.load((version_dir / "model").uri)
    user_factors = model.userFactors.toDF("query", "vector")
    item_factors = model.itemFactors.toDF("item", "vector")
    top_items = top_inner_products(
        user_factors, item_factors, ratings.select("query", "item"), k
    )
    return skew_join(top_items.join(users, "query"), songs, ["item"]).select(
        *RECOMMENDATIONS.columns
    )
