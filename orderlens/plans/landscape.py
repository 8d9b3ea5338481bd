"""Category landscape jobs: term vectors, similarity, layout, surface; review term weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landscape, text
from ..operators.clustering import apply_scaler, fit_standard_scaler
from ..operators.ranking import rank_distributed
from ..operators.smooth_surface import smooth_surface
from ..sources.tables import Tables
from .base import load_wide, narrow
from .catalog import category_sales, seller_sales
from ..session import checkpointed

CATEGORY = "product_category_name_english"
PRICE_FEATURES = {"price": "mean_price", "freight": "mean_freight"}


def _category_means(wide: DataFrame) -> DataFrame:
    return (wide.where(F.col(CATEGORY).isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"))
            .agg((F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
                 (F.sum("freight_value").cast("double") / F.count("freight_value")).alias("mean_freight")))


def _long_features(df: DataFrame, id_col: str, params) -> DataFrame:
    scaled = apply_scaler(df, params)
    return scaled.select(id_col, F.explode(F.array(
        F.struct(F.lit("price").alias("feature"), F.col("mean_price").alias("value")),
        F.struct(F.lit("freight").alias("feature"), F.col("mean_freight").alias("value")))).alias("f")
    ).select(id_col, "f.feature", "f.value")


def category_space(wide: DataFrame):
    """(category vectors, idf, price scaler) fitted over the categories of the wide table."""
    names = wide.where(F.col(CATEGORY).isNotNull()).select(F.col(CATEGORY).alias("category")).distinct()
    weights, idf = text.tfidf(names, ["category"], "category")
    means = _category_means(wide)
    params = fit_standard_scaler(means, ["mean_price", "mean_freight"])
    terms = weights.select("category", F.concat(F.lit("term:"), "term").alias("feature"),
                           F.col("weight").alias("value"))
    return terms.unionByName(_long_features(means, "category", params)), idf, params


def seller_space(wide: DataFrame, idf: DataFrame, params) -> DataFrame:
    """Seller vectors in the category space (fitted idf and price scaler)."""
    cats = (wide.where(F.col("seller_id").isNotNull() & F.col(CATEGORY).isNotNull())
            .select("seller_id", F.col(CATEGORY).alias("category")).distinct())
    counts = text.term_counts(cats, ["seller_id"], "category")
    weights = text.unit_weights(counts, idf, ["seller_id"])
    terms = weights.select("seller_id", F.concat(F.lit("term:"), "term").alias("feature"),
                           F.col("weight").alias("value"))
    means = (wide.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
             .agg((F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
                  (F.sum("freight_value").cast("double") / F.count("freight_value")).alias("mean_freight")))
    return terms.unionByName(_long_features(means, "seller_id", params))


def category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: term weights of its English name plus standardised mean price and freight."""
    vectors, _, _ = category_space(narrow(load_wide(spark, data_dir), *SPACE_COLUMNS[1:]))
    return vectors


def seller_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: term weights of its category text plus standardised mean price and freight."""
    wide = narrow(load_wide(spark, data_dir), *SPACE_COLUMNS)
    _, idf, params = category_space(wide)
    return seller_space(wide, idf, params)


def seller_category_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, its distinct English category names sorted and joined by one space."""
    return (load_wide(spark, data_dir).where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.array_join(F.array_sort(F.collect_set(CATEGORY)), " ").alias("text")))


SPACE_COLUMNS = ("seller_id", CATEGORY, "price", "freight_value")


def similarities(wide: DataFrame) -> DataFrame:
    """Category-category and seller-category cosine rows (``wide`` needs SPACE_COLUMNS)."""
    cat_vec, idf, params = category_space(wide)
    cat_vec = checkpointed(cat_vec)
    sel_vec = seller_space(wide, idf, params)
    cc = (landscape.cosine_pairs(cat_vec, "category", cat_vec.withColumnRenamed("category", "c2"), "c2")
          .select(F.lit("category").alias("left_kind"), F.col("category").alias("left_id"),
                  F.col("c2").alias("right_category"), "cosine"))
    sc = (landscape.cosine_pairs(sel_vec, "seller_id", cat_vec, "category")
          .select(F.lit("seller").alias("left_kind"), F.col("seller_id").alias("left_id"),
                  F.col("category").alias("right_category"), "cosine"))
    return cc.unionByName(sc).withColumn("dissimilarity", 1 - F.col("cosine"))


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity and dissimilarity of category pairs and of seller-category pairs."""
    return similarities(narrow(load_wide(spark, data_dir), *SPACE_COLUMNS))


def landscape_points(wide: DataFrame) -> DataFrame:
    """kind ('category' | 'seller'), id, x, y, z = ln(1 + sales)."""
    wide = narrow(wide, *SPACE_COLUMNS)
    sims = checkpointed(similarities(wide))
    cat = sims.where(F.col("left_kind") == "category").select(
        F.col("left_id").alias("category"), F.col("right_category").alias("other"), "dissimilarity")
    layout = landscape.smacof_layout(cat, "category", "other")
    sellers = sims.where(F.col("left_kind") == "seller").select(
        F.col("left_id").alias("seller_id"), F.col("right_category").alias("category"), "dissimilarity")
    placed = landscape.place_against_layout(sellers, "seller_id", layout, "category")
    cz = category_sales(wide).select("category", F.col("log_sales").alias("z"))
    sz = seller_sales(wide).select("seller_id", F.col("log_sales").alias("z"))
    return (layout.join(cz, "category", "left")
            .select(F.lit("category").alias("kind"), F.col("category").alias("id"), "x", "y", "z")
            .unionByName(placed.join(sz, "seller_id", "left")
                         .select(F.lit("seller").alias("kind"), F.col("seller_id").alias("id"),
                                 "x", "y", "z")))


def category_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D layout of categories (metric MDS) with every seller placed in it; height = log sales."""
    return landscape_points(load_wide(spark, data_dir))


def landscape_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height surface on a 100 x 100 grid over the landscape (inverse-distance weighting)."""
    points = checkpointed(landscape_points(load_wide(spark, data_dir)))
    return landscape.surface(points)


def smooth_heights(points: DataFrame) -> DataFrame:
    """(kind, i, j, x, y, z): the points themselves, numbered by place, and the nodes of a smooth surface through them.

    Points (x, y, z) at the same place count as one with their mean height; those without a place or height are left out.
    """
    places = points.where("x is not null and y is not null and z is not null").groupBy("x", "y").agg(F.avg("z").alias("z"))
    numbered = checkpointed(rank_distributed(places, ["x", "y"], None, "_n"))
    own = numbered.select(F.lit("point").alias("kind"), (F.col("_n") - 1).cast("int").alias("i"), F.lit(0).alias("j"), "x", "y", "z")
    return own.unionByName(smooth_surface(numbered.select("x", "y", "z")).withColumn("kind", F.lit("node")))


def landscape_cubic_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth height surface through every category and seller of the landscape, at 100 x 100 nodes."""
    return smooth_heights(landscape_points(load_wide(spark, data_dir)))


def review_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf weights (unit length per review, 6 decimals) of the review messages."""
    reviews = Tables(spark, data_dir).order_reviews
    docs = (reviews.where(F.col("review_comment_message").isNotNull())
            .select("review_id", "order_id", "review_comment_message").distinct())
    weights, _ = text.tfidf(docs, ["review_id", "order_id"], "review_comment_message")
    return weights.select("review_id", "order_id", "term", F.round("weight", 6).alias("weight"))
