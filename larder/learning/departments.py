"""Predict a product's department from the tokens in its name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.names import tokenize_name
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.sources.named_tables import read_products
from larder.storage.scratch import materialize

# One in every N products is held out from training to evaluate the predictions.
HOLDOUT_MODULUS = 5


def predict_departments(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_department_id` to `products`, using a model trained on labelled product names.

    Each token votes for the departments it occurs in, weighted by the square of its share of occurrences there.
    Product-type tokens therefore dominate, while ubiquitous ones such as pack sizes contribute little. The model
    is a table, so it can grow with the vocabulary. Names with no known tokens fall back to the majority class.
    """

    def explode_tokens(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            column, F.explode(tokenize_name(F.col("product_name"))).alias("word")
        )

    # Smooth by adding one to each token's total count, so a token seen only once does not get full weight.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    token_counts = (
        explode_tokens(train_df, "department_id")
        .groupBy("word", "department_id")
        .count()
    )
    token_weights = materialize(
        token_counts.select(
            "word",
            F.col("department_id").alias("predicted_department_id"),
            (share * share).cast("decimal(8,7)").alias("vote"),
        )
    )
    scores = (
        lookup(explode_tokens(products, "product_id"), token_weights, ["word"], "inner")
        .groupBy("product_id", "predicted_department_id")
        .agg(F.sum("vote").alias("votes"))
    )
    top_scores = top_n_per_group(
        scores, ["product_id"], [F.desc("votes"), "predicted_department_id"], 1, "rank"
    )
    majority_class = train_df.agg(F.mode("department_id", deterministic=True)).scalar()
    predictions = products.join(top_scores.drop("votes", "rank"), "product_id", "left")
    return predictions.withColumn(
        "predicted_department_id", F.coalesce("predicted_department_id", majority_class)
    )


def impute_departments(products: DataFrame) -> DataFrame:
    """Predict departments for unlabelled products (the 'missing' split) and a labelled holdout (the 'test' split)."""
    is_held_out = F.col("product_id") % HOLDOUT_MODULUS == 0
    split_name = (
        F.when(F.col("department_id").isNull(), "missing")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    split_df = products.withColumn("split_name", split_name)
    is_training = F.col("split_name") == "train"
    predictions = predict_departments(
        split_df.filter(is_training), split_df.filter(~is_training)
    )
    return predictions.select(
        "product_id", "split_name", "department_id", "predicted_department_id"
    )


def product_department_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a department for each product that the warehouse would reject for a missing department."""
    return impute_departments(read_products(spark, sf_dir))
