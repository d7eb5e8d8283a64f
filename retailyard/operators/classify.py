"""Predicting a category for products that have no category link.

A Spark ML pipeline learns from the products that are linked: product names
are split into words and character trigrams (names mix Latin and Cyrillic
and embed the product noun in inflected forms), hashed into term
frequencies, weighted by IDF and fed to multinomial naive Bayes.  Training
and scoring run on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def name_terms(name_col: str = "product_name") -> F.Column:
    """Words (letters and digits) and character trigrams of each word."""
    words = F.filter(F.split(F.lower(F.col(name_col)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("^"), w, F.lit("$")))
    grams = F.flatten(F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("#"), F.substring(w, i, 3)))))
    return F.concat(words, grams)


def training_rows(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """(branch_key, id, product_name, category_name) for every linked product.

    A product linked to two categories gives two training rows.
    """
    cat = categories.select("branch_key", F.col("id").alias("category_id"), "category_name")
    return (links.select("branch_key", F.col("product_id").alias("id"), "category_id")
            .join(cat, ["branch_key", "category_id"])
            .join(products.select("branch_key", "id", "product_name"), ["branch_key", "id"])
            .where(F.col("product_name").isNotNull())
            .select("branch_key", "id", "product_name", "category_name").distinct())


def fit(train: DataFrame, smoothing: float = 0.5) -> tuple[PipelineModel, list[str]]:
    """Fit the name-to-category model on (product_name, category_name) rows.

    Returns the feature-and-classifier pipeline and the category labels in
    the order of the model's class indexes.
    """
    indexer = StringIndexer(inputCol="category_name", outputCol="label",
                            handleInvalid="skip").fit(train)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                    modelType="multinomial")
    rows = indexer.transform(train).withColumn("terms", name_terms())
    return Pipeline(stages=[tf, idf, nb]).fit(rows), list(indexer.labels)


def predict(model: tuple[PipelineModel, list[str]], items: DataFrame) -> DataFrame:
    """Items with ``predicted_category`` and its posterior ``confidence``."""
    pipeline, labels = model
    scored = pipeline.transform(items.withColumn("terms", name_terms()))
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability"))))


def unlinked_products(products: DataFrame, links: DataFrame) -> DataFrame:
    linked = links.select("branch_key", F.col("product_id").alias("id"))
    return products.join(linked, ["branch_key", "id"], "left_anti")


def learned_categories(products: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """(branch_key, id, product_name, predicted_category, confidence) for every
    product without a category link, predicted from its name."""
    model = fit(training_rows(products, links, categories))
    todo = unlinked_products(products, links).where(F.col("product_name").isNotNull())
    return predict(model, todo.select("branch_key", "id", "product_name")).select(
        "branch_key", "id", "product_name", "predicted_category", "confidence")
