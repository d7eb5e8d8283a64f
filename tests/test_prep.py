"""Classification and sampling operators: brute force, repeatability, statistics."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from comparison import MEDIUM, SMALL
from retailyard.operators.classify import fit, predict, training_rows
from retailyard.operators.keys import assign_keys
from retailyard.plans import jobs

ODD_NAMES = [  # made-up product names: mixed case, Cyrillic, a keyword inside a longer word
    (1, 1, "Туристическая ПАЛАТКА", None), (1, 2, "Motor oil 5W", None),
    (1, 3, None, None), (1, 4, "", None), (1, 5, "ΣΟΦΑ sofa", None)]


def brute_force(names, rules):
    out = {}
    for bk, pid, name, _ in names:
        hits = [r for r in rules if name is not None and r[2].lower() in name.lower()]
        best = min(hits, key=lambda r: r[0]) if hits else None
        out[(bk, pid)] = (best[2], best[0], best[1]) if best else None
    return out


def test_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(20000).select(F.sha1(F.col("id").cast("string")).alias("uid"))
    a = {r[0]: r[1] for r in assign_keys(df.repartition(3), "k", ["uid"], start=10).collect()}
    b = {r[0]: r[1] for r in assign_keys(df.repartition(11), "k", ["uid"], start=10).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 20011))


def test_learned_category_held_out_accuracy(spark):
    # The smallest tables hold too few linked products to learn from.
    c = jobs.current(spark, MEDIUM)
    rows = training_rows(c["branch_product"], c["branch_product_category"], c["branch_category"])
    rows = rows.withColumn("fold", F.abs(F.xxhash64("branch_key", "id")) % 5)
    model = fit(rows.where("fold != 0"))
    test = predict(model, rows.where("fold = 0").select("branch_key", "id", "product_name",
                                                          "category_name"))
    scored = test.select((F.col("predicted_category") == F.col("category_name")).cast("int")
                         .alias("ok")).collect()
    accuracy = sum(r[0] for r in scored) / len(scored)
    assert accuracy >= 0.5, accuracy
    out = jobs.learned_product_category(spark, SMALL)
    assert out.columns == ["branch_key", "id", "product_name", "predicted_category", "confidence"]
