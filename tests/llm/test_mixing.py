"""Rates meet their targets, and the classifier tells domains apart."""

import random

import pytest

from retailyard.llm.mixing import TARGETS, document_rates, fit_rates, mix, mixing_rates, thinning_rates


@pytest.mark.parametrize("crisp", [True, False])
def test_expected_tokens_meet_targets(spark, crisp):
    rng = random.Random(6)
    rows = []
    for i in range(2_000):
        p = [rng.random() ** (8 if crisp else 2) * w for w in (1, 0.2, 0.1)]
        rows.append((i, rng.randint(0, 900), [x / sum(p) for x in p]))
    members = spark.createDataFrame(rows, "doc_id long, tokens long, domains array<double>")
    got = fit_rates(members, [0.7, 0.2, 0.1]).collect()
    assert all(r.rate >= 0 for r in got)
    have = [sum(r.tokens * r.rate * r.domains[i] for r in got) for i in range(3)]
    assert [h / sum(have) for h in have] == pytest.approx([0.7, 0.2, 0.1], abs=0.005)


def test_domains_and_thinning(spark, small):
    got = document_rates(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet").where("toxic = 0 and quality = 1")
    good = got.join(labels, "doc_id").collect()
    assert sum(r.good > 0.5 for r in good) >= 0.9 * len(good)
    have = got.selectExpr(*[f"sum({d} * tokens * rate) as {d}" for d in TARGETS]).first()
    assert have.good / sum(have) == pytest.approx(TARGETS["good"], abs=0.02)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, None), (2, None, None), (None, "c", None), (3, "", None)],
                                 "doc_id long, text string, tokens string")
    labels = spark.createDataFrame([(1, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    assert mixing_rates(docs, labels).count() == 5
    assert mixing_rates(docs.where("false"), labels.where("false")).count() == 0


def test_labels_of_other_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(10, 90)], "doc_id long, quality int, toxic int")
    assert [r.good for r in mixing_rates(docs, labels).collect()] == [1.0, 1.0]
    assert mixing_rates(docs.where("false"), labels).count() == 0


@pytest.mark.parametrize("toxic", [5, 50, 500])
def test_thinning_drops_scarce_toxic_documents_and_keeps_clean_ones(spark, tmp_path, toxic):
    rng = random.Random(toxic)
    vocabulary = ["".join(rng.choices("abcdefghi", k=6)) for _ in range(2_000)]
    # Made up for the test: a few invented words stand for toxic language.
    insults = [f"insult{i}" for i in range(5)]
    texts = [" ".join(rng.choices(vocabulary, k=60) + (rng.choices(insults, k=6) if i < toxic else [])) for i in range(5_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(i, 1, int(i < toxic)) for i in range(0, 5_000, 2)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in mix(spark, docs, str(tmp_path)).select("doc_id").collect()}
    assert sum(i < toxic for i in kept) <= 0.2 * toxic
    assert sum(i >= toxic for i in kept) >= 0.99 * (5_000 - toxic)


def test_thinning_solves_for_the_bounds(spark):
    rows = [(i, 100, [0.2, 0.0, 0.8] if i < 10 else [1.0, 0.0, 0.0]) for i in range(1_000)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, domains array<double>")
    got = thinning_rates(members).collect()
    assert max(r.rate for r in got if r.doc_id < 10) < 0.05
    assert min(r.rate for r in got if r.doc_id >= 10) > 0.999
    faint = spark.createDataFrame([(i, 100, [0.999, 0.0, 0.001]) for i in range(100)], members.schema)
    assert min(r.rate for r in thinning_rates(faint).collect()) > 0.99
