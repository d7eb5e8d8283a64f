"""How new facts are numbered and joined."""

from datetime import datetime
from decimal import Decimal

from retailyard.functions.columns import full_uids, short_uids
from retailyard.model import EXTRACT_SCHEMAS
from retailyard.operators.warehouse import load_fact_sales
from retailyard.plans.stage import writer_to


def test_lines_numbered_before_their_joins_give_the_same_facts(spark, tmp_path):
    at = datetime(2025, 1, 1)

    def table(name, rows):
        return spark.createDataFrame(rows, EXTRACT_SCHEMAS[name])

    lines = table("branch_sale_item", [(n, b, 1, 1, n, Decimal(2), None, f"line{n if n % 3 else b * 100 + n}", at)
                                       for n in range(1, 30) for b in (1, 2)])
    args = (lines, table("branch_sale", [(1, b, 1, at, Decimal(1), f"s{b}", at) for b in (1, 2)]),
            table("branch_customer", [(1, b, "A", f"c{b}", at) for b in (1, 2)]),
            table("branch_product", [(1, b, "x", "P", Decimal(1), f"p{b}", at) for b in (1, 2)]),
            spark.createDataFrame([(1, "one"), (2, "two")], "branch_key long, branch_name string"),
            *[spark.createDataFrame([(f"{u}1", 1), (f"{u}2", 2)], f"{t}_uid string, {t}_key long")
              for u, t in (("s", "sale"), ("c", "customer"), ("p", "product"))], None, "2026-06-01 00:00:00")
    stored = writer_to(spark, f"{tmp_path}/facts")
    got = load_fact_sales(*args, keep=stored.keep)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, load_fact_sales(*args).collect()))
    assert got.count() == 38


def test_short_uids_keep_every_text(spark):
    uid = "e04341e0-a6a6-45d1-baec-e69e17a7caee"
    texts = [uid, uid.upper(), uid + "\n", uid.replace("-", ""), "c1", "", None]
    short = short_uids(spark.createDataFrame(list(enumerate(texts)), "n int, uid string"), "uid")
    assert [r.n for r in short.where("octet_length(_short_uid) = 16 and uid is null").collect()] == [0]
    assert [r.uid for r in full_uids(short, "uid").orderBy("n").collect()] == texts
