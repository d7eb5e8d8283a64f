"""Staging job: clean snapshot plus quarantine, with counts per table and branch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailyard.operators.quality import stage, stage_counts
from retailyard.plans.concurrent import run_together
from retailyard.session import prepare
from retailyard.sources.store import append


class JudgedWriter:
    """Materialiser for :func:`retailyard.operators.quality.judge`: writes each
    judged table under ``folder``, reads it back, and counts its rejected rows
    while writing (an observed metric, so no extra job)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.rejected: dict[str, int] = {}

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        obs = Observation(f"judged_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.when(F.size("_violations") > 0, True)).alias("bad")) \
            .write.mode("errorifexists").parquet(path)
        try:
            bad = obs.get.get("bad")
        except Exception:
            bad = None
        self.rejected[name] = int(bad) if bad is not None else \
            self.spark.read.parquet(path).where(F.size("_violations") > 0).count()
        return self.spark.read.parquet(path)

    def keep(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Store a list beside the judged tables; returns it with its length."""
        path = f"{self.folder}-lists/{name}"
        n = append(df, path)
        return self.spark.read.schema(df.schema).parquet(path), n


def writer_to(spark: SparkSession, folder: str) -> JudgedWriter:
    return JudgedWriter(spark, folder)


def stage_extracts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Judge the extracts once, then write valid current rows per table to
    ``out_dir/clean/<table>`` and rejected rows, with the rules they break, to
    ``out_dir/quarantine/<table>``.

    Returns (table_name, branch_key, rows_read, current_rows, valid_rows,
    rejected_rows) for every branch table and registered branch.  The same
    input always gives the same snapshot.
    """
    prepare(spark)
    staged = stage(tables, writer_to(spark, f"{out_dir}/judged"))
    writes = {}
    for t in staged.valid:
        writes[f"clean/{t}"] = staged.valid[t]
        writes[f"quarantine/{t}"] = staged.rejected[t].withColumn("rules", F.col("violations.rule"))
    run_together({name: (lambda name=name: writes[name].write.mode("errorifexists")
                         .parquet(f"{out_dir}/{name}")) for name in writes})
    return stage_counts(staged, tables["branch_registry"])
