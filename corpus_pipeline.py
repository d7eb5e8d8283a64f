"""Prepare a text corpus for training: each stage works on what the one before it kept."""

from pyspark.sql import DataFrame, SparkSession

from retailyard.llm.language import keep_identified
from retailyard.llm.mixing import mix
from retailyard.llm.passages import cut_repeats
from retailyard.llm.pieces import encode_corpus
from retailyard.llm.simhash import drop_near_duplicates
from retailyard.llm.tables import stored, table

STAGES = [
    ("identify languages", keep_identified),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix to target shares", mix),
    ("encode pieces", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the result of each."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
