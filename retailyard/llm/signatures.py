"""Document fingerprints from spot signatures.

Common words such as articles mark the running text of a document.  After each
of them, the next content words form a chain, and the set of a text's chains is
its fingerprint (Theobald et al., "SpotSigs").  Fingerprints compare by Jaccard
likeness.  Each belongs to a partition by the length of its set; sets from
partitions too far apart can't be alike, so they are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.tables import table

#: The most common words of English, German, French and Spanish prose.
ANCHORS = """the of and to in is was that it for on with as are be this by not from at or an a
der die das und ist nicht von mit sich den dem des ein eine zu im auf für als auch
le la les et est des du un une en dans que qui pour par sur pas au plus
el los las y es de que se con para una por su del lo no""".split()
CHAIN_WORDS = 2
LEAST_LIKENESS = 0.05
BUCKET_ROWS = 1_000
MOST_BUCKETS = 20_000


def chains(text: Column, anchors: list[str] = ANCHORS, words: int = CHAIN_WORDS) -> Column:
    """The sorted set of hashes of ``words`` content words that follow an anchor.

    Case and everything but letters are ignored.  A text without any chain has
    the hash of the whole text instead, so that equal texts stay alike.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    marked = F.regexp_replace(plain, f" (?:{'|'.join(dict.fromkeys(anchors))})(?= )", " |")
    found = F.regexp_extract_all(marked, F.lit(r"\|(?=((?:(?: \|)* [^ |]+){%d}) )" % words), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(found, lambda c: F.hash(F.replace(c, F.lit(" |"), F.lit(""))))))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.hash(text)))


def length_partition(signatures: Column, least: float = LEAST_LIKENESS) -> Column:
    """Number of the length range of a set; likeness over ``least`` needs equal or neighbouring ranges."""
    return F.floor(F.log(F.size(signatures).cast("double")) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard likeness of two sets; 0 where their lengths rule out ``least``."""
    sizes = F.size(a) + F.size(b)
    far = ((F.abs(length_partition(a, least) - length_partition(b, least)) > 1)
           | (F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b))))
    shared = F.size(F.array_intersect(a, b))
    return F.when(far, F.lit(0.0)).otherwise(shared / (sizes - shared))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next higher ``doc_id``; after the last comes the first.

    Rows are dealt into buckets of neighbouring ids, and the first row of each
    bucket is also put at the end of the bucket before.
    """
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    buckets = min(MOST_BUCKETS, n // BUCKET_ROWS + 1)
    width = ((high or 0) - (low or 0)) // buckets + 1
    rows = rows.withColumn("bucket", F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(0)))
    # At most MOST_BUCKETS rows, so one task may order them and all may get them.
    firsts = rows.groupBy("bucket").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("bucket")
    before = firsts.select("first", F.coalesce(
        F.lag("bucket").over(order), F.max("bucket").over(order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("into"))
    copies = rows.join(F.broadcast(before), F.col("doc_id") == F.col("first")).drop("first", "bucket")
    both = rows.withColumn("copy", F.lit(False)).unionByName(
        copies.withColumnRenamed("into", "bucket").withColumn("copy", F.lit(True)))
    following = Window.partitionBy("bucket").orderBy("copy", "doc_id", columns[0])
    return (both.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .where("not copy").drop("copy", "bucket"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edit replaces the last half of a text (rounded down, in characters) by
    as many characters from the start of the next document.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the text's fingerprint to that of the edited text and of the
    next document.  A null text counts as empty.  Rows without a doc_id come
    first in the order.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("chains", chains(F.col("text"))), ["text", "chains"])
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.select(
        "doc_id", "chains", "next_chains", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)).alias("edited"))
    rows = rows.select("doc_id", "n_chars", "chains", "next_chains", F.sha2("edited", 256).alias("edited_sha256"),
                       chains(F.col("edited")).alias("edited_chains"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", F.concat_ws(" ", F.col("chains").cast("array<string>")).alias("fingerprint"),
        F.concat_ws(" ", F.col("edited_chains").cast("array<string>")).alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        likeness(F.col("chains"), F.coalesce("next_chains", "chains")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and edit comparison of the whole ``documents`` table."""
    return compare_edits(table(spark, folder, "documents"))
