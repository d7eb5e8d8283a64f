"""Mixing documents to target shares of tokens.

A classifier learned from labelled documents gives every document a posterior
for each domain, so a document may belong to several in part.  Each document
then gets a rate, the number of times it should be used, such that the expected
tokens of every domain meet its target.  The rates solve a nonnegative least
squares problem by projected gradient steps; a step needs only one total for
each domain from the whole table.

Thinning a corpus solves the same problem with rates up to 1, as no document can
be used twice.  There the wanted domain sets the total and the others have upper
bounds, so a scarce unwanted domain doesn't shrink the corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table

#: Share of all tokens for each domain.
TARGETS = {"good": 0.95, "low": 0.04, "toxic": 0.01}
#: Most tokens that thinning leaves of each unwanted domain, as a share of the total that the wanted one allows.
BOUNDS = {"toxic": 0.0, "low": TARGETS["low"]}
TRAINING_TEXTS = 10_000
FEATURES = 1 << 13
MOST_STEPS = 40
STEPS_PER_TABLE = 10
TOLERANCE = 0.001
#: Tokens asked for beyond what the scarcest domain has, so that its documents are all used.
SURPLUS = 1.05


def domain(labels: DataFrame) -> Column:
    """Position in ``TARGETS`` of a labelled document's domain; null if a label is missing."""
    return F.when(labels["toxic"] == 1, 2.0).when(labels["quality"] == 0, 1.0).when(labels["quality"] == 1, 0.0)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def posteriors(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id``, ``tokens`` and ``domains``, the posterior of each domain, of every row.

    The classifier is fitted on about ``texts`` labelled documents, chosen by
    a hash of their id.  If fewer than two domains are among them, every
    document belongs to the one that is, or to the first.
    """
    known = labels.select("doc_id", domain(labels).alias("label")).where("doc_id is not null and label is not null")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    size = F.size("words").cast("long").alias("tokens")
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < texts)
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    # Stored, as fitting reads them again and again.
    examples = stored(hashed.transform(rows.join(chosen, "doc_id")).select("features", "label"), "mixing-examples")
    found = [r.label for r in examples.select("label").distinct().collect()]
    if len(found) < 2:
        only = int(found[0]) if found else 0
        return rows.select("doc_id", size, F.array(*[F.lit(float(i == only)) for i in range(len(TARGETS))]).alias("domains"))
    fitted = LogisticRegression(maxIter=20, regParam=0.01, family="multinomial").fit(examples)
    shares = vector_to_array("probability")
    return fitted.transform(hashed.transform(rows)).select("doc_id", size, F.array(*[
        F.coalesce(F.get(shares, F.lit(i)), F.lit(0.0)) for i in range(len(TARGETS))]).alias("domains"))


def solve_rates(members: DataFrame, share: list[Column], want: list[float], scale: list[float], used: list[int],
                most: float | None = None) -> DataFrame:
    """Add ``rate``: least squares rates from 0 to ``most``, such that the tokens of each ``share`` come near ``want``.

    Errors count in units of ``scale``, at least each share's sum of squares
    weighted by tokens, so that steps don't overshoot.  They end when all
    ``used`` shares meet their totals, or after ``MOST_STEPS``.
    """
    parts = range(len(want))
    rows = members.withColumn("rate", F.lit(1.0))
    rate = F.col("rate")
    for step in range(MOST_STEPS):
        have = rows.agg(*[F.coalesce(F.sum(F.col("tokens") * s * rate), F.lit(0.0)) for s in share]).first()
        if all(abs(have[i] - want[i]) <= TOLERANCE * want[i] for i in used):
            break
        # Half steps can't overshoot two domains at once.
        push = [(have[i] - want[i]) / scale[i] * 0.6 if scale[i] else 0.0 for i in parts]
        rate = F.greatest(F.lit(0.0), rate - sum((s * F.lit(p) for s, p in zip(share, push)), F.lit(0.0)))
        if most is not None:
            rate = F.least(F.lit(most), rate)
        if step % STEPS_PER_TABLE == STEPS_PER_TABLE - 1:
            rows, rate = stored(rows.withColumn("rate", rate), "mixing-rates"), F.col("rate")
    return rows.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(1.0))


def fit_rates(members: DataFrame, targets: list[float], surplus: float = SURPLUS) -> DataFrame:
    """Add ``rate`` to rows with ``tokens`` and ``domains``, starting from every document once.

    The total is the largest that the targets allow without using a domain
    more than ``surplus`` times.  Domains without tokens are left out, and the
    others keep their proportions.  A row without tokens keeps the rate 1.
    """
    parts = range(len(targets))
    share = [F.get("domains", F.lit(i)) for i in parts]
    first = members.agg(*[F.coalesce(F.sum(F.col("tokens") * s), F.lit(0.0)) for s in share],
                        *[F.coalesce(F.sum(F.col("tokens") * s * s), F.lit(0.0)) for s in share]).first()
    there, curve = first[:len(targets)], first[len(targets):]
    used = [i for i in parts if there[i] > 0 and targets[i] > 0]
    total = surplus * min((there[i] / targets[i] for i in used), default=0)
    want = [total * t for t in targets]
    return solve_rates(members, share, want, curve, used)


def mixing_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``tokens``, the posterior of each domain, and ``rate`` of every row of ``docs``.

    A null text has no tokens; repeated rows each get the same rate; rows
    without a doc_id are mixed like others.  Other columns are ignored.
    """
    members = stored(posteriors(docs, labels), "mixing-members")
    return fit_rates(members, list(TARGETS.values())).select(
        "doc_id", "tokens", *[F.get("domains", F.lit(i)).alias(name) for i, name in enumerate(TARGETS)], "rate")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for the whole ``documents`` table, learned from ``labels``."""
    return mixing_rates(table(spark, folder, "documents"), table(spark, folder, "labels"))


def thinning_rates(members: DataFrame, bounds: dict[str, float] = BOUNDS) -> DataFrame:
    """Add ``rate``, the chance of a document to stay, to rows with ``tokens`` and ``domains``.

    The total is what the targets allow if every document of the first domain
    stays.  The rates are solved as in :func:`fit_rates`, but up to 1: all
    documents together should have the tokens of the first domain and what the
    bounds leave of the others, and each domain above its bound should meet it.
    Errors are relative to what a domain has now, so faint posteriors that all
    documents share cost few of them.  Nothing goes if the first domain has no tokens.
    """
    names = list(TARGETS)
    share = [F.get("domains", F.lit(i)) for i in range(len(names))]
    *there, tokens = members.agg(*[F.coalesce(F.sum(F.col("tokens") * s), F.lit(0.0)) for s in share],
                                 F.coalesce(F.sum("tokens"), F.lit(0)).cast("double")).first()
    total = there[0] / TARGETS[names[0]]
    left = [min(t, bounds[name] * total) if name in bounds else t for name, t in zip(names, there)]
    above = [i for i in range(len(names)) if left[i] < there[i]]
    if there[0] == 0 or not above:
        return members.withColumn("rate", F.lit(1.0))
    return solve_rates(members, [F.lit(1.0), *[share[i] for i in above]], [sum(left), *[left[i] for i in above]],
                       [tokens, *[there[i] for i in above]], list(range(len(above) + 1)), most=1.0)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with unwanted domains thinned to their bounds: each stays with its rate as probability.

    The draw is a hash of the id, so a repeated run keeps the same documents.
    No document is used twice.  Rows without a doc_id stay.
    """
    rates = thinning_rates(stored(posteriors(docs, table(spark, folder, "labels")), "mixing-members"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    lost = rates.where(F.col("rate") <= draw).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(lost, docs["doc_id"] == lost["_gone"], "left_anti")
