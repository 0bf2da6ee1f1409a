"""Quality by document and by site: a text classifier shrunk towards what its site shows.

A logistic regression over hashed words gives each document's own evidence.
Sites and their sections get posterior means by empirical Bayes: the mean
evidence of their documents, shrunk towards the level above by a prior strength
that is estimated from how much sites differ.  Sparse sites therefore follow
the whole corpus.  A document's posterior moves its own log odds by how far its
section's are from the corpus's.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import words
from keelson.session import checkpoint_root

TRAINING_ROWS = 10_000  # labelled documents that the classifier is fitted on, at most
FEATURES = 1 << 16
_EDGE = 1e-4


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(p / (1 - p))


def document_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row``, and the probability ``evidence`` that its text is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Without both
    kinds of labels every text gets 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label")
        .limit(TRAINING_ROWS)
        .dropDuplicates(["labelled"])
    )
    rows = docs.select(F.struct("*").alias("row"), words(F.col("text")).alias("words"))
    features = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    known = features.transform(rows.join(F.broadcast(chosen), F.col("row.doc_id") == F.col("labelled"))).select("features", "label").checkpoint()
    if known.select("label").distinct().count() < 2:
        return rows.select("row", F.lit(0.5).alias("evidence"))
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(known)
    scored = model.transform(features.transform(rows))
    return scored.select("row", vector_to_array("probability")[1].alias("evidence"))


def _shrunk(groups: DataFrame, level: str) -> DataFrame:
    """Posterior mean of each group from ``n``, ``mean`` and the prior mean ``above``."""
    spread = groups.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("above") * (1 - F.col("above"))).alias("inside"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("above"), 2)).alias("between"),
        F.count("*").alias("groups"),
    ).first()
    noise = (spread.inside or 0.0) / max(spread.n or 1, 1)
    between = max(((spread.between or 0.0) - spread.groups * noise) / max(spread.n or 1, 1), 1e-6)
    strength = max(noise / between, 1.0)
    return groups.withColumn(level, (F.col("n") * F.col("mean") + strength * F.col("above")) / (F.col("n") + strength))


def posteriors(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least: float = 0.5) -> DataFrame:
    """Posterior probability that each document is good.

    ``docs`` has ``doc_id``, ``text`` and the columns that name its site and
    section (for web pages, host and path).  Returns one row ``(doc_id,
    evidence, site_posterior, section_posterior, posterior, kept)`` for each
    row; ``kept`` is true from ``least`` on.  Nulls in ``site`` or ``section``
    are sites of their own; a null text is scored as an empty one.
    """
    checkpoint_root(docs.sparkSession)
    scored = document_evidence(docs, labels).select(
        "row.doc_id", F.col(f"row.{site}").alias("site"), F.col(f"row.{section}").alias("section"), "evidence"
    ).checkpoint()
    whole = scored.agg(F.avg("evidence")).first()[0] or 0.5
    small = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("sum"))
    sites = small.groupBy("site").agg(F.sum("n").alias("n"), (F.sum("sum") / F.sum("n")).alias("mean")).withColumn("above", F.lit(whole))
    sites = _shrunk(sites, "site_posterior").select(F.col("site").alias("of"), "site_posterior")
    sections = small.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(
        F.col("of"), F.col("section").alias("part"), "n", (F.col("sum") / F.col("n")).alias("mean"), F.col("site_posterior").alias("above")
    )
    sections = _shrunk(sections, "section_posterior").select("of", "part", F.col("above").alias("site_posterior"), "section_posterior")
    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("section_posterior")) - _log_odds(F.lit(whole))
    posterior = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", "evidence", "site_posterior", "section_posterior", posterior.alias("posterior"), (posterior >= least).alias("kept"))
