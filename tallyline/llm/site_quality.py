"""Document quality: a text classifier combined with what its site and section are like.

A logistic model on measures of the text gives each document a first probability. Sites and
sections gather the probabilities of their documents, and sparse ones are drawn towards the
level above: a section towards its site, a site towards the whole corpus. The strength of the
pull follows from how much the groups of a level differ (empirical Bayes).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

# Labelled documents that the text classifier is fitted on.
TRAINING_DOCUMENTS = 20_000
_WORD = r"[^\x20\x09-\x0D]+"


def text_measures(text: Column) -> list[Column]:
    """Numbers from 0 to about 1 that describe how a text is written, from its whole length."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    count = F.greatest(F.size(words), F.lit(1))
    length = F.greatest(F.char_length(text), F.lit(1))

    def share(without: str) -> Column:
        return F.char_length(F.regexp_replace(text, without, "")) / length

    distinct = F.size(F.array_distinct(words)) / count
    return [
        F.log1p(F.size(words)) / 10,
        distinct,
        F.pow(distinct, F.lit(3)),
        length / count / 20,
        share(r"[^\p{L}]"),
        share(r"[^\p{N}]"),
        share(r"[^\p{Lu}]"),
        share(r"[\p{L}\p{N}\s.,]"),
        F.least(F.lit(1.0), 100 * share(r"[^|]")),
        F.least(F.lit(1.0), 20 * share(r"[^\n]")),
    ]


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and shift of a ridge logistic regression on standardised columns, by Newton steps."""
    middle, spread = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    beta = np.zeros(z.shape[1])
    ridge = np.append(np.full(x.shape[1], 1.0), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        beta -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (p - y) + ridge * beta)
    weights = beta[:-1] / spread
    return weights, float(beta[-1] - weights @ middle)


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _pull(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above counts for, from the spread between the groups."""
    inner = F.sum("squares") - F.sum(F.col("total") ** 2 / F.col("n"))
    outer = F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2)
    row = groups.agg(inner.alias("inner"), outer.alias("outer"), F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    if not row.n or row.groups < 2:
        return 10.0
    within = row.inner / max(row.n - row.groups, 1)
    between = max((row.outer - (row.groups - 1) * within) / row.n, 1e-9)
    return float(min(max(within / between, 1.0), 1e6))


def score_quality(
    documents: DataFrame, labels: DataFrame, usable: Column, site_column: str = "source", section_column: str = "lang"
) -> DataFrame:
    """(doc_id, site, section, text_score, site_score, section_score, quality) for each document.

    ``labels`` has doc_id and quality, 1 for good; only ``usable`` rows are learned from. Scores
    are probabilities. A null site or section forms a group of its own, and null texts are
    judged like empty ones. Rows that repeat an id are scored one by one.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    measured = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(site_column).alias("site"),
            F.col(section_column).alias("section"),
            F.array(*[x.cast("double") for x in text_measures(F.col("text"))]).alias("measures"),
        ),
        "text-measures",
    )
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).dropDuplicates(["doc_id"]))
    rows = measured.join(chosen, "doc_id").select("measures", "quality").collect()
    weights, shift = np.zeros(10), 0.0
    if len({row.quality for row in rows}) > 1:
        weights, shift = _fit_logistic(np.array([row.measures for row in rows]), np.array([row.quality for row in rows], float))
    score = F.lit(shift)
    for i, weight in enumerate(weights.tolist()):
        score = score + F.lit(weight) * F.get("measures", F.lit(i))
    scored = measured.select("doc_id", "site", "section", (1 / (1 + F.exp(-score))).alias("text_score"))

    summed = [F.count("*").alias("n"), F.sum("text_score").alias("total"), F.sum(F.col("text_score") ** 2).alias("squares")]
    sections = stored(scored.groupBy("site", "section").agg(*summed), "sections")
    sites = sections.groupBy("site").agg(*[F.sum(x).alias(x) for x in ("n", "total", "squares")])
    whole = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    site_pull = _pull(sites, F.lit(whole))
    sites = sites.select(
        F.col("site").alias("its_site"), ((F.col("total") + site_pull * whole) / (F.col("n") + site_pull)).alias("site_score")
    )
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("its_site"))).drop("its_site")
    section_pull = _pull(sections, F.col("site_score"))
    sections = sections.select(
        F.struct("site", "section").alias("group"),
        "site_score",
        ((F.col("total") + section_pull * F.col("site_score")) / (F.col("n") + section_pull)).alias("section_score"),
    )
    joined = scored.join(sections, F.struct("site", "section").eqNullSafe(F.col("group"))).drop("group")
    prior = _logit(F.col("section_score")) - _logit(F.lit(whole))
    return joined.withColumn("quality", 1 / (1 + F.exp(-(_logit(F.col("text_score")) + prior))))
