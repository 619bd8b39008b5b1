"""A document quality classifier: a sparse ensemble of readable rules.

Shallow decision trees over text statistics suggest conjunctions such as
``symbols > 0.06 AND upper <= 0.3``; a logistic regression with a lasso penalty
keeps the few that matter. The kept rules are compiled into one Spark column
expression, so scoring is a projection.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.tables import slices, stored, texts

STATISTICS = ["log_bytes", "words", "word_bytes", "upper", "digits", "symbols", "marks", "doubled_marks", "distinct_words", "top_word", "distinct_lines"]
Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether it must be above, threshold), all of which hold


def document_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Statistics of each whole text, as shares of its bytes, words or lines; 0 for an empty text."""
    kinds = {"upper": range(65, 91), "digits": range(48, 58), "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "marks": b"!\"'(),-.:;?"}
    for batch in slices(batches):
        rows = []
        for text in batch["text"]:
            size, words, lines = max(1, len(text)), text.split(), text.splitlines()
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            seen = Counter(words)
            n = max(1, len(words))
            shares = [counts[list(kind)].sum() / size for kind in kinds.values()]
            doubled = (text.count(b"!!") + text.count(b"??") + text.count(b"..")) / n
            rows.append([np.log1p(len(text)), np.log1p(len(words)), size / n, *shares, doubled, len(seen) / n, max(seen.values(), default=0) / n, len(set(lines)) / max(1, len(lines))])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": rows})


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the array of :data:`STATISTICS`."""
    return texts(documents).mapInPandas(document_statistics, "doc_id long, stats array<double>")


def tree_paths(description: str) -> set[Rule]:
    """Every path from a root towards a leaf in a tree ensemble's printed form, as a rule."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, threshold = found.groups()
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), (int(feature), sign == ">", float(threshold)))]
            rules.add(tuple(sorted({step for _, step in path})))
    return rules


def holds(rule: Rule, stats: Column) -> Column:
    """The rule as a column, 1.0 where every condition holds."""
    conditions = [(stats[i] > t) if above else (stats[i] <= t) for i, above, t in rule]
    return reduce(Column.__and__, conditions).cast("double")


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules, from rows of ``stats`` and ``label`` (0.0 or 1.0).

    Training is distributed and uses every row. With no rows, or one label only,
    the score is constant: the share of label 1, or one half.
    """
    totals = examples.agg(F.count("label").alias("n"), F.avg("label").alias("share")).first()
    if not totals.n or totals.share in (0.0, 1.0):
        return (0.0 if not totals.n else 20.0 * (2 * totals.share - 1)), {}
    weighted = examples.withColumn("weight", F.when(F.col("label") == 1, 0.5 / totals.share).otherwise(0.5 / (1 - totals.share)))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7)
    rules = sorted(tree_paths(forest.fit(weighted.withColumn("features", array_to_vector("stats"))).toDebugString))
    if not rules:
        return float(np.log(totals.share / (1 - totals.share))), {}
    fired = examples.select("label", array_to_vector(F.array(*[holds(rule, F.col("stats")) for rule in rules])).alias("features"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(fired)
    return lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w}


def rule_score(stats: Column, intercept: float, weights: dict[Rule, float]) -> Column:
    """Probability of label 1 as one column expression."""
    total = reduce(Column.__add__, [holds(rule, stats) * F.lit(w) for rule, w in weights.items()], F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    A fifth of the documents, by checksum of the id, is held out of training.
    Null and empty texts are scored like others; null labels are ignored.
    Columns: ``doc_id, held_out, score, predicted`` (1 from ``threshold`` on).
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label")).where("label in (0, 1)")
    scored = stored(with_statistics(documents), "quality-statistics")
    examples = stored(scored.join(known, "doc_id").where(~held_out).select("stats", "label"), "quality-examples")
    score = rule_score(F.col("stats"), *fit_rules(examples))
    return scored.select("doc_id", held_out, score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
