"""A quality classifier built from a small set of interpretable rules over text statistics.

Every root-to-node path in a shallow random forest is a candidate rule. Lasso logistic regression
shrinks most weights to zero, and the remaining rules are compiled into one column expression. See
Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.frames import (
    sample_labelled_documents,
    sigmoid,
    temp_column_name,
    store,
)
from comanda.llm.text_statistics import RATIOS, text_counts, text_statistics
from comanda.storage.scratch import ScratchSpace

MAX_TRAINING_ROWS = 40_000
FEATURES = ("n_words", *RATIOS)

# Default score when there is no training data. The prior has the weight of one label.
PRIOR_SCORE = 0.8

_TREE_BRANCH = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each a feature, an operator (`<=` or `>`) and a threshold."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, feature: str, op: str, threshold: float) -> Rule:
        """Return a copy with the condition added, replacing any with the same feature and `op`."""
        others = [
            condition for condition in self.conditions if condition[:2] != (feature, op)
        ]
        return Rule(tuple(sorted([*others, (feature, op, threshold)])))

    def sql(self, features_col: str) -> str:
        """Return the rule as a SQL predicate on the struct column `features_col`."""
        return " AND ".join(
            f"{features_col}.{name} {op} {threshold!r}D"
            for name, op, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add `output_col`, the probability of good quality, based only on each row's full text.

        Null text is scored as empty text, and duplicate rows get the same score.
        """
        features_col = temp_column_name()
        scored_df = _with_features(docs, features_col).withColumn(
            output_col, self.probability(features_col)
        )
        return scored_df.drop(features_col)

    def probability(self, features_col: str) -> Column:
        """Return the predicted probability as one expression over the struct `features_col`."""
        terms = [
            f"IF({rule.sql(features_col)}, {w!r}D, 0D)"
            for rule, w in self.weights.items()
        ]
        return sigmoid(F.expr(" + ".join([f"{self.intercept!r}D", *terms])))

    def to_json(self) -> str:
        """Serialize the model to a single line of JSON."""
        rules = [
            {"if": rule.conditions, "weight": w} for rule, w in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        """Deserialize `to_json` output, validating rules because they are interpolated into SQL."""
        model, weights = json.loads(json_str), {}
        for rule in model["rules"]:
            if not all(
                name in FEATURES and op in ("<=", ">") for name, op, _ in rule["if"]
            ):
                raise ValueError(f"unknown feature or comparison in {rule['if']}")
            conditions = tuple(
                (name, op, float(threshold)) for name, op, threshold in rule["if"]
            )
            weights[Rule(conditions)] = float(rule["weight"])
        return cls(float(model["intercept"]), weights)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on a sample of up to `max_rows` documents labelled 0 or 1 in `labels`.

    Null and conflicting labels are ignored, and documents are deduplicated by id. Unless both
    classes are present, the model has no rules and scores every text as the fraction of positive
    labels, smoothed by `PRIOR_SCORE`. A higher `l1_penalty` selects fewer rules.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        train_df = _with_features(
            sample_labelled_documents(docs, labels, label_col, max_rows), "features"
        )
        train_df = store(train_df.select("doc_id", "label", "features"), scratch)
        n_neg, n_pos = train_df.agg(
            *[F.count_if(F.col("label") == n) for n in (0, 1)]
        ).first()
        rules = (
            set(_extract_forest_rules(train_df, num_trees, max_depth))
            if n_pos and n_neg
            else set()
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_pos + PRIOR_SCORE) / (n_neg + 1 - PRIOR_SCORE)), {}
            )
        sorted_rules = sorted(rules, key=lambda rule: (len(rule.conditions), rule))
        return _fit_lasso(train_df, sorted_rules, l1_penalty, scratch)


def _with_features(docs: DataFrame, output_col: str) -> DataFrame:
    statistics = text_statistics(F.col(output_col))
    features = F.struct(*[statistics[feature].alias(feature) for feature in FEATURES])
    return docs.withColumn(output_col, text_counts(F.col("text"))).withColumn(
        output_col, features
    )


def _extract_forest_rules(
    train_df: DataFrame, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit a random forest and yield the decision path to each node as a rule.

    The bounded training sample is coalesced to one partition and sorted for determinism, because
    the forest's own sampling depends on row order.
    """
    vectors = train_df.coalesce(1).sortWithinPartitions("doc_id")
    vectors = vectors.select(
        "label", array_to_vector(F.array("features.*")).alias("features")
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=1
    )
    for tree in forest.fit(vectors).trees:
        rule_by_indent: dict[int, Rule] = {}
        for indent, feature_index, op, threshold in _TREE_BRANCH.findall(
            tree.toDebugString
        ):
            parent = rule_by_indent.get(len(indent) - 1, Rule())
            rule = parent.narrowed(FEATURES[int(feature_index)], op, float(threshold))
            rule_by_indent[len(indent)] = rule
            yield rule


def _fit_lasso(
    train_df: DataFrame, rules: Sequence[Rule], l1_penalty: float, scratch: ScratchSpace
) -> RuleEnsemble:
    """Fit rule weights, aggregating documents that match the same rules into one weighted row."""
    rule_matches = F.expr(f"array({', '.join(rule.sql('features') for rule in rules)})")
    patterns = store(
        train_df.groupBy("label", rule_matches.alias("holds")).count(), scratch
    )
    rule_indices = _deduplicate_rules(patterns)
    indicators = F.transform(
        F.lit(rule_indices), lambda i: F.col("holds")[i].cast("double")
    )
    lasso = LogisticRegression(
        weightCol="count",
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
    )
    sorted_patterns = patterns.coalesce(1).sortWithinPartitions("label", "holds")
    model = lasso.fit(
        sorted_patterns.withColumn("features", array_to_vector(indicators))
    )
    weights = zip(rule_indices, model.coefficients.toArray().tolist())
    return RuleEnsemble(model.intercept, {rules[i]: w for i, w in weights if w})


def _deduplicate_rules(patterns: DataFrame) -> list[int]:
    """Return the lowest index in each group of rules that match the same documents.

    The lasso would otherwise keep all of the duplicates.
    """
    first_indices = (
        patterns.select(F.xxhash64("label", "holds").alias("pattern"), "holds")
        .select("pattern", F.posexplode("holds").alias("place", "holds"))
        .groupBy("place")
        .agg(F.bit_xor(F.when(F.col("holds"), F.col("pattern"))).alias("coverage"))
        .groupBy("coverage")
        .agg(F.min("place").alias("place"))
    )
    return sorted(row.place for row in first_indices.collect())
