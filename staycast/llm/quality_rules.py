"""Interpretable quality rules: a decision list learned from labelled text statistics.

Uses sequential covering (Cohen, "Fast Effective Rule Induction", 1995): each rule is grown on two thirds of the
examples not yet covered, and pruned on the remaining third. The list compiles to a single ``CASE`` expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.arrays import as_matrix
from staycast.llm.statistics import METRIC_ARRAY_SQL, METRIC_EXPRESSIONS
from staycast.operators.sampling import bounded_sample

# Texts that are too short or too repetitive are always dropped, regardless of the labels.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_PRUNING_SET_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """A threshold comparison (``>`` or ``<=``) on one of the metrics in ``METRIC_EXPRESSIONS``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"

    def sql(self) -> str:
        """Return the condition as a SQL predicate over the count columns."""
        return f"{METRIC_EXPRESSIONS[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, metrics: np.ndarray) -> np.ndarray:
        """Evaluate the condition on each row of a matrix with one column per metric."""
        return (
            metrics[:, list(METRIC_EXPRESSIONS).index(self.measure)] > self.threshold
        ) == self.above


@dataclass(frozen=True)
class Rule:
    """A keep or drop decision for texts that meet all conditions."""

    conditions: tuple[Condition, ...]
    keep: bool

    def __str__(self) -> str:
        return f"{'keep' if self.keep else 'drop'} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, and the default decision if none matches."""

    rules: tuple[Rule, ...]
    keep_otherwise: bool

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 200_000,
        min_support: int = 2,
        seed: int = 0,
    ) -> "DecisionList":
        """Train on ``with_text_statistics`` output with a ``quality`` label of 1 (good) or 0, sampled by ``doc_id``.

        Uses at most ``max_rows`` rows that pass the base rule, ignoring null labels. The rules predict the minority
        class, and each has at least ``min_support`` true positives. With no training rows, the default is to keep.
        """
        valid_df = labelled_df.filter(f"quality IS NOT NULL AND NOT ({BASE_RULE})")
        sample_key = ["doc_id", F.expr(METRIC_ARRAY_SQL)]
        columns = (
            F.xxhash64(F.lit(seed), *sample_key).alias("lot"),
            F.expr("quality > 0 AS good"),
            sample_key[1].alias("measures"),
        )
        sample = (
            bounded_sample(valid_df, max_rows, sample_key, seed)
            .select(*columns)
            .toArrow()
        )
        metrics = as_matrix(
            sample["measures"].combine_chunks(), len(METRIC_EXPRESSIONS)
        )
        is_good = sample["good"].to_numpy()
        prune_mask = sample["lot"].to_numpy() % _PRUNING_SET_DIVISOR == 0
        majority_label = bool(2 * is_good.sum() >= len(is_good))
        conjunctions = _learn_covering_rules(
            metrics, is_good != majority_label, prune_mask, min_support
        )
        return cls(
            tuple(Rule(conditions, not majority_label) for conditions in conjunctions),
            majority_label,
        )

    def apply(self, statistics_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, the ``kept`` flag and the matching ``rule`` as text to ``with_text_statistics`` output.

        Null or empty texts fail the base rule.
        """
        cases = [(BASE_RULE, False, "drop by the base rule")]
        cases += [
            (" AND ".join(cond.sql() for cond in rule.conditions), rule.keep, str(rule))
            for rule in self.rules
        ]
        keep_clauses = " ".join(
            f"WHEN {predicate} THEN {keep}" for predicate, keep, _ in cases
        )
        reason_clauses = " ".join(
            f"WHEN {predicate} THEN '{reason}'" for predicate, _, reason in cases
        )
        return statistics_df.withColumns(
            {
                "base_failed": F.expr(BASE_RULE),
                "kept": F.expr(f"CASE {keep_clauses} ELSE {self.keep_otherwise} END"),
                "rule": F.expr(f"CASE {reason_clauses} ELSE 'no rule applies' END"),
            }
        )


def _learn_covering_rules(
    metrics: np.ndarray,
    is_positive: np.ndarray,
    prune_mask: np.ndarray,
    min_support: int,
) -> list[tuple[Condition, ...]]:
    """Learn conjunctions that cover the positive rows, until one has too little support or a precision <= 0.5."""
    rules = []
    while candidate := _grow_rule(metrics[~prune_mask], is_positive[~prune_mask]):
        conditions = _prune_rule(
            candidate, metrics[prune_mask], is_positive[prune_mask]
        )
        covered = np.logical_and.reduce([cond.holds(metrics) for cond in conditions])
        eval_mask = covered & prune_mask if (covered & prune_mask).any() else covered
        if (
            is_positive[covered].sum() < min_support
            or is_positive[eval_mask].mean() <= 0.5
        ):
            break
        rules.append(conditions)
        metrics, is_positive, prune_mask = (
            metrics[~covered],
            is_positive[~covered],
            prune_mask[~covered],
        )
    return rules


def _grow_rule(metrics: np.ndarray, is_positive: np.ndarray) -> tuple[Condition, ...]:
    conditions = []
    while (
        is_positive.any()
        and not is_positive.all()
        and (cond := _find_best_condition(metrics, is_positive))
    ):
        conditions.append(cond)
        covered = cond.holds(metrics)
        metrics = metrics[covered]
        is_positive = is_positive[covered]
    return tuple(conditions)


def _find_best_condition(
    metrics: np.ndarray, is_positive: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain over all thresholds, breaking ties by the widest margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in zip(METRIC_EXPRESSIONS, metrics.T):
        values, value_ids = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        cum_rows = np.cumsum(np.bincount(value_ids))[:-1]
        cum_positives = np.cumsum(np.bincount(value_ids, is_positive))[:-1]
        sides = (False, cum_rows, cum_positives), (
            True,
            len(is_positive) - cum_rows,
            is_positive.sum() - cum_positives,
        )
        for above, n_rows, n_positives in sides:
            gains = n_positives * np.log2(
                np.maximum(n_positives, 1) / n_rows / is_positive.mean()
            )
            split = gains.argmax()
            score = gains[split], (values[split + 1] - values[split]) / values.std()
            if score > best_score:
                best_condition = Condition(
                    name, above, _midpoint(values[split], values[split + 1])
                )
                best_score = score
    return best_condition


def _midpoint(low: float, high: float) -> float:
    """Return the midpoint of two values, or ``low`` if they are adjacent doubles."""
    return float(min((low + high) / 2, np.nextafter(high, low)))


def _prune_rule(
    conditions: tuple[Condition, ...], metrics: np.ndarray, is_positive: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix with the best smoothed precision, or the full rule if no prefix covers a positive."""
    covered = np.logical_and.accumulate([cond.holds(metrics) for cond in conditions])
    n_positives = (covered & is_positive).sum(axis=1)
    return (
        conditions[: ((n_positives + 1) / (covered.sum(axis=1) + 2)).argmax() + 1]
        if n_positives.any()
        else conditions
    )
