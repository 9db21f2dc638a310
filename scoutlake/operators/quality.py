"""Data quality rules: named conditions whose violations fail the job, drop the row or are only counted."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoutlake.checkpoints import observe_metrics
from scoutlake.functions.columns import clean_key
from scoutlake.functions.sql import sql_text
from scoutlake.operators.summaries import grouped_summary
from scoutlake.session import create_local_df

log = logging.getLogger(__name__)

FAIL, DROP, WARN = "fail", "drop", "warn"


class QualityError(ValueError):
    """Raised when data fails a quality check and must not be published."""


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in (FAIL, DROP, WARN):
            raise ValueError(
                f"Rule {self.name} has action {self.action!r}; use fail, drop or warn."
            )

    @property
    def violated(self) -> str:
        """SQL predicate matching the rows that violate the rule."""
        return f"(({self.condition}) IS NOT TRUE)"


class Expectations:
    """Quality rules evaluated as observed metrics by the first action on ``rows``, the input after drop rules.

    Every rule is evaluated on every input row, so a drop rule cannot mask a fail rule. Stage ``rows``, call
    ``enforce``, then publish: the output is exactly what was validated, and is computed and written only once.
    """

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self._rules = rules
        observed, self._observation = observe_metrics(df, _count_measures(rules))
        self.rows = apply_drop_rules(observed, rules)

    def report(self) -> DataFrame:
        """Return the observed pass and fail counts in the same format as ``quality_report``."""
        rows = [
            (rule.name, rule.action, passed, failed)
            for rule, passed, failed in self._counts()
        ]
        return create_local_df(
            self.rows.sparkSession,
            rows,
            "rule string, action string, passed bigint, failed bigint",
        )

    def fatal(self) -> list[str]:
        """Return an error message for each violated fail rule."""
        return [
            f"{failed} of {passed + failed} rows break rule {rule.name} ({rule.condition})"
            for rule, passed, failed in self._counts()
            if failed and rule.action == FAIL
        ]

    def enforce(self) -> None:
        """Log the counts, and raise ``QualityError`` if a fail rule is violated."""
        for rule, passed, failed in self._counts():
            log.info(
                "%s (%s): %d of %d rows failed",
                rule.name,
                rule.action,
                failed,
                passed + failed,
            )
        if self.fatal():
            raise QualityError("; ".join(self.fatal()))

    def _counts(self) -> list[tuple[Rule, int, int]]:
        counts = self._observation.get
        failures = [counts[f"_failed_{index}"] for index in range(len(self._rules))]
        return [
            (rule, counts["_total"] - failed, failed)
            for rule, failed in zip(self._rules, failures, strict=True)
        ]


def expect_fail(name: str, condition: str) -> Rule:
    """Create a rule that fails the job on any violation."""
    return Rule(name, condition, FAIL)


def expect_drop(name: str, condition: str) -> Rule:
    """Create a rule that counts and drops violating rows."""
    return Rule(name, condition, DROP)


def expect_at_most(name: str, column: str, upper_bound: str) -> Rule:
    """Create a rule that warns when ``column`` exceeds ``upper_bound``, e.g. more successes than attempts."""
    return Rule(name, f"{column} <= {upper_bound}")


def expect_nullable_range(name: str, column: str, low: float, high: float) -> Rule:
    """Create a rule that warns when a non-null value is outside the inclusive range."""
    return Rule(name, f"{column} IS NULL OR {column} BETWEEN {low} AND {high}")


def expect_implication(name: str, premise: str, conclusion: str) -> Rule:
    """Create a rule that warns when ``premise`` holds and ``conclusion`` does not."""
    return Rule(name, f"NOT ({premise}) OR ({conclusion})")


def expect_cohort(name: str, column: str, value: str) -> Rule:
    """Create a rule that warns when a cleaned key column does not match ``value``."""
    return Rule(name, f"{column} = {clean_key(sql_text(value))}")


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out rows that violate a drop rule."""
    return df.filter(
        " AND ".join(f"({rule.condition})" for rule in rules if rule.action == DROP)
        or "true"
    )


def quality_report(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()
) -> DataFrame:
    """Report ``rule``, ``action``, ``passed`` and ``failed`` per group in one aggregation. Supports streaming."""
    rule_structs = ", ".join(
        f"struct({_rule_label_sql(rule)}, _total - _failed_{index} AS passed, _failed_{index} AS failed)"
        for index, rule in enumerate(rules)
    )
    return grouped_summary(df, keys, _count_measures(rules)).selectExpr(
        *keys, f"inline(array({rule_structs}))"
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with ``rule`` and ``action`` columns added."""
    violation_structs = ", ".join(
        f"IF({rule.violated}, struct({_rule_label_sql(rule)}), NULL)" for rule in rules
    )
    return df.selectExpr("*", f"inline(array({violation_structs}))").filter(
        "rule IS NOT NULL"
    )


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``QualityError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise QualityError(message)
    return df


def _count_measures(rules: Sequence[Rule]) -> dict[str, str]:
    failure_counts = {
        f"_failed_{index}": f"count_if({rule.violated})"
        for index, rule in enumerate(rules)
    }
    return {"_total": "count(*)"} | failure_counts


def _rule_label_sql(rule: Rule) -> str:
    return f"{sql_text(rule.name)} AS rule, {sql_text(rule.action)} AS action"
