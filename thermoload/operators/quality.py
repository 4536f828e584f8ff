"""Declarative data quality rules: ``DROP`` rules remove failing rows, ``WARN`` only counts them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from thermoload.functions.literals import sql_string_literal

DROP, WARN = "drop", "warn"

# Dates before these trigger a warning.
WEATHER_HISTORY_START = dt.date(1900, 1, 1)
DEMAND_HISTORY_START = dt.date(2000, 1, 1)
# Start date of demand ingestion, and so the first date on which weather can be joined to demand.
STUDY_START = dt.date(2020, 1, 1)


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. A row violates the rule if the condition is false or null."""

    name: str
    condition: str
    on_violation: str = DROP

    def __post_init__(self):
        if self.on_violation not in (DROP, WARN):
            raise ValueError(
                f"on_violation must be '{DROP}' or '{WARN}': {self.on_violation!r}"
            )

    def broken(self) -> Column:
        """Return a non-null predicate that is true for rows that violate the rule."""
        return F.expr(f"({self.condition}) IS NOT TRUE")


def nullable_range_rule(name: str, column: str, low: float, high: float) -> Rule:
    """Build a rule that drops rows where ``column`` is non-null and outside the inclusive range."""
    return Rule(name, f"({column} < {low} OR {column} > {high}) IS NOT TRUE")


def date_warning_rule(
    start_date: dt.date, today: dt.date, name: str = "valid_date"
) -> Rule:
    """Build a warn-only rule for dates that are null or outside the inclusive range."""
    return Rule(name, f"date BETWEEN DATE '{start_date}' AND DATE '{today}'", WARN)


# Physically possible daily temperatures in degrees Celsius, and plausible daily demand in MWh.
TEMPERATURE_RULES = (
    nullable_range_rule("valid_temp_max_range", "temp_max_c", -80, 60),
    nullable_range_rule("valid_temp_min_range", "temp_min_c", -90, 50),
    Rule("temp_max_gte_min", "(temp_max_c < temp_min_c) IS NOT TRUE"),
)
VALID_DEMAND = Rule("valid_demand", "demand_mwh > 0 AND demand_mwh < 1000000")


def weather_rules(start_date: dt.date, today: dt.date) -> tuple[Rule, ...]:
    """Return the quality rules for the silver weather table."""
    return (*TEMPERATURE_RULES, date_warning_rule(start_date, today))


def demand_rules(today: dt.date) -> tuple[Rule, ...]:
    """Return the quality rules for the silver demand table."""
    return (VALID_DEMAND, date_warning_rule(DEMAND_HISTORY_START, today))


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every ``DROP`` rule."""
    conditions = [f"({rule.condition})" for rule in rules if rule.on_violation == DROP]
    return F.expr(" AND ".join(conditions) or "true")


def get_rejected_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rejected rows, listing the ``DROP`` rules each one failed in ``failed_rules``."""
    failed_names = [
        F.when(rule.broken(), rule.name) for rule in rules if rule.on_violation == DROP
    ]
    rejected = rows.filter(~passes_drop_rules(rules).eqNullSafe(True))
    return rejected.withColumn("failed_rules", F.concat_ws(",", *failed_names))


def _violation_aggregates(rules: Sequence[Rule]) -> list[Column]:
    failed_counts = (
        F.count_if(rule.broken()).alias(f"failed_{i}") for i, rule in enumerate(rules)
    )
    return [F.count("*").alias("checked_rows"), *failed_counts]


def _unpivot_rule_counts(
    counts_df: DataFrame, dataset: str, rules: Sequence[Rule]
) -> DataFrame:
    rule_structs = ", ".join(
        f"struct({sql_string_literal(dataset)} AS dataset, {sql_string_literal(rule.name)} AS rule_name, "
        f"{sql_string_literal(rule.on_violation)} AS on_violation, checked_rows, failed_{i} AS failed_rows)"
        for i, rule in enumerate(rules)
    )
    return counts_df.selectExpr(f"inline(array({rule_structs}))")


def count_violations(rows: DataFrame, dataset: str, rules: Sequence[Rule]) -> DataFrame:
    """Count checked and failed rows for each rule in a single pass over ``rows``."""
    return _unpivot_rule_counts(rows.agg(*_violation_aggregates(rules)), dataset, rules)


class QualityValidator:
    """Applies quality rules to rows being written and collects violation counts during the write."""

    def __init__(self, rows: DataFrame, dataset: str, rules: Sequence[Rule]):
        self._dataset = dataset
        self._rules = rules
        self._observation = Observation()
        self.kept = rows.observe(
            self._observation, *_violation_aggregates(rules)
        ).filter(passes_drop_rules(rules))

    def violations(self) -> DataFrame:
        """Like :func:`count_violations`, without a second pass. Call after writing ``kept``."""
        count_exprs = (
            f"{count}L AS {name}" for name, count in self._observation.get.items()
        )
        counts_df = self.kept.sparkSession.range(0, 1, numPartitions=1).selectExpr(
            *count_exprs
        )
        return _unpivot_rule_counts(counts_df, self._dataset, self._rules)
