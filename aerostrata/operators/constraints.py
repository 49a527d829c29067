"""Row-level and unique key constraints. A rule is a named SQL condition; null passes, as in a SQL ``CHECK``."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, count, expr, lit, raise_error, when

from aerostrata.operators.dedup import key_window

Rules = Mapping[str, str]

UNIQUE_KEY = "unique_key"
_VIOLATION_PREFIX = "row refused by rule "


class ConstraintViolation(ValueError):
    """Raised when a write is aborted because a row violates a rule."""

    def __init__(self, table: str, rule: str) -> None:
        super().__init__(
            f"nothing was written to {table}: a row breaks the rule {rule}"
        )
        self.table = table
        self.rule = rule


def violates(condition: str) -> Column:
    """Return a boolean column that is true for rows that violate ``condition``."""
    return expr(f"({condition}) IS FALSE")


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule each row violates, or null if all rules pass."""
    cases = " ".join(
        f"WHEN ({condition}) IS FALSE THEN '{name}'"
        for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END" if rules else "CAST(NULL AS STRING)")


def enforce_rules(value: Column, rules: Rules) -> Column:
    """Wrap ``value`` so that evaluating it on a row that violates a rule fails the Spark job.

    Validating rows during the write avoids an extra pass over the data, and a failed job commits nothing.
    """
    violation = first_violated_rule(rules)
    return when(violation.isNull(), value).otherwise(
        raise_error(concat(lit(_VIOLATION_PREFIX), violation))
    )


def require_unique(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job on duplicate keys. Input already partitioned by key is not reshuffled."""
    counted = rows.withColumn("_copies", count("*").over(key_window(rows, key)))
    return counted.filter(enforce_rules(lit(True), {UNIQUE_KEY: "_copies = 1"})).drop(
        "_copies"
    )


@contextmanager
def reporting_violations(table: str) -> Iterator[None]:
    """Re-raise errors from an :func:`enforce_rules` expression as :class:`ConstraintViolation`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        rule_match = re.search(
            rf"USER_RAISED_EXCEPTION\] {_VIOLATION_PREFIX}(\w+)", str(error)
        )
        if rule_match is None:
            raise
        raise ConstraintViolation(table, rule_match.group(1)) from error
