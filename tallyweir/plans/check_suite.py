"""Run named checks and report an overall pass or fail result."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyweir.errors import CheckFailedError
from tallyweir.sources.frames import create_report_df

MetricValue = int | float | Decimal | None

_PYTHON_TYPES = {"bigint": int, "double": float, "decimal(38,0)": Decimal}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. A check that raised an `error` fails and has no `actual` value."""

    name: str
    expected: MetricValue
    actual: MetricValue
    passed: bool
    error: Exception | None = None


class CheckSuite:
    """Runs checks and collects their results, continuing after failures unless `fail_fast` is set."""

    def __init__(self, name: str, fail_fast: bool = False):
        self.name = name
        self.outcomes: list[CheckResult] = []
        self._fail_fast = fail_fast

    def expect(
        self, name: str, expected: MetricValue, metric_fn: Callable[[], MetricValue]
    ) -> None:
        """Check that the metric equals the expected value."""
        self._run(name, expected, metric_fn, lambda actual: actual == expected)

    def expect_within(
        self,
        name: str,
        bounds: tuple[float, float],
        metric_fn: Callable[[], MetricValue],
    ) -> None:
        """Check that the metric is within the bounds, inclusive."""
        self._run(
            name, None, metric_fn, lambda actual: bounds[0] <= actual <= bounds[1]
        )

    @property
    def failed_checks(self) -> list[str]:
        """The names of the failed checks, in execution order."""
        return [result.name for result in self.outcomes if not result.passed]

    def summary(self) -> str:
        """Return a one-line summary with the passed and total counts and the names of any failed checks."""
        failed = self.failed_checks
        message = f"{self.name}: {len(self.outcomes) - len(failed)} of {len(self.outcomes)} checks passed"
        return f"{message}; failed: {', '.join(failed)}" if failed else message

    def report(self) -> None:
        """Log the summary, as a warning if a check failed."""
        log.log(logging.WARNING if self.failed_checks else logging.INFO, self.summary())

    def enforce(self) -> None:
        """Raise `CheckFailedError` if a check failed."""
        if self.failed_checks:
            errors = (result.error for result in self.outcomes if result.error)
            raise CheckFailedError(self.summary()) from next(errors, None)

    def to_frame(self, spark: SparkSession, metric_type: str = "double") -> DataFrame:
        """Return the results as a DataFrame, with metrics cast to 'bigint', 'double' or 'decimal(38,0)'."""

        def cast_metric(value: MetricValue) -> MetricValue:
            return None if value is None else _PYTHON_TYPES[metric_type](value)

        rows = [
            (
                result.name,
                cast_metric(result.expected),
                cast_metric(result.actual),
                result.passed,
            )
            for result in self.outcomes
        ]
        schema = f"check_name string, expected {metric_type}, actual {metric_type}, passed boolean"
        return create_report_df(spark, rows, schema)

    def _run(
        self,
        name: str,
        expected: MetricValue,
        metric_fn: Callable[[], MetricValue],
        predicate: Callable[[MetricValue], bool],
    ) -> None:
        try:
            actual = metric_fn()
            self.outcomes.append(
                CheckResult(
                    name, expected, actual, actual is not None and predicate(actual)
                )
            )
        except Exception as error:
            log.warning("check %s ended in an error: %s", name, error)
            self.outcomes.append(CheckResult(name, expected, None, False, error))
        if self._fail_fast:
            self.enforce()
