"""Release promotion through the dev, test and prod environments."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyweir.errors import CheckFailedError
from tallyweir.plans.environment import Environment
from tallyweir.plans.monitor import MonitorReport, run_monitor
from tallyweir.plans.processing import Run, StageFailedError, run_processing
from tallyweir.plans.release_checks import run_integration, run_smoke, run_validation

log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """An environment's promotion status ('loaded', 'failed' or 'skipped') and its post-release monitor report."""

    status: str
    report: MonitorReport


def promote_release(
    source_df: DataFrame,
    dev: Environment,
    test: Environment,
    prod: Environment,
    run_date: date,
    report_time: datetime,
) -> dict[str, PromotionResult]:
    """Run the release checks and then the batch job on the source in each environment in order, then monitor all three.

    A failed validation check, integration check or stage aborts the release and leaves the tables of that
    environment and all later ones unchanged. Smoke check failures and quality alerts only log warnings.
    """
    row_count = source_df.count()
    checks = {
        dev: lambda df: run_validation(df, row_count),
        test: lambda df: run_integration(df, run_date, row_count),
        prod: run_smoke,
    }
    statuses = dict.fromkeys(checks, "skipped")
    for environment, check in checks.items():
        try:
            check(source_df)
            run_processing(
                source_df,
                environment,
                Run(environment.run_log.last_run_no() + 1, run_date),
            )
        except (CheckFailedError, StageFailedError) as error:
            log.error("the release stops in %s: %s", environment.name, error)
            statuses[environment] = "failed"
            break
        statuses[environment] = "loaded"
    return {
        env.name: PromotionResult(status, run_monitor(env, report_time))
        for env, status in statuses.items()
    }
