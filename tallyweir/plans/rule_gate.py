"""Data quality gate that passes or fails a batch based on a rule table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.errors import CheckFailedError
from tallyweir.operators.rule_checks import check_rules
from tallyweir.sources.folders import Folder

RULE_RESULTS_TABLE = "rule_results"

log = logging.getLogger(__name__)


def enforce_rules(df: DataFrame, rules_df: DataFrame, reports_folder: Folder) -> None:
    """Write all rule results, then raise `CheckFailedError` if any failed. Other non-passing statuses only warn."""
    results_folder = reports_folder / RULE_RESULTS_TABLE
    results_folder.replace(check_rules(df, rules_df))
    status_counts = dict(
        results_folder.read().groupBy("status").agg(F.count("*")).collect()
    )
    summary = "rules: " + ", ".join(
        f"{count} {status}" for status, count in sorted(status_counts.items())
    )
    if "failed" in status_counts:
        raise CheckFailedError(summary)
    log.log(
        logging.WARNING if status_counts.keys() - {"passed"} else logging.INFO, summary
    )
