"""Data quality checks declared in a rule table instead of in code.

One pass pre-aggregates the rows to what the rules depend on: feed, null counts, the interval between range
bounds and the matching allowed value. All rules except 'unique' are then evaluated against that summary.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyweir.functions.columns import any_of, column, null_as_false
from tallyweir.operators.bitmaps import build_bitmaps
from tallyweir.operators.duplicates import with_text_keys
from tallyweir.operators.lookup import lookup_join, null_safe_join
from tallyweir.operators.profiles import unpivot_columns
from tallyweir.sources.frames import create_report_df, union
from tallyweir.sources.scratch import pin, temporary_pins

# Supported columns for each rule type.
RULE_COLUMNS = {
    "not_null": ("id", "timestamp", "value", "category"),
    "unique": ("id", "timestamp", "value", "category"),
    "range": ("value",),
    "allowed": ("category",),
}

# Bounds and allowed values are inlined as literals, so larger rule sets are split across multiple passes.
_RULE_BYTES_PER_PASS = 256 * 1024


def check_rules(
    rows: DataFrame,
    rules: DataFrame,
    rule_columns: Mapping[str, Sequence[str]] = RULE_COLUMNS,
) -> DataFrame:
    """Evaluate the rules and return one row per rule with its `checked_rows`, `violations` and `status`.

    A rule applies to the rows of its `feed_id`, or to all rows if that is null. A rule with an unknown
    type or column is marked 'invalid' and does not block the others.
    """
    is_valid = any_of(
        (F.col("rule_type") == kind) & F.col("column_name").isin(*names)
        for kind, names in rule_columns.items()
    )
    with temporary_pins() as pin_result:
        valid_rules = pin(rules.where(is_valid))
        num_passes = math.ceil(valid_rules.size_bytes / _RULE_BYTES_PER_PASS)
        batches = (
            valid_rules.rows.where(f"pmod(xxhash64(rule_id), {num_passes}) = {i}")
            for i in range(num_passes)
        )
        empty_df = create_report_df(
            rows.sparkSession, [], "rule_id long, covered long, filled long, sound long"
        )
        counts = pin_result(
            union(
                [
                    empty_df,
                    *(
                        _compute_rule_counts(rows, batch, valid_rules.size_bytes)
                        for batch in batches
                    ),
                ]
            )
        )
    sums = (F.sum(name).alias(name) for name in ("covered", "filled", "sound"))
    rule_counts_df = rules.join(
        counts.rows.groupBy("rule_id").agg(*sums), "rule_id", "left"
    )
    rule_counts_df = rule_counts_df.fillna(0, ["covered", "filled", "sound"])
    violations = F.when(
        F.col("rule_type") == "not_null", F.col("covered") - F.col("filled")
    ).otherwise(F.col("filled") - F.col("sound"))
    status = (
        F.when(~is_valid, "invalid")
        .when(violations == 0, "passed")
        .when(F.col("severity") == "warn", "warned")
        .otherwise("failed")
    )
    return rule_counts_df.select(
        "rule_id",
        F.when(is_valid, F.col("covered")).alias("checked_rows"),
        F.when(is_valid, violations).alias("violations"),
        status.alias("status"),
    )


def _compute_rule_counts(
    rows: DataFrame, rules: DataFrame, rule_bytes: int
) -> DataFrame:
    """Return partial counts per rule: rows in scope (`covered`), non-null values (`filled`), valid values (`sound`)."""
    bounds = F.flatten(F.collect_set(F.array("lower_bound", "upper_bound")))
    specs = (
        rules.groupBy("rule_type", "column_name")
        .agg(bounds, F.flatten(F.collect_set("allowed_values")))
        .collect()
    )
    group_exprs = {}
    for kind, name, bound_values, allowed in specs:
        if kind == "range":
            group_exprs[f"{kind}_{name}"] = _representative_value(
                column(name).cast("double"), bound_values
            )
        elif kind == "allowed":
            group_exprs[f"{kind}_{name}"] = F.when(
                column(name).isin(sorted(set(allowed) - {None})), column(name)
            )

    names = sorted({spec.column_name for spec in specs})
    grouped = rows.groupBy(
        "feed_id", *(expr.alias(alias) for alias, expr in group_exprs.items())
    )
    non_null_counts = F.array(*(F.count(column(name)) for name in names))
    summary_df = pin(
        grouped.agg(F.count("*").alias("covered"), non_null_counts.alias("counts"))
    ).rows

    coverage_df = lookup_join(
        _compute_coverage(summary_df, names),
        rules,
        ["feed_id", "column_name"],
        "inner",
        rule_bytes,
    )
    partial_counts = [coverage_df.select("rule_id", "covered", "filled")]
    for kind, name, *_ in specs:
        matching_rules = rules.where(
            (F.col("rule_type") == kind) & (F.col("column_name") == name)
        )
        if kind == "unique":
            df = rows.select("feed_id", column(name).alias("cell")).where(
                F.col("cell").isNotNull()
            )
            partial_counts.append(
                _count_distinct_values(df, matching_rules, rule_bytes)
            )
        elif kind != "not_null":
            df = summary_df.select(
                "feed_id",
                column(f"{kind}_{name}").alias("cell"),
                F.col("covered").alias("sound"),
            )
            joined_df = lookup_join(
                _expand_rule_scopes(df.where("cell IS NOT NULL")),
                matching_rules,
                ["feed_id"],
                "inner",
                rule_bytes,
            )
            partial_counts.append(
                joined_df.where(_satisfies_rule(kind)).select("rule_id", "sound")
            )
    return union(partial_counts)


def _representative_value(value: Column, bounds: Sequence[float | None]) -> Column:
    """Binary search for the smallest double that compares to every bound the same way as `value`."""
    valid_bounds = {
        bound for bound in bounds if bound is not None and not math.isnan(bound)
    }

    def binary_search(splits: list[float]) -> Column:
        if len(splits) == 1:
            return F.lit(splits[0])
        mid = len(splits) // 2
        return F.when(value < splits[mid], binary_search(splits[:mid])).otherwise(
            binary_search(splits[mid:])
        )

    splits = sorted(
        {
            -math.inf,
            *valid_bounds,
            *(math.nextafter(bound, math.inf) for bound in valid_bounds),
        }
    )
    return F.when(value <= math.inf, binary_search(splits)).otherwise(value)


def _satisfies_rule(kind: str) -> Column:
    value = F.col("cell")
    if kind == "allowed":
        return F.array_contains("allowed_values", value)
    return ~null_as_false(
        (value < F.col("lower_bound")) | (value > F.col("upper_bound"))
    )


def _expand_rule_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row with a null `feed_id` (the all-feeds scope), and again with its own `feed_id` if it has one."""
    scopes = F.when(F.col("feed_id").isNull(), F.array("feed_id")).otherwise(
        F.array(F.lit(None), "feed_id")
    )
    return rows.withColumn("feed_id", F.explode(scopes))


def _compute_coverage(summary_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count rows (`covered`) and non-null values (`filled`) per scope and column."""
    non_null_counts = {name: F.col("counts")[i] for i, name in enumerate(names)}
    return (
        _expand_rule_scopes(
            unpivot_columns(summary_df, non_null_counts, "filled", "feed_id", "covered")
        )
        .groupBy("feed_id", "column_name")
        .agg(F.sum("covered").alias("covered"), F.sum("filled").alias("filled"))
    )


def _count_distinct_values(
    df: DataFrame, rules: DataFrame, rule_bytes: int
) -> DataFrame:
    in_scope_df = lookup_join(
        _expand_rule_scopes(with_text_keys(df, ["cell"])),
        rules,
        ["feed_id"],
        "semi",
        rule_bytes,
    )
    if isinstance(df.schema["cell"].dataType, IntegralType):
        deduped_df = build_bitmaps(in_scope_df, "cell", ["feed_id"])
        count_expr = F.sum(F.bit_count("bits"))
    else:
        deduped_df = in_scope_df.distinct()
        count_expr = F.count("*")
    distinct_counts_df = deduped_df.groupBy("feed_id").agg(count_expr.alias("sound"))
    return null_safe_join(rules, distinct_counts_df, ["feed_id"]).select(
        "rule_id", "sound"
    )
