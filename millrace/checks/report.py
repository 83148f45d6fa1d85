"""A data-quality report: one (check_name, failures, status) row per configured check.

Row-level rules on the same table are fused into a single aggregation, so N rules cost one scan
of the table, not N. Checks that need a join, a grouping or a window contribute their own score.
All parts are unioned into one lazy DataFrame; nothing is collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A per-row rule: ``violation`` is true on each failing row of ``table`` (rows outside the
    optional ``where`` filter are not checked). ``warn_above`` / ``error_above`` are failure
    counts that override the report's share-based grading."""
    name: str
    table: str
    violation: Column
    where: Column | None = None
    warn_above: int | None = None
    error_above: int | None = None


@dataclass(frozen=True)
class ScoredCheck:
    """A check judged against ``table``. Its score is the row count of ``violations``, or the
    aggregate ``score`` over them (see ``rowcount_score`` and friends)."""
    name: str
    table: str
    violations: DataFrame
    warn_above: int | None = None
    error_above: int | None = None
    score: Column | None = None


def rowcount_score() -> Column:
    """Score of ``check_equal_rowcount``: the sum of ``diff_count``."""
    return F.sum("diff_count")


def fewer_rows_score() -> Column:
    """Score of ``check_fewer_rows``: the sum of ``row_count_delta``."""
    return F.sum("row_count_delta")


def tables_equal_score() -> Column:
    """Score of ``check_tables_equal``: differing rows plus the imbalance between the two
    sides, |a_minus_b - b_minus_a|."""
    a_only = F.count_if(F.col("which_diff") == F.lit("a_minus_b"))
    b_only = F.count_if(F.col("which_diff") == F.lit("b_minus_a"))
    return F.count(F.lit(1)) + F.abs(a_only - b_only)


def status_of(failures: Column, rows: Column, warn_share: float) -> Column:
    """'pass' with no failure, 'warn' up to ``warn_share`` of the table's rows, else 'error'."""
    return (F.when(failures == 0, F.lit("pass"))
            .when(failures <= rows * F.lit(warn_share), F.lit("warn"))
            .otherwise(F.lit("error")))


def _graded(part: DataFrame, check, warn_share: float) -> DataFrame:
    failures = F.col("failures")
    if check.warn_above is None and check.error_above is None:
        status = status_of(failures, F.col("__rows"), warn_share)
    else:
        error_above = check.error_above if check.error_above is not None else float("inf")
        warn_above = check.warn_above if check.warn_above is not None else error_above
        status = (F.when(failures > F.lit(error_above), F.lit("error"))
                  .when(failures > F.lit(warn_above), F.lit("warn"))
                  .otherwise(F.lit("pass")))
    return part.where(F.col("check_name") == F.lit(check.name)).select(
        "check_name", F.col("failures").cast("bigint").alias("failures"), status.alias("status"))


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[RowRule] = (),
                   checks: Sequence[ScoredCheck] = (), warn_share: float = 0.01) -> DataFrame:
    """Run every rule and check and return ``check_name``, ``failures``, ``status``."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowRule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    row_counts: dict[str, DataFrame] = {}
    for table, table_rules in by_table.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, rule in enumerate(table_rules):
            hit = rule.violation if rule.where is None else (rule.where & rule.violation)
            aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(f"__r{i}"))
        wide = tables[table].agg(*aggs)
        row_counts[table] = wide.select("__rows")
        stack = ", ".join(f"'{r.name}', __r{i}" for i, r in enumerate(table_rules))
        parts.append(wide.selectExpr(
            f"stack({len(table_rules)}, {stack}) as (check_name, failures)", "__rows"))
    for check in checks:
        rows = row_counts.get(check.table)
        if rows is None:
            rows = tables[check.table].agg(F.count(F.lit(1)).alias("__rows"))
            row_counts[check.table] = rows
        score = F.count(F.lit(1)) if check.score is None else check.score
        failures = check.violations.agg(F.coalesce(score, F.lit(0)).cast("bigint").alias("failures"))
        parts.append(_pair(check.name, failures, rows))
    if not parts:
        raise ValueError("quality_report needs at least one rule or check")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    custom = [c for c in (*rules, *checks)
              if c.warn_above is not None or c.error_above is not None]
    if not custom:
        return report.select(
            "check_name", F.col("failures").cast("bigint").alias("failures"),
            status_of(F.col("failures"), F.col("__rows"), warn_share).alias("status"))
    names = [c.name for c in custom]
    graded = report.where(~F.col("check_name").isin(names)).select(
        "check_name", F.col("failures").cast("bigint").alias("failures"),
        status_of(F.col("failures"), F.col("__rows"), warn_share).alias("status"))
    for c in custom:
        graded = graded.unionByName(_graded(report, c, warn_share))
    return graded


def store_violations(tables: Mapping[str, DataFrame], rules: Sequence[RowRule],
                     checks: Sequence[ScoredCheck], root: str) -> None:
    """Write each check's failing rows to ``<root>/<check_name>`` (Parquet) for inspection.
    Use a fresh ``root`` per run: an existing check folder is refused, never replaced."""
    for rule in rules:
        hit = rule.violation if rule.where is None else (rule.where & rule.violation)
        tables[rule.table].where(F.coalesce(hit, F.lit(False))).write.mode(
            "errorifexists").parquet(f"{root.rstrip('/')}/{rule.name}")
    for check in checks:
        check.violations.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{check.name}")


def _pair(name: str, failures: DataFrame, rows: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side without a join: union them, then take the max."""
    a = failures.select(F.col("failures").cast("bigint").alias("failures"),
                        F.lit(None).cast("bigint").alias("__rows"))
    b = rows.select(F.lit(None).cast("bigint").alias("failures"),
                    F.col("__rows").cast("bigint").alias("__rows"))
    return a.unionByName(b).agg(F.max("failures").alias("failures"),
                                F.max("__rows").alias("__rows")).select(
        F.lit(name).alias("check_name"), "failures", "__rows")
