"""Data-quality checks. Each returns its violations (or per-group scores) as a lazy DataFrame."""

from .compare import (check_equal_rowcount, check_fewer_rows, check_orphans,
                      check_tables_equal, check_value_counts)
from .groups import (check_fill_rate, check_freshness, check_has_value, check_not_constant,
                     check_unique_key)
from .report import (RowRule, ScoredCheck, fewer_rows_score, quality_report, rowcount_score,
                     store_violations, tables_equal_score)
from .rows import (check_allowed_values, check_expression, check_forbidden_values,
                   check_not_blank, check_not_null, check_range, expression_violation,
                   range_violation)
from .sequences import check_no_overlap, check_sequence

__all__ = [
    "RowRule", "ScoredCheck", "check_allowed_values", "check_equal_rowcount", "check_expression",
    "check_fewer_rows", "check_fill_rate", "check_forbidden_values", "check_freshness",
    "check_has_value", "check_no_overlap", "check_not_blank", "check_not_constant",
    "check_not_null", "check_orphans", "check_range", "check_sequence", "check_tables_equal",
    "check_unique_key", "check_value_counts", "expression_violation", "quality_report",
    "range_violation", "store_violations", "rowcount_score", "fewer_rows_score",
    "tables_equal_score",
]
