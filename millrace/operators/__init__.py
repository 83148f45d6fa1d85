"""DataFrame -> DataFrame operators; compose them with ``DataFrame.transform``."""
from .enrich import (with_age_months, with_bucket, with_distance, with_load_time,
                     with_safe_difference, with_safe_ratio, with_safe_sum, with_set_metrics,
                     with_surrogate_key, with_url_host, with_url_parameter, with_url_path)
from .intervals import covered_length, longest_runs, sessions
from .ordered import (as_of_join, number_bucket, sort_key, time_bucket, with_next,
                      with_previous, with_running_max_before)
from .rows import attach_scalar, column_values, deduplicate, order_rows, top_values
from .union import union_tables

__all__ = [
    "as_of_join", "attach_scalar", "column_values", "covered_length",
    "deduplicate", "longest_runs", "number_bucket", "order_rows",
     "sessions", "sort_key", "time_bucket",
    "top_values", "union_tables", "with_age_months", "with_bucket", "with_distance",
    "with_load_time", "with_next", "with_previous", "with_running_max_before",
    "with_safe_difference", "with_safe_ratio", "with_safe_sum", "with_set_metrics",
    "with_surrogate_key", "with_url_host", "with_url_parameter", "with_url_path",
]
