"""Column-level functions: each returns a ``Column`` and stays inside Spark's code generation."""

from .arithmetic import (EARTH_RADIUS_MILES, KM_PER_MILE, bucket, haversine_distance,
                         safe_difference, safe_ratio, safe_sum)
from .keys import SURROGATE_KEY_NULL, surrogate_key
from .strength import estimated_1rm, set_volume, weight_decimal
from .temporal import (as_of_literal, hour_start, hours_between, micros_since_epoch,
                       micros_between, months_since, ntz_from_micros, ntz_literal, shift,
                       parse_day_first_minutes, parse_event_time, seconds_between, week_start)
from .text import (blank_to_null, decimal_text_to_double, slugify, url_host, url_parameter,
                   url_path)

__all__ = [
    "EARTH_RADIUS_MILES", "KM_PER_MILE", "SURROGATE_KEY_NULL", "as_of_literal",
    "blank_to_null", "bucket", "decimal_text_to_double", "estimated_1rm", "haversine_distance",
    "hour_start", "hours_between", "micros_between", "micros_since_epoch", "shift", "months_since", "ntz_from_micros",
    "ntz_literal", "parse_day_first_minutes", "parse_event_time",
    "safe_difference", "safe_ratio", "safe_sum", "seconds_between", "set_volume", "slugify",
    "surrogate_key", "url_host", "url_parameter", "url_path", "week_start", "weight_decimal",
]
