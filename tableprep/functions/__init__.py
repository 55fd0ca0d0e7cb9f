"""Column -> Column expressions, all built from Spark's own functions (JVM side, codegen)."""

from tableprep.functions.bins import bin_ranges
from tableprep.functions.formats import (
    format_count, format_currency, format_percent, month_name, round_half_away,
)
from tableprep.functions.text import (
    contains_ci, fold_spacing_case, is_blank, is_missing, replace_ci, starts_with_ci, trim_spaces,
)
from tableprep.functions.timeofday import format_hhmm, hour_bin, parse_time_of_day

__all__ = [
    "bin_ranges", "contains_ci", "fold_spacing_case", "format_count", "format_currency",
    "format_hhmm", "format_percent", "hour_bin", "is_blank", "is_missing", "month_name",
    "parse_time_of_day", "replace_ci", "round_half_away", "starts_with_ci", "trim_spaces",
]
