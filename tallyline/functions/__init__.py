"""Column expressions: the per-cell rules shared by every job.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from tallyline.functions.cells import (
    clear_marker,
    composite_key,
    is_null_cell,
    null_cell,
    strip_tabs,
)
from tallyline.functions.parse import (
    parse_count,
    parse_double,
    parse_money,
    parse_time,
    valid_count,
    valid_money,
    valid_number,
    valid_time,
)
from tallyline.functions.paths import download_time, shop_from_dir

__all__ = [
    "clear_marker", "composite_key", "is_null_cell", "null_cell", "strip_tabs",
    "parse_count", "parse_double", "parse_money", "parse_time",
    "valid_count", "valid_money", "valid_number", "valid_time",
    "download_time", "shop_from_dir",
]
