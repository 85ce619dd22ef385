"""Column expressions: predicates, labels, date arithmetic and name folding."""

from caseflow.functions.bands import severity_band
from caseflow.functions.dates import day_start, http_date_epoch, utc_day
from caseflow.functions.names import fold_accents_key, variant_key
from caseflow.functions.places import (
    clean_report,
    fill_coordinates,
    is_part_row,
    is_world_row,
    region_label,
)

__all__ = [
    "clean_report",
    "day_start",
    "fill_coordinates",
    "fold_accents_key",
    "http_date_epoch",
    "is_part_row",
    "is_world_row",
    "region_label",
    "severity_band",
    "utc_day",
    "variant_key",
]
