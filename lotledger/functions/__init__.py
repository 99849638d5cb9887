"""Scalar column functions: name matching, labels, dates, ratios and projection."""

from lotledger.functions.predicates import (
    band_name,
    is_fiduciary_excluded,
    is_kept_party,
    keyword_mask,
    majority_label,
    matches_any,
    matches_none,
    misses_any,
    neighborhood,
    owner_type,
    pattern_match,
    ratio,
    sale_timestamp,
    sale_year,
    trim_text,
)
from lotledger.functions.projection import lcc_x_y

__all__ = [
    "band_name",
    "is_fiduciary_excluded",
    "is_kept_party",
    "keyword_mask",
    "lcc_x_y",
    "majority_label",
    "matches_any",
    "matches_none",
    "misses_any",
    "neighborhood",
    "owner_type",
    "pattern_match",
    "ratio",
    "sale_timestamp",
    "sale_year",
    "trim_text",
]
