"""Column expressions used by the linking jobs, all native Spark functions."""

from deedlink.functions.casting import (
    parse_area,
    parse_area_or_zero,
    price_number,
    transfer_date,
    whole_price,
)
from deedlink.functions.codes import (
    decode,
    decode_duration,
    decode_old_new,
    decode_property_type,
)
from deedlink.functions.quoted import is_well_formed, malformed_reason, quoted_fields
from deedlink.functions.text import (
    address_key,
    address_numbers,
    archive_year,
    clean_label,
    compact_postcode,
    dataset_family,
    dataset_year,
    file_stem,
    path_segment,
    postcode_district,
    strip_key_chars,
    top_folder,
    trim_white,
)

__all__ = [
    "address_key", "address_numbers", "archive_year", "clean_label", "compact_postcode",
    "dataset_family", "dataset_year", "decode", "decode_duration", "decode_old_new", "decode_property_type",
    "file_stem", "is_well_formed", "malformed_reason", "parse_area",
    "parse_area_or_zero", "path_segment", "postcode_district", "price_number",
    "quoted_fields", "strip_key_chars", "top_folder", "transfer_date", "trim_white",
    "whole_price",
]
