"""Column expressions used by the operators and jobs."""

from plinth.functions.random import row_hash, standard_normal, uniform_open
from plinth.functions.text import (
    city_of,
    empty_to_null,
    is_blank,
    is_decimal_text,
    is_flag_text,
    is_integer_text,
    split_at_last_tab,
    split_csv_fields,
    strip_final_cr,
    strip_tab_suffix,
    unquote_field,
)
from plinth.functions.units import (
    bool_to_int,
    convert_area,
    convert_price_analysis,
    convert_price_cleaning,
    flag_to_bool,
    nan_to_null,
)

__all__ = [
    "bool_to_int", "city_of", "convert_area", "convert_price_analysis", "convert_price_cleaning",
    "empty_to_null", "flag_to_bool", "is_blank", "is_decimal_text", "is_flag_text",
    "is_integer_text", "nan_to_null", "row_hash", "split_at_last_tab", "split_csv_fields",
    "standard_normal", "strip_final_cr", "strip_tab_suffix", "uniform_open", "unquote_field",
]
