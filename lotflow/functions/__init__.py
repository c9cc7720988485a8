"""Column expressions shared by every operator (cleaning, parsing, grading)."""

from lotflow.functions.columns import (
    SHELF_LIFE_RULES,
    city_key,
    clean_key,
    constrain_order,
    days_between,
    display_date,
    parse_date,
    quantity_is_junk,
    quantity_text,
    season,
    shelf_life_match,
    shelf_status,
    stage_label,
    to_quantity,
    trim_blanks,
)
