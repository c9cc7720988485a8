"""Scalar column expressions.

All of these are native Spark expressions, so they stay inside whole-stage codegen and run
on every row of every table without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends: keys and names lose only spaces and tabs (inner spacing
# and case stay); quantities lose any white space (space, tab, newline, VT, FF, CR).
_BLANKS = " \t"
_WHITE = " \t\n\x0b\f\r"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DMY_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_DMY_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Shelf life in days by product keyword, in the order the business lists them.
# The longest keyword found in the product text wins; equal lengths go to the earlier entry.
SHELF_LIFE_RULES = [
    ("biscuit", 180),
    ("chocolate", 270),
    ("soap", 730),
    ("toothpaste", 730),
    ("oil", 365),
    ("milk", 2),
    ("cream", 14),
    ("shampoo", 1095),
    ("detergent", 1095),
]
DEFAULT_SHELF_LIFE = 180


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Text with surrounding spaces and tabs removed (Spark's trim leaves tabs)."""
    return F.btrim(_col(c).cast("string"), F.lit(_BLANKS))


def clean_key(c) -> Column:
    """Key or name: trimmed of spaces and tabs, empty becomes null, case kept."""
    t = trim_blanks(c)
    return F.when(t != "", t)


def parse_date(c) -> Column:
    """Day-first `d-m-yyyy` / `d/m/yyyy`, or ISO `yyyy-mm-dd`; anything else is null.

    Each format is tried only on text of its exact shape, so a year can never be read as a
    day, and impossible days such as 31-02-2024 become null instead of raising.
    """
    t = trim_blanks(c)
    return F.coalesce(
        F.when(t.rlike(_DMY_DASH), F.try_to_date(t, "d-M-yyyy")),
        F.when(t.rlike(_DMY_SLASH), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd")),
    )


def quantity_text(c) -> Column:
    """Raw quantity text with surrounding white space removed."""
    return F.btrim(_col(c).cast("string"), F.lit(_WHITE))


def _quantity_missing(t: Column) -> Column:
    return t.isNull() | (t == "") | (F.lower(t) == "nan")


def to_quantity(c) -> Column:
    """Quantity: null/empty/`nan` -> null, a plain decimal -> its value, other text -> 0."""
    t = quantity_text(c)
    return (
        F.when(_quantity_missing(t), F.lit(None).cast("double"))
        .when(t.rlike(_NUMBER), t.try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def quantity_is_junk(c) -> Column:
    """True where the text is present but not a number, so it conforms to 0."""
    t = quantity_text(c)
    return ~_quantity_missing(t) & ~t.rlike(_NUMBER)


def junk_text(c) -> Column:
    """Trimmed text of a quantity that is present but not a number, empty for all others."""
    return F.when(quantity_is_junk(c), quantity_text(c)).otherwise(F.lit(""))


def city_key(c) -> Column:
    """Lower-case ASCII letters only, the join key into the gazetteer."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z]", "")


def stage_label(c) -> Column:
    """`dealer_receipt` -> `Dealer Receipt`."""
    return F.initcap(F.regexp_replace(_col(c), "_", " "))


def days_between(later, earlier, clamp: bool = False) -> Column:
    """Whole days from `earlier` to `later`; optionally floored at 0."""
    d = F.datediff(_col(later), _col(earlier))
    return F.greatest(d, F.lit(0)) if clamp else d


def season(c) -> Column:
    """Oct-Nov Festive, Dec-Jan Winter, Apr-May Summer, otherwise (or unknown) Standard."""
    m = F.month(_col(c))
    return (
        F.when(m.isin(10, 11), "Festive")
        .when(m.isin(12, 1), "Winter")
        .when(m.isin(4, 5), "Summer")
        .otherwise("Standard")
    )


def shelf_status(remaining, total) -> Column:
    """EXPIRED below 0 days left, Critical under 20% of the life, Moderate under 50%."""
    r, t = _col(remaining), _col(total)
    return (
        F.when(r < 0, "EXPIRED")
        .when(r < F.lit(0.2) * t, "Critical")
        .when(r < F.lit(0.5) * t, "Moderate")
        .otherwise("Fresh")
    )


def shelf_life_match(text) -> tuple[Column, Column]:
    """(keyword, days) for lower-cased product text by `SHELF_LIFE_RULES`.

    The rule list stays in business order; the search order (longest first, then list
    order) is derived here, so one `when` chain evaluates it natively.
    """
    t = _col(text)
    ordered = sorted(enumerate(SHELF_LIFE_RULES), key=lambda p: (-len(p[1][0]), p[0]))
    kw = None
    for _, (word, _days) in ordered:
        kw = (F.when(t.contains(word), F.lit(word)) if kw is None
              else kw.when(t.contains(word), F.lit(word)))
    keyword = kw
    days = None
    for word, d in SHELF_LIFE_RULES:
        days = (F.when(keyword == word, F.lit(d)) if days is None
                else days.when(keyword == word, F.lit(d)))
    return keyword, days.otherwise(F.lit(DEFAULT_SHELF_LIFE))


def display_date(c, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(_col(c), pattern)


def constrain_order(q, moq: int = 500, lot: int = 100, cap: int = 20000) -> tuple[Column, Column]:
    """(constrained quantity, message) under a minimum order, lot size and capacity.

    0 < q < moq becomes moq; q > moq rounds up to a lot; then anything over cap is capped.
    """
    q = _col(q).cast("long")
    lifted = (
        F.when((q > 0) & (q < moq), F.lit(moq).cast("long"))
        .when(q > moq, (F.ceil(q / F.lit(lot)) * lot).cast("long"))
        .otherwise(q)
    )
    constrained = F.when(lifted > cap, F.lit(cap).cast("long")).otherwise(lifted)
    message = (
        F.when(lifted > cap, F.lit(f"Capped at Capacity ({cap})"))
        .when((q > 0) & (q < moq), F.lit(f"Rounded to MOQ ({moq})"))
        .otherwise(F.lit("None"))
    )
    return constrained, message
