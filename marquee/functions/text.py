"""Column expressions for cleaning text and numbers in requests and tables.

The request forms send loosely typed values: numbers as JSON numbers or as
text such as "12abc" or "131 min". These helpers turn them into typed
columns with lenient rules (a JSON number truncates toward zero, text gives
its leading integer), entirely as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text fields: space, tab, line feed,
# carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

_LEADING_INT = r"^[+-]?[0-9]+"
_LEADING_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim space, tab, LF, CR, NUL and VT from both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after trimming."""
    t = clean_text(c)
    return t.isNull() | (t == F.lit(""))


def blank_or_zero(c: Column | str) -> Column:
    """True for null, blank, or the text "0" once trimmed."""
    t = clean_text(c)
    return t.isNull() | (t == F.lit("")) | (t == F.lit("0"))


def number_text(value: Column) -> Column:
    """A JSON value as text, with numbers written out: 1e3 gives "1000.000000", the text "1e3" stays as it is.

    A number too large to be written out gives one that no column can hold.
    """
    with_exponent = F.schema_of_variant(value) == "DOUBLE"
    written = F.try_variant_get(value, "$", "decimal(38,6)").cast("string")
    return F.when(with_exponent, F.coalesce(written, F.lit("9" * 39))).otherwise(F.try_variant_get(value, "$", "string"))


def lenient_int(raw: Column | str, default: int | None = 0) -> Column:
    """Integer value of a loosely typed request field, as bigint.

    A JSON number (see `number_text`) truncates toward zero: 3.9 gives 3, 1e3
    gives 1000. Text gives its leading integer with an optional sign ("12abc"
    gives 12, "1e3" gives 1); text without one, a missing field and an integer
    out of range give `default`.
    """
    value = F.regexp_extract(col_of(raw), _LEADING_INT, 0).try_cast("bigint")
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def lenient_decimal(raw: Column | str, scale_type: str = "decimal(12,2)") -> Column:
    """Decimal value of a loosely typed field: its leading decimal number, else 0; null if it doesn't fit the type."""
    lead = F.regexp_extract(col_of(raw), _LEADING_DECIMAL, 0)
    value = F.when(lead != "", lead.try_cast("decimal(38,10)")).otherwise(F.lit(0).cast("decimal(38,10)"))
    return value.try_cast(scale_type)


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null."""
    t = col_of(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def pad_start_time(c: Column | str) -> Column:
    """Stored form of a start time: `HH:mm` becomes `HH:mm:00`; others unchanged."""
    t = col_of(c)
    return F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)


def like_pattern(q: str) -> str:
    """SQL LIKE pattern `%q%` for a search text whose `%` and `_` stay wildcards.

    A backslash escapes the next `%`, `_` or backslash; any other backslash
    is dropped, so a stray one can never make the pattern invalid.
    """
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q) and q[i + 1] in "%_\\":
                out.append("\\" + q[i + 1])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
