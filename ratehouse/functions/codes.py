"""Column expressions for currency codes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, translate, upper, when

# Code point offset from an ASCII character to its Unicode full-width form.
FULL_WIDTH_OFFSET = 0xFEE0


def normalize_code(code_col: str) -> Column:
    """Remove all whitespace from a code, convert full-width letters and digits to ASCII, and uppercase it."""
    ascii_chars = string.ascii_letters + string.digits
    full_width_chars = "".join(
        chr(ord(character) + FULL_WIDTH_OFFSET) for character in ascii_chars
    )
    return upper(
        translate(
            regexp_replace(code_col, r"[\s\p{Z}]", ""), full_width_chars, ascii_chars
        )
    )


def value_for_code(code: str, value_expr: str) -> Column:
    """Return an aggregate selecting `value_expr` from the group's one row with this `currency_code`, or null if absent."""
    return F.max(when(col("currency_code") == code, expr(value_expr)))
