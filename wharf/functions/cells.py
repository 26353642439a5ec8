"""Column expressions that clean raw CSV cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The very end of a cell; ``$`` would also match before a last line break.
END = r"(?![\s\S])"
# An optional minus sign then ASCII digits: the shape of a BIGINT cell.
SIGNED_DIGITS = r"^-?[0-9]+" + END
# An optional sign of either kind then digits, as type inference accepts it.
ANY_SIGN_DIGITS = r"^[+-]?[0-9]+" + END
# A decimal or exponent literal: no spaces, no NaN or Infinity, no type suffix.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + END

# The three ways a sales date is written, with the shape each must have.
DATE_FORMATS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + END),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}" + END),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}" + END),
]


def col_of(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The cell trimmed of spaces; an empty result becomes null."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def unquote(c: Column | str) -> Column:
    """Remove one enclosing pair of single quotes: ``'12'`` becomes ``12``.

    Apostrophes inside a value are kept, so ``O'Neil`` is unchanged.
    """
    c = col_of(c)
    return F.when(c.startswith("'"), F.regexp_replace(c, r"(?s)^'(.*)'" + END, "$1")).otherwise(c)


def is_quoted(c: Column | str) -> Column:
    return col_of(c).rlike(r"(?s)^'.*'" + END)


def strict_bigint(c: Column | str, pattern: str = SIGNED_DIGITS) -> Column:
    """Digits (with an optional sign) that fit 64 bits as bigint, else null.

    ``try_cast`` alone would accept spaces and truncate nothing, but it returns
    null on overflow; the regex guard rejects fractions, ``N/A`` and the like.
    """
    c = col_of(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def clean_id(c: Column | str) -> Column:
    """A key cell as bigint: trimmed, one pair of single quotes removed."""
    return strict_bigint(unquote(blank_to_null(c)))


def is_bigint_text(c: Column | str) -> Column:
    """True when the cell is an optional sign and digits that fit 64 bits."""
    c = col_of(c)
    return c.rlike(ANY_SIGN_DIGITS) & c.try_cast("bigint").isNotNull()


def is_number_text(c: Column | str) -> Column:
    """True when the cell is a decimal or exponent number (finite double)."""
    c = col_of(c)
    d = c.try_cast("double")
    return c.rlike(DECIMAL_NUMBER) & d.isNotNull() & (F.abs(d) != F.lit(float("inf")))


def strict_double(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_date_as(c: Column | str, fmt: str) -> Column:
    """A real date written in one format, else null (never guessed per row)."""
    c = col_of(c)
    for known, shape in DATE_FORMATS:
        if known == fmt:
            if "HH" in fmt:
                return F.when(c.rlike(shape), F.to_date(F.try_to_timestamp(c, F.lit(fmt))))
            return F.when(c.rlike(shape), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def sales_date(c: Column | str) -> Column:
    """A real date in any of the three accepted sales formats; time parts dropped."""
    return F.coalesce(*[parse_date_as(c, fmt) for fmt, _ in DATE_FORMATS])


def date_format_of(c: Column | str) -> Column:
    """Which accepted format a trimmed cell is written in: the format, 'null' or 'invalid'."""
    t = blank_to_null(c)
    out = F.when(t.isNull(), F.lit("null"))
    for fmt, _ in DATE_FORMATS:
        out = out.when(parse_date_as(t, fmt).isNotNull(), F.lit(fmt))
    return out.otherwise(F.lit("invalid"))
