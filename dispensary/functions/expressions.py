"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispensary.schemas import DEFAULT_MINIMUM_STOCK, LINE_MONEY, TOTAL_MONEY


def min_stock() -> Column:
    """A product's minimum stock; an unset minimum means the default of 10."""
    return F.coalesce(F.col("minimum_stock_level"), F.lit(DEFAULT_MINIMUM_STOCK))


def total_money(c: Column) -> Column:
    """A money sum in its reported type."""
    return c.cast(TOTAL_MONEY)


def money_sum(c: Column, zero_when_empty: bool = True) -> Column:
    """SUM in DECIMAL(38,2); NULL terms add nothing, an empty sum is 0 or NULL."""
    s = F.sum(c)
    if zero_when_empty:
        s = F.coalesce(s, F.lit(0))
    return total_money(s)


def trimmed(c: Column) -> Column:
    """A text without the white space, Unicode's included, at its ends."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def label_or(c: Column, placeholder: str) -> Column:
    """The value, or a placeholder when it is NULL or the empty string."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(placeholder)).otherwise(c)


def ymd(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def as_of_date(as_of) -> Column:
    return F.lit(as_of).cast("date")


def literal_contains(field: Column, term: str) -> Column:
    """Case-insensitive literal substring test; NULL fields never match."""
    return F.lower(field).contains(F.lit(term.lower()))


def like_contains_pattern(term: str) -> str:
    """LIKE pattern matching ``term`` anywhere, in the search-box dialect.

    In a term ``%`` stands for any run of characters, ``_`` for any one, and a
    backslash makes the next character literal. A backslash before an ordinary
    character is dropped (the character is literal anyway) and a trailing one
    is taken literally, so every term gives a valid pattern.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_term(term: str | None) -> str | None:
    """The trimmed search term, or None when fewer than two characters remain."""
    if term is None:
        return None
    t = term.strip()
    return t if len(t) >= 2 else None


def ilike_contains(field: Column, pattern: str) -> Column:
    """Unicode case-insensitive LIKE; NULL fields never match."""
    return F.coalesce(F.lower(field).like(pattern.lower()), F.lit(False))


def search_pattern_col(term: Column) -> Column:
    """``like_contains_pattern`` of a term column, lower-cased; NULL when too short.

    The escape rules are applied with a fold over the term's characters, so
    the pattern is built inside the JVM for any number of terms.
    """
    t = trimmed(term)
    chars = F.split(t, "")
    start = F.struct(F.lit("").alias("out"), F.lit(False).alias("esc"))

    def step(acc, c):
        special = c.isin("%", "_", "\\")
        after_escape = F.struct(
            F.concat(acc["out"], F.when(special, F.concat(F.lit("\\"), c)).otherwise(c)).alias("out"),
            F.lit(False).alias("esc"))
        opens = F.struct(acc["out"].alias("out"), F.lit(True).alias("esc"))
        plain = F.struct(F.concat(acc["out"], c).alias("out"), F.lit(False).alias("esc"))
        return F.when(acc["esc"], after_escape).when(c == F.lit("\\"), opens).otherwise(plain)

    def finish(acc):
        return F.when(acc["esc"], F.concat(acc["out"], F.lit("\\\\"))).otherwise(acc["out"])

    body = F.aggregate(chars, start, step, finish)
    return F.when(F.length(t) >= 2, F.lower(F.concat(F.lit("%"), body, F.lit("%"))))
