"""Column expressions for splitting, tokenising, hashing and parsing text.

Every helper returns a Spark ``Column`` made of built-in functions, so the work
stays in the JVM and inside whole-stage code generation; nothing here calls
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Code points 0 to 32: the space and the ASCII control characters, the set
# that a term is stripped of at both ends.
SPACE_AND_CONTROL = "".join(chr(c) for c in range(33))

# An optionally signed decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of the non-finite doubles that saved probability files may hold.
NON_FINITE_SPELLINGS = ["NaN", "Infinity", "-Infinity"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first_tab(value) -> Column:
    """The text before the first tab, or the whole text when it has none."""
    return F.substring_index(_col(value), TAB, 1)


def only_tabs(value) -> Column:
    """True for a non-empty text made only of tabs (a record with no fields)."""
    v = _col(value)
    return (F.length(v) > 0) & (F.length(F.rtrim(v, F.lit(TAB))) == 0)


def split_fields(text, delimiter: str) -> Column:
    """Split on a one-character delimiter, dropping trailing empty fields.

    Leading and inner empty fields are kept, an empty text gives one empty
    field and a text made only of delimiters gives no field at all. The
    delimiter must not be a regular-expression metacharacter.
    """
    t = _col(text)
    stripped = F.rtrim(t, F.lit(delimiter))
    return F.when(
        (F.length(t) > 0) & (F.length(stripped) == 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(stripped, delimiter, -1))


def space_tokens(ngram) -> Column:
    """Tokens of an n-gram: split on single spaces, trailing empty tokens dropped."""
    return split_fields(ngram, " ")


def token_count(ngram) -> Column:
    """Number of space tokens, for deciding "at least n tokens" with n >= 2.

    Counts spaces instead of building the token array: once trailing spaces
    are dropped, tokens are one more than the spaces between them.
    """
    r = F.rtrim(_col(ngram))
    return F.length(r) - F.length(F.replace(r, F.lit(" "), F.lit(""))) + 1


def long_ngram_tokens(ngram) -> Column:
    """Tokens of an n-gram already known to have at least two tokens."""
    return F.split(F.rtrim(_col(ngram)), " ", -1)


def first_tokens(ngram, n: int) -> Column:
    """The first ``n`` tokens joined by single spaces.

    Exact for n-grams of at least ``n`` tokens: tokens are separated by single
    spaces, so they are the text before the n-th space.
    """
    return F.substring_index(_col(ngram), " ", n)


def third_token(ngram) -> Column:
    """The third token of an n-gram of at least three tokens."""
    return F.substring_index(first_tokens(ngram, 3), " ", -1)


def sql_string_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal; every character but ASCII letters and digits is escaped."""
    units = text.encode("utf-16-be")
    out = []
    for i in range(0, len(units), 2):
        code = int.from_bytes(units[i:i + 2], "big")
        ch = chr(code)
        out.append(ch if ch.isascii() and ch.isalnum() else f"\\u{code:04x}")
    return "'" + "".join(out) + "'"


def contains_any_token(tokens_sql: str, words: list[str]) -> Column:
    """Whether any element of the array expression ``tokens_sql`` equals one of ``words``.

    The word list is written into one SQL expression, so building the
    predicate costs one call into the JVM however long the list is; the
    optimizer turns the IN list into a hash set.
    """
    if not words:
        return F.lit(False)
    listed = ", ".join(sql_string_literal(w) for w in words)
    return F.expr(f"exists({tokens_sql}, t -> t IN ({listed}))")


def md5_bucket(text, modulus: int) -> Column:
    """First 8 hex digits of md5(UTF-8 text) as an unsigned integer, modulo ``modulus``."""
    head = F.substring(F.md5(_col(text)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def normalize_term(field) -> Column:
    """Upper-case by the full Unicode mapping, then strip code points 0-32 at both ends."""
    return F.btrim(F.upper(_col(field)), F.lit(SPACE_AND_CONTROL))


def bigint_digits(text) -> Column:
    """Value of a non-empty run of ASCII digits that fits BIGINT; null otherwise.

    The pattern check comes first because a plain cast would also accept
    signs and surrounding white space.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def parse_decimal(text) -> Column:
    """A signed decimal with optional exponent, or NaN / Infinity / -Infinity, as DOUBLE."""
    t = _col(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.isin(NON_FINITE_SPELLINGS)
    return F.when(ok, t.try_cast("double"))


def format_12(probability) -> Column:
    """A probability printed with exactly 12 decimals, rounded half up."""
    return F.format_string("%.12f", _col(probability))
