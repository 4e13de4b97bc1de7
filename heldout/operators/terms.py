"""Comma-separated term lines: fields, normalised terms and document lines.

A line is split at commas like Java's ``String.split(",")``: trailing empty
fields are dropped, leading and inner ones kept. A term is a field
upper-cased by the full Unicode mapping (``ß`` becomes ``SS``) and stripped of
code points 0-32 at both ends; inner spaces stay and the empty term counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions.text import normalize_term, split_fields


def explode_fields(lines: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw field: (id_col, pos, field, *keep); nothing is normalised."""
    return lines.select(
        id_col, *keep, F.posexplode(split_fields(F.col("value"), ",")).alias("pos", "field")
    ).select(id_col, F.col("pos").cast("int"), "field", *keep)


def normalized_terms(lines: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per field with its term: (id_col, pos, term, *keep)."""
    return explode_fields(lines, id_col, keep).select(id_col, "pos", normalize_term(F.col("field")).alias("term"), *keep)


def count_terms(terms: DataFrame, *by: str) -> DataFrame:
    """Occurrences per term (and per ``by`` columns): (*by, term, n), partially aggregated."""
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


def document_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line_no, value): each text split at newlines.

    Empty pieces between newlines are lines; the empty piece after a final
    newline is not. Null text gives no lines and empty text one empty line.
    """
    text = F.col(text_col)
    pieces = F.split(text, "\n", -1)
    trimmed = F.when(text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return documents.where(text.isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(trimmed).alias("line_no", "value")
    ).select("doc_id", F.col("line_no").cast("int"), "value")
