"""Text rules used by the cleaning jobs.

Matching rules ignore case (a label such as 'crypto currency' is the same label as 'Crypto'),
while grouping, joining and sorting stay binary so that the surviving spelling is deterministic.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tableprep.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _quote_replacement(text: str) -> str:
    """A Java regex replacement inserting ``text`` literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming spaces; NULL for NULL."""
    return F.trim(_col(c)) == F.lit("")


def is_missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """Never-NULL test for a missing value.

    Text is missing when NULL or blank. A number is missing when NULL or 0, because the
    cleaning rules treat a zero headcount like an empty field. Other types: NULL only.
    """
    col = _col(c)
    if data_type is None or isinstance(data_type, StringType):
        return col.isNull() | (F.trim(col) == F.lit(""))
    if data_type.typeName() in {"integer", "long", "short", "byte", "double", "float", "decimal"}:
        return col.isNull() | (col == F.lit(0))
    return col.isNull()


def replace_ci(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old``, in any letter case, by ``new``; NULL stays NULL."""
    return F.regexp_replace(_col(c), F.lit("(?iu)" + _quote_regex(old)), F.lit(_quote_replacement(new)))


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """True when the text starts with ``prefix`` in any letter case; NULL for NULL."""
    return _col(c).rlike("(?iu)^" + _quote_regex(prefix))


def contains_ci(c: Column | str, token: str) -> Column:
    """Never-NULL substring test ignoring case: NULL or blank text gives false."""
    return F.coalesce(F.lower(_col(c)).contains(token.lower()), F.lit(False))


def fold_spacing_case(c: Column | str) -> Column:
    """Lower-case, drop surrounding white space and collapse inner white-space runs to one space."""
    collapsed = F.regexp_replace(F.lower(_col(c)), F.lit("(?U)\\s+"), F.lit(" "))
    return F.regexp_replace(collapsed, F.lit("^ | $"), F.lit(""))


def _fold_text(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


@F.pandas_udf(StringType())
def _fold_accents_batch(values: pd.Series) -> pd.Series:
    return values.map(_fold_text)


def fold_accents_spacing_case(c: Column | str) -> Column:
    """Unicode NFKD with combining marks removed, lower-cased, white space trimmed and collapsed.

    'Dusseldorf', 'Düsseldorf' and its decomposed spelling all fold to 'dusseldorf'. Spark has
    no Unicode normalisation function, so this runs as an Arrow-batched pandas function; apply
    it to distinct values (after an aggregate), not to every row.
    """
    return _fold_accents_batch(_col(c))
