"""Text expressions: trimming, joining, splitting, matching keys."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Unicode white space at either end (Spark's trim removes only spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: str | Column) -> Column:
    """Remove white space of any kind at both ends."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def squash_space(col: str | Column) -> Column:
    """Trim and turn inner runs of white space into one space."""
    return strip_text(F.regexp_replace(_c(col), r"(?U)\s+", " "))


def blank_to_null(col: str | Column) -> Column:
    """Null for null, '' or white space only; the trimmed text otherwise."""
    t = strip_text(col)
    return F.when(t != "", t)


def join_present(parts: Sequence[str | Column], sep: str = ", ") -> Column:
    """Join the parts that are neither null nor blank; null when none are."""
    cleaned = [blank_to_null(p) for p in parts]
    joined = F.concat_ws(sep, *cleaned)
    return F.when(joined != "", joined)


def join_levels(parts: Sequence[str | Column], sep: str = " > ", skip_repeat: bool = False) -> Column:
    """Join hierarchy levels; with ``skip_repeat`` a level equal to the one
    before it is left out (``Culture`` and ``Culture`` give ``Culture``)."""
    cleaned = [blank_to_null(p) for p in parts]
    if skip_repeat and len(cleaned) > 1:
        kept = [cleaned[0]]
        for prev, cur in zip(cleaned, cleaned[1:]):
            kept.append(F.when(~F.equal_null(prev, cur), cur))
        cleaned = kept
    joined = F.concat_ws(sep, *cleaned)
    return F.when(joined != "", joined)


def normalise_key(value: str | None) -> str | None:
    """NFKC, trimmed, inner white space made one space, lower-cased; None for
    null or empty.  Accents composed or decomposed, case and spacing then
    give the same key."""
    if value is None:
        return None
    key = " ".join(unicodedata.normalize("NFKC", value).split()).lower()
    return key or None


@pandas_udf(T.StringType())
def _nfkc_key(values: pd.Series) -> pd.Series:
    return values.map(normalise_key, na_action="ignore")


def matching_key(col: str | Column) -> Column:
    """Matching key of a name (see ``normalise_key``), computed in Arrow
    batches because Spark has no Unicode normalisation."""
    return _nfkc_key(_c(col))
