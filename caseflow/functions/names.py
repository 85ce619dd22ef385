"""Name folding keys for comparisons that ignore case, accents or spacing.

Spark has no Unicode normalisation function, so these are vectorised pandas
UDFs. Callers apply them to the distinct names of a column, never to every
feed row, which keeps the Python work proportional to the name dictionary.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def accent_fold(value: str) -> str:
    """The accent- and case-insensitive key of one name (see :func:`fold_accents_key`)."""
    decomposed = unicodedata.normalize("NFD", value.rstrip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


def _variant_fold(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def fold_accents_key(names: pd.Series) -> pd.Series:
    """Key under which a case- and accent-insensitive database compares names.

    Trailing spaces removed, decomposed to NFD, combining marks dropped and
    lower-cased: 'VALDORIA', 'Valdoria ' and 'valdoria' share one key.
    """
    return names.map(lambda v: None if v is None else accent_fold(v))


@F.pandas_udf(T.StringType())
def variant_key(names: pd.Series) -> pd.Series:
    """Key of names that differ only by case, outer white space or composition.

    NFC form, white space trimmed at both ends, lower-cased.
    """
    return names.map(lambda v: None if v is None else _variant_fold(v))
