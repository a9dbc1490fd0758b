"""Text standardization for names, dimension values and categories.

White space means spaces, tabs, line breaks and form feeds.  Values are trimmed,
inner runs collapse to one space, and blank values become NULL, so that case and
white-space variants of one value group together.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_WS_RUN = r"\s+"
_EDGE_WS = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c) -> Column:
    """Trim and collapse inner white-space runs to one space; blank becomes NULL."""
    v = F.regexp_replace(F.regexp_replace(_col(c), _EDGE_WS, ""), _WS_RUN, " ")
    return F.nullif(v, F.lit(""))


def dimension(c) -> Column:
    """A dimension value (channel, state, category): squished and upper-cased."""
    return F.upper(squish(c))


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC normalization (composed accents).

    Spark SQL has no built-in normalizer, so this one step runs as an
    Arrow-batched pandas UDF; ASCII values, nearly all of them, skip it.
    """
    col = _col(c)
    return F.when(col.rlike(r"[^\x00-\x7f]"), _nfc(col)).otherwise(col)


def person_name(c) -> Column:
    """A person's name: squished and NFC-normalized, case kept."""
    return squish(nfc(c))
