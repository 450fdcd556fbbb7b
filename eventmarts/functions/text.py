"""Search-text normalization.

Spark has no Unicode normalization function, so NFKC runs in an
Arrow-batched pandas UDF; it is the only Python on the per-row path.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfkc_fold(s: pd.Series) -> pd.Series:
    # NFKC first (width, compatibility forms, composed accents), then case,
    # then collapse every run of Unicode white space to one space.
    out = s.str.normalize("NFKC").str.lower().str.split().str.join(" ")
    return out.where(s.notna(), None)


def normalize_term(query: Column) -> Column:
    """NFKC, lower-cased, trimmed, inner white space collapsed; '' becomes NULL."""
    term = _nfkc_fold(query)
    return F.when(F.length(term) > 0, term)


def with_terms(df: DataFrame, query_col: str = "search_query", out: str = "term") -> DataFrame:
    """Add the normalized ``out`` term of ``query_col``, dropping rows without one.

    Search texts repeat heavily, so the Python normalization runs once per
    distinct text (a map-side reduced aggregate) and the terms are joined
    back; adaptive execution broadcasts the dictionary when it is small.
    """
    texts = df.select(query_col).where(F.col(query_col).isNotNull()).distinct()
    terms = texts.select(query_col, normalize_term(F.col(query_col)).alias(out)).where(
        F.col(out).isNotNull()
    )
    return df.join(terms, query_col)
