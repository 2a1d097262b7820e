"""Text cleaning as Column expressions: lower-case, keep letters and white space, split."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.functions.porter2 import stem

# Everything that is neither a letter (any script) nor white space.
NON_LETTER = r"[^\p{L}\s]"


def clean_text(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.lower(t), NON_LETTER, "")


def words(text: Column | str) -> Column:
    """Array of the cleaned words of ``text`` (no empty strings)."""
    return F.filter(F.split(clean_text(text), r"\s+"), lambda w: F.length(w) > 0)


@F.pandas_udf(T.StringType())
def stem_words(words_: pd.Series) -> pd.Series:
    """Snowball English stems, computed on Arrow batches."""
    return words_.map(lambda w: None if w is None else stem(w))
