"""Normalization of store and product names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip its accents and collapse whitespace.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct names.
    """

    def normalize_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return " ".join(unaccented.split())

    @F.pandas_udf("string")
    def normalize_names_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize_text, na_action="ignore")

    return normalize_names_udf(name)
