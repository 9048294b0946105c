"""Text helpers: file-safe names and line tokenising."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from leadsift.functions.potency import col_of


@pandas_udf(StringType())
def nfkd_ascii(s: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with the non-ASCII characters dropped.

    Spark has no Unicode normalisation function, so this one step runs as a
    vectorised (Arrow-batched) pandas UDF; everything around it is built in.
    """
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    )


def file_safe_stem(c: str | Column) -> Column:
    """NFKD to ASCII, runs outside [A-Za-z0-9_.-] to '_', strip '._-' at both ends, empty -> 'mol'."""
    s = F.regexp_replace(nfkd_ascii(col_of(c)), r"[^A-Za-z0-9_.\-]+", "_")
    s = F.regexp_replace(s, r"^[._\-]+|[._\-]+$", "")
    return F.when((s.isNull()) | (s == ""), F.lit("mol")).otherwise(s)


def character_runs(c: str | Column, length: int) -> Column:
    """All different runs of ``length`` consecutive characters of a text; a shorter text is its own only run."""
    text = col_of(c)
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def text_fingerprint(c: str | Column, length: int = 3, n_bits: int = 2048) -> Column:
    """Sorted on-bits of a text: each run of characters sets the bit that its hash names.

    The hash is the first 15 hexadecimal digits of the run's MD5, so equal texts have equal bits in any
    engine. Up to 2^60 bits tell practically all runs apart. A null text has no bits.
    """
    hashed = F.transform(character_runs(c, length), lambda run: F.conv(F.substring(F.md5(run), 1, 15), 16, 10).cast("bigint"))
    bits = F.array_sort(F.array_distinct(F.transform(hashed, lambda h: F.pmod(h, F.lit(n_bits)))))
    return F.when(col_of(c).isNull(), F.array().cast("array<bigint>")).otherwise(bits)
