"""Small helpers for passing tables through operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def beside(df: DataFrame, text_column: str) -> Column:
    """All columns but the text as one struct named `document`, so that what an operator
    adds can never clash with what the table already has."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns if c != text_column]).alias("document")


def unpacked(df: DataFrame, columns: list[str], text_column: str) -> DataFrame:
    """The named columns again, the text taken from `text` and the rest from `document`."""
    return df.select(
        *[
            F.col("text").alias(c) if c == text_column else F.col("document")[c].alias(c)
            for c in columns
        ]
    )
