"""Shared pieces of the text operators: reading documents and splitting text."""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import shared_dir
from postpulse.sources.tables import table_path

CACHED_WORDS = 200_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table as stored, every row and column."""
    return spark.read.parquet(table_path(tables_dir, name))


def plain(text: Column) -> Column:
    """A text column without nulls: null text becomes empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def utf8(text: Column) -> Column:
    """A text column as UTF-8 bytes; null text becomes empty.

    ``bytes.split()`` breaks on exactly the white space 0x20 and 0x09-0x0D and
    ``bytes.lower()`` changes only A-Z, which is how these operators define
    words and lower case.
    """
    return plain(text).cast("binary")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor never repeats the work
    before this point.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


class WordHashes(dict):
    """Hashes of words, each computed once while it stays in memory."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found
