"""Exact duplicates of texts, found with DataFrame operations only and safe against hot groups.

Texts are equal when they are identical after lower-casing A-Z.  Copies are
merged three times, and every time the whole text is part of the grouping key:

1. each task merges the copies among its own rows before anything is sent;
2. the survivors are merged by (digest, text, salt), so that the copies of one
   very frequent text are spread over ``salts`` tasks;
3. the winners of the salts are merged by (digest, text).

The digest routes rows; whether texts are equal is decided by the texts.  At the end
each document finds its group by the 256-bit digest, so that texts are not sent again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_digest(text: Column) -> Column:
    """A 32-byte digest that is equal for texts equal under :func:`ascii_lower`.

    Reading the UTF-8 bytes as Latin-1 and lower-casing those characters changes
    A-Z and lead bytes of multi-byte characters only.  A changed lead byte still
    shows what it was by the number of bytes that follow, so different texts stay
    different.  This costs a fifth of ``translate``.
    """
    return F.unhex(F.sha2(F.lower(F.decode(text.cast("binary"), "ISO-8859-1")), 256))


def duplicate_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` (largest id), ``group_size``, ``text_sha256``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", fold_digest(text).alias("digest"), ascii_lower(text).alias("body"),
                       (F.spark_partition_id() % salts).alias("salt"))
    salted = (rows.groupBy("digest", "body", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("digest", "body")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("digest", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")))


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  A null
    text counts as empty.  The row with the largest id of a group stays; rows
    repeated with that same id all count as kept.  A null id never wins against
    another id.  An empty table gives an empty result.
    """
    ids = docs.select("doc_id", fold_digest(F.coalesce(F.col("text"), F.lit(""))).alias("digest"))
    return (ids.join(duplicate_groups(docs, salts), "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
