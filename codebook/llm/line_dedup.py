"""Removes lines that many documents share, with DataFrame operations only.

Hashes of normalised lines are range-partitioned together with the document, so
one line that a third of all documents hold spreads over many partitions.  A
sort by document and position then streams the first occurrence in each
document.  These are counted per line with partial sums.  The result is a
compressed bitmap per document that tells which lines stay, not the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codebook.llm.tables import staged, text_key

BLANKS = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def ascii_lower(text: Column) -> Column:
    """A text with A-Z in lower case and all else as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_key(line: Column) -> Column:
    """What two equal lines share: the line without blanks at its ends, A-Z in lower case."""
    return F.btrim(ascii_lower(line), F.lit(BLANKS))


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Per document that loses lines: doc_id, text_key and ``keep``, a sparse bitmap of the lines that stay.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` documents (distinct ids; all null ids together
    count as one document, below every other) stays only in the document with
    the largest id.  ``keep`` maps a block number to 64 bits, lowest bit first;
    blocks without a lost line are left out.  Rows that repeat an id and text
    share one bitmap.
    """
    # Hashes are stored once: finding the ranges reads them, and so does the join, which Spark can split at a hot line.
    lines = (documents.select("doc_id", text_key().alias("text_key"), F.posexplode(split_lines(F.col("text"))))
             .select("doc_id", "text_key", "pos", line_key(F.col("col")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("second"), "key").alias("check"),
                     "doc_id", "text_key", "pos").transform(staged, "line-hashes"))
    in_document = Window.partitionBy("hash", "check", "doc_id").orderBy("text_key", "pos")
    shared = (lines.repartitionByRange("hash", "check", "doc_id").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
              .groupBy("hash", "check").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
              .where(F.col("holders") >= min_documents).transform(staged, "shared-lines"))
    lost = lines.join(shared, ["hash", "check"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    blocks = (lost.groupBy("doc_id", "text_key", F.expr("pos div 64").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("lost")))
    return (blocks.groupBy("doc_id", "text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("lost")))).alias("keep")))


def drop_shared_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Every document with its other columns as they were, ``text`` without the lines it loses, and line counts.

    Adds the struct ``lines`` (n_lines, n_dropped), or replaces a column of that
    name.  Repeated rows stay repeated.  A null text stays null; a text that
    loses all lines becomes empty.
    """
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "keep")
    rows = documents.select(F.struct("*").alias("row"), text_key().alias("row_key"))
    joined = rows.join(bitmaps, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")), "left")
    lines = split_lines(F.col("row.text"))

    def stays(_: Column, position: Column) -> Column:
        block = F.coalesce(F.element_at("keep", F.floor(position / 64)), F.lit(-1).cast("long"))
        return F.getbit(block, position % 64) == 1

    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    dropped = F.aggregate(F.map_values("keep"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(F.bitwise_not(b)))
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"),
                      F.coalesce(dropped, F.lit(0).cast("long")).alias("n_dropped"))
    return joined.select("row", text.alias("kept"), counts.alias("counts")).select(
        *(F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c)
          for c in documents.columns if c != "lines"), F.col("counts").alias("lines"))
