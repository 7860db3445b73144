"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes each result to the shared folder and hands it to the next stage.  All but
the last return the columns of the documents they were given, whatever these are
called.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codebook.llm import decontamination, jobs, line_dedup, packing, quality, simhash
from codebook.llm.tables import staged, table, text_key


def set_aside(docs: DataFrame) -> DataFrame:
    """Id and text of every document, and its other columns in a struct ``others``, so that no name clashes with an operator's."""
    # A struct needs a field even if there is no other column; no other column is called doc_id.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(None).cast("boolean").alias("doc_id")).alias("others"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject: null, empty and very short texts among them."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return restored(quality.judge(set_aside(docs), model).where("quality.kept"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many documents share, and documents that consist of such lines only.  A null text stays."""
    return restored(line_dedup.drop_shared_lines(set_aside(docs)).where("lines.n_dropped < lines.n_lines"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; one without an id only if all lack one.

    Documents that share an id, or have none, are told apart by their texts.  Texts without words are near duplicates.
    """
    keyed = set_aside(docs).withColumn("text_key", text_key())
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = (simhash.near_duplicates(keyed.select(row.alias("doc_id"), "text"))
             .select(F.col("component_id.doc_id").alias("first"), F.col("component_id.text_key").alias("first_key")).distinct())
    kept = keyed.join(first, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("text_key") == F.col("first_key")), "left_semi")
    return restored(kept.dropDuplicates(["doc_id", "text_key"]), docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold passages of the benchmark.  A null text holds none."""
    return restored(decontamination.without_contaminated(set_aside(docs), table(spark, tables_dir, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the remaining documents into pieces and packs them into training sequences."""
    return packing.pack(docs, jobs.read_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-").lower())
    return docs
