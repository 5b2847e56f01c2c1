"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept and the folder of all tables,
and returns a table that is written and read again before the next one. All but the last return
documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.contamination import mark_leaks
from returnlens.llm.copies import mark_copies
from returnlens.llm.fingerprints import drop_near_copies
from returnlens.llm.language import UNKNOWN, add_language, fit_languages
from returnlens.llm.queries import pack_table, read_table
from returnlens.session import stored


def whole(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its id and text, so that no column an operator adds can
    touch its own."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised: texts without letters, or as likely in another
    language, go."""
    named = add_language(whole(docs), fit_languages(docs))
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of exact copies, the one with the smallest id."""
    return mark_copies(whole(docs), carry=["document"]).where("kept").select("document.*")


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id."""
    return drop_near_copies(docs, shingle=3, threshold=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = mark_leaks(whole(docs), read_table(spark, tables_dir, "benchmark"))
    return marked.where("leaks is null").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in the training sequences."""
    return pack_table(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what the last one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
