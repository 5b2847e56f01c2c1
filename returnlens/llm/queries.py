"""The corpus operators applied to the tables of a folder, with digests of their results.

Every function takes a session and the folder that holds documents, labels, benchmark and embeddings as parquet.
Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.contamination import mark_leaks
from returnlens.llm.copies import mark_copies
from returnlens.llm.fingerprints import group_near_copies
from returnlens.llm.language import add_language, fit_languages
from returnlens.llm.licenses import scan_licenses
from returnlens.llm.minhash import group_similar_texts
from returnlens.llm.negatives import mine_negatives
from returnlens.llm.packing import cut_pieces, pack_pieces
from returnlens.llm.quality import add_quality, fit_quality
from returnlens.llm.secrets import KNOWN_FORMS, find_secrets
from returnlens.llm.sharding import shard_rows
from returnlens.llm.token_files import read_token_files, write_token_files
from returnlens.llm.tokens import read_tokenizer
from returnlens.llm.vectors import is_whole
from returnlens.llm.whitening import identity_error, whiten
from returnlens.session import run_folder, stored
from returnlens.sources.tables import table_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(key: str, folds: int) -> Column:
    """Which of so many folds a row is in, by the CRC-32 of its key as text; rows without key in 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of credentials of each known form, a digest of their places, and the
    places of these and of random-looking tokens."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN_FORMS))
    return found.select("doc_id", *[count(kind) for kind, *_ in KNOWN_FORMS], F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the predicted language and its probability; a third of the documents is held
    out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 3) != 1))
    return add_language(docs.drop("lang"), model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents, with the matched share and its place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.inline("licenses"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in a training sequence of at most 2,048 tokens."""
    return pack_table(read_table(spark, tables_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    pieces = cut_pieces(docs, tokenizer(WORD_TOKENIZER))
    return pack_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with these items and the share held of each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.where("leaks is not null").select("doc_id", F.col("leaks.item_id").alias("item_ids"), "leaks")


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the one of its exact copies that stays, the one with the largest id."""
    copies = mark_copies(read_table(spark, tables_dir, "documents"), keep="max", carry=["doc_id"])
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer(BYTE_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its shard out of eight and its slot there, after a reproducible shuffle that
    keeps the shards' row counts at most one apart."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    return shard_rows(docs, 8, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint over three-word shingles and the smallest id among the documents
    linked to it by fingerprints at most two bits apart."""
    groups = group_near_copies(read_table(spark, tables_dir, "documents"), shingle=3, threshold=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the probability that it is of good quality; a quarter of the documents is held
    out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(fold("doc_id", 4) != 2)
    scored = add_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted")
    )


def find_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its four-word shingles and the smallest id among the documents
    that a chain of texts sharing 80 % of their shingles leads to."""
    grouped = group_similar_texts(read_table(spark, tables_dir, "documents"), shingle=4, percent=80)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def fixed_point(vector: str, factor: int, offset: int = 0) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long") + offset)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and principal component, up to 32 of them, the whitened value, with the share of
    variance that the component explains and the error left in the whitened covariance."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_whole(F.col("embedding")))
    whitened, model = whiten(vectors.select("vec_id", fixed_point("embedding", 64, 1_000_000).alias("x")), "x", components=32)
    rows = stored(whitened.drop("x"), "whitened")
    explained = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )


def find_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and each of its five best positives. The labels
    of every seventh row are moved on by one, as a share of wrongly labelled rows."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_whole(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), fixed_point("embedding", 256).alias("embedding"))
    return mine_negatives(rows, F.col("vec_id") % 100 == 0, positives=5, negatives=10, low=30, high=90)
