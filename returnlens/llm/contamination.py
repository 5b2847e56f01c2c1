"""Benchmark decontamination: which short test items stand, whole or nearly so, inside documents.

Containment search by MinHash: an item is indexed under the least hashes of its five-word shingles,
as many as its size class needs for at least one of them to be in every document that holds the
asked share of the item. Documents of any length are looked up by all their shingles, so length
costs no recall. Candidates are then verified by counting the item's shingles, as text, in the
document. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.joins import join_small
from returnlens.session import stored

SHINGLE = 5
MAX_BROADCAST = 500_000  # rows of an index entry or a text key, a few dozen bytes each


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def with_shingles(df: DataFrame, name: str, exact: bool, words: int) -> DataFrame:
    """A row for every run of so many words of the array column _words, as text or as a 64-bit hash."""
    parts = [lambda i, k=k: F.get("_words", i + k) for k in range(words)]
    join = (lambda *w: F.concat_ws(" ", *w)) if exact else F.xxhash64
    places = F.sequence(F.lit(0), F.size("_words") - words)
    shingles = F.transform(places, lambda i: join(*[part(i) for part in parts]))
    return df.where(F.size("_words") >= words).withColumn(name, F.explode(shingles)).drop("_words")


def sketch_size(size: Column, share: float) -> Column:
    """Least hashes kept of an item: one more than the shingles that the largest item of its size
    class (classes grow by half) may lack in a document that still holds the asked share."""
    largest = F.ceil(F.pow(F.lit(1.5), F.ceil(F.log(1.5, size.cast("double")) - 1e-9)))
    return F.least(size, F.floor((1 - share) * largest + 1e-9).cast("int") + 1)


def find_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", share: float = 0.8
) -> DataFrame:
    """text_key (see text_key()) and leaks, an array of (item_id, containment) by item, for every
    distinct text that holds at least the given share of an item's distinct shingles. An item of
    fewer than five words is one shingle, found where these words stand in a row. Items without
    words never match. Items with equal ids are looked for as one, but for those of fewer than five
    words, where one of them is enough."""
    worded = items.select(F.col(item_id).alias("item"), words_of(F.col(item_text)).alias("_words"))
    sized = worded.withColumn("words", F.least(F.size("_words"), F.lit(SHINGLE))).where("words > 0")
    lengths = sorted(row[0] for row in sized.select("words").distinct().collect())  # five at most
    parts = [shared_shingles(docs, sized.where(F.col("words") == n).drop("words"), text_col, share, n) for n in lengths or [SHINGLE]]
    shared = parts[0]
    for part in parts[1:]:
        shared = shared.union(part)
    best = shared.groupBy("text_key", "item").agg(F.max("containment").alias("containment"))
    leak = F.struct(F.col("item").alias(item_id), "containment")
    return best.groupBy("text_key").agg(F.array_sort(F.collect_list(leak)).alias("leaks"))


def shared_shingles(docs: DataFrame, items: DataFrame, text_col: str, share: float, words: int) -> DataFrame:
    """text_key, item and containment where a text holds the given share of an item's shingles of so
    many words. Takes columns item and _words."""
    own = with_shingles(items, "shingle", exact=True, words=words)
    item_shingles = stored(own.distinct().withColumn("size", F.count("*").over(Window.partitionBy("item"))), "items")
    hashed = F.array_sort(F.collect_set(F.xxhash64(*[F.get(F.split("shingle", " "), F.lit(k)) for k in range(words)])))
    sketches = item_shingles.groupBy("item").agg(hashed.alias("hashes"))
    index = sketches.select("item", F.explode(F.slice("hashes", F.lit(1), sketch_size(F.size("hashes"), share))).alias("hash"))
    keyed = docs.select(text_key(F.col(text_col)).alias("text_key"), words_of(F.col(text_col)).alias("_words"))
    looked_up = join_small(with_shingles(keyed, "hash", exact=False, words=words), index.select("hash").distinct(), "hash", max_rows=MAX_BROADCAST)
    candidates = stored(looked_up.select("text_key").distinct(), "candidates")
    texts = join_small(docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("_text")), candidates, "text_key", "left_semi", MAX_BROADCAST)
    found = with_shingles(texts.select("text_key", words_of(F.col("_text")).alias("_words")), "shingle", exact=True, words=words)
    inside = join_small(found, item_shingles, "shingle", max_rows=MAX_BROADCAST)
    shared = inside.distinct().groupBy("text_key", "item", "size").agg(F.count("*").alias("shared"))
    return shared.where(F.col("shared") >= share * F.col("size") - 1e-9).select("text_key", "item", (F.col("shared") / F.col("size")).alias("containment"))


def text_key(text: Column) -> Column:
    """Stands for a whole text: equal texts share it, so copies are searched and joined as one."""
    return F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def mark_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All rows and columns of docs with leaks as found by find_leaks, null in clean documents; a
    column of that name is replaced."""
    leaks = stored(find_leaks(docs, items, text_col, **options).withColumnRenamed("text_key", "_text_key"), "leaks")
    keyed = docs.drop("leaks").withColumn("_text_key", text_key(F.col(text_col)))
    return join_small(keyed, leaks, "_text_key", "left", MAX_BROADCAST).drop("_text_key")
