"""Find documents whose texts are equal but for white space, by naming their blocks.

Each text is cut into blocks of fixed size. Different blocks are sorted and get integers
as names; adjacent names are paired, and the different pairs are sorted and named in turn,
until one name is left for each text. Texts of as many blocks are equal if and only if
their names are, as every name stands for one content.

Blocks are looked up by a 64-bit hash. All blocks that share a hash are compared first,
and where they differ, their rank among each other goes into the name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import numbered_rows, stored, stored_result

BLOCK_CHARACTERS = 8192
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda x, space: F.replace(x, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _named(pairs: DataFrame) -> DataFrame:
    """``pairs`` with an integer for each different pair (a, b), in the order of the pairs."""
    names = pairs.select("a", "b").distinct().orderBy("a", "b").withColumn("name", F.monotonically_increasing_id())
    return stored(pairs.join(stored(names), ["a", "b"]).drop("a", "b"))


def name_texts(rows: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """For (row, text, …): the same without the text, with n_blocks and name. Equal pairs of these mean equal texts."""
    kept = [c for c in rows.columns if c != "text"]
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_characters}}}"), F.lit(0))
    rows = rows.withColumn("blocks", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks))
    rows = rows.select(*kept, F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("i", "block"))
    rows = stored(rows.withColumn("a", F.xxhash64("block")))  # so texts are cut and hashed once

    contents = rows.select("a", "block").distinct()
    shared = stored(contents.groupBy("a").count().where("count > 1").select("a"))  # as a rule none
    if shared.isEmpty():
        pairs = rows.drop("block").withColumn("b", F.lit(0).cast("long"))
    else:
        rank = F.row_number().over(Window.partitionBy("a").orderBy("block"))
        ranked = stored(rows.select("a", "block").join(shared, "a").distinct().withColumn("b", rank))
        pairs = rows.join(ranked, ["a", "block"], "left").drop("block").withColumn("b", F.coalesce("b", F.lit(0)).cast("long"))

    names, done = _named(pairs.withColumn("left", F.col("n_blocks"))), []
    while True:
        done.append(names.where("left = 1"))
        rest = names.where("left > 1")
        if rest.isEmpty():
            return reduce(DataFrame.union, done).select(*kept, "n_blocks", "name")
        partner = F.coalesce(F.lead("name").over(Window.partitionBy("row").orderBy("i")), F.lit(-1))
        pairs = rest.withColumn("b", partner).where("i % 2 = 0").withColumnRenamed("name", "a")
        names = _named(pairs.withColumns({"i": (F.col("i") / 2).cast("int"), "left": F.ceil(F.col("left") / 2).cast("int")}))


def _groups(row: Column, doc_id: Column, text: Column, docs: DataFrame) -> DataFrame:
    plain = without_white_space(text)
    named = name_texts(docs.select(
        row.alias("row"), doc_id.alias("doc_id"), plain.alias("text"),
        F.coalesce(F.length(text), F.lit(0)).alias("n_characters"), F.sha2(plain, 256).alias("text_sha256")))
    order = F.struct(-F.col("n_characters"), F.col("doc_id").isNull(), "doc_id", "row")
    first = named.groupBy("n_blocks", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    marked = named.join(stored(first), ["n_blocks", "name"])
    return marked.select("row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                         (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: which row of those with an equal text stays.

    That is the one with the most characters, white space included, then the smallest id
    (null last); of rows that repeat id and text, one stays. Null counts as an empty text.
    Returns doc_id, keep_id, group_size, kept and text_sha256 of the text without white
    space; other columns are left out.
    """
    return stored_result(docs.sparkSession, lambda: _groups(F.monotonically_increasing_id(), F.col(doc_id), F.col(text), docs).drop("row"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    numbered = numbered_rows(docs)
    dropped = stored_result(docs.sparkSession, lambda: _groups(F.col("_row"), F.col("_doc")[doc_id], F.col("_doc")[text], numbered).where(
        "not kept").select(F.col("row").alias("_row")))
    return numbered.join(dropped, "_row", "left_anti").select("_doc.*")
