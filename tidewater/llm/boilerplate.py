"""Boilerplate: remove lines that many distinct sites repeat, and long lines that documents repeat.

Each line's hash carries a HyperLogLog sketch of the sites it appears on; sketches merge by
aggregation, so no site list is ever gathered.  Lines whose estimate lies near the
threshold get an exact distinct count.  Short lines may recur by chance, so they need many
sites; a long line is a copied passage as soon as a second document holds it.  One copy of every removed line stays, in the
document with the smallest id, so that no content leaves the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged

#: Share by which an estimate from sketches of 2**SKETCH_BITS registers may be off; about five standard errors.
SKETCH_BITS, ERROR = 10, 0.17
#: Lines of more words than this are long.
SHORT_WORDS = 50


def line_hash(line: Column) -> Column:
    """A hash of the line without outer spaces; null if it holds nothing else."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def line_hashes(text: Column) -> Column:
    """A hash of each line without outer spaces; null for lines that hold nothing else."""
    return F.transform(F.split(text, "\n"), line_hash)


def between(lines: Column, cut: Column) -> Column:
    """The lines without those at the ascending places ``cut``: what lies between each two of them."""
    before, after = F.concat(F.array(F.lit(-1)), cut), F.concat(cut, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def spread_lines(docs: DataFrame, min_sites: int, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """``line`` and ``keeper`` (the smallest id that holds it) of the lines to remove.

    These are lines on at least ``min_sites`` sites and long lines in more than one document.
    """
    long = F.col("raw").rlike(rf"^\s*+(?:\S++\s++){{{SHORT_WORDS}}}\S")
    lines = (docs.select(F.coalesce(col(site_col), F.lit("")).alias("site"), col(id_col).alias("id"), F.explode(F.split(col(text_col), "\n")).alias("raw"))
             .select("site", "id", line_hash(F.col("raw")).alias("line"), long.alias("long")).where("line is not null"))
    # documents without an id count as one more
    copied = F.max("long") & ((F.count("id") > 0) & (F.count("id") < F.count("*")) | F.coalesce(F.min("id") < F.max("id"), F.lit(False)))
    sketched = staged(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
                                  F.min("id").alias("keeper"), copied.alias("copied"))
        .where(F.col("copied") | (F.col("sites") >= min_sites * (1 - ERROR))), "line-spread")
    sure = F.col("copied") | (F.col("sites") > min_sites * (1 + ERROR))
    unsure = sketched.where(~sure)
    exact = (lines.join(unsure.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return sketched.where(sure).unionByName(unsure.join(exact, "line", "left_semi")).select("line", "keeper")


def without_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source") -> DataFrame:
    """All documents and columns, with boilerplate lines cut from the text, and ``n_removed_lines``.

    Lines of up to 50 words go if ``min_sites`` sites share them, longer ones if two documents
    do, of whatever site.  A line is compared without outer spaces and counts once per site; a
    null site is a site of its own.  Null and empty texts stay as they are.  Rows that share the smallest id all
    keep their copy.  An input column named ``n_removed_lines`` is replaced.
    """
    spread = staged(spread_lines(docs, min_sites, id_col, text_col, site_col), "boilerplate-lines")
    key = F.xxhash64(col(text_col), F.lit(7)), F.xxhash64(col(id_col), F.length(col(text_col)))
    # the keys come first, so that a text is hashed once and not once for each of its lines
    hashed = docs.select(key[0].alias("k1"), key[1].alias("k2"), col(id_col).alias("id"), line_hashes(col(text_col)).alias("lines"))
    places = hashed.select("k1", "k2", "id", F.posexplode("lines").alias("at", "line")).where("line is not null")
    cut = (places.join(spread, "line").where("not id <=> keeper")
           .groupBy("k1", "k2").agg(F.sort_array(F.collect_set("at")).alias("cut")))
    kept = F.array_join(F.transform(F.array(F.split(col("text_"), "\n")), lambda lines: between(lines, F.col("cut")))[0], "\n")
    columns = [c for c in docs.columns if c.lower() != "n_removed_lines"]
    rows = docs.select(F.struct(*map(col, columns)).alias("row"), col(text_col).alias("text_"), key[0].alias("k1"), key[1].alias("k2"))
    done = rows.join(cut, ["k1", "k2"], "left")
    return done.select(*(F.when(F.col("cut").isNull(), F.col("text_")).otherwise(kept).alias(c) if c == text_col
                         else F.col("row").getField(c).alias(c) for c in columns),
                       F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_removed_lines"))
