"""Removal of passages that repeat across a corpus, by three-line windows.

Every run of ``WINDOW`` consecutive non-blank lines is hashed. A window found
more than once anywhere keeps its first occurrence; later ones are removed, and
overlapping windows merge into whole passages. Single common lines, such as a
short "Read more", stay unless their neighbours repeat with them.

Everything runs as DataFrame expressions; no Python code sees a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import cut_lineage

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and a column
    ``removed_lines`` telling how many lines went.

    Lines are compared without surrounding white space; blank lines neither
    count nor break a window. A text of one to ``window`` - 1 such lines is one
    shorter window, which can only match other texts that are equally short.
    The first occurrence is the one with the smallest ``doc_id``, then the
    smallest text hash, then the earliest line; a null id comes last.

    Texts that lose nothing come back unchanged, null ones included. A text
    that repeats others entirely becomes empty. Rows that agree in ``doc_id``
    and text count as one document and get the same result. Other columns stay
    as they are, but for an earlier ``removed_lines``.
    """
    docs = docs.drop("removed_lines")
    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")]
    lines = (docs.where("text is not null").select(*key, F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(
            i.alias("at"), F.trim(F.regexp_replace(x, r"[\x09-\x0D]", " ")).alias("line"))),
        lambda x: x["line"] != "").alias("lines")))
    lines = lines.select("id", "version", F.transform("lines", lambda x: x["at"]).alias("at"),
                         F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("h"))
    size = F.size("h")
    # One window starts at each line that has enough lines after it.
    windows = (lines.where(size > 0)
               .select("id", "version", F.posexplode(F.transform(
                   F.sequence(F.lit(0), F.greatest(size - window, F.lit(0))),
                   lambda i: F.struct(F.xxhash64(F.slice("h", i + 1, window)).alias("hash"),
                                      F.slice("at", i + 1, window).alias("covers")))).alias("start", "w"))
               .select("id", "version", "start", "w.hash", "w.covers"))
    # Null ids sort last: false comes before true.
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "version", "start")
    # Written out, this small table joins by a shuffle of its own, which lets
    # Spark split the windows of a passage that very many documents share.
    first = cut_lineage(
        windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last")).select("hash", "first"))
    later = (windows.join(first, "hash").where(place != F.col("first"))
             .groupBy("id", "version")
             .agg(F.array_distinct(F.flatten(F.collect_set("covers"))).alias("covered")))
    joined = (docs.select(F.struct("*").alias("row"))
              .join(later, F.col("row.doc_id").eqNullSafe(F.col("id"))
                    & (F.xxhash64("row.text") == F.col("version")), "left")
              .select("row", "covered", F.when(F.col("covered").isNotNull(),
                                               F.split("row.text", "\n")).alias("lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
                         F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("removed_lines"))
