"""Removal of lines that are made from one template across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .scratch import stored

#: A word with a digit, from its beginning, and white space other than one blank within a line.
NUMBERED_WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
WIDE_SPACE = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"

LEADING = 2
#: Lines of fewer tokens have no variable words.
VARIED_LINE = 5


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, the text without recurring template lines, n_lines and n_dropped.

    Lines go down a tree of fixed depth: by their number of tokens, then by
    each of the first two.  Tokens with a digit are variable and count as one.
    At the leaf, lines belong to one template when the rest is the same, or,
    from five tokens on, when two thirds of the rest are, so that words may vary
    in the third one.  A template that ``min_docs`` documents or more hold is
    dropped from all but the one with the smallest id.  Blank lines stay, and
    so do lines of rows with a null id.  Rows that share an id are one document.
    A null text stays null and has no lines; an empty table gives no rows.

    Only hashes of lines are shuffled to find the templates.
    """
    lines = F.split(F.col("text"), "\n")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("key"))
    plain = F.regexp_replace(F.regexp_replace("text", NUMBERED_WORD, "0"), WIDE_SPACE, " ")
    # Blank lines are told by the line, not by its tokens: Spark would split each line twice.
    tokens = (texts.where("id is not null").select("id", "key", F.posexplode(F.split(plain, "\n")).alias("line", "plain"))
              .where(F.trim("plain") != "").select("id", "key", "line", F.split(F.trim("plain"), " ").alias("t")))
    n = F.size("t")
    rest = F.greatest(n - LEADING, F.lit(0))
    cuts = [F.lit(0), F.floor(rest / 3).cast("int"), F.floor(rest * 2 / 3).cast("int"), rest]
    leaf = F.xxhash64(n, F.slice("t", 1, LEADING))
    thirds = F.array(*(F.xxhash64(F.slice("t", a + LEADING + 1, b - a)) for a, b in zip(cuts, cuts[1:])))
    hashed = tokens.select("id", "key", "line", n.alias("n"), leaf.alias("leaf"), thirds.alias("part"))
    varied = F.array(*(F.xxhash64("leaf", F.lit(k), F.col("part")[(k + 1) % 3], F.col("part")[(k + 2) % 3]) for k in range(3)))
    hashes = stored(hashed.select("id", "key", "line", F.when(F.col("n") >= VARIED_LINE, varied).otherwise(
        F.array(F.xxhash64("leaf", "part"))).alias("templates")), "line-templates")
    each = hashes.select("id", "key", "line", F.explode("templates").alias("template"))
    holders = each.groupBy("template", "id").agg(F.lit(1)).groupBy("template")
    frequent = stored(holders.agg(F.count("*").alias("docs"), F.min("id").alias("first")).where(F.col("docs") >= min_docs)
                      .select("template", "first"), "recurring-templates")
    gone = (each.join(frequent, "template").where("id <> first")
            .groupBy("key").agg(F.collect_set("line").alias("gone")))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return texts.join(gone, "key", "left").select(
        F.col("id").alias(id_col), text.alias(text_col),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped"))
