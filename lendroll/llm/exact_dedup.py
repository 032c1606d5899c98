"""Exact deduplication by deterministic block naming, in DataFrame operations only.

Every text is cut into blocks of fixed size.  The different blocks are sorted
and named by integers; then adjacent names are paired and the pairs are named
in the same way, until each text has a single name.  Two texts get one name
only if all their blocks are equal, so no digest decides and nothing can
collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import lookup, read_table, written

BLOCK = 1024
#: A value that holds more than one in this many rows is named apart from the others.
FREQUENT = 1024
#: Rows in one sorted bucket, on average.
BUCKET_ROWS = 4096


def normalised(text: str) -> Column:
    """The text with every run of white space as one space; NULL as empty.

    Single spaces, by far the most common runs, are left as they are.
    """
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def hashed(rows: DataFrame, value: str, step: str) -> DataFrame:
    """``rows`` written with a hash of ``value``, as :func:`integer_names` reads them several times."""
    return written(rows.withColumn("_hash", F.xxhash64(value)), f"{step}-values")


def integer_names(rows: DataFrame, value: str, step: str) -> DataFrame:
    """Hashed ``rows`` with ``name``, a positive or negative integer that only rows with an equal ``value`` share.

    Values are hashed into buckets, and their rank in the bucket and the
    bucket make the name.  Fewer than ``FREQUENT`` values can hold more than
    one in ``FREQUENT`` rows; these are numbered first and reach the rows by a
    broadcast, so no task sorts all rows of a frequent value.
    """
    count = rows.count()
    buckets = max(1, count // BUCKET_ROWS)
    frequent = rows.groupBy("_hash").count().where(F.col("count") > count / FREQUENT).select("_hash")
    listed = rows.join(F.broadcast(frequent), "_hash", "left_semi").select(value).distinct()
    listed = listed.select(value, (-F.row_number().over(Window.orderBy(value))).cast("long").alias("_listed"))
    place = F.when(F.col("_listed").isNull(), F.pmod("_hash", F.lit(buckets))).otherwise(-1 - F.pmod(F.xxhash64("row", "place"), F.lit(buckets)))
    known = rows.join(F.broadcast(listed), value, "left").withColumn("_bucket", place)
    rare = known.withColumn(value, F.when(F.col("_listed").isNull(), F.col(value)))
    rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy(value))
    named = rare.withColumn("name", F.coalesce("_listed", rank.cast("long") * buckets + F.col("_bucket")))
    return written(named.drop(value, "_hash", "_listed", "_bucket"), f"{step}-names")


def text_identities(blocks: DataFrame) -> DataFrame:
    """``(row, level, name)`` of every text, from its hashed blocks ``(row, place, names, block)``.

    ``names`` says how many names the text has left.  A text is done when one
    is left; ``level`` counts the pairings up to there, and texts share an
    identity only if level and name agree.
    """
    longest = blocks.agg(F.max("names")).first()[0] or 0
    named = integer_names(blocks, "block", "blocks")
    done = [named.where("names = 1").select("row", F.lit(0).alias("level"), "name")]
    for level in range(1, max(0, longest - 1).bit_length() + 1):
        side = F.col("place") % 2
        pairs = named.where("names > 1").groupBy("row", "names", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"), F.max(F.when(side == 1, F.col("name"))).alias("right")
        )
        # The last name of an odd number has no neighbour; 0 is nobody's name.
        pairs = pairs.select(
            "row", "place", F.ceil(F.col("names") / 2).cast("int").alias("names"), F.struct("left", F.coalesce("right", F.lit(0)).alias("right")).alias("pair")
        )
        named = integer_names(hashed(pairs, "pair", f"pairs-{level}"), "pair", f"pairs-{level}")
        done.append(named.where("names = 1").select("row", F.lit(level).alias("level"), "name"))
    identities = done[0]
    for part in done[1:]:
        identities = identities.union(part)
    return identities


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal when they agree after every run of white space became one
    space; nothing is trimmed.  Of equal texts the row with the smallest key
    is kept.  NULL text is empty.  A NULL key comes after all others, and
    ``keep_id`` is NULL only where no row of the group has a key.  Repeated
    rows count as often as they occur, and one of them is kept.  An empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("_key"), normalised(text).alias("_text"))
    cut = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    listed = rows.select("row", "_key", F.sha2("_text", 256).alias("_sha"), cut.alias("_blocks"))
    blocks = listed.select("row", "_key", "_sha", F.greatest(F.size("_blocks"), F.lit(1)).alias("names"), F.posexplode_outer("_blocks").alias("place", "block"))
    first = F.coalesce("place", F.lit(0)) == 0
    blocks = hashed(
        blocks.select(
            "row", F.coalesce("place", F.lit(0)).alias("place"), "names", F.coalesce("block", F.lit("")).alias("block"),
            F.when(first, F.col("_key")).alias("_key"), F.when(first, F.col("_sha")).alias("_sha"),
        ),
        "block", "blocks",
    )
    heads = blocks.where("place = 0").select("row", "_key", "_sha")
    known = written(text_identities(blocks.drop("_key", "_sha")).join(heads, "row"), "text-identities")
    order = F.struct(F.col("_key").isNull(), "_key", "row")
    groups = known.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(order).alias("_best"))
    return lookup(known, groups, ["level", "name"]).select(
        F.col("_key").alias(key), F.col("_best._key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("_best.row")).alias("kept"), F.col("_sha").alias("text_sha256"),
    )


def deduplicate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for it."""
    return exact_duplicates(read_table(spark, root, "documents"))


#: The same groups stated as SQL.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
