"""Document fingerprints that can be added up: a homomorphic hash of a text's paragraphs.

Every paragraph (and every sentence in it, so that short texts have several
parts) is hashed to 126 bits, and the fingerprint counts for each bit the parts that
have it set. Three counts share one 64-bit number and are added modulo powers of
two. So the order of the parts doesn't matter, equal texts have equal
fingerprints, and adding or subtracting a part's vector updates a fingerprint
without its text. The counts also tell how much two texts share: the squared
distance of two vectors is in proportion to the parts that only one of them has.

A null text is the empty text; a null id counts as -1 in the order of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketframe.llm.tables import kept, read

#: Where a text is cut into parts.
PARTS = r"\n+|(?<=[.!?]) "
#: Ones at bits 0, 21 and 42: three counters in a number, each good for two million parts.
COUNTERS = 1 | 1 << 21 | 1 << 42
#: Documents with neighbouring ids that are handled together.
BLOCK = 2048


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add up the parts of ``text`` per row of the other columns, which must tell the rows apart.

    Returns them with ``parts``, the number of parts, and ``vector``: 42 numbers of
    three counters each.
    """
    keys = [c for c in texts.columns if c != text]
    hashed = texts.select(*keys, F.explode(F.split(text, PARTS)).alias("part")).select(
        *keys, F.xxhash64("part").alias("a"), F.xxhash64("part", F.lit(1)).alias("b")
    )
    sums = [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(COUNTERS))).alias(f"{h}{k}") for h in "ab" for k in range(21)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("parts"), *sums)
    return counted.select(*keys, "parts", F.array(*[f"{h}{k}" for h in "ab" for k in range(21)]).alias("vector"))


def combine(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' parts together."""
    return F.zip_with(a, b, lambda x, y: x + y)


def remove(a: Column, b: Column) -> Column:
    """Fingerprint ``a`` without the parts of ``b``, which it must hold."""
    return F.zip_with(a, b, lambda x, y: x - y)


def digest(fingerprint: Column | str) -> Column:
    """Short form for comparing and storing."""
    return F.sha2(F.array_join(F.transform(fingerprint, lambda x: x.cast("string")), ",").cast("binary"), 256)


def _signed(fingerprint: Column, parts: Column) -> Column:
    """Per bit, the parts that have it set less those that don't."""
    def lane(shift: int) -> Column:
        return F.transform(fingerprint, lambda x: F.shiftrightunsigned(x, shift).bitwiseAND(F.lit((1 << 21) - 1)))

    counts = [lane(s) for s in (0, 21, 42)]
    return F.transform(F.concat(*counts), lambda c: (2 * c - parts).cast("double"))


def likeness(a: Column, a_parts: Column, b: Column, b_parts: Column) -> Column:
    """Estimated share of parts in common: 1 for equal fingerprints, about 0 for unrelated ones."""
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda n, x: n + x * x)
    apart = F.zip_with(_signed(a, a_parts), _signed(b, b_parts), lambda x, y: x - y)
    both = square(_signed(a, a_parts)) + square(_signed(b, b_parts))
    return F.greatest(F.lit(0.0), 1 - square(apart) / F.greatest(both, F.lit(1.0)))


def in_blocks(docs: DataFrame) -> DataFrame:
    """Put neighbours in descending order of ``doc_id`` into one ``block``; the first document follows the last.

    Ids that agree but for their last bits form a block. Only ids are read to
    choose how many bits. The document that follows a block's last one comes to
    the block as a ``guest``.
    """
    docs = docs.withColumn("id", F.coalesce("doc_id", F.lit(-1)))
    ids = docs.select("id")
    n, low, high = ids.agg(F.count("*"), F.min("id"), F.max("id")).head()
    bits = max(0, ((high - low) * BLOCK // n).bit_length() - 1) if n else 0
    while bits > 11 and ids.groupBy(F.shiftright("id", bits)).count().agg(F.max("count")).head()[0] > 8 * BLOCK:
        bits -= 2
    tops = ids.groupBy(F.shiftright("id", bits).alias("block")).agg(F.max("id").alias("id"))
    goes_to = F.coalesce(F.lead("block").over(W.orderBy("block")), F.min("block").over(W.partitionBy()))
    tops = kept(tops.select("id", goes_to.alias("also")))
    home = F.struct(F.shiftright("id", bits).alias("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("also").alias("block"), F.lit(True).alias("guest"))
    places = F.when(F.col("also").isNull(), F.array(home)).otherwise(F.array(home, visit))
    return docs.join(tops, "id", "left").withColumn("place", F.explode(places)).select(*docs.columns, "place.*")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and a copy whose last third is replaced by the next text's start.

    Texts move once, to their block; everything after that happens within it.
    """
    order = W.partitionBy("block").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    start = F.substring(F.lead("text").over(order), F.lit(1), third)
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.coalesce(start, F.lit("")))
    texts = (
        in_blocks(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
        .select("block", "guest", "doc_id", "text", F.row_number().over(order).alias("n"), edited.alias("edited"))
        .select(
            "block", "guest", "doc_id", "n", F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            F.posexplode(F.array("text", "edited")).alias("version", "text"),
        )
    )
    by_version = W.partitionBy("block").orderBy("n", "version")
    ahead = lambda column, by: F.lead(column, by).over(by_version)
    both = fingerprints(texts).select(
        "*", *[ahead(c, by).alias(f"{c}_{by}") for c in ("parts", "vector") for by in (1, 2)]
    )
    c = F.col
    # a single document follows itself, as its own guest
    return both.where("version = 0 and not guest").select(
        "doc_id", "n_chars", "edited_sha256", digest("vector").alias("fingerprint"), digest("vector_1").alias("edited_fingerprint"),
        likeness(c("vector"), c("parts"), c("vector_1"), c("parts_1")).alias("near_edited"),
        likeness(c("vector"), c("parts"), c("vector_2"), c("parts_2")).alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited copy, and how alike they and the next document are."""
    return compare_with_edited(read(spark, data_dir, "documents"))
