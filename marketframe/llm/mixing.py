"""Mix sources to target weights by pivotal dependent rounding.

A source's target over its size gives every document the same expected number
of copies. The whole part is taken as it is. The fractional parts are settled in
pairs: words move at random from one document's share to the other's until one
share is 0 or 1, so the source's total never changes. Documents are paired
within small groups, each group leaves one open share, and these meet again in
the next level of a reduction tree; only a source's last open document is
rounded, to the nearer side. A source's words therefore miss the target by at most
half a document.

Random choices come from hashes of the ids, so reruns agree. Null texts have
size 0, null is a source of its own, and a source without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketframe.llm.tables import kept, read

#: Sources in code point order weigh these, over and over.
WEIGHTS = (5, 2, 1)
#: Words of the whole mix, and most words from one source, as multiples of what there is.
SHARE = 1.5
MOST = 2.0
#: Documents, or open shares, settled in one group.
GROUP = 256

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST) -> DataFrame:
    """Per source: its documents, words and target; the excess over ``most`` times its words goes to the others by weight.

    The sources are few beside the documents, so their windows need no partition.
    """
    per_source = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int") + 1)
    full_first = W.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    every = W.partitionBy()
    # words per unit of weight if the sources before this one are full; it rises up to the right one, then falls
    level = (
        (share * F.sum("source_size").over(every) - F.sum("most").over(full_first) + F.col("most"))
        / (F.sum("weight").over(every) - F.sum("weight").over(full_first) + F.col("weight"))
    )
    return (
        per_source.withColumn("weight", weight)
        .withColumn("most", most * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight")))
        .select("source", "documents", "source_size", "target")
    )


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _settle(state: Column, b: Column) -> Column:
    """Move words between the open document and ``b`` until one share is whole; that one is done, the other stays open."""
    a = state["open"]

    def moved(x: Column) -> Column:
        up, down = F.least(x["a_room"], x["b_words"]), F.least(x["a_words"], x["b_room"])
        rises = _chance(a["doc_id"], b["doc_id"], F.lit(1)) * (up + down) < down
        a_done = F.when(rises, x["a_room"] <= x["b_words"]).otherwise(x["a_words"] <= x["b_room"])
        change = F.when(rises, up).otherwise(-down)
        done = F.when(a_done, _share(a, rises.cast("double"))).otherwise(_share(b, (~rises).cast("double")))
        still = F.when(a_done, _share(b, b["part"] - change / b["size"])).otherwise(
            _share(a, a["part"] + change / a["size"])
        )
        return F.struct(still.alias("open"), F.array_append(state["done"], done).alias("done"))

    words = F.struct(
        (a["part"] * a["size"]).alias("a_words"),
        ((1 - a["part"]) * a["size"]).alias("a_room"),
        (b["part"] * b["size"]).alias("b_words"),
        ((1 - b["part"]) * b["size"]).alias("b_room"),
    )
    return F.transform(F.array(words), moved)[0]


def _share(of: Column, part: Column) -> Column:
    return F.struct(of["size"].alias("size"), of["doc_id"].alias("doc_id"), part.alias("part"))


def settle_groups(shares: DataFrame) -> DataFrame:
    """Per (source, group) of ``shares`` (size, doc_id, part): the one still open, and those done."""
    one = F.col("shares")
    start = F.struct(one[0].alias("open"), F.slice(one, 1, 0).alias("done"))
    return (
        shares.groupBy("source", "group")
        .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "part")), asc=False).alias("shares"))
        .select("source", "group", F.aggregate(F.slice(one, F.lit(2), F.size(one)), start, _settle).alias("s"))
        .select("source", "group", "s.open", "s.done")
    )


def mix(sizes: DataFrame) -> DataFrame:
    """Copies to take of each row of ``sizes`` (doc_id, source, size), with its source's size and target."""
    targets = kept(source_targets(sizes))
    same = sizes["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, same).select(
        "doc_id", sizes["source"], "size", "documents", (rate - F.floor(rate)).alias("part")
    )
    open_part = (F.col("size") > 0) & (F.col("part") > 0)
    groups = F.ceil(F.col("documents") / GROUP)
    shares = rows.where(open_part).withColumn("group", F.pmod(F.xxhash64("doc_id"), groups))
    done = [rows.where(~open_part).select("source", "doc_id", "size", F.lit(0.0).alias("part"))]
    left = -(-(targets.agg(F.max("documents")).head()[0] or 0) // GROUP)
    while True:
        level = kept(settle_groups(shares))
        done.append(level.select("source", F.explode("done").alias("d")).select("source", "d.doc_id", "d.size", "d.part"))
        shares = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), "open.*")
        if left <= 1:
            break
        left = -(-left // GROUP)
    last = F.round("part")
    settled = shares.select("source", "doc_id", "size", last.alias("part"))
    for part in done:
        settled = settled.unionByName(part)
    return settled.join(targets, settled["source"].eqNullSafe(targets["source"])).select(
        "doc_id", settled["source"], "size", "source_size", "target",
        (F.floor(rate) + F.col("part")).cast("int").alias("copies"),
    )


def word_counts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document."""
    sizes = kept(word_counts(read(spark, data_dir, "documents")))
    return mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
