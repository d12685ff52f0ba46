"""Mixing sources of text to target weights.

The tokens of each source are dealt out in blocks of equal size.  How many
blocks a source gives, and how many each of its shards gives, follows from
Sainte-Laguë apportionment: seats go to the highest quotients weight / (2k + 1).
Within a shard the documents stand in a seeded order; the mix takes the shard
as often as the quota fills it, and its first blocks once more.

Everything is a DataFrame expression.  A shard is a bounded share of a
source, so the running sums that place documents never gather a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.tables import read
from storeline.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and about how many words a shard holds.
BLOCK = 64
SHARD = 1 << 18
#: Tasks among which the documents of one source are dealt when they meet its figures.
SPREAD = 64
#: Weights of the sources in code-point order, repeating; the mix's size as a share of all words; how often a word may be taken.
WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MOST = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME, most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size) -> with target: shares of ``volume`` times all words, by weight.

    No target exceeds ``most`` times its source; what is above goes to the
    other sources by weight, until none is above.  Sources take the weights in
    turn, in code-point order with null last.  The table has a row per source.
    """
    # Sources reach their limit in the order of size / weight.  The words per weight that are left for the
    # others rise as long as sources are over their limit, and fall from there on: the highest value holds.
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("place", F.row_number().over(in_order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod("place", F.lit(len(weights))) + 1).cast("int")).cast("double")
    )
    limit = most * F.col("source_size")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    rest = volume * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = weighted.withColumn("level", rest / F.sum("weight").over(after))
    return level.select("source", "source_size", F.least(limit, F.max("level").over(everything) * F.col("weight")).cast("double").alias("target"))


def apportion(parties: DataFrame, group: list[str], party: Column, weight: Column, seats: Column) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group, shared among its parties by the highest quotients weight / (2k + 1).

    The seats that a party is sure of are counted at once.  Only the few
    around its fair share compete, so rows stay in proportion to parties.
    """
    own = Window.partitionBy(*group)
    fair = parties.withColumns({"_weight": weight.cast("double"), "_seats": seats}).withColumns({"_all": F.sum("_weight").over(own), "_parties": F.sum(F.when(F.col("_weight") > 0, 1)).over(own)})
    share = F.when(F.col("_all") > 0, F.col("_seats") * F.col("_weight") / F.col("_all")).otherwise(0.0)
    # The divisor moves by at most half a seat for each party, in proportion to the party's share.
    slack = F.when(F.col("_all") > 0, F.col("_parties") * F.col("_weight") / F.col("_all")).otherwise(0.0)
    fair = fair.withColumns({"_low": F.greatest(F.lit(0), F.floor(share - slack) - 1), "_high": F.ceil(share + slack) + 1})
    contested = fair.withColumn("_left", F.col("_seats") - F.sum(F.when(F.col("_weight") > 0, F.col("_low")).otherwise(0)).over(own)).where("_weight > 0")
    seat = contested.select(*group, party.alias("_party"), "_left", "_weight", F.explode(F.sequence("_low", "_high")).alias("_seat"))
    quotients = seat.withColumn("_quotient", F.col("_weight") / (2 * F.col("_seat") + 1))
    rank = F.row_number().over(own.orderBy(F.desc("_quotient"), "_party"))
    won = quotients.withColumn("_rank", rank).where("_rank <= _left").groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_party").agg(F.count("*").alias("_won"))
    same = party.eqNullSafe(F.col("_party"))
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    sure = F.when(F.col("_weight") > 0, F.col("_low")).otherwise(0)
    return fair.join(won, same, "left").select(*parties.columns, (sure + F.coalesce("_won", F.lit(0))).cast("long").alias("quota"))


def mixture(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """``docs`` (doc_id, source, text) -> doc_id, size, source_size, target, taken: words of each document, and those that the mix takes.

    A null or empty text has no words and gives none.  A null source is a
    source of its own.  Repeated rows count as documents of their own.  Other
    columns are ignored, and the same input and seed give the same mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, volume))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK)
    quotas = apportion(sources.withColumn("all_blocks", blocks), [], F.col("source"), F.col("target"), F.col("all_blocks"))

    named = quotas.select(F.col("source").alias("name"), "source_size", "target", F.col("quota").alias("source_quota"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    salted = sized.withColumn("own_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    dealt = salted.join(named, F.col("source").eqNullSafe(F.col("name")) & (F.col("own_salt") == F.col("salt"))).drop("name", "salt", "own_salt")
    dealt = dealt.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD)))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))
    # A large source has too many shards for one task.  Its blocks go to groups of shards first, about as many as each holds.
    shards = dealt.groupBy("source", "shard", "source_quota", F.pmod("shard", F.ceil(F.sqrt("shards"))).alias("division")).agg(F.sum("size").alias("shard_size"))
    divisions = shards.groupBy("source", "division", "source_quota").agg(F.sum("shard_size").alias("division_size"))
    divisions = apportion(divisions, ["source"], F.col("division"), F.col("division_size"), F.col("source_quota")).select(F.col("source").alias("name"), F.col("division").alias("part"), F.col("quota").alias("division_quota"))
    shards = shards.join(divisions, F.col("source").eqNullSafe(F.col("name")) & (F.col("division") == F.col("part"))).drop("name", "part")
    shards = apportion(shards, ["source", "division"], F.col("shard"), F.col("shard_size"), F.col("division_quota")).select(F.col("source").alias("name"), F.col("shard").alias("part"), "shard_size", (F.col("quota") * BLOCK).alias("due"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rounds = F.when(F.col("shard_size") > 0, F.least(F.lit(MOST), F.floor(F.col("due") / F.col("shard_size")))).otherwise(0)
    once_more = F.when(F.col("rounds") < MOST, F.greatest(F.lit(0), F.least(F.col("size"), F.col("due") - F.col("rounds") * F.col("shard_size") - F.col("start")))).otherwise(0)
    return (
        placed.join(shards, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))
        .withColumn("rounds", rounds)
        .select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + once_more).cast("long").alias("taken"))
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space as it is."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, key: Column, seed: int = 0) -> DataFrame:
    """The documents as the mix takes them: a row for each full copy, and one with the first words of a document taken in part.

    ``key`` tells documents apart; rows that repeat a key count as one
    document.  All columns of ``docs`` are kept.
    """
    keyed = docs.select(key.alias("doc_id"), F.expr("struct(*)").alias("document"))
    texts = keyed.dropDuplicates(["doc_id"]).select("doc_id", F.col("document")["source"].alias("source"), F.col("document")["text"].alias("text"))
    taken = mixture(texts, seed).where("taken > 0").select("doc_id", "size", "taken")
    found = keyed.join(taken, "doc_id").dropDuplicates(["doc_id"])
    copies = found.withColumn("words", F.explode(F.filter(F.array(*[F.greatest(F.lit(0), F.least(F.col("size"), F.col("taken") - i * F.col("size"))) for i in range(MOST)]), lambda n: n > 0)))
    text = F.col("document")["text"]
    cut = F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text)
    return copies.select(F.col("document").withField("text", cut).alias("document")).select("document.*")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixture(read(spark, root, "documents"))
