"""Mix a corpus so that its sources reach target weights.

Each source's words are laid end to end and cut into blocks of a fixed length.
The mixture is a row of slots dealt out over shards; every shard draws its
slots' sources from a multinomial distribution, and a closing shard settles what
the draws left over or short, so each source gets its exact number of slots.
The k-th slot of a source takes the k-th block of a pseudorandom permutation of
its blocks, with a new permutation whenever all blocks have been taken.

All of this works on document sizes; texts are only joined in to write the
mixture out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.llm.store import written

WORD = "[^\\x20\\x09-\\x0D]+"
# Before each word but the first.
WORD_START = "(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])"
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
# Documents that one task puts in order, on average.
BUCKET_DOCUMENTS = 5_000
# The draw's resolution, and the number of rows of the table that it looks sources up in.
CELLS = 1 << 16
# Multipliers of the permutations x -> (p * x + shift) mod n; one that does not divide n is taken.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)


def _key() -> F.Column:
    """Where a document lies in its source; only repeated rows share a key."""
    return F.xxhash64(F.col("doc_id").cast("string"), F.col("text").cast("string"))


def with_sizes(documents: DataFrame) -> DataFrame:
    """The documents with their number of words as ``size`` (null text: 0)."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: number (from 0, by name, null last), source_size, target.

    Sources share the size of the whole corpus by the repeated ``weights``.  No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight.  Sorted by size over weight, sources fill up one after another, and
    the share per unit of weight is highest where the first one stays open.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(every) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    by_source = by_source.withColumns({"weight": weight, "most": (most * F.col("source_size")).cast("double")})
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    by_source = by_source.withColumn("share", left / F.sum("weight").over(later))
    target = F.least("most", F.col("weight") * F.max("share").over(whole))
    return by_source.withColumn("target", target).select("source", "number", "source_size", "target")


def _blocks(column: str, words: int) -> F.Column:
    return F.floor((F.col(column) + words - 1) / words).cast("long")


def drawn_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Which blocks the mixture takes, and which shard takes them: number (of the source), block, round, shard.

    A block comes at most once in a round, and no source has more rounds than
    its target allows.
    """
    blocks = _blocks("source_size", block_words)
    sources = targets.where("source_size > 0").select("number", blocks.alias("blocks"), "target", "source_size")
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    sources = written(sources.withColumn("slots", slots).select("number", "blocks", "slots"), "mix-sources")
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)).alias("n")).first()["n"]

    upto = Window.orderBy("number")
    high = F.round(F.sum("slots").over(upto) * CELLS / F.greatest(F.lit(total), F.lit(1))).cast("long")
    ranges = sources.withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0)))
    cells = ranges.where("high > low").select("number", F.explode(F.sequence("low", F.col("high") - 1)).alias("cell"))
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(CELLS))
    shards = sources.sparkSession.range(total).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), draw.alias("cell"))
    # The cells are a fixed number of small rows.
    counts = shards.join(F.broadcast(cells), "cell").groupBy("number", "shard").agg(F.count("*").alias("n"))

    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    closing = sources.select("number", F.lit(None).cast("long").alias("shard"), F.lit(None).cast("long").alias("n"))
    shard_order = Window.partitionBy("number").orderBy(F.col("shard").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    dealt = counts.unionByName(closing).withColumn("before", F.coalesce(F.sum("n").over(shard_order), F.lit(0)))
    dealt = dealt.join(sources, "number").withColumn("after", F.when(F.col("n").isNull(), F.col("slots")).otherwise(F.least(F.col("before") + F.col("n"), "slots")))
    closing_shard = F.lit(1 + (total - 1) // SHARD_SLOTS)
    slot = dealt.where("after > before").select("number", "blocks", F.coalesce("shard", closing_shard).alias("shard"), F.explode(F.sequence("before", F.col("after") - 1)).alias("slot"))

    slot = slot.withColumn("round", F.floor(F.col("slot") / F.col("blocks")).cast("int"))
    usable = F.filter(F.array(*map(F.lit, PRIMES)), lambda p: F.col("blocks") % p != 0)
    prime = F.element_at(usable, (F.pmod(F.xxhash64("number", "round", F.lit(seed)), F.size(usable)) + 1).cast("int"))
    shift = F.pmod(F.xxhash64("round", "number", F.lit(seed + 1)), F.col("blocks"))
    # In two steps, so that products stay within 64 bits up to 2**40 blocks of a source.
    place, half = F.col("slot") % F.col("blocks"), 1 << 20
    high = (prime * F.floor(place / half)) % F.col("blocks") * half
    return slot.select("number", ((high + prime * (place % half) + shift) % F.col("blocks")).alias("block"), "round", "shard")


def placed(sizes: DataFrame, targets: DataFrame, n_documents: int) -> DataFrame:
    """``sizes`` (row, key, source, size) with the source's number and the position of each document's first word in it.

    Documents lie in the order of their keys, which are hashes of their contents:
    neither files nor cluster settings change the mixture.  Positions are summed up
    within buckets and then over the buckets, so no task sorts a whole source.
    """
    buckets = 1 + n_documents // BUCKET_DOCUMENTS
    same = F.col("source").eqNullSafe(F.col("_source"))
    own = sizes.join(targets.select(F.col("source").alias("_source"), "number", "source_size", "target"), same).drop("_source")
    own = own.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    earlier = Window.partitionBy("number", "bucket").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = own.groupBy("number", "bucket").agg(F.sum("size").alias("n"))
    offsets = totals.select("number", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return own.join(offsets, ["number", "bucket"]).withColumn("position", F.col("inside") + F.col("offset")).drop("key", "bucket", "inside", "offset")


def _parts(places: DataFrame, block_words: int) -> DataFrame:
    """row, number, block, and which words of the document lie in the block."""
    last = F.floor((F.col("position") + F.col("size") - 1) / block_words)
    block = F.explode(F.sequence(F.floor(F.col("position") / block_words), last)).alias("block")
    parts = places.where("size > 0").select("row", "number", "position", "size", block)
    start = F.greatest(F.lit(0), F.col("block") * block_words - F.col("position"))
    end = F.least("size", (F.col("block") + 1) * block_words - F.col("position"))
    return parts.select("row", "number", "block", start.alias("start"), end.alias("end"))


def mixture_plan(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document a mixture by the default weights takes.

    Takes doc_id, text, source.  Returns for every row, repeated ones too:
    doc_id, size, source_size, target, ``taken``, the words that the mixture
    takes of it, repeats counted, and ``shard``, the first one that takes some (null if none does).
    The result is the same on every run.
    """
    plain = documents.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    keyed = with_sizes(plain).withColumns({"row": F.monotonically_increasing_id(), "key": _key()})
    sizes = written(keyed.drop("text"), "mix-sizes")
    targets = written(source_targets(sizes), "mix-targets")
    places = written(placed(sizes, targets, sizes.count()), "mix-places")
    times = drawn_blocks(targets, block_words, seed).groupBy("number", "block").agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    words = F.sum((F.col("end") - F.col("start")) * F.col("times")).alias("taken")
    taken = _parts(places, block_words).join(times, ["number", "block"]).groupBy("row").agg(words, F.min("shard").alias("shard"))
    return places.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shard")


def mixed_documents(documents: DataFrame, block_words: int = 8 * BLOCK_WORDS, seed: int = 0, shard: str | None = None) -> DataFrame:
    """The mixture itself, with the columns of ``documents`` and, as a column named ``shard``, the
    output shard that each row belongs to: the one that drew its first block.

    A document comes once for each round that draws one of its blocks, with the
    words of these blocks as text; white space between words is kept.  Documents
    without a word belong to no block and are kept once.  ``n_chars``, if there
    is one, follows the text.
    """
    # The documents' own columns stay inside a struct, whatever their names.
    own = F.struct(*documents.columns).alias("document")
    keyed = with_sizes(documents.select("text", F.col("source").cast("string"), _key().alias("key"), F.monotonically_increasing_id().alias("row"), own))
    stored = written(keyed.drop("text"), "mix-documents")
    sizes = stored.select("row", "key", "source", "size")
    targets = written(source_targets(sizes), "mix-targets")
    places = written(placed(sizes, targets, sizes.count()), "mix-places")
    drawn = _parts(places, block_words).join(drawn_blocks(targets, block_words, seed), ["number", "block"])
    ranges = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges")
    copies = drawn.groupBy("row", "round").agg(ranges, F.sum(F.col("end") - F.col("start")).alias("taken"), F.min_by("shard", "block").alias("shard"))
    text = F.col("document.text")
    tokens = F.split(F.regexp_replace(text, "^[\\x20\\x09-\\x0D]+", ""), WORD_START)
    part = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(tokens, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")))), "")
    out = stored.join(copies, "row", "left").where("taken is not null or size = 0")
    new = {"text": F.when(F.col("taken") < F.col("size"), part).otherwise(text)}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length(new["text"]).cast(documents.schema["n_chars"].dataType)
    # Documents without a word are in no block, so they go to the first shard.
    of_shard = [F.coalesce("shard", F.lit(0)).cast("long").alias(shard)] if shard else []
    return out.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns], *of_shard)
