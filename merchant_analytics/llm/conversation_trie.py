"""Shared beginnings of conversations as a prefix trie.

Every node is a sequence of turns with which some conversations begin.  Turns are
digested in blocks of a fixed length.  Conversations are first grouped by their
successive block digests, so one row stands for several turns.  Only where the
conversations of a group part, or one ends, is a block counted turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchant_analytics.llm.shared import stored

#: A prefix is known by its depth and two 64-bit digests.
PREFIX = ["depth", "x", "y"]


def numbered(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of every turn; null roles and texts are empty.

    Turns are ordered by turn, null first, then by role and text.  Repeated rows
    are turns of their own; rows without a conv_id are left out.
    """
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return filled.select("conv_id", place.cast("long").alias("place"), "role", "text")


def _blocks(turns: DataFrame, length: int) -> DataFrame:
    """Blocks of up to ``length`` turns with the digests of the prefixes before and after each.

    A prefix's digest is the exclusive or over its turns, each digested with its place, so it can be
    carried on from any point.
    """
    digests = [F.xxhash64(F.lit(salt), "place", "role", "text") for salt in (1, 2)]
    turn = F.struct(F.col("place").alias("depth"), digests[0].alias("x"), digests[1].alias("y"), F.octet_length("text").cast("long").alias("bytes"))
    block = F.floor((F.col("place") - 1) / length).cast("long").alias("block")
    blocks = turns.select("conv_id", block, turn.alias("turn")).groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    run = Window.partitionBy("conv_id").orderBy("block")
    total = lambda field: F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a.bitwiseXOR(t[field]))
    blocks = blocks.withColumns({"own_x": total("x"), "own_y": total("y")})
    blocks = blocks.withColumns({"x": F.bit_xor("own_x").over(run), "y": F.bit_xor("own_y").over(run), "next": F.lead("block").over(run)})
    start = {f"start_{c}": F.col(c).bitwiseXOR(F.col(f"own_{c}")) for c in "xy"}
    return blocks.withColumns(start | {"depth": F.element_at("turns", -1)["depth"]}).drop("own_x", "own_y")


def _turns_of(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row for each turn of the blocks, with the digest of the prefix that it ends."""
    upto = lambda i, field, start: F.aggregate(F.slice("turns", 1, i + 1), start, lambda a, t: a.bitwiseXOR(t[field]))
    ends = F.transform(
        "turns",
        lambda t, i: F.struct(t["depth"].alias("depth"), upto(i, "x", F.col("start_x")).alias("x"), upto(i, "y", F.col("start_y")).alias("y"), t["bytes"].alias("bytes")),
    )
    return blocks.select(*columns, F.explode(ends).alias("turn")).select(*columns, "turn.*")


def _members(blocks: DataFrame) -> DataFrame:
    """Every prefix but the empty one with its smallest conversation, number of conversations and last text's bytes."""
    grouped = blocks.groupBy("block", *PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select("conv_id", "block", "n_convs")
    # The smallest conversation of a prefix stands for all, so no group of copies meets in one place.
    first = blocks.join(grouped, ["conv_id", "block"])
    run = Window.partitionBy("conv_id").orderBy("block")
    together = (F.lag("block").over(run) == F.col("block") - 1) & (F.lag("n_convs").over(run) == F.col("n_convs"))
    marked = stored(first.withColumn("together", F.coalesce(together, F.lit(False))), "conversation-blocks")
    whole = _turns_of(marked.where("together"), "conv_id", "n_convs")
    parting = _turns_of(marked.where("not together"), "conv_id", "n_convs")
    refined = parting.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("bytes").alias("bytes"))
    return whole.unionByName(refined)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each prefix.

    Ids are packed into texts of up to 65,536 first.  A task reads these in order and keeps
    only the digest so far, so a group of any size fits.
    """
    bundle = F.shiftright("conv_id", 16).alias("bundle")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    bundles = ends.groupBy(*PREFIX, bundle).agg(ids.alias("ids"), F.count("*").alias("n"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha, n = None, None, 0
        for frame in frames:
            done = []
            for *found, ids, count in frame.itertuples(index=False, name=None):
                if found != key:
                    if key:
                        done.append((*key, n, sha.hexdigest()))
                    key, sha, n = found, hashlib.sha256(), 0
                sha.update(((b"," if n else b"") + ids.encode()))
                n += count
            yield pd.DataFrame(done, columns=[*PREFIX, "n_ends", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, n, sha.hexdigest())], columns=[*PREFIX, "n_ends", "ends_sha256"])

    near = bundles.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "bundle").select(*PREFIX, "ids", "n")
    return near.mapInPandas(digest, "depth long, x long, y long, n_ends long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty root.

    ``turns`` has conv_id, turn, role and text; see ``numbered`` for nulls and ties.  ``conversations``
    (conv_id) may name more conversations, which have no turns.  Other columns are ignored.  Per node:
    conv_id, the smallest id of its conversations; depth; parent_conv_id; n_convs; n_children; n_leaves,
    the childless nodes in its subtree; saved_tokens, the bytes of text that storing
    each shared turn of its subtree once would save; ends_sha256 of the ids that end there.  Without
    conversations there is no node.  ``block`` is the number of turns digested together; it changes no result.
    """
    blocks = stored(_blocks(numbered(turns), block), "conversation-digests")
    zero = lambda name: F.lit(0).cast("long").alias(name)
    ids = blocks.where("block = 0").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))).distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("conv_id", zero("depth"), zero("x"), zero("y"), "n_convs", zero("bytes"))
    last = blocks.where(F.col("next").isNull()).select("conv_id", *PREFIX)
    turnless = ids.join(last, "conv_id", "left_anti").select("conv_id", zero("depth"), zero("x"), zero("y"))
    nodes = root.unionByName(_members(blocks)).join(_end_digests(last.unionByName(turnless)), PREFIX, "left")
    nodes = nodes.withColumns({"n_ends": F.coalesce("n_ends", F.lit(0)), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))})

    # The nodes named after one conversation are a stretch of its path, from some depth to its end.
    down = Window.partitionBy("conv_id").orderBy("depth")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.withColumns(
        {
            "saved": F.sum((F.col("n_convs") - 1) * F.col("bytes")).over(below),
            "goes_on": F.lead("depth").over(down).isNotNull().cast("long"),
            "leaf": F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).over(below),
            "top": F.lag("depth").over(down).isNull(),
        }
    )
    own = stored(own, "conversation-nodes")

    # A stretch adds the same to every node above it.
    stretches = own.where("top and depth > 0").select("conv_id", F.col("depth").alias("top_depth"), "saved", "leaf")
    above = blocks.join(stretches, "conv_id").where(F.col("block") * block + 1 < F.col("top_depth"))
    passed = _turns_of(above, "conv_id", "top_depth", "saved", "leaf").where("depth < top_depth").drop("bytes")
    passed = passed.unionByName(stretches.select("*", zero("depth"), zero("x"), zero("y")))
    child = (F.col("depth") == F.col("top_depth") - 1).cast("long")
    added = passed.groupBy(*PREFIX).agg(F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves"), F.sum(child).alias("more_children"))

    hanging = passed.where(child == 1).select(*PREFIX, F.col("conv_id").alias("child"))
    parents = hanging.join(own.select(*PREFIX, F.col("conv_id").alias("parent")), PREFIX).select(F.col("child").alias("conv_id"), F.lit(True).alias("top"), "parent")
    total = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(b.replace("more_", "n_"))
    joined = own.join(added, PREFIX, "left").join(parents, ["conv_id", "top"], "left")
    return joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.when(F.col("top"), F.col("parent")).otherwise(F.col("conv_id"))).alias("parent_conv_id"),
        "n_convs",
        total("goes_on", "more_children"),
        total("leaf", "more_leaves"),
        total("saved", "more_saved").alias("saved_tokens"),
        "ends_sha256",
    )
