"""Range-partition documents into shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours.
A sample, in which a document's chance grows with its size, gives splitters at
equal steps: ranges of about equal bytes, many per shard. The ranges are then
measured in full, and overfull ones subdivided by another hash of the text. The
pieces go to shards by size, the largest first, each to the emptiest shard. Copies
of one text part only if all of them together are larger than a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import stored

#: Ranges are found in two steps of this many, which makes 1,024 ranges for all shards.
FANOUT = 32
#: Expected sample rows for each range.
SAMPLED = 8


def _range_of(key: str, splitters: str) -> Column:
    """Number of splitters up to the key: first among every 32nd, then among the 32 that follow it."""
    block = F.size(F.filter(F.transform(F.sequence(F.lit(1), F.lit(FANOUT - 1)), lambda i: F.get(splitters, i * FANOUT - 1)), lambda s: s <= F.col(key)))
    return block * FANOUT + F.size(F.filter(F.slice(splitters, block * FANOUT + 1, FANOUT - 1), lambda s: s <= F.col(key)))


def _placed(pieces: DataFrame, shards: int) -> DataFrame:
    """(range, part, shard): the largest piece first, each to the shard that is emptiest by then.

    There are at most three times as many pieces as ranges, however large the table is.
    """
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("filled"),
        F.array().cast("array<struct<range:int,part:int,shard:int>>").alias("placed"),
    )

    def place(state: Column, piece: Column) -> Column:
        emptiest = F.array_position(state["filled"], F.array_min(state["filled"])).cast("int") - 1
        filled = F.transform(state["filled"], lambda b, i: b + F.when(i == emptiest, piece["in_bytes"]).otherwise(0))
        placed = F.struct(piece["range"].alias("range"), piece["part"].alias("part"), emptiest.alias("shard"))
        return F.struct(filled.alias("filled"), F.array_append(state["placed"], placed).alias("placed"))

    largest_first = F.sort_array(F.collect_list(F.struct("in_bytes", "range", "part")), asc=False)
    return pieces.agg(F.aggregate(largest_first, start, place)["placed"].alias("placed")).select(F.inline("placed"))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 1. The law is ``bytes``: shards are as
    even as their largest texts allow, and within a small part of a range, 1/64 of a
    shard at 16 shards, where no text is large. ``slot`` numbers a shard's rows from 0
    without gaps. Equal texts share a shard unless they are larger than one together.
    ``grown_shard`` is null, as this law moves rows when shards are added.
    Null texts count as empty. Repeated rows are placed each; an empty table gives
    an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64(F.col(id_col)).alias("spread"),
        ),
        "sharding",
    )
    ranges = FANOUT * FANOUT
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("count"))

    # Texts whose copies outweigh a shard are fewer than the shards; their rows are spread over all ranges.
    heavy = rows.groupBy("key").agg(F.sum("size").alias("in_bytes")).join(F.broadcast(total)).where(F.col("in_bytes") * shards > F.col("bytes"))
    rows = rows.join(F.broadcast(heavy.select("key", F.lit(True).alias("heavy"))), "key", "left")
    rows = rows.withColumn("key", F.when(F.col("heavy"), F.xxhash64("key", "spread")).otherwise(F.col("key"))).drop("heavy")

    # A row is drawn with a chance in proportion to its size; very large rows are certain and stand for their size.
    chance = F.col("size") * (ranges * SAMPLED) / F.col("bytes")
    draw = F.shiftrightunsigned(F.xxhash64("id", "key", F.lit(1)), 11) / F.lit(float(1 << 53))
    sample = rows.join(F.broadcast(total)).where(draw < chance).select("key", F.greatest(chance, F.lit(1.0)).alias("stands_for"))
    upto = F.sum("stands_for").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    step = F.floor(upto * ranges / F.sum("stands_for").over(Window.partitionBy()))
    quantiles = sample.select("key", step.alias("step")).groupBy("step").agg(F.min("key").alias("key"))
    # Steps that a heavy row jumps over take the next key, so that there are always as many splitters.
    splitters = quantiles.agg(F.sort_array(F.collect_list(F.struct("step", "key"))).alias("q")).select(
        F.transform(
            F.sequence(F.lit(1), F.lit(ranges - 1)),
            lambda i: F.coalesce(F.get(F.filter("q", lambda s: s["step"] >= i), F.lit(0))["key"], F.lit((1 << 63) - 1)),
        ).alias("splitters")
    )

    ranged = stored(rows.join(F.broadcast(splitters)).withColumn("range", _range_of("key", "splitters")).drop("splitters"), "sharding")
    sums = F.sum("size").alias("in_bytes"), F.count("*").alias("in_count")
    fullness = F.greatest(F.col("in_bytes") / F.col("bytes"), F.col("in_count") / F.col("count")) * ranges
    parts = F.when(fullness > 2, F.ceil(fullness)).otherwise(1).cast("int")
    split = ranged.groupBy("range").agg(*sums).join(F.broadcast(total)).select("range", parts.alias("parts"))
    pieces = ranged.join(F.broadcast(split), "range").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))

    # Rows are numbered in cells, so that a piece of very many copies is not numbered in one task.
    measured = stored(pieces.groupBy("range", "part").agg(*sums).join(F.broadcast(total)).withColumn("cells", parts), "sharding")
    placed = measured.select("range", "part", "cells").join(F.broadcast(_placed(measured, shards)), ["range", "part"])
    celled = pieces.join(F.broadcast(placed), ["range", "part"]).withColumn("cell", F.pmod("spread", "cells"))
    cell = ["shard", "range", "part", "cell"]
    before = Window.partitionBy("shard").orderBy("range", "part", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = celled.groupBy(*cell).agg(F.count("*").alias("in_count"))
    starts = starts.select(*cell, F.coalesce(F.sum("in_count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("spread", "id", "key")) - 1
    return (
        celled.withColumn("within", within)
        .join(F.broadcast(starts), cell)
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("start") + F.col("within")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
