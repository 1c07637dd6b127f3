"""Keep the longest logged form of each conversation and render it for training.

Chat logs often hold a conversation several times, each snapshot longer than
the last.  A hash of each conversation's first k turns, for every k, shows
which conversations begin another one; an anti-join removes them, and only
what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Turns that are ranked together, and that one rendered piece holds at most, so
# that a conversation of millions of turns is spread over many tasks.
PIECE_TURNS = 1000
TURN = "<|im_start|>%s\n%s<|im_end|>\n"


def _ranked(conversations: DataFrame) -> DataFrame:
    """``conversations`` with chunk, place (1, 2, ... by turn), length and two hashes of role and text."""
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    turns = (
        conversations.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
        .withColumn("chunk", F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), F.lit(-1)))
        .withColumn("h1", F.xxhash64(*content)).withColumn("h2", F.xxhash64(F.lit("second"), *reversed(content)))
    )
    chunks = turns.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    chunks = chunks.select("conv_id", "chunk", (F.sum("n").over(whole.orderBy("chunk")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("length"))
    place = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", "h1", "h2"))
    return turns.withColumn("place", place).join(chunks, ["conv_id", "chunk"]).withColumn("place", F.col("before") + F.col("place"))


def _prefixes(ranked: DataFrame) -> DataFrame:
    """(conv_id, length, place, p1, p2): hashes of the first ``place`` turns, order included."""
    terms = ranked.select("conv_id", "chunk", "length", "place", F.xxhash64("place", "h1", "h2").alias("t1"), F.xxhash64("h2", "place", "h1").alias("t2"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = terms.groupBy("conv_id", "chunk").agg(F.bit_xor("t1").alias("c1"), F.bit_xor("t2").alias("c2"))
    chunks = chunks.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("c1", "c2")))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = terms.withColumn("t1", F.bit_xor("t1").over(so_far)).withColumn("t2", F.bit_xor("t2").over(so_far)).join(chunks, ["conv_id", "chunk"])
    return running.select("conv_id", "length", "place", F.col("t1").bitwiseXOR(F.col("c1")).alias("p1"), F.col("t2").bitwiseXOR(F.col("c2")).alias("p2"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The conv_id of each conversation that does not begin a longer one.

    Of equal conversations the smallest conv_id stays.  Turns are compared in
    the order of ``turn``, null first, with their roles and whole texts; rows
    without conv_id belong to no conversation.
    """
    prefixes = _prefixes(_ranked(conversations))
    # Each beginning that many conversations share becomes one row before it meets them.
    best = prefixes.groupBy("place", "p1", "p2").agg(F.max("length").alias("longest"), F.min_by("conv_id", F.struct(-F.col("length"), "conv_id")).alias("holder"))
    whole = prefixes.filter("place = length").alias("w")
    return whole.join(
        best.alias("b"),
        (F.col("w.place") == F.col("b.place")) & (F.col("w.p1") == F.col("b.p1")) & (F.col("w.p2") == F.col("b.p2")) & (F.col("b.holder") != F.col("w.conv_id")),
        "left_anti",
    ).select("conv_id")


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, piece, n_turns, text): each conversation in chat markup, in pieces of up to PIECE_TURNS turns.

    A null role is written as "unknown" and a null text as nothing.  Markup
    inside a text is broken up, so that it cannot open or close a turn.
    """
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turns = _ranked(conversations).select(
        "conv_id", F.floor((F.col("place") - 1) / PIECE_TURNS).alias("piece"), "place", F.format_string(TURN, F.coalesce("role", F.lit("unknown")), plain).alias("turn")
    )
    pieces = turns.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    return pieces.select("conv_id", "piece", F.size("turns").alias("n_turns"), F.array_join("turns.turn", "").alias("text"))


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maximal conversations of the log, rendered."""
    conversations = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return render(conversations.join(maximal_conversations(conversations), "conv_id", "left_semi"))
