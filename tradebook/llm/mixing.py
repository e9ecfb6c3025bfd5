"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source is a stream of its documents in a random, repeatable order, passed over again where
its target exceeds its size, and cut into equal blocks. A binary tree splits the blocks of all
sources among the output shards: every node deals a random subset of exactly the right size to
its left half, so the sources' quotas in a shard follow a multivariate hypergeometric law and add
up exactly. Documents follow their block to a shard and get a random place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.common import stored, unused_name, with_lasting_rows, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
SHARDS = 64
BLOCKS_PER_SHARD = 32
#: Documents ordered by one task at a time when a source's stream is laid out.
ROWS_PER_BUCKET = 2_000
SEED = 17


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take per source: `share` of all words, dealt by weight under a cap per source.

    Weights repeat over the sources in code point order, null last. A source stops at `max_passes`
    times its size and the rest goes to the others by weight. That fixed point is a common level
    per unit of weight, the largest one reached when sources fill up in order of cap / weight.
    The windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count(F.lit(1)).alias("documents"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * max_passes)
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("budget") - filled) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.col("weight") * F.col("level")))
            .withColumn("quota", F.round("target").cast("long"))
            .select("source", "source_no", "source_size", "documents", "target", "quota",
                    "budget"))


def _deal_blocks(targets: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """Split every source's blocks among the shards; one row per block with its shard.

    The root holds about shards * blocks_per_shard block numbers, whatever the size of the data.
    """
    numbers = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                          lambda b: F.struct(F.col("source_no"), b.alias("block")))
    nodes = (targets.filter("blocks > 0")
             .agg(F.flatten(F.collect_list(numbers)).alias("blocks"))
             .select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "blocks"))
    width = shards
    while width > 1:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.size("blocks")
        left = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low"))).cast("int")
        shuffled = F.array_sort(F.transform("blocks", lambda b: F.struct(
            F.xxhash64(F.lit(seed), F.col("low"), F.col("high"), b["source_no"], b["block"])
            .alias("draw"), b["source_no"].alias("source_no"), b["block"].alias("block"))))
        nodes = nodes.select("low", "high", middle.alias("middle"), left.alias("left"),
                             F.transform(shuffled, lambda b: b.dropFields("draw")).alias("blocks"))
        halves = F.array(
            F.struct(F.col("low"), F.col("middle").alias("high"),
                     F.slice("blocks", F.lit(1), F.col("left")).alias("blocks")),
            F.struct(F.col("middle").alias("low"), F.col("high"),
                     F.slice("blocks", F.col("left") + 1, F.size("blocks")).alias("blocks")))
        # A node of one shard has an empty left half.
        nodes = nodes.select(F.inline(halves)).filter("low < high")
        width = -(-width // 2)
    return nodes.select(F.col("low").alias("shard"), F.inline("blocks"))


def draw_mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE,
             max_passes: int = MAX_PASSES, shards: int = SHARDS,
             blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = SEED,
             row: Column | None = None) -> DataFrame:
    """Decide how many words of each document every pass of the mix takes, and where they go.

    Returns one row per input row and pass: doc_id, row, source, size, source_size, target, pass,
    words, shard, place. Sorting a shard by place, then row, gives its order. The words of a source add up to
    its rounded target; only the document at the end of a source's draw is taken in part. Where
    a pass takes nothing, words is 0 and shard null. Null and empty texts have size 0 and take no
    part; a null source is a source like any other; repeated rows are drawn one by one; an empty
    table gives an empty result. Equal inputs give equal draws in every run.
    `row` tells the input rows apart; without it they are numbered here. Places are drawn from the
    doc_id, so they don't depend on how the input is partitioned.
    """
    row = F.monotonically_increasing_id() if row is None else row
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               row.alias("row")), "mix-sizes")
    targets = source_targets(sizes, weights, share, max_passes)
    blocks = F.round(F.col("target") / F.col("budget") * shards * blocks_per_shard)
    targets = targets.withColumn("blocks", F.when(
        F.col("quota") > 0, F.greatest(blocks, F.lit(1))).otherwise(0).cast("int"))

    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    buckets = F.ceil(F.col("documents") / ROWS_PER_BUCKET)
    of_source = targets.withColumnRenamed("source", "name")
    placed = (sizes.join(of_source, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("key", key)
              .withColumn("bucket", F.floor((F.shiftrightunsigned("key", 11) / float(2 ** 53))
                                            * buckets)))
    starts = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .select("source_no", "bucket", _sum_before("words", ["source_no"], ["bucket"])
                      .alias("bucket_start")))
    position = F.col("bucket_start") + F.col("in_bucket") + F.col("pass") * F.col("source_size")
    words = F.greatest(F.least(F.col("quota") - F.col("position"), F.col("size")), F.lit(0))
    drawn = (placed
             .withColumn("in_bucket", _sum_before("size", ["source_no", "bucket"],
                                                  [F.shiftrightunsigned("key", 11), "doc_id", "row"]))
             .join(starts, ["source_no", "bucket"])
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
             .withColumn("position", position)
             .withColumn("words", words)
             .withColumn("block", F.when(F.col("words") > 0, F.floor(
                 F.col("position") * F.col("blocks").cast("double") / F.col("quota")).cast("int"))))
    dealt = _deal_blocks(targets, shards, blocks_per_shard, seed)
    return (drawn.join(dealt, ["source_no", "block"], "left")
            .withColumn("place", F.xxhash64(F.lit(seed), "shard", "doc_id", "pass"))
            .select("doc_id", "row", "source", "size", "source_size", "target", "pass", "words",
                    "shard", "place"))


def _sum_before(column: str, keys: list, order: list) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order)
    return F.coalesce(F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its n-th word and the white space after it."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(parts, F.lit(1), (words + leading).cast("int")), "")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the input's columns, one row per document and pass that takes words.

    Rows come shard by shard, each shard in the order of its places, so that neighbours are a
    random draw from all sources. Large shards are spread over several partitions. A document
    taken in part keeps its first words. Every row follows its own draw, also where rows repeat a
    doc_id or have none.
    Options are those of `draw_mix`.
    """
    row, draw = unused_name(docs, "row"), unused_name(docs, "draw")
    rows = with_lasting_rows(docs, row)
    draws = stored(draw_mix(rows, row=F.col(row), **options).filter("words > 0").select(
        F.col("row").alias(row), F.struct("shard", "place", "row", "words", (
            F.col("words") < F.col("size")).alias("cut")).alias(draw)), "mix-draws")
    text = F.when(F.col(f"{draw}.cut"), first_words(F.col("text"), F.col(f"{draw}.words"))).otherwise(
        F.col("text"))
    return (rows.join(draws, row).withColumn("text", text)
            .repartitionByRange(f"{draw}.shard", f"{draw}.place").sortWithinPartitions(draw)
            .select(*docs.columns))
