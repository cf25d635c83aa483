"""Mixing the sources of a corpus to target weights, as DataFrame functions only.

Each source's documents, in a fixed pseudorandom order, form one stream of words
that is cut into blocks of equal length. A source gets as many slots of the mixture
as its target asks. Every slot falls into an output shard at random, so the numbers
of a shard's slots by source are a multinomial draw, while all shards together meet
the targets. A permutation of the source's block numbers tells which block fills a
slot; each block is used before any is used again. Slots and blocks then join by
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
#: Documents whose places in a stream one task adds up.
RUN_ROWS = 5000
SPACES = r"[\x20\x09-\x0D]+"
#: Primes that step through a source's block numbers, one for each round of use.
STEPS = (2_147_483_647, 2_147_483_629, 2_147_483_587)


def words_of(text: Column) -> Column:
    """The words of a text between white space; none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def targets(sizes: DataFrame) -> DataFrame:
    """sizes (source, source_size) and each source's target and number.

    Sources in code point order, null last, weigh WEIGHTS in turn, and share the sum
    of all sizes. No target exceeds MOST_REPEATS times its source's size: the level,
    words per weight, rises until the others have taken up what is left over.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)))
    most = F.col("source_size") * MOST_REPEATS
    fullest = Window.orderBy(most / F.col("weight"), "source_no")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / weight_left)
    target = F.least(most.cast("double"), F.max("level").over(all_rows) * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def last_block_turn(turn: Column) -> Column:
    """At which place in a round of use a source's last block comes, which may be short."""
    return (turn * 7919 + F.col("source_no")) % F.col("blocks")


def slot_counts(sources: DataFrame) -> DataFrame:
    """sources that have words, with blocks and slots.

    The slots hold as many words as come nearest to the target: whole rounds of all
    blocks, then the first blocks of one more round. Every source has one at least.
    """
    sized = sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - rounds * F.col("source_size")
    missing = F.col("blocks") * BLOCK_WORDS - F.col("source_size")  # in the last block
    last = last_block_turn(rounds)
    without = F.least(F.round(rest / BLOCK_WORDS).cast("long"), last)
    through = F.greatest(F.round((rest + missing) / BLOCK_WORDS).cast("long"), last + 1)
    nearer = F.abs(through * BLOCK_WORDS - missing - rest) < F.abs(without * BLOCK_WORDS - rest)
    return sized.withColumn("slots", F.greatest(rounds * F.col("blocks") + F.when(nearer, through).otherwise(without), F.lit(1)))


def slots(sources: DataFrame) -> DataFrame:
    """Every slot of the mixture: shard, slot, source_no and block."""
    counted = slot_counts(sources)
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS), F.lit(1))
    starts = counted.withColumn("shards", shards).withColumn("start", F.explode(F.expr(f"sequence(0L, slots - 1, {SHARD_SLOTS}L)")))
    spread = starts.repartition("source_no", "start")  # a large source is many rows here
    each = spread.withColumn("slot", F.explode(F.expr(f"sequence(start, least(start + {SHARD_SLOTS}, slots) - 1)")))
    turn = F.expr("slot div blocks")
    step = F.get(F.array(*[F.lit(s) for s in STEPS]), turn.cast("int")).cast("decimal(10,0)")
    after_last = F.expr("slot % blocks") + F.col("blocks") - last_block_turn(turn)
    place = F.col("blocks") - 1 - (after_last.cast("decimal(18,0)") * step) % F.col("blocks")
    return each.select(F.pmod(F.xxhash64("source_no", "slot"), F.col("shards")).alias("shard"), "source_no", "slot", place.cast("long").alias("block"))


def streams(docs: DataFrame, sources: DataFrame, runs: DataFrame) -> DataFrame:
    """docs with source_no, source_size, target and start: the words before each in its source's stream."""
    order = Window.partitionBy("source_no", "run").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    known = docs.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return known.join(runs, ["source_no", "run"]).withColumn("start", F.col("run_start") + F.coalesce(F.sum("size").over(order), F.lit(0)))


class Mixture:
    """A mixture of docs (doc_id, source, text).

    documents: one row per document with size, source_size, target and start.
    pieces(): the mixture itself. The plan depends on the rows alone, so a rerun
    gives the same mixture. Null, empty and blank texts have size 0 and are never
    taken; a null source is a source of its own. Repeated rows each have their
    place. Other columns are not read.
    """

    def __init__(self, docs: DataFrame):
        self.runs_of_rows = max(1, docs.count() // RUN_ROWS)
        self.docs = docs.select("doc_id", "source", "text")
        sized = stored(self._sized().drop("words"), "mixing-sizes")
        self.sources = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixing-sources")
        numbered = sized.join(self.sources, sized.source.eqNullSafe(self.sources.source))
        runs = numbered.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
        before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        self.runs = stored(runs.select("source_no", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_start")), "mixing-runs")
        self.documents = streams(sized, self.sources, self.runs)

    def _sized(self) -> DataFrame:
        split = self.docs.select("doc_id", "source", words_of(F.col("text")).alias("words"), F.xxhash64("text").alias("text_hash"))
        run = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(self.runs_of_rows))
        return split.select("*", F.size("words").cast("long").alias("size"), run.alias("run"))

    def pieces(self, text: bool = True) -> DataFrame:
        """What each slot holds: shard, source, source_no, slot, block, doc_id, start, first, n_words, and text if asked.

        A block holds one piece of each document that it cuts across: n_words words
        from word `first` on. Blocks are in order by shard, source_no and slot,
        pieces within a block by start.
        """
        rows = streams(self._sized(), self.sources, self.runs) if text else self.documents
        cut = f"""inline(transform(sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS}), b -> struct(
            b AS block,
            greatest(b * {BLOCK_WORDS} - start, 0L) AS first,
            least((b + 1) * {BLOCK_WORDS} - start, size) - greatest(b * {BLOCK_WORDS} - start, 0L) AS n_words
            {f", array_join(slice(words, int(greatest(b * {BLOCK_WORDS} - start, 0L)) + 1, {BLOCK_WORDS} - int(greatest(start - b * {BLOCK_WORDS}, 0L))), ' ') AS text" if text else ""})))"""
        parts = rows.where("size > 0").select("doc_id", "source", "source_no", "start", F.expr(cut))
        # Spark expects few slots, since it doesn't see how many rows explode makes, and would broadcast them.
        return slots(self.sources).hint("merge").join(parts, ["source_no", "block"])


def taken_words(mixture: Mixture) -> DataFrame:
    """Every document with size, source_size, target and taken: the words that the mixture takes from it, repeats counted."""
    taken = mixture.pieces(text=False).groupBy("source_no", "start").agg(F.sum("n_words").alias("taken")).withColumn("size_known", F.lit(True))
    docs = mixture.documents.withColumn("size_known", F.col("size") > 0)  # empty documents share a start with the next one
    return docs.join(taken, ["source_no", "start", "size_known"], "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
