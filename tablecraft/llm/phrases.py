"""Finding phrases whose words stand together more often than chance would have it.

A phrase counts if it occurs ``fewest`` times in its language.  There are far more runs of
words than memory for counters, so a first reading keeps Misra-Gries summaries: the key space
is cut into buckets, and each has room for several times its mass (all that was counted into it)
divided by ``fewest``.  When a summary is full, the same amount is taken from every counter and
empty ones go.  What is taken stays below ``fewest``, however the summaries are merged, so
every frequent run survives, with some others.  Single words and pairs are summarised first;
longer runs only where all their pairs survived.  The survivors are marked in a bitmap of fixed size, and a last
reading counts the runs it holds exactly, by their words.

Texts are cut into pieces at punctuation and line ends, pieces into words at spaces and tabs;
A-Z count as a-z.  Missing or repeated values: a missing text has no words, a missing language
is ``und``, and repeated rows count each time.  An empty table gives no phrases.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.blocks import MESSAGE, Block, binaries, give_back_memory, received, send, spread, unpack, unpack_all
from tablecraft.llm.hashing import LOWER, U, mix, piece_hash, prefix_sums
from tablecraft.llm.passages import joined_words
from tablecraft.sources.storage import checkpointed

#: What ends a piece of text, and what separates words as well.
ENDING = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
APART = ENDING | np.isin(np.arange(256), [9, 32])
KEY_BITS = 48
BITMAP_BITS = 27
#: Counters of a summary for each one that the guarantee asks for; more of them leave fewer rare survivors.
ROOM = 8
#: Keys that a task gathers before it sends them, and rows that it reads at once.
GATHERED, ROWS = 1 << 22, 2000


class Runs:
    """The words of some texts and the runs of words inside one piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.block = Block(pa.table({"id": np.arange(batch.num_rows), "text": batch["text"]}), "id", "text")
        self.block.data = LOWER[self.block.data]
        words, self.start, self.end, self.first = self.block.words(blank=APART)
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(self.first))
        self.piece = np.cumsum(ENDING[self.block.data], dtype=np.int32)[self.start] + self.row
        self.sums, self.salt = prefix_sums(words), mix(batch["salt"].to_numpy().view(np.uint64))

    def of_length(self, longest: int, bitmap: np.ndarray | None = None, known: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words and hashes of its runs, without those that hold a shorter run left out.

        Runs of up to ``known`` words are left out if ``bitmap`` does not hold them.
        """
        alive = np.ones(len(self.start) + 1, bool)
        for length in range(1, longest + 1):
            at = np.flatnonzero(alive[:-1] & (alive[1:] if length > 1 else True))
            at = at[at + length <= len(self.piece)]
            at = at[self.piece[at] == self.piece[at + length - 1]]
            found = mix(piece_hash(self.sums, at, at + length) ^ self.salt[self.row[at]])
            if length <= known:
                place = (found >> U(64 - BITMAP_BITS)).astype(np.int64)
                kept = bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0
                at, found = at[kept], found[kept]
            alive = np.zeros(len(alive), bool)
            alive[at] = True
            yield length, at, found


class Summary:
    """Counters of at most ``room`` keys; ``taken`` is by how much a count may be too low."""

    def __init__(self, room: int):
        self.room, self.taken = room, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts of keys, which may repeat."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])[:len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(keys) > self.room:
            most = np.partition(counts, len(counts) - self.room - 1)[len(counts) - self.room - 1]
            self.taken += int(most)
            keys, counts = keys[counts > most], counts[counts > most] - most
        self.keys, self.counts = keys, counts

    def possible(self, fewest: int) -> np.ndarray:
        """All keys that may have been counted ``fewest`` times."""
        return self.keys[self.counts + self.taken >= fewest]


def possible_runs(docs: DataFrame, longest: int, fewest: int, buckets: int, bitmap: np.ndarray | None, known: int) -> np.ndarray:
    """A bitmap of the runs of more than ``known`` and up to ``longest`` words that may occur ``fewest`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def message() -> Iterator[pa.RecordBatch]:
            found, times = np.unique(np.concatenate(keys), return_counts=True)
            yield from send(0, found, [times.astype(np.uint64)], KEY_BITS, buckets).to_batches()

        keys, size = [], 0
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                for length, _, found in Runs(part).of_length(longest, bitmap, known):
                    if length > known:
                        keys.append(found >> U(64 - KEY_BITS))
                        size += len(found)
                if size >= GATHERED:
                    yield from message()
                    keys, size = [], 0
        if size:
            yield from message()

    def merge(table: pa.Table) -> pa.Table:
        counts = [unpack(unpack_all(x.as_py())[2]) for x in table["payload"]]
        summary = Summary(ROOM * (sum(int(c.sum()) for c in counts) // fewest + 1))
        waiting, size = [], 0
        for i, count in enumerate(counts):
            waiting.append((received(table.slice(i, 1))[0], count.astype(np.int64)))
            size += len(count)
            if size >= summary.room or i == len(counts) - 1:
                summary.add(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        bits, bucket = np.zeros((1 << BITMAP_BITS) // buckets, bool), table["bucket"][0].as_py()
        bits[(summary.possible(fewest) >> U(KEY_BITS - BITMAP_BITS)).astype(np.int64) - bucket * len(bits)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = docs.mapInArrow(count, MESSAGE).groupBy("bucket").applyInArrow(merge, "bucket int, bits binary").toArrow()  # 16 MB at most
    out = np.zeros((buckets, (1 << BITMAP_BITS) // buckets // 8), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"]):
        out[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return out.reshape(-1)


def frequent_runs(docs: DataFrame, longest: int = 5, fewest: int = 100, text: str = "text", lang: str = "lang",
                  bucket_bytes: int = 32 << 20) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a space) and exact count ``f`` of all runs of up to ``longest`` words found ``fewest`` times.

    The empty phrase has the number of all words of a language.
    """
    source = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang")).withColumn("salt", F.xxhash64("lang"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << min(BITMAP_BITS - 3, (size // bucket_bytes).bit_length())
    short = min(2, longest)
    bitmap = possible_runs(source, short, fewest, buckets, None, 0)
    if longest > short:
        bitmap |= possible_runs(source, longest, fewest, buckets, bitmap, short)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of some texts with their counts, in a row for each bucket."""
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                give_back_memory()
                runs = Runs(part)
                salt, row, which = np.unique(runs.salt, return_index=True, return_inverse=True)
                found = [(salt, runs.first[row], row, 0 * row, np.bincount(which, weights=np.diff(runs.first)))]
                for length, at, keys in runs.of_length(longest, bitmap, longest):
                    keys, first, times = np.unique(keys, return_index=True, return_counts=True)
                    found.append((keys, at[first], runs.row[at[first]], np.full(len(first), length), times))
                keys, at, row, length, times = (np.concatenate(x) for x in zip(*found))
                bucket = ((keys >> U(32)) * U(buckets) >> U(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, at, row, length, times = (x[order] for x in (bucket, at, row, length, times))
                word = spread(at, length)
                data, sizes = joined_words(runs.block, runs.start[word], runs.end[word], np.repeat(np.arange(len(at)), length))
                sizes = np.append(sizes, np.zeros(len(at), np.int64))[:len(at)]
                full, first = np.unique(bucket, return_index=True)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), lists(part["lang"].take(pa.array(row))), lists(binaries(data, sizes).cast(pa.string())),
                     lists(pa.array(times.astype(np.int64)))], ["bucket", "lang", "phrase", "f"])

    def total(table: pa.Table) -> pa.Table:
        flat = pa.table({c: pc.list_flatten(table[c]) for c in ("lang", "phrase", "f")})
        counts = flat.group_by(["lang", "phrase"]).aggregate([("f", "sum")]).rename_columns(["lang", "phrase", "f"])
        return counts.filter(pc.or_(pc.greater_equal(counts["f"], fewest), pc.equal(counts["phrase"], "")))

    return (source.mapInArrow(count, "bucket int, lang array<string>, phrase array<string>, f array<long>")
            .groupBy("bucket").applyInArrow(total, "lang string, phrase string, f long"))


def collocations(docs: DataFrame, longest: int = 5, fewest: int = 100, most: int = 2000, text: str = "text", lang: str = "lang",
                 bucket_bytes: int = 32 << 20) -> DataFrame:
    """The ``most`` phrases of each language that hold together best.

    A phrase of 2 to ``longest`` words found ``a`` times is cut after each of its words; parts found ``l`` and ``r`` times in
    ``n`` words give the score 1000 a n / (l r), and the cut of the lowest score counts.  Phrases
    that always stand inside a longer one are left out.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = checkpointed(frequent_runs(docs, longest, fewest, text, lang, bucket_bytes))
    phrases = (counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
               .select("lang", "phrase", "words", F.col("f").alias("a")))
    joined = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    total = part("none", "n").where("none = ''").drop("none")
    exact = "cast({} AS decimal(19, 0)) * cast({} AS decimal(19, 0))".format
    scored = (cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
              .withColumn("score", F.expr(f"({exact('1000 * a', 'n')}) div ({exact('l', 'r')})"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # A phrase inside a longer one found as often is also inside one that is longer by a word.
    inside = phrases.where(F.size("words") > 2).select(
        "lang", "a", F.explode(F.array(joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words") - 1))).alias("phrase"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.join(inside, ["lang", "phrase", "a"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", place.cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language in all documents that hold together best."""
    return collocations(spark.read.parquet(os.path.join(tables, "documents.parquet")))
