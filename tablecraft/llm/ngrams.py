"""Scoring texts by how likely a word-triple model of the corpus finds them.

The model mixes four estimates of a token: a uniform one, its share of all training tokens,
its share of the tokens that followed the same word, and its share of those that followed the
same two words.  The weights of the mixture depend on how often the two words before were
seen together or, where they were seen once at most, on how often the last of them was (in
buckets of powers of two).  They are learned by expectation-maximisation on held-out counts:
each training token is judged with its own occurrence taken out of all counts (deleted
interpolation).  Contexts seen once thus carry no weight, and a text that occurs only once
gains nothing from its own words.  For learning, tokens are tallied by their rounded
estimates, with the mean of each in a cell: a table whose size does not grow with the corpus.

A token is a word, A-Z read as a-z, or the end of a text, which also stands twice before its
first word.  A missing or empty text is its end alone.  Repeated rows count each time and get
equal scores.  Documents without an id are never held out.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.blocks import Block, answer_bytes, answer_values, ask, in_blocks, replies, send
from tablecraft.llm.hashing import BASE, U, mix

ENDING = U(0x5EED0FE2D0F7E875)
RUN_BITS = 48
#: Rounded estimates: powers of two, down to 2**-38, and 0 for none.
STEPS = 40
#: Buckets of counts of one kind of context.
BUCKETS = 65
#: Logarithms of estimates are added up as integers in this fraction of a power of two, so that their order does not matter.
FRACTION = 1024
ROUNDS = 60
CELLS = "cell long, n long, single long, pair long, triple long"


def tokens(block: Block):
    """Row and hash of every token, whether it is the first of its row, and the keys of the pair and the triple that it ends."""
    words, _, _, first = block.words(lower=True)
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size + 1)
    found = np.full(len(row), ENDING)
    found[np.arange(len(words)) + np.repeat(np.arange(len(size)), size)] = words
    opening = np.diff(row, prepend=-1) != 0
    before = np.concatenate([[ENDING], found[:-1]])
    pair = mix(before * U(BASE) + found)
    second = np.where(opening, ENDING, np.concatenate([[ENDING], before[:-1]]))
    return row, found, opening, pair >> U(64 - RUN_BITS), mix(mix(pair ^ ENDING) * U(BASE) + second) >> U(64 - RUN_BITS)


def logs(share: np.ndarray) -> np.ndarray:
    """Negative binary logarithms in fractions, and -1 for 0."""
    out = np.full(len(share), -1)
    some = share > 0
    out[some] = np.rint(-FRACTION * np.log2(share[some]))
    return out


def rounded(log: np.ndarray) -> np.ndarray:
    return np.where(log < 0, 0, np.clip((log + FRACTION // 2) // FRACTION + 1, 1, STEPS - 1))


def bucket_of(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The bucket of a context, from the counts of the two words before and of the last of them."""
    power = lambda count: np.frexp(np.maximum(count, 1).astype(float))[1]
    return np.where(two > 1, power(two), BUCKETS + power(one))


def learn_weights(cells: np.ndarray, n: np.ndarray, sums: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """Weights of the four estimates for each bucket, from tallied held-out tokens and the sums of their logarithms.

    A bucket without tokens takes the weights of all buckets together.
    """
    bucket, *shares = np.unravel_index(cells, (2 * BUCKETS, STEPS, STEPS, STEPS))
    values = [np.where(q > 0, 2.0 ** (-log / (n * FRACTION)), 0) for q, log in zip(shares, sums)]
    estimates = np.stack([np.full(len(cells), 1 / (vocabulary + 1)), *values])

    def fit(some: np.ndarray) -> np.ndarray:
        weights, given, times = np.full(4, 1 / 4), estimates[:, some], n[some]
        for _ in range(ROUNDS):
            parts = weights[:, None] * given
            weights = (parts / parts.sum(0) * times).sum(1)
            weights = np.maximum(weights / weights.sum(), 1e-9)
        return weights / weights.sum()

    if not n.sum():
        return np.tile([1.0, 0, 0, 0], (2 * BUCKETS, 1))
    everything = fit(n > 0)
    return np.stack([fit(some) if (some := bucket == b).any() else everything for b in range(2 * BUCKETS)])


def score_texts(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text",
                block_bytes: int = 8 << 20) -> DataFrame:
    """Base-10 log probability of each text under models of the rows where ``held_out`` is false.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one single-token model) and ``score`` (the mixture).
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    blocks, buckets = in_blocks(source, "id", "text", block_bytes)

    def counted(keys: np.ndarray, row: np.ndarray, block: Block, bits: int) -> pa.Table:
        held = block.table["held"].to_numpy()
        found, which = np.unique(keys, return_inverse=True)
        count = np.bincount(which, weights=~held[row], minlength=len(found)).astype(np.uint64)
        return send(block.table["_block"][0].as_py(), found, [count], bits, buckets)

    def singles(table: pa.Table) -> pa.Table:
        row, found, *_ = tokens(block := Block(table, "id", "text"))
        return counted(found, row, block, 64)

    def pairs(table: pa.Table) -> pa.Table:
        row, _, _, pair, _ = tokens(block := Block(table, "id", "text"))
        return counted(pair, row, block, RUN_BITS)

    def triples(table: pa.Table) -> pa.Table:
        row, *_, triple = tokens(block := Block(table, "id", "text"))
        return counted(triple, row, block, RUN_BITS)

    def add(groups: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
        return np.add.reduceat(values[0].astype(np.uint64), groups)

    def counts(block: Block, answers: pa.Table):
        """Of every token: its row and the counts of it, of the last word before it, of the pair that it ends, of the two
        words before it and of the triple that it ends; and the corpus totals."""
        row, found, opening, pair, triple = tokens(block)
        single, two, three = (replies(answers, i * buckets, (i + 1) * buckets)[np.unique(keys, return_inverse=True)[1]].astype(np.int64)
                              for i, keys in enumerate((found, pair, triple)))
        ending = single[-1]  # the last token ends a text
        before = np.concatenate([[ending], single[:-1]])
        context = np.where(opening, ending, np.concatenate([[ending], two[:-1]]))
        total, distinct = replies(answers, 3 * buckets, 3 * buckets + 1).astype(np.int64)
        return row, single, before, two, context, three, total, distinct

    def tally(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("cell", "n", "single", "pair", "triple")})
        block = Block(table, "id", "text")
        row, *known, total, _ = counts(block, answers)
        some = ~block.table["held"].to_numpy()[row]
        single, before, two, context, three = (x[some] for x in known)
        found = [logs((part - 1) / np.maximum(whole - 1, 1)) for part, whole in ((single, total), (two, before), (three, context))]
        cell, which, n = np.unique(np.ravel_multi_index((bucket_of(context, before), *map(rounded, found)), (2 * BUCKETS, STEPS, STEPS, STEPS)),
                                   return_inverse=True, return_counts=True)
        sums = (np.bincount(which, weights=x, minlength=len(cell)).astype(np.int64) for x in found)
        return pa.table({"cell": cell.astype(np.int64), "n": n, **dict(zip(("single", "pair", "triple"), sums))})

    def weights(table: pa.Table) -> pa.Table:
        got = learn_weights(table["cell"].to_numpy(), table["n"].to_numpy(), [table[c].to_numpy() for c in ("single", "pair", "triple")],
                            table["distinct"][0].as_py())
        return pa.table({"weights": pa.array([got.tobytes()], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, "id", "text")
        row, single, before, two, context, three, total, distinct = counts(block, answers)
        mixed = np.frombuffer(answers["weights"].drop_null()[0].as_py()).reshape(-1, 4)[bucket_of(context, before)]
        chance = (mixed[:, 0] / (distinct + 1) + mixed[:, 1] * single / max(total, 1)
                  + mixed[:, 2] * two / np.maximum(before, 1) + mixed[:, 3] * three / np.maximum(context, 1))
        n = len(block.ids)
        of = lambda x: np.bincount(row, weights=x, minlength=n)
        size = of(np.ones(len(row)))
        return pa.table({
            "id": block.table["id"], "held_out": block.table["held"], "n_tokens": size.astype(np.int64),
            "n_known": of(single > 0).astype(np.int64), "train_tokens": np.full(n, total),
            "base_score": of(np.log10(single + 1)) - size * np.log10(total + distinct + 1), "score": of(np.log10(chance))})

    alone = ask(blocks, singles, add, lambda found: [found.sum(), (found > 0).sum()])
    runs = [ask(blocks, keys, add).withColumn("bucket", F.col("bucket") + i * buckets) for i, keys in ((1, pairs), (2, triples))]

    def sums(table: pa.Table) -> pa.Table:
        got = np.sum([answer_values(x.as_py()).astype(np.int64) for x in table["reply"]], axis=0)
        return pa.table({"total": pa.array([int(got[0])], pa.int64()), "distinct": pa.array([int(got[1])], pa.int64()),
                         "reply": pa.array([answer_bytes(got.astype(np.uint64))], pa.binary())})

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("block")
    totals = alone.where("block = -1").groupBy().applyInArrow(sums, "total long, distinct long, reply binary")
    answers = (alone.where("block >= 0").union(runs[0]).union(runs[1]).union(totals.select(everywhere, F.lit(3 * buckets).alias("bucket"), "reply"))
               .repartition("block"))  # dealt out once for both readings
    cells = (blocks.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(tally, CELLS)
             .groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("n", "single", "pair", "triple"))))
    learned = (cells.crossJoin(F.broadcast(totals.select("distinct")))  # one row
               .groupBy().applyInArrow(weights, "weights binary"))
    # The weights join the answers where these lie, in the one row of each block that has the totals.
    known = answers.crossJoin(F.broadcast(learned)).withColumn("weights", F.when(F.col("bucket") == 3 * buckets, F.col("weights")))
    out = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return (blocks.groupBy("_block").cogroup(known.groupBy("block")).applyInArrow(score, out)
            .withColumnRenamed("id", key))


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of the training counts."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    held = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return score_texts(held, "held_out")
