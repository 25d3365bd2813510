"""Token ids of a corpus in binary shards with an index by document id.

Shards hold the ids of documents in ascending id order, as many bytes per token as the
vocabulary needs.  The index of a shard is a minimal perfect hash: levels of bits in which a
key owns the first place that no other key wants, and its number is the count of owned places
before it.  A stored fingerprint tells keys that were never added.  A lookup thus takes a few
steps however large the shard is, without storing or searching the keys in order.

A missing or empty text has the end id alone.  Documents without an id come last and are
found under the largest integer; rows that share an id follow each other, and the index
leads to the first.  The strings of special tokens inside a text are encoded as ordinary text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm import files
from tablecraft.llm.blocks import LAST
from tablecraft.llm.hashing import BASE, U, mix
from tablecraft.sources.storage import checkpointed, fresh_dir

#: Words after which a worker forgets the encodings of those not in use, to bound its memory.
REMEMBERED = 600_000
SEPARATOR = "\0"
#: Bytes of text that are split into words at once.
PART_BYTES = 8 << 20
#: Texts whose letters lower-case one by one, without other composed forms.
LATIN = r"^[\x{0}-\x{ff}]*$"
#: A letter before a sign: the tokenizer always cuts there, so that a word is the same with any sign after it.
LETTER_SIGN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"


class KeyIndex:
    """Maps distinct integer keys to the numbers 0 to n-1 given with them."""

    def __init__(self, levels: list[np.ndarray], marks: np.ndarray, numbers: np.ndarray):
        self.levels, self.marks, self.numbers = levels, marks, numbers
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - 1)
            before += int(bits.sum())

    @staticmethod
    def _hash(keys: np.ndarray, level: int) -> np.ndarray:
        return mix(keys.astype(np.int64).view(np.uint64) + U(((level + 1) * BASE) % (1 << 64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], np.arange(len(keys))
        slots = np.zeros(len(keys), np.int64)
        before = 0
        while len(left):
            size = 2 * len(left) + 1
            place = (cls._hash(keys[left], len(levels)) % U(size)).astype(np.int64)
            bits = np.bincount(place, minlength=size) == 1
            own = bits[place]
            slots[left[own]] = before + np.cumsum(bits)[place[own]] - 1
            before += int(own.sum())
            levels.append(bits)
            left = left[~own]
        marks, numbers = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        marks[slots] = cls._hash(keys, -1) >> U(32)
        numbers[slots] = np.arange(len(keys))
        return cls(levels, marks, numbers)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for a key that was not added."""
        slot = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (self._hash(keys[left], level) % U(len(bits))).astype(np.int64)
            hit = bits[place]
            slot[left[hit]] = self.ranks[level][place[hit]]
            left = left[~hit]
        out = np.full(len(keys), -1)
        some = np.flatnonzero(slot >= 0)
        some = some[self.marks[slot[some]] == self._hash(keys[some], -1) >> U(32)]
        out[some] = self.numbers[slot[some]]
        return out


def write_shard(folder: str, keys: np.ndarray, sizes: np.ndarray, ids: list[bytes], width: int) -> str:
    """Write documents in key order: a header, the index, document keys and ends, then all ids."""
    own, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(own)
    parts = [np.array([len(b) for b in index.levels], np.int64), np.packbits(np.concatenate([[], *index.levels]).astype(bool)),
             index.marks, first.astype(np.uint32)[index.numbers], keys.astype(np.int64), np.cumsum(sizes).astype(np.int64)]
    out, address = files.create(folder, ".tokens")
    with out:
        out.write(np.array([width, *(p.nbytes for p in parts)], "<i8").tobytes())
        for part in [*(p.tobytes() for p in parts), *ids]:
            out.write(part)
    return address


class Shard:
    """A written shard: ``keys`` of its documents, and the ids of any of them by key."""

    def __init__(self, address: str):
        self.file = files.open_anywhere(address)
        width, *sizes = np.frombuffer(self.file.read(56), "<i8").tolist()
        kinds = (np.int64, np.uint8, np.uint32, np.uint32, np.int64, np.int64)
        lengths, bits, marks, numbers, self.keys, self.ends = (np.frombuffer(self.file.read(n), t) for n, t in zip(sizes, kinds))
        self.kind, self.begin = np.dtype(f"<u{width}"), 56 + sum(sizes)
        bits = np.unpackbits(bits)[:lengths.sum()].astype(bool)
        self.index = KeyIndex(np.split(bits, np.cumsum(lengths)[:-1]) if len(lengths) else [], marks, numbers)

    def place(self, number: int) -> tuple[int, int]:
        """Where the ids of a document begin and end among all ids of the shard."""
        return int(self.ends[number - 1]) if number else 0, int(self.ends[number])

    @cached_property
    def ids(self) -> np.ndarray:
        """The ids of all documents."""
        return np.frombuffer(self.file.read_at(int(self.ends[-1]) * self.kind.itemsize, self.begin), self.kind)

    def get(self, key: int) -> np.ndarray | None:
        """The token ids of the document ``key``, or None; reads no other document's."""
        number = int(self.index.find(np.array([key]))[0])
        if number < 0:
            return None
        first, end = self.place(number)
        return np.frombuffer(self.file.read_at((end - first) * self.kind.itemsize, self.begin + first * self.kind.itemsize), self.kind)


def find_document(shards: DataFrame, key: int) -> np.ndarray | None:
    """The token ids of the document ``key`` in written shards, or None."""
    found = shards.where(F.col("first") <= key).agg(F.max_by("path", "first")).first()[0]  # shards follow each other by key
    return found and Shard(found).get(key)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and letter case, remembering words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        # Letters that lower-case to one letter and have no other composed form, as the model spells them.
        letters = [chr(i) for i in range(256) if chr(i).isalpha() and len(chr(i).lower()) == 1]
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spell(c.lower())[0][0] for c in letters}
        self.packed = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.separator = self._ids(SEPARATOR)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}")

    def learn(self, words: set[str]) -> None:
        model, packed, plain = self.tokenizer.model.tokenize, self.packed, []
        for word in words:
            if word.isalpha() and (word.isascii() or max(word) <= "\xff"):  # a single piece for the model
                spelled = word if word.isascii() else word.translate(self.spelling)
                self.known[word] = b"".join([packed[t.id] for t in model(spelled)])
            elif SEPARATOR not in word:
                plain.append(word)
        for part in (plain[i:i + 1000] for i in range(0, len(plain), 1000)):
            ids = self._ids(f" {SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self.separator[0])
            starts, ends = np.append(0, cuts + 1), np.append(cuts, len(ids))
            raw, w = ids.tobytes(), self.width
            self.known.update((word, raw[a * w:b * w]) for word, a, b in zip(part, starts.tolist(), ends.tolist()))
        self.known.update((w, self._ids(w).tobytes()) for w in words if SEPARATOR in w)

    def word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word; words that differ in case alone are encoded once."""
        lower = pc.if_else(pc.match_substring_regex(words, LATIN), pc.utf8_lower(words), words)
        keys = lower.to_numpy(zero_copy_only=False).tolist()
        wanted = set(keys)
        if len(self.known) > REMEMBERED:
            self.known = {k: self.known[k] for k in wanted.intersection(self.known)}
        self.learn(wanted.difference(self.known))
        return pa.array([self.known[k] for k in keys], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        out, rows = [], max(1, len(texts) * PART_BYTES // max(1, texts.nbytes))
        for part in (texts[i:i + rows].cast(pa.large_string()).fill_null("") for i in range(0, len(texts), rows)):
            odd = pc.match_substring_regex(part, "[\x1c-\x1f]")  # white space for Arrow, signs for the tokenizer
            words = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.if_else(odd, "", part), LETTER_SIGN, r"\1 \2"))
            coded = words.flatten().dictionary_encode()
            ids = self.word_ids(coded.dictionary).take(coded.indices)
            found = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
            for i in np.flatnonzero(odd):
                found[i] = self._ids(part[i].as_py()).tobytes()
            out += found
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, key: str = "doc_id", text: str = "text",
                 shard_bytes: int = 32 << 20) -> DataFrame:
    """Write the token ids of all texts below ``folder``, each text followed by ``end_id``.

    Returns the shards: ``first`` (smallest key), ``path`` and ``n_tokens``.  ``tokenizer`` is
    the path of a tokenizer file that every executor can read; its texts must be encoded word
    by word, in lower case and with white space dropped.  ``shard_bytes`` is the text aimed at per shard.
    """
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"), F.col(text).alias("text"))
    shards = -(-(source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes) or 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes, ids = word_encoder(tokenizer), [], [], []
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        for batch in batches:
            keys.append(batch["key"].to_numpy())
            found = [x + end for x in encoder.encode(batch["text"])]
            sizes.append(np.array([len(x) // encoder.width for x in found], np.int64))
            ids.append(b"".join(found))
        if keys and len(keys[0]):
            keys, sizes = np.concatenate(keys), np.concatenate(sizes)
            path = write_shard(folder, keys, sizes, ids, encoder.width)
            yield pa.RecordBatch.from_pydict({"first": keys[:1], "path": [path], "n_tokens": [int(sizes.sum())]})

    return checkpointed(source.repartitionByRange(shards, "key").sortWithinPartitions("key")
                        .mapInArrow(write, "first long, path string, n_tokens long"))


def read_tokens(shards: DataFrame) -> DataFrame:
    """Per document in written shards: ``key``, ``start`` in the whole corpus, ``n_tokens`` and ``ids_crc32``.

    Each document is looked up in the index of its shard; documents that share a key follow the first.
    """
    placed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(path)
                numbers = shard.index.find(shard.keys)
                repeats = np.arange(len(numbers)) - np.searchsorted(shard.keys, shard.keys)
                documents = [shard.ids[slice(*shard.place(int(n)))] for n in numbers + repeats]
                sizes = np.array([len(d) for d in documents])
                yield pa.RecordBatch.from_pydict({
                    "key": shard.keys, "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                    "ids_crc32": np.array([zlib.crc32(d.astype("<u4").tobytes()) for d in documents], np.int64)})

    return (placed.select("path", "start").repartition(max(1, shards.count()))  # a task for each shard
           
            .mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids and report where each lies, as read back from the files."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    shards = write_tokens(docs, fresh_dir(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(shards).select(F.nullif("key", F.lit(LAST)).alias("doc_id"), "start", "n_tokens", "ids_crc32")
