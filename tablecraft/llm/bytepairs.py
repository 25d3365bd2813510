"""Byte-level byte-pair encoding that can be extended and edited in place.

For every prefix of a piece of text exactly one token can end its encoding.  Storing that
token per prefix makes the encoding a chain that is read backwards from the end; appended
bytes only add entries, and after an edit entries are renewed only until they agree again
with the old ones.  A token may follow another if both survive when their joint bytes are
merged; results of that test are kept, as the same few pairs meet again and again.

A missing text is encoded like an empty one, to no tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries after which a worker forgets encoded pieces and tested pairs, to bound its memory.
REMEMBERED = 400_000
#: Pieces up to this many bytes share the entries of their common prefixes.
SHORT = 64


class Vocabulary:
    """Tokens by rank, with a memory of pairs that may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.tails = {t[i:] for t in ranks for i in range(len(t))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, int] = {}

    def merged(self, data: bytes) -> list[int]:
        """The encoding by definition: join the neighbours of lowest rank until none are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token ``b`` stays apart from a token ``a`` before it; ``a`` is -1 at the start."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            joint, want = (self.bytes[b], [b]) if a < 0 else (self.bytes[a] + self.bytes[b], [a, b])
            found = self.pairs[a, b] = self.merged(joint) == want
        return found

    def last_token(self, prefix: bytes) -> int:
        """The only token that can end the encoding of a short ``prefix``, kept for all pieces that begin with it."""
        token = self.prefixes.get(prefix)
        if token is None:
            for start in range(len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and self.may_follow(self.last_token(prefix[:start]) if start else -1, token):
                    break
            self.prefixes[prefix] = token
        return token

    def encode_short(self, data: bytes) -> list[int]:
        """Tokens of a short piece, working out only the prefixes that its encoding may pass."""
        if len(self.prefixes) >= REMEMBERED:
            self.prefixes.clear()
        out = []
        while data:
            out.append(self.last_token(data))
            data = data[:-len(self.bytes[out[-1]])]
        return out[::-1]


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


class Encoding:
    """The encoding of one piece of text, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        """The only token that can end the encoding of the first ``end`` bytes."""
        words, data, last = self.vocabulary, self.data, self.last
        tails, ranks, found = words.tails, words.ranks, []
        for start in range(end - 1, max(-1, end - 1 - words.longest), -1):
            piece = data[start:end]
            if piece not in tails:
                break
            if (token := ranks.get(piece)) is not None:
                found.append((last[start], token))
        return next(b for a, b in reversed(found) if words.may_follow(a, b))

    def append(self, data: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        begin = len(self.data)
        self.data += data
        for end in range(begin + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes ``[start, end)``; returns how many entries were renewed."""
        rest = self.last[end + 1:]
        self.data = self.data[:start] + data + self.data[end:]
        self.last = self.last[:start + 1]
        fresh, same = start + len(data), 0
        for i in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(i))
            if i > fresh:
                same = same + 1 if self.last[i] == rest[i - fresh - 1] else 0
                if same >= self.vocabulary.longest:  # no later token can reach back to a difference
                    self.last += rest[i - fresh:]
                    return i - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.bytes[out[-1]])
        return out[::-1]


class Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            ids = [whole]
        elif len(data) <= SHORT:
            ids = self.vocabulary.encode_short(data)
        else:
            ids = Encoding(self.vocabulary, data).tokens()
        out = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = out
        return out


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    return Pieces(read_vocabulary(path))


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids`` (token ids as little-endian unsigned 32-bit integers) and ``decoded`` (their bytes).

    ``ranks`` is the path of a rank file that every executor can read.  Columns of ``docs``
    named ``ids`` or ``decoded`` are replaced.
    """
    kept = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = regex.compile(pattern).findall, pieces_of(ranks)
        tokens = {i.to_bytes(4, "little"): t for i, t in pieces.vocabulary.bytes.items()}
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [b"".join(map(pieces.__getitem__, split(x.as_py() or ""))) for x in part[text]]
                decoded = [b"".join([tokens[x[i:i + 4]] for i in range(0, len(x), 4)]) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                                 [*part.schema.names, "ids", "decoded"])

    schema = kept.withColumns({"ids": F.lit(b""), "decoded": F.lit(b"")}).schema
    return kept.mapInArrow(encode, schema)


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the text decoded from them."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    done = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
