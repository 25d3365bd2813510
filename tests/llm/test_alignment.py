"""Token alignment against a plain walk over both encodings of small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablecraft.llm.alignment import align_tokens, last_of_group

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, chunk string, pair string"


def made_up() -> list[tuple]:
    """Invented texts with odd white space, signs, long runs, repeats, and missing or empty ones."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghijé", k=draw.randint(1, 12)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces ", "tab\t and\n\n line ", "x\x1c y\xa0 z", "▁ is not a space", "naïve 東京 😀 <0x41> <|endoftext|>",
              "a" * 3000, "it's 12,500.00 o'clock; " * 200, "\r\n;\r", texts[0], texts[0]]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, texts[3], None, None), (3, "another", None, None)]


def plain(rows: list[tuple]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain_bytes} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain_bytes)))}
    a_bytes = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: (bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) if (p := b_model.id_to_piece(i)) else b""
    links, digests, held = [], [], Counter()
    for _, text, *_ in rows:
        whole = (" " + (text or "")).encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            links.append(([0] * 3, []))
            digests.append("")
            continue
        a_ends, b_ends = (np.cumsum([len(f(i)) for i in x]) for f, x in ((a_bytes, a), (b_bytes, b)))
        cuts = sorted(set(a_ends) & set(b_ends))
        group = lambda ids, ends: [[i for i, e in zip(ids, ends) if low < e <= high] for low, high in zip([0, *cuts], cuts)]
        groups = [*zip(group(a, a_ends), group(b, b_ends))]
        found = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(found))
        links.append(([len(a), len(b), len(groups)], found))
        digests.append(hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest())
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(r[0], *n, len(f), sum(held[p] == most[p[0]] for p in f), sum(held[p] for p in f), d) for r, (n, f), d in zip(rows, links, digests)]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 300])
def test_alignment_matches_a_plain_walk(spark, chunk_bytes):
    rows = made_up()
    in_order = lambda found: sorted(found, key=lambda r: (r[0] is None, r))
    assert in_order(map(tuple, align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES, chunk_bytes=chunk_bytes).collect())) == in_order(plain(rows))


def test_pointers_reach_the_last_token_of_long_groups():
    a, b = np.append(np.arange(2, 4000, 2), 4001), np.append(np.arange(1, 4000, 2), 4001)
    assert (last_of_group(a, b) == len(b) - 1).all()
    assert last_of_group(np.array([2, 4, 6]), np.array([1, 2, 6])).tolist() == [1, 2, 2, 1, 1, 2]


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
