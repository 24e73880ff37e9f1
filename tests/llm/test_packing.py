"""Packing: an exact round trip of every document's ids, and full windows."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from barcast.llm import packing
from barcast.llm.packing import pack_documents
from barcast.llm.tokens import read_vocabulary

SCHEMA = "doc_id bigint, text string, ids string, offset string"


def test_every_id_lies_in_one_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["sea", "Boat", "naïve", "42,", "über\n", "it's", "  x"], k=pick.randint(0, 900))) for _ in range(150)]
    texts += [None, "", " ", "word " * 9000, "<|endoftext|>", "a \n b  ", "x" * 5000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    rows += [(0, texts[0], "", ""), (None, "no id", "", "")]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), read_vocabulary(path), 256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t, *_ in rows)
    ids = lambda p: [int.from_bytes(p.ids[i : i + 4], "little") for i in range(0, len(p.ids), 4)]
    assert all(len(ids(p)) == p.length > 0 for p in pieces)
    sequences, docs = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        docs.setdefault(p.doc_id, {}).setdefault(p.start, []).append(ids(p))
    single = [sum((x[0] for _, x in sorted(d.items())), []) for i, d in docs.items() if i != 0]
    assert sorted(single) == sorted(w for w in want if w != want_of(tokenizer, texts[0]))
    fills = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) == 256 and sum(f < 256 for f in fills) <= 2


def want_of(tokenizer, text):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_related_documents_share_a_sequence(spark):
    topics = [["apple", "pear", "plum"], ["bolt", "screw", "gear"]]
    rows = [(i, " ".join(topics[i % 2] * 14)) for i in range(40)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    pieces = pack_documents(df, read_vocabulary(path), 128).collect()
    mixed = {}
    for p in pieces:
        mixed.setdefault(p.sequence_id, set()).add(p.doc_id % 2)
    assert sum(len(m) > 1 for m in mixed.values()) <= 2


def test_related_documents_meet_from_far_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1000)
    pick = random.Random(5)
    words = [f" {a}{b}" for a in ("sea", "hill", "corn", "iron", "lamp", "rope", "wolf", "milk") for b in ("ward", "side", "man", "stone")]
    rows = [(i, "".join(pick.choices(words[i % 8 * 4 : i % 8 * 4 + 4], k=30))) for i in range(160)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8, "doc_id")
    sequences = {}
    for p in packing.pack_documents(df, read_vocabulary(path), 128).collect():
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 8)
    alike = sum(max(map(s.count, s)) for s in sequences.values()) / sum(map(len, sequences.values()))
    assert alike > 0.8


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(spark.createDataFrame([], SCHEMA), read_vocabulary(path)).count() == 0


def test_many_short_documents_fill_windows():
    n, window = 50_000, 2048
    ids = np.arange(n, dtype=np.uint32) % 7
    corpus = packing.Corpus(n, n, np.bincount(ids, minlength=8))
    pieces = packing.pack(ids, np.arange(n + 1), window, corpus)
    assert sorted(pieces[:, 0]) == list(range(n)) and set(pieces[:, 2]) == {1}
    fills = np.bincount(pieces[:, 3])
    assert (fills[:-1] == window).all() and fills[-1] == n % window
    whole = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]
    assert (whole[:, 4] == np.arange(n) % window).all()
