"""Training-order shards: a permutation, and an exact round trip of all ids."""

import os

import numpy as np
import pytest

from barcast.llm.token_output import permute, read_training_order, write_training_order
from barcast.llm.tokens import Encoder, read_vocabulary

SCHEMA = "doc_id bigint, text string, slot int, shard int"


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000, 5000])
def test_permutation(size):
    found = permute(np.arange(size), size, 5)
    assert sorted(found) == list(range(size))
    if size > 60:
        assert (found != permute(np.arange(size), size, 6)).any() and (found != np.arange(size)).mean() > 0.9


def test_round_trip_and_resume(spark, tmp_path):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"Text number {i} " * (i % 23) for i in range(120)] + [None, "", "long " * 20000]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)] + [(3, "again", 0, 0), (None, "no id", 0, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = str(tmp_path / "out")
    total = write_training_order(df, vocabulary, path, key=9, length=64, per_shard=16)
    got = read_training_order(spark, path, per_shard=16).collect()
    assert sorted(r.slot for r in got) == list(range(total))
    assert all(r.slot // 16 == r.shard and len(r.ids) == 128 for r in got)
    kept = np.concatenate([np.frombuffer(r.ids, "<u2")[: r.n_tokens] for r in got])
    want, _ = Encoder(vocabulary).encode([r[1] or "" for r in rows], 1)
    assert np.array_equal(np.sort(kept), np.sort(want))
    assert {d for r in got for d in r.doc_ids} == {r[0] for r in rows}
    owners = [r.doc_ids for r in got if 122 in r.doc_ids]
    assert len(owners) in (20000 // 64, 20000 // 64 + 1, 20000 // 64 + 2)
    assert sorted(r.slot for r in read_training_order(spark, path, 37, 16).collect()) == list(range(37, total))
    assert write_training_order(df.limit(0), vocabulary, str(tmp_path / "none"), key=1) == 0
