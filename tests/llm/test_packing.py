from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasescope.llm import packing
from tests.llm import samples


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_sequences_hold_every_token_once(spark, folder):
    texts = samples.texts(300, longest=400) + ["<|endoftext|> it's  　 x", "y" * 30_000, "a <|endoftext|><|endoftext|>\n b<|endoftext|>"]
    docs = samples.documents(spark, texts).repartition(5).withColumn("length", F.lit("clash"))
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    wanted = [np.array(e.ids + [0], dtype="<u4") for e in
              plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    placed = packing.pack_documents(docs, folder, 512)
    rows = placed.collect()
    seen, room = {}, {}
    for r in rows:
        ids = wanted[r.doc_id][r.start:r.start + r.length]
        assert 0 < r.length == len(ids) <= 512 and r.ids_crc32 == zlib.crc32(ids.tobytes())
        seen.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, own in seen.items():
        own.sort()
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert [s for _, s, _ in own] == np.cumsum([0, *(n for _, _, n in own)])[:-1].tolist()
        assert sum(n for _, _, n in own) == len(wanted[doc]) and all(n == 512 for _, _, n in own[1:])
    assert len(seen) == len(texts)
    for own in room.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(own[-1]) <= 512
    assert len(room) <= 1.03 * sum(map(len, wanted)) / 512 + 1
    tokens = {r.sequence_id: r.ids for r in packing.sequence_tokens(docs, placed, folder, 512).collect()}
    for r in rows:
        assert tokens[r.sequence_id][r.offset:r.offset + r.length] == wanted[r.doc_id][r.start:r.start + r.length].tolist()


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([3, 7, 6, 4]), 10)
    assert bins.tolist() == [0, 0, 1, 1] and offsets.tolist() == [7, 0, 0, 6]


def test_no_documents(spark, folder):
    assert packing.pack_documents(samples.documents(spark, [None]).limit(0), folder).count() == 0
    assert packing.pack_documents(samples.documents(spark, [None]), folder).first().length == 1
