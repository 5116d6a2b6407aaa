import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecheck.llm import bpe, packing

rnd = random.Random(4)
TEXTS = [None, "", " ", "a  b\n\n c", "it's 'LL 12 34", "x\x1cy\x85z", "é ́a ΑΣ İI", "<|endoftext|> a<|endoftext|>b",
         "日本 ١٢٣ 𝄞", "word " * 3000, "q" * 5000]
TEXTS += ["".join(rnd.choices("ab \n\t\x1f !'s1éΣ ", k=rnd.randrange(60))) for _ in range(300)]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name):
    tokenizer = Tokenizer.from_file(file(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_tokenizers_library(docs):
    got = {r.doc_id: r for r in bpe.encode_documents(docs, file("byte_bpe_50k.json"), digest=True).collect()}
    for i, (text, ids) in enumerate(zip(TEXTS, expected("byte_bpe_50k.json"))):
        assert tuple(got[i]) == (i, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256((text or "").encode()).hexdigest())
    plain = bpe.encode_documents(docs, file("byte_bpe_50k.json")).collect()
    assert all(r.decoded == (TEXTS[r.doc_id] or "") for r in plain)
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCoder(file("word_bpe_49k.json"))


def test_packed_pieces_hold_all_ids_without_gaps(docs):
    rows = packing.pack_documents(docs.union(docs.limit(3)), file("word_bpe_49k.json")).collect()
    want = [ids + b"\0" * 4 for ids in expected("word_bpe_49k.json")]
    assert sum(r.length for r in rows) * 4 == sum(map(len, want + want[:3]))
    sequences = {}
    for r in rows:
        piece = want[r.doc_id][4 * r.start:4 * (r.start + r.length)]
        assert r.ids_crc32 == zlib.crc32(piece) and r.start == 2048 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 1
    assert packing.pack_documents(docs.where("false"), file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    lengths = np.array(random.Random(1).choices(range(1, 90), k=800))
    capacity = packing.Capacity(100, 4, 5000 + 90 * 90, (1.0, 0.2, 0.2), by)
    sequence, _ = packing.best_fit(lengths, capacity)
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= capacity.attention
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


def test_a_piece_goes_where_it_fits_exactly():
    sequence, _ = packing.best_fit(np.array([1998, 1000, 999, 49]), packing.Capacity())
    assert sequence[3] == sequence[1] == sequence[2] != sequence[0]


def test_an_encoder_leaves_memory_to_the_rest_of_its_worker():
    encoder = packing.WordEncoder(file("word_bpe_49k.json"))
    assert encoder.words.size + encoder.pieces.size <= 128 << 20
