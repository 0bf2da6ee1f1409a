"""Packed sequences against the tokenizers library and the limits of a sequence, on texts made up for these tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm import packing

PARTS = ["River", "stone's", "ÄRGER", "Straße", "été", "3.14", "#$%&", "\x1c", "x\x1cy", "日本語", "İ", "ΑΣ", " ", "don't", "I'LL", "\n\n", "\t", "<|ENDOFTEXT|>", "a" * 90, "😀!"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def texts():
    rng = random.Random(5)
    found = [" ".join(rng.choices(PARTS, k=rng.choice([1, 8, 40, 300, 900]))) for _ in range(150)]
    return [None, "", " ", "tail <|endoftext|> more", "stone " * 30_000, "stone", "stone", *found]


def test_word_cache_gives_the_librarys_ids(definition):
    encoder, tokenizer = packing.WordEncoder(definition), Tokenizer.from_str(definition)
    for text in texts():
        ids = np.frombuffer(encoder.encode((text or "").encode()), dtype="<u4")
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_lies_in_one_sequence(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = [*enumerate(texts()), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, length int, class string")
    found = packing.pack(docs, definition).toPandas()
    whole = {}
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        whole.setdefault((-1 if i is None else i, len(ids)), []).append(np.array(ids, dtype="<u4").tobytes())
    pieces = found.fillna({"doc_id": -1}).sort_values("start").groupby(["doc_id", "doc_tokens"])
    assert {k: len(v) for k, v in whole.items()} == pieces.start.apply(lambda x: int((x == 0).sum())).to_dict()
    for key, part in pieces:
        ids = whole[key][0]
        assert part.length.sum() == key[1] * len(whole[key])
        for r in part.itertuples():
            assert zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) in {r.ids_crc32, *(zlib.crc32(x) for x in whole[key][1:])}
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= packing.SEQUENCE


def test_large_histograms_are_packed_with_little_padding():
    rng = np.random.default_rng(1)
    sizes = np.clip(np.exp(rng.normal(4.0, 1.0, 200_000)).astype(int), 1, 256)
    demand = np.bincount(sizes - 1, minlength=256)
    places = packing.plan(demand, 256)
    sequences = max(first + (after - start) // each for _, start, after, each, first in places)
    assert sizes.sum() / 256 <= sequences <= 1.001 * sizes.sum() / 256
    for at in range(256):
        ranges = sorted((start, after) for c, start, after, _, _ in places if c == at)
        assert [0, *(after for _, after in ranges)] == [*(start for start, _ in ranges), demand[at]]


def test_empty_table(spark, definition):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
