"""The corpus operators against brute force, on small texts made up for these tests."""

import glob
import os
import random
import time
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import bpe, conversations, mixing, quality_classifier, simhash, substring_dedup, vector_search
from keelson.llm.components import bucket_components, connected_components, saved
from keelson.session import checkpoint_root

WORDS = "river stone bridge walks over the old town while nine birds watch a slow train leave at dawn".split()


def sentence(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(5)) for _ in range(n))


ODD = [(None, None, None), (1, "", None), (2, "  \n\t ", "a"), (3, "one", "a"), (3, "one", "a"), (4, sentence(4), "b"), (4, sentence(4), "b"), (5, "x" * 30_000, "b")]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(7, i) for i in range(50, 90)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 7 for i in [7, *range(50, 90)]}


def test_saved_rows_leave_no_shuffle_files(spark):
    checkpoint_root(spark)
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")

    def files():
        return {path for folder in local.split(",") for path in glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*", recursive=True)}

    before = files()
    rows = saved(spark.range(1000).repartition(5, "id"))
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before and rows.count() == 1000


def test_buckets_lose_no_link(spark):
    rng = random.Random(4)
    members = [(rng.randrange(4), rng.randrange(3000)) for _ in range(600)]
    near = {(a, b) for k, a in members for j, b in members if k == j and 0 < a - b <= 4}
    rows = spark.createDataFrame(members, "key long, node long")
    linked = bucket_components(rows, rows.select("node"), F.abs(F.col("left.node") - F.col("right.node")) <= 4)
    whole = connected_components(spark.createDataFrame(sorted(near), "a long, b long"), "a", "b")
    assert near and {tuple(r) for r in linked.collect()} == {tuple(r) for r in whole.collect()}


def test_simhash_groups_match_all_pairs(spark, documents):
    rows = [(i, sentence(i % 30, 60) + (" end" if i % 3 else ""), "s") for i in range(90)] + ODD[1:]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: r.fingerprint for r in found if r.doc_id > 5}
    group = {r.doc_id: r.component_id for r in found}
    for a, x in prints.items():
        for b, y in prints.items():
            if ((x ^ y) & (2**64 - 1)).bit_count() <= 4:
                assert group[a] == group[b]


def test_fingerprint_search_is_exact(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    near = np.array([x ^ np.uint64(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False))) for x in base])
    values = np.unique(np.concatenate((base, near)))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    pairs = [(int(x), int(y)) for x in values for y in values if x < y and int(x ^ y).bit_count() <= 4]
    assert pairs and all(found[x] == found[y] for x, y in pairs)
    assert set(found) == {v for pair in pairs for v in pair}


def test_one_document_of_each_group_stays(documents):
    kept = simhash.drop_near_duplicates(documents(ODD + [(9, sentence(4), "c")]))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 4, 5]
    assert kept.columns == documents(ODD).columns


def test_mix_comes_near_its_targets(documents):
    rows = [(i, sentence(i, 5 + i % 20), "abc"[min(2, i % 9)]) for i in range(600)] + ODD
    found = mixing.mix_shares(documents(rows)).collect()
    assert len(found) == len(rows) and sum(r.size for r in found) == pytest.approx(sum(r.taken for r in found), abs=60)
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=60) and own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size for r in found)
    assert mixing.mix(documents(rows)).count() == sum(r.copies for r in found)


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 90)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(800), "b": 30, None: 270}


def test_bpe_matches_the_tokenizers_library(spark, documents, tokenizer):
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(tokenizer), bpe.Transducer(open(tokenizer, encoding="utf-8").read())
    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "漢", "😀", "=", "-", "'s", "12", "<|endoftext|>"]
    for n in [0, 1, 5, 30, 2000] * 40:
        text = "".join(rng.choice(parts if n < 2000 else parts[:3]) for _ in range(n))
        ids = array("i")
        ours.encode(text, ids)
        assert list(ids) == theirs.encode(text, add_special_tokens=False).ids
        assert ours.decode(list(ids)) == text
    codec = bpe.Codec(spark, tokenizer)
    ids = documents(ODD).select("text", codec.encode(F.col("text")).alias("ids"))
    assert all(r.back == (r.text or "") for r in ids.select("text", codec.decode(F.col("ids")).alias("back")).collect())


def test_a_full_memory_keeps_the_newest_pieces(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 8)
    coder, merged = bpe.Transducer(open(tokenizer, encoding="utf-8").read()), []
    merge = coder.merge
    coder.merge = lambda piece: merged.append(piece) or merge(piece)
    coder.encode("a b c d e f g h i h", array("i"))
    assert merged.count(b" h") == 1


def test_repeated_paragraphs(documents):
    passage = sentence(8, 60)
    close = passage + " more"
    found = substring_dedup.repeated_paragraphs(documents([(7, f"own\n{passage}", "a"), (8, passage, "b"), (9, close, "b"), *ODD])).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in found if r.doc_id > 5} == {(8, 0, 7, 1), (9, 0, 7, 1)}


def test_repeated_passages_inside_different_lines(documents):
    passage = sentence(8, 50)
    rows = [(i, f"{sentence(i, 40 + i)} {passage} {sentence(50 + i, 30)}", "a") for i in (11, 12)]
    edited = passage.split()
    edited[25] = "changed"
    rows += [(13, f"{sentence(13, 30)} {' '.join(edited)} {sentence(14, 60)}", "a"), (14, "one two three " * 20, "b"), *ODD]
    found = substring_dedup.repeated_paragraphs(documents(rows)).collect()
    spans = {(r.doc_id, r.first_word, r.n_words, r.kept_doc_id, r.kept_first_word) for r in found if r.doc_id and r.doc_id > 5}
    assert spans == {(12, 52, 50, 11, 51), (13, 30, 25, 11, 51), (14, 27, 33, 14, 0)}


def test_quality_classifier_on_held_out_labels(spark, documents):
    good, bad = [(i, sentence(i), "a") for i in range(60)], [(100 + i, "buy now cheap " * 10 + str(i), "b") for i in range(60)]
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)], "doc_id long, quality int")
    found = quality_classifier.posteriors(documents(good + bad + ODD[:1]), labels).collect()
    assert len(found) == 121 and all(r.kept == (r.doc_id < 100) for r in found if r.doc_id is not None)


def test_replies_follow_quotes(spark):
    # A made-up exchange.
    turns = [(1, 0, "user", "How are you?\nTell me."), (1, 1, "assistant", "> how are  you?\nFine."), (1, 2, "user", ">> How are you?\n> Fine.\nGood."), (1, 3, "user", None)]
    found = conversations.link_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {(r.turn, r.content, r.reply_to, r.quote_level) for r in found.collect()} == {
        (0, "How are you?\nTell me.", None, 0), (1, "Fine.", 0, 1), (2, "Good.", 1, 2), (3, None, None, 0)
    }


def test_replies_form_threads(spark):
    # Made-up exchanges: a quote wrapped anew, a quote of the second level alone, and a line said twice.
    texts = ["One long line. It was sent first.", "Another topic.", "> One long line. It\n> was sent first.\nYes.", ">> Another\n>> topic.\nWell.", "> Yes.\nYes.", "> Yes.\nWhy?", None]
    turns = [(1, i, "user", text) for i, text in enumerate(texts)] + [(None, 7, "user", "> Yes.")]
    found = conversations.link_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.turn: (r.reply_to, r.thread, r.depth) for r in found.collect()} == {
        0: (None, 0, 0), 1: (None, 1, 0), 2: (0, 0, 1), 3: (1, 1, 1), 4: (2, 0, 2), 5: (4, 0, 3), 6: (None, 6, 0), 7: (None, 7, 0)
    }


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(700, 8)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    frame = spark.createDataFrame(rows + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)], "vec_id long, embedding array<double>")
    whole = np.floor(data * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_products(frame, F.col("vec_id") % 50 == 0).collect()} == expected
