"""The trie of shared openings against one built row by row, from chat turns made up for these tests."""

import hashlib
import random
from collections import defaultdict

from keelson.llm import prefix_trie, scan


def plain_trie(said):
    """``{(depth, smallest member): (parent's, members, children, leaves, saved words, digest)}`` of turns by conversation."""
    members, below = defaultdict(list), defaultdict(set)
    for c in sorted(said):
        for depth in range(len(said[c]) + 1):
            members[said[c][:depth]].append(c)
            if depth:
                below[said[c][: depth - 1]].add(said[c][:depth])
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = own + sum(saved[x] for x in below[node])
        ends = ",".join(str(c) for c in members[node] if len(said[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[len(node), members[node][0]] = (parent, len(members[node]), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return found


def test_totals_match_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_CHUNK", 4)
    rng = random.Random(2)
    said = {c: tuple(rng.choice([("user", "hello there"), ("user", ""), ("", "hello there"), ("bot", "a b c")]) for _ in range(rng.choice([0, 1, 3, 6]))) for c in range(60)}
    said[90] = tuple(("user", f"line {i}") for i in range(200))  # one long chain, which others leave at two places
    said[91], said[92] = said[90][:150] + (("bot", "bye"),), said[90][:150]
    said[93] = (("user", "long " * 20_000),)
    rows = [(c, turn, *x, "clash", 1) for c, turns in said.items() for turn, x in enumerate(turns)]
    rows = [(c, None if turn == 0 else turn, role or None, text or None, *x) for c, turn, role, text, *x in rows] + [(None, 1, "user", "no id", "", 1)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, node string, depth int")
    trie = prefix_trie.build(turns.repartition(5), spark.createDataFrame([(c,) for c in said], "conv_id int"))
    digests = {bytes(r.node): r.ends_sha256 for r in prefix_trie.member_digests(trie.ends).collect()}
    found = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(bytes(r.node))) for r in trie.nodes.collect()}
    assert found == plain_trie(said)


def test_running_sums_across_partitions(spark):
    rows = spark.createDataFrame([(k, i, 2**62) for k in (1, 2) for i in range(100)] + [(3, 0, 5)], "key long, i long, value long")
    found = scan.running_sums(scan.in_order(rows, "key", "i"), "key", {"total": "value"}, before="before_").collect()
    for r in found:
        wrapped = (r.value * (r.i + 1) + 2**63) % 2**64 - 2**63
        assert r.total == wrapped and (r.before_total + r.value - r.total) % 2**64 == 0


def test_empty_table(spark):
    trie = prefix_trie.build(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == trie.ends.count() == prefix_trie.member_digests(trie.ends).count() == 0
