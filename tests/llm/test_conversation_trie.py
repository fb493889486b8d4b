"""The prefix trie against one built turn by turn. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from adcredit.llm.conversation_trie import end_digests, prefix_trie
from tests.conftest import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string, hash1 string, depth int"


def _expected(talks):
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        yield convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], digest


@pytest.mark.parametrize("block_turns", [1, 4])
def test_trie_matches_one_built_turn_by_turn(spark, block_turns):
    rng = random.Random(1)
    said = [("user", "hello"), ("assistant", "good day"), ("user", ""), ("", "é" * 40), ("user", "x" * 5000)]
    talks = {}
    for conv in range(1, 160):
        start = list(talks[rng.choice(list(talks))]) if talks and rng.random() < 0.6 else []
        more = [rng.choice(said) for _ in range(rng.choice([0, 1, 3, 9]))]
        talks[conv] = tuple(start[: rng.randrange(len(start) + 1)] + more)
    talks |= dict.fromkeys(range(1000, 1200), talks[7] + (("user", "the same"),)) | {500: tuple(said * 60)}
    # Numbers with gaps, the first one missing; an empty role or text may also be NULL.
    rows = [
        (conv, at * 3 if at else None, role or None, text or rng.choice(["", None]), "x", 1)
        for conv, talk in talks.items()
        for at, (role, text) in enumerate(talk)
    ]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), everyone, block_turns)
    got = nodes.join(end_digests(ends), ["hash1", "hash2"], "left").drop("hash1", "hash2")
    assert_same_rows(got.collect(), _expected(talks))


def test_turns_that_share_a_number_are_ordered_by_role_and_text(spark):
    rows = [(1, 0, "b", "1"), (1, 0, "a", "2"), (1, 0, "a", "1"), (1, 0, "a", "1"), (2, 0, "a", "1"), (2, 1, "a", "1"), (2, 2, "a", "2")]
    nodes, _ = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert_same_rows(nodes.select("depth", "conv_id", "n_convs").collect(), [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 1)])


def test_conversations_without_id_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes, ends = prefix_trie(spark.createDataFrame([(None, 0, "a", "1"), (None, 1, "a", "2"), (4, 0, "a", "1")], schema))
    assert_same_rows(nodes.select("depth", "conv_id", "n_convs", "saved_chars").collect(), [(0, 4, 2, 1), (1, 4, 2, 1), (2, None, 1, 0)])
    assert ends.count() == 2
    nodes, ends = prefix_trie(spark.createDataFrame([], schema))
    assert nodes.count() == 0
    assert end_digests(ends).count() == 0
