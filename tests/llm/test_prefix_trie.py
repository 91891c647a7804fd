"""The prefix tree of conversations against one built from plain tuples, however it is cut into shards."""

import random
from collections import defaultdict
from functools import cache

import pytest

from kvarn.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations):
    """Per opening: smallest member, depth, parent's smallest member, members, children, leaves, characters saved, who ends there."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, said in conversations.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
            if d:
                children[said[:d - 1]].add(said[:d])

    @cache
    def below(opening):
        leaves, saved = zip(*map(below, children[opening])) if children[opening] else ((1,), ())
        return sum(leaves), sum(saved) + (len(opening[-1][1]) * (len(members[opening]) - 1) if opening else 0)

    return sorted((min(m), len(o), min(members[o[:-1]]) if o else -1, len(m), len(children[o]), *below(o),
                   sorted(c for c in m if conversations[c] == o)) for o, m in members.items())


def found_tree(tree):
    ends = defaultdict(list)
    for r in sorted(tree.ends.collect(), key=lambda r: r.piece):
        ends[r.conv_id, r.depth] += r.conversations
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
                   ends[r.conv_id, r.depth]) for r in tree.nodes.collect())


@pytest.mark.parametrize("shard_turns", [40, 10_000])
def test_tree_equals_a_plain_one(spark, shard_turns):
    pick = random.Random(shard_turns)
    # made-up turns; a third of the conversations are one and the same
    talk = lambda: tuple(("user", pick.choice(["a", "bb", "é🙂c"])) for _ in range(pick.choice([0, 1, 2, 3, 5])))
    conversations = {c: (("user", "a"), ("user", "bb")) if c % 3 == 0 else talk() for c in range(240)}
    rows = [(c, i, *turn, "other") for c, said in conversations.items() for i, turn in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = prefix_trie.prefix_tree(spark.createDataFrame(rows, TURNS), ids, shard_turns)
    assert found_tree(tree) == plain_tree(conversations)


def test_odd_turns(spark):
    # made-up turns: null ones first, null texts empty, a repeated row, one without a conversation, one very long conversation
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 1, "user", "b", ""), (3, 0, "x", "y", ""), (3, 0, "x", "y", ""),
            (None, 0, "x", "y", ""), *[(4, i, "user", "b", "") for i in range(3000)]]
    tree = prefix_trie.prefix_tree(spark.createDataFrame(rows, TURNS))
    got = found_tree(tree)
    assert len(got) == 1 + 2 + 2 + 3000
    assert (1, 2, 1, 2, 0, 1, 1, [1, 2]) in got and (1, 0, -1, 4, 3, 3, 1, []) in got and (3, 2, 3, 1, 0, 1, 0, [3]) in got
    assert found_tree(prefix_trie.prefix_tree(spark.createDataFrame([], TURNS))) == []
