"""Test the prefix trie against a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from taglens.llm import prefix_trie
from taglens.llm.corpus import SCHEMAS
from taglens.llm.prefix_trie import PrefixTrie
from tests.helpers import rows_of
from tests.llm.samples import words_in

COLUMNS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
    *("saved_tokens", "ends_sha256"),
)


def reference_trie(conversations):
    """Compute `COLUMNS` for every trie node from each conversation's (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_stats = conv_ids_by_node[node], children[node]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = sum(tokens for _, tokens in child_stats)
        if node:
            saved_tokens += (len(conv_ids) - 1) * len(words_in(node[-1][1]))
            children[node[:-1]].append((n_leaves, saved_tokens))
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
        )
        node_position = (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                *node_position,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return sorted(rows)


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


@pytest.mark.parametrize("is_hot", [False, True])
def test_nodes_match_reference_trie(spark, monkeypatch, configure, request, is_hot):
    rng = random.Random(5)
    messages = [
        ("user", "hi you"),
        ("assistant", "hi you"),
        ("user", ""),
        ("", "a b\tc"),
        ("u", ""),
    ]
    conversations = {
        7 * n - 300: rng.choices(messages, [6, 3, 1, 1, 1], k=rng.randint(0, 6))
        for n in range(400)
    }
    conversations |= {
        -(2**63): messages[:2],
        2**63 - 1: messages[:2],
        5_000: messages * 150,
        5_001: messages * 90,
    }
    if is_hot:
        request.getfixturevalue("no_broadcasts")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        monkeypatch.setattr(prefix_trie, "ROWS_PER_SLICE", 3)
        monkeypatch.setattr(prefix_trie, "PAGE_BITS", 6)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )
    trie = PrefixTrie.of(
        make_conversations_df(spark, conversations), conv_ids=conv_ids_df
    )
    assert rows_of(trie.with_end_digests(), *COLUMNS) == reference_trie(conversations)
    pages = [page for (page,) in rows_of(trie.ends, "conv_ids")]
    assert sorted(conv_id for page in pages for conv_id in page) == sorted(
        conversations
    )
    assert max(map(len, pages)) <= 2**prefix_trie.PAGE_BITS


def test_treats_nulls_as_empty_breaks_ties_deterministically_and_keeps_duplicates(
    spark, shuffled_types
):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, long_text),
        (1, 0, "a", "bc"),
        (1, 0, "ab", "c"),
        (1, 1, "a", None),
    ]
    rows += [(2, 9, "a", ""), (2, 9, "a", ""), (2, 5, "ab", "c"), (2, 5, "a", "bc")]
    rows += [(2, -1, "", long_text), (None, 0, "a", "b")]
    turns = spark.createDataFrame(rows, SCHEMAS["conversations"])
    trie = PrefixTrie.of(
        turns.selectExpr("*", "1 AS position", "2 AS node", "3 AS n_tokens")
    )
    assert not [column for column in shuffled_types if column.startswith("text:")]
    actual = rows_of(
        trie.with_texts(turns), "depth", "conv_id", "n_convs", "n_ends", "role", "text"
    )
    assert [row[:4] for row in actual] == [
        *((depth, 1, 2, 0) for depth in range(4)),
        (4, 1, 2, 1),
        (5, 2, 1, 1),
    ]
    messages = [row[4:] for row in actual]
    assert messages[:2] + messages[4:] == [
        (None, None),
        ("", long_text),
        ("a", ""),
        ("a", ""),
    ]
    assert set(messages[2:4]) == {("a", "bc"), ("ab", "c")}


def test_reordered_turns_share_only_root_node(spark):
    first, second = ("user", "one"), ("user", "two")
    trie = PrefixTrie.of(
        make_conversations_df(spark, {1: [first, second], 2: [second, first]})
    )
    assert rows_of(trie.nodes, "depth", "n_convs") == [
        (0, 2),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
    ]


def test_empty_input_produces_empty_trie(spark):
    trie = PrefixTrie.of(make_conversations_df(spark, {}))
    assert trie.with_end_digests().isEmpty() and trie.ends.isEmpty()
