"""The burst trie equals the trie of all prefixes, at any capacity. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyfleet.llm import burst_trie, queries
from tallyfleet.llm.burst_trie import build_trie, find_longest_prefixes, with_turn_texts
from tests.llm.corpus import to_multiset, random_text

CONFLICTING_COLUMNS = (
    "step",
    "steps",
    "container",
    "heads",
    "depth",
    "node_id",
    "turn_id",
    "copies",
    "top",
    "size",
)


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)))


def table(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def brute_force(conversations: dict) -> Counter:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def build_report_row(path):
        subtree = [other for other in members if other[: len(path)] == path]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in members[path]
            if len(conversations[conv_id]) == len(path)
        )
        return (
            members[path][0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(members[path]),
            len(children[path]),
            sum(not children[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return Counter(map(build_report_row, members))


def random_conversations(count: int) -> dict:
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("user", "é😀"),
        ("bot", "hi"),
        ("", ""),
        ("us", "erhi"),
    ]
    ids = [*range(-5, count - 7), 2**40, 2**63 - 1]
    return {
        conv_id: rng.choices(messages, [9, 3, 1, 1, 1], k=rng.randrange(12))
        for conv_id in ids
    }


def test_small_trie_matches_hand_computed_nodes(spark):
    hello = ("user", "hello")
    answer = ("bot", "hi")
    other_answer = ("bot", "yo!")
    trie = build_trie(
        make_turns_df(
            spark,
            {
                7: [hello, answer],
                3: [hello, other_answer],
                9: [hello, answer],
                5: [hello],
            },
        )
    )
    assert set(to_multiset(trie.nodes.drop("node_id", "parent_id", "turn_id"))) == {
        (3, 0, None, 4, 1, 2, 17),
        (3, 1, 3, 4, 2, 2, 17),
        (3, 2, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    }


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_trie_matches_brute_force_at_any_capacity(spark, capacity):
    conversations = random_conversations(300)
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(make_turns_df(spark, conversations), ids, capacity)
    assert to_multiset(queries.build_trie_report(trie)) == brute_force(conversations)


def test_long_shared_prefix_bursts_into_small_containers_in_few_passes(
    spark, monkeypatch
):
    prefix = [("user", f"step {number}") for number in range(100)]
    conversations = {
        conv_id: [*prefix[: 100 - conv_id // 2], ("bot", str(conv_id))]
        for conv_id in range(120)
    }
    passes = []
    original_fn = burst_trie.with_group_totals
    monkeypatch.setattr(
        burst_trie,
        "with_group_totals",
        lambda *a, **k: passes.append(1) or original_fn(*a, **k),
    )
    paths = burst_trie._paths(make_turns_df(spark, conversations), None)
    sizes = to_multiset(
        burst_trie._burst_into_containers(paths, capacity=4), "container"
    )
    assert max(sizes.values()) <= 4 and sizes.total() == 120 and len(passes) == 4
    assert to_multiset(
        queries.build_trie_report(
            build_trie(make_turns_df(spark, conversations), None, 4)
        )
    ) == brute_force(conversations)


def test_nodes_and_endings_reconstruct_every_conversation(spark):
    conversations = {
        conv_id: turns for conv_id, turns in random_conversations(100).items() if turns
    }
    turns = make_turns_df(spark, conversations)
    trie = build_trie(turns, capacity=5)
    nodes = {
        node.node_id: node for node in with_turn_texts(trie.nodes, turns).collect()
    }

    def path_to(node):
        return (
            [*path_to(nodes[node.parent_id]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        conv_id: path_to(nodes[node_id]) for conv_id, node_id in trie.endings.collect()
    } == conversations


def test_finds_longest_stored_prefix_for_new_conversations(spark):
    conversations = {
        conv_id: turns for conv_id, turns in random_conversations(200).items() if turns
    }
    stored = {conv_id: turns for conv_id, turns in conversations.items() if conv_id % 2}
    conversations[1000] = [("user", "unheard of"), ("user", "hi")]
    prefixes = {
        tuple(turns[:depth])
        for turns in stored.values()
        for depth in range(len(turns) + 1)
    }

    def match_prefix(conv_id, turns):
        depth = max(
            depth for depth in range(len(turns) + 1) if tuple(turns[:depth]) in prefixes
        )
        return conv_id, depth, sum(len(text) for _, text in turns[:depth])

    nodes = build_trie(make_turns_df(spark, stored)).nodes
    actual = find_longest_prefixes(nodes, make_turns_df(spark, conversations)).join(
        nodes, ["node_id", "depth"], "left_semi"
    )
    assert to_multiset(actual, "conv_id", "depth", "shared_tokens") == Counter(
        match_prefix(*item) for item in conversations.items()
    )
    null_turns = table(
        spark, [(1, None, None, None), (1, None, None, None), (None, 0, "user", "hi")]
    )
    assert to_multiset(
        find_longest_prefixes(nodes.limit(0), null_turns).drop("node_id")
    ) == {(1, 0, 0): 1}
    assert find_longest_prefixes(nodes, table(spark, [])).isEmpty()


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [(3, 0, "user", "again")] * 2 + [
        (None, 0, "user", "nobody's"),
        (4, 0, "user", long_text + "."),
    ]
    shared_turns = [("", ""), ("user", long_text)]
    expected = {
        1: shared_turns,
        2: shared_turns,
        3: [("user", "again")] * 2,
        4: [("user", long_text + ".")],
    }
    assert to_multiset(
        queries.build_trie_report(build_trie(table(spark, rows)))
    ) == brute_force(expected)
    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert to_multiset(build_trie(table(spark, tied_rows)).nodes, "n_convs") == {
        (2,): 3
    }


def test_digest_of_many_duplicates_spans_id_ranges(spark):
    ids = range(-70_000, 200_000, 7)
    turns = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id conv_id", "0 turn", "'user' role", "'hi' text"
    )
    (leaf,) = queries.build_trie_report(build_trie(turns)).filter("depth = 1").collect()
    assert (
        leaf.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    )
    assert leaf.saved_tokens == 2 * (len(ids) - 1)


def test_job_matches_brute_force_on_sample_conversations(spark, samples):
    data_dir = str(samples / "sf0.01")
    conversations = defaultdict(list)
    for row in queries.read(spark, data_dir, "conversations").orderBy("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))
    assert to_multiset(queries.conversation_trie(spark, data_dir)) == brute_force(
        conversations
    )


def test_empty_input_returns_no_nodes(spark):
    assert queries.build_trie_report(build_trie(table(spark, []))).count() == 0
