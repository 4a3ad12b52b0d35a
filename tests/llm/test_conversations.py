"""Conversation operators against plain versions. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import clickpath.llm.conversation_repair as repair
from clickpath.llm.digests import joined_digests
from clickpath.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, position int"
SPACE = " \t\n\x0b\x0c\r"


def frame(spark, conversations):
    """A table of the turns, numbered in order, with further columns whose names clash."""
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def plain_tree(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    nodes = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        nodes[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None,
            len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            [c for c in ids if len(conversations[c]) == len(node)],
        )
    return nodes


def found_tree(turns, ids=None, **sizes):
    nodes, ends = prefix_tree(turns, ids, **sizes)
    ended = defaultdict(list)
    for r in ends.orderBy("node", "shard").collect():
        ended[bytes(r.node)] += r.conv_ids
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ended[bytes(r.node)]) for r in nodes.collect()}


@pytest.mark.parametrize(("shard_bits", "block_size"), [(12, 256), (1, 2), (3, 1)])
def test_tree_equals_grouping_of_all_beginnings(spark, shard_bits, block_size):
    pick = random.Random(shard_bits)
    conversations = {c: [(pick.choice("ua"), pick.choice(["yes", "no no", ""])) for _ in range(pick.randrange(6))] for c in range(-9, 40)}
    conversations |= {100: [("u", "same")] * 7, 101: [("u", "same")] * 7, 10**12: [("u", "same")] * 3}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_tree(frame(spark, conversations), ids, shard_bits=shard_bits, block_size=block_size) == plain_tree(conversations)


def test_tree_of_odd_rows(spark):
    rows = [(5, None, "b", "2"), (5, 1, None, None), (None, 1, "u", "lost"), (6, None, "b", "2"), (6, 0, "", ""), (6, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found_tree(turns) == plain_tree({5: [("b", "2"), ("", "")], 6: [("b", "2"), ("", ""), ("", "")]})
    assert found_tree(turns.limit(0)) == {}


def test_joined_digests_of_long_groups(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 25_000, 1).alias("g"), "id", F.col("id").cast("string").alias("v"))
    expected = {g: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for g, ids in ((1, range(25_000)), (None, range(25_000, 30_000)))}
    assert {r.g: r.sha256 for r in joined_digests(rows, "g", "id", "v", ",").collect()} == expected


def plain_repair(turns):
    """Faults, least cost, first audit and repaired turns, by trying all edits from the end."""
    faults, seen = [], set()
    for turn in turns:
        said = turn[1].strip(SPACE)
        faults.append("b" if not said else "d" if turn in seen else "t" if said[-1] not in ".!?" else "-")
        seen.add(turn)
    following = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    keep = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    best = {state: (0, "", ()) if state in ("", "a") else (99, "", ()) for state in following}

    def insert(best):
        for _ in range(3):
            for state, role in following.items():
                cost, audit, rest = best[role[0]]
                best[state] = min(best[state], (cost + 2, "I" + audit, ((role, ""), *rest)))
        return best

    best = insert(best)
    for (role, text), fault in reversed(list(zip(turns, faults, strict=True))):
        after, best = best, {}
        for state, said_by in following.items():
            options = [(after[state][0] + 3, "D" + after[state][1], after[state][2])]
            if fault not in "bd":
                for letter, new, price in (("K", role, 0), ("R", said_by, 2)):
                    if letter == "R" or (state, role[:1]) in keep:
                        cost, audit, rest = after[new[0]]
                        options.append((cost + price + (fault == "t"), letter + audit, ((new, text), *rest)))
            best[state] = min(options)
        best = insert(best)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return *[faults.count(f) for f in "bdt"], illegal, best[""][0], best[""][1], list(best[""][2])


def found_repair(turns, ids=None):
    summary, repaired = repair.repair_conversations(turns, ids)
    lines = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        lines[r.conv_id].append((r.role, r.text))
    return {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, lines[r.conv_id]) for r in summary.collect()}


@pytest.mark.parametrize("piece_bits", [16, 2, 0])
def test_repair_equals_a_search_of_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(repair, "PIECE_BITS", piece_bits)
    pick = random.Random(piece_bits)
    texts = [f"{word}{end}" for word in ("yes", "no", "well then", "fine") for end in (".", "? ", "", "!")] + [" \n"]
    conversations = {c: [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(texts)) for _ in range(pick.randrange(1, 9))] for c in range(60)}
    conversations[99] = [("tool", f"{i}.") for i in range(41)]  # an unknown role leaves the guess unmended for long
    assert found_repair(frame(spark, conversations)) == {c: (0, *plain_repair(turns)) for c, turns in conversations.items()}


def test_repair_of_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 9, "assistant", "Yes."), (1, 4, None, None), (None, 1, "user", "Lost."), (2, None, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(3,), (1,), (None,)], "conv_id long")
    assert found_repair(turns, ids) == {
        1: (4, 1, 0, 0, 2, 3, "KDK", [("user", "Hi."), ("assistant", "Yes.")]),
        2: (0, 0, 0, 0, 0, 3, "D", []),
        3: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert found_repair(turns.limit(0)) == {}


def test_a_mended_search_stops_at_the_same_result():
    pick = random.Random(1)
    for _ in range(200):
        initials = "".join(pick.choice("sua?") for _ in range(30))
        faults = "".join(pick.choice("-t-b") for _ in initials)
        guess = repair.search_back(initials, faults, repair.END)
        for after in ((0, 2, 0, 2), (1, 1, 0, 2)):
            assert repair.search_back(initials, faults, after, guess) == repair.search_back(initials, faults, after)
