import hashlib
import random
import re
import zlib
from collections import defaultdict

from feederlake.llm import conversation_trie
from feederlake.llm.conversation_trie import conversation_nodes, end_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def trie_by_walking(rows):
    """The same table from plain dictionaries."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        tie = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
        turns[conv_id].append((turn is not None, turn or 0, role, tie, text))
    plain = {c: [(role, text) for _, _, role, _, text in sorted(found)] for c, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(plain):
        shared = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(plain.get(c - c % 20, [])[:shared] + plain[c][shared:])
        ends[rebuilt].append(c)
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, result = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
        result.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                       len(children[node]), leaves[node], saved[node],
                       hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(result, key=str)


def invented_turns():
    """Made-up chat turns: few different texts, so that beginnings and whole conversations repeat."""
    random.seed(2)
    rows = [(conv_id, turn, random.choice(["user", None]), random.choice(["yes", "well  then\n", "", None]))
            for conv_id in range(150) if conv_id % 60 for turn in range(random.randrange(1, 6))]
    rows += [(3, None, "user", "null turn"), (3, None, "user", "null turn"), (5, 0, "system", "same turn number")]
    return rows + [(500 + i, turn, "user", "copied") for i in range(30) for turn in range(7)]


def test_trie_matches_a_walk(spark):
    rows = invented_turns()
    frame = spark.createDataFrame(rows, SCHEMA)
    found = conversation_nodes(frame.selectExpr("*", "1 as depth", "'x' as words").repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == trie_by_walking(rows)


def test_rows_without_a_conversation_are_left_out(spark):
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_nodes(spark.createDataFrame([(None, 1, "user", "made up")], SCHEMA)).count() == 0


def test_digest_of_a_node_with_many_chunks_of_ids(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", 8)
    ids = [*range(-40, 900, 3), 10 ** 15]
    rows = [(i, 2, 7, 7) for i in ids] + [(i, 2, 7, 8) for i in range(5)]
    found = {row.low: row.ends_sha256 for row in end_digests(
        spark.createDataFrame(rows, "conv_id long, depth int, high long, low long").repartition(6)).collect()}
    assert found == {low: hashlib.sha256(",".join(map(str, part)).encode()).hexdigest()
                     for low, part in ((7, ids), (8, range(5)))}
