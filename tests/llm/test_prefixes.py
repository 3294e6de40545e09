"""Prefix tries against a plain statement of their nodes; all turns are made up."""

import random

from moodgrid.llm.prefixes import number_turns, prefix_trie
from tests.llm import brute

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, a string, block string"


def turns_of(spark, conversations):
    rows = [(c, i, role, text, "x", None, "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_prefixes_of_any_length(spark):
    rng = random.Random(3)
    shared = [("user" if i % 2 else "assistant", f"é turn {i % 5}") for i in range(30)]
    talks = {i: shared[:rng.randrange(1, 30)] + [("user", rng.choice(["", "a", "b"])) for _ in range(rng.randrange(4))] for i in range(60)}
    talks |= {70: [("", "")], 71: [("", ""), ("", "")], 5000: talks[3], 9000: talks[3], 80: []}
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(
        turns_of(spark, talks), spark.createDataFrame([(80,), (80,), (3,), (None,)], "conv_id bigint")).collect()}
    assert got == brute.prefixes(talks)


def test_nulls_ties_and_repeated_turns(spark):
    rows = [(1, 5, "u", "b"), (1, None, None, None), (1, 5, "u", "a"), (1, 5, "u", "a"), (None, 0, "u", "x"), (2, 4000, "", ""), (2, 9000, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    numbered = number_turns(turns.filter("conv_id = 1")).orderBy("position").select("position", "role", "text").collect()
    assert [tuple(r) for r in numbered] == [(0, "", ""), (1, "u", "a"), (2, "u", "a"), (3, "u", "b")]
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns).collect()}
    assert got == brute.prefixes({1: [("", ""), ("u", "a"), ("u", "a"), ("u", "b")], 2: [("", ""), ("u", "a")]})
    assert prefix_trie(turns.filter("conv_id > 9")).count() == 0
