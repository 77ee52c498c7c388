"""Conversation repair, spelling variants and sharding against brute force, on
small rows made up here. They include nulls, empty texts, ties, repeated rows
and columns whose names clash with internal ones."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataforge.llm import conversations, sharding, spelling

RNG = np.random.default_rng(11)

# Conversations


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _repairs(rows, faults):
    """All edits with few insertions, as {edits: (cost, messages)}, for each way to end soundly."""
    found = {("", ""): (0, ())}
    sound = lambda initials: re.fullmatch("(s?(ua)*u?)?", initials)

    def inserted(states):
        todo, states = list(states.items()), dict(states)
        while todo:
            (edits, initials), (cost, said) = todo.pop()
            for role in ("user", "assistant"):
                key = edits + "I", initials + role[0]
                if len(key[1]) <= len(rows) + 3 and sound(key[1]) and key not in states:
                    states[key] = cost + 5, (*said, (role, ""))
                    todo.append((key, states[key]))
        return states

    for (_, role, text), fault in zip(rows, faults):
        following = {}
        for (edits, initials), (cost, said) in inserted(found).items():
            options = [("D", 2, None)]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                options += [("K", extra, role), ("R", 1 + extra, "user"), ("R", 1 + extra, "assistant")]
            for edit, price, new in options:
                key = edits + edit, initials + (new[:1] or "?" if new is not None else "")
                new_cost = cost + price, said if new is None else (*said, (new, text))
                if sound(key[1]) and (key not in following or new_cost < following[key]):
                    following[key] = new_cost
        least = min(cost for cost, _ in following.values())
        found = {key: value for key, value in following.items() if value[0] <= least + 15}
    ends = {edits: value for (edits, initials), value in inserted(found).items() if re.fullmatch("(s?(ua)+)?", initials)}
    return min((cost, edits, said) for edits, (cost, said) in ends.items())


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations of up to six rows with every kind of fault."""
    texts, roles = ["Yes.", "No", " ", None, "Why?\n", "Well. So", ""], ["system", "user", "user", "assistant", "assistant", "tool", None]
    rows = []
    for id_ in range(150):
        for i in range(int(RNG.integers(1, 6))):
            turn = None if RNG.random() < 0.05 else int(i * RNG.choice([1, 1, 1, 700]))
            rows.append((id_, turn, roles[RNG.integers(7)], texts[RNG.integers(7)] if RNG.random() < 0.5 else f"Line {i}.", 7, "x"))
    return rows + [rows[3], rows[3], rows[20]]


SCHEMA = "conv_id long, turn long, role string, text string, block long, edits string"


def test_conversations_match_brute_force(spark, talks):
    messages, report = conversations.repair_conversations(spark.createDataFrame(talks, SCHEMA))
    got = {r["conv_id"]: r for r in report.collect()}
    said = defaultdict(list)
    for r in messages.orderBy("conv_id", "place").collect():
        said[r["conv_id"]].append((r["role"], r["text"]))
    groups = defaultdict(list)
    for id_, turn, role, text, *_ in talks:
        groups[id_].append((turn, role or "", text or ""))
    assert got.keys() == groups.keys()
    compared = 0
    for id_, rows in groups.items():
        known = {t for t, _, _ in rows if t is not None}
        assert got[id_]["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        if len({turn for turn, *_ in rows}) < len({*rows}):
            continue  # the order within a turn is not that of this test
        compared += 1
        faults = _faults(rows)
        assert [got[id_][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[id_]["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
        cost, edits, repaired = _repairs(rows, faults)
        assert (got[id_]["cost"], got[id_]["audit"]) == (cost, edits)
        assert said[id_] == list(repaired)
    assert compared > 100


def test_long_conversation_over_many_blocks(spark):
    """One conversation, alternating but for a missing answer and a repeated line far apart."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000) if i != 2049] + [(1, 5000, "user", "Line 0."), (1, 5001, "user", "More.")]
    messages, report = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    (r,) = report.collect()
    assert (r["gaps"], r["duplicate"], r["illegal"]) == (1, 1, 2)
    # One question has to go; the first that may is the least in order. The last one has no answer and goes as well.
    assert r["audit"].count("D") == 3 and r["cost"] == 6 and len(r["audit"]) == len(rows)
    assert messages.count() == len(rows) - 3
    roles = [m["role"] for m in messages.orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    messages, report = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert messages.count() == report.count() == 0


# Spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    words = {"".join(RNG.choice(list("abßé"), RNG.integers(1, 7))): int(RNG.integers(1, 1000)) for _ in range(400)} | {"a" * 3000: 5, "a" * 3001: 50, "": 9}
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if w and v and _one_edit(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 5 * words[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    assert got == {w: (forms[w], root(w), words[w], len(near[w]), words.get(forms[w])) for w in words}
    assert len({root(w) for w in words}) < len(words)


def test_word_counts(spark):
    texts = ["Größe größe, GRößE; naïve2naïve", None, "", "short shorter " * 3, "Éclairs éclairs"]
    got = dict(spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_length=5, min_count=1).collect())
    assert got == {"größe": 3, "naïve": 2, "short": 3, "shorter": 3, "Éclairs": 1, "éclairs": 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "text string"))).count() == 0


# Sharding


@pytest.fixture(scope="module")
def sourced(spark):
    sources = ["big"] * 3000 + ["mid"] * 700 + [None] * 90 + ["one"]
    return spark.createDataFrame([(i % 3500, s, 5, "x") for i, s in enumerate(sources)], "doc_id long, source string, shard int, row string")


def test_shards_mirror_the_mixture(sourced):
    rows = sharding.deal_into_shards(sourced, 7, ["source"]).collect()
    assert Counter((r["doc_id"], r["source"]) for r in rows) == Counter((r["doc_id"], r["source"]) for r in sourced.collect())
    slots, mixture, totals = defaultdict(list), Counter(), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        mixture[r["shard"], r["source"]] += 1
        totals[r["source"]] += 1
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(abs(mixture[shard, s] - n / 7) < 3 for shard in slots for s, n in totals.items())


def test_shards_depend_on_the_rows_alone(sourced):
    deal = lambda rows, seed=0: sorted(map(str, sharding.deal_into_shards(rows, 7, ["source"], seed).collect()))
    assert deal(sourced) == deal(sourced.repartition(5).orderBy(F.rand())) != deal(sourced, 1)


def test_fewer_rows_than_shards(sourced):
    few = sharding.deal_into_shards(sourced.limit(3), 7, []).collect()
    assert [r["slot"] for r in few] == [0, 0, 0] and len({r["shard"] for r in few}) == 3
    assert sharding.deal_into_shards(sourced.limit(0), 7, ["source"]).count() == 0


def test_written_shards_keep_their_order(spark, sourced, workdir):
    dealt = sharding.deal_into_shards(sourced, 3, ["source"])
    sharding.write_shards(dealt, f"{workdir}/shards", slots_a_file=500)
    assert sorted(map(str, spark.read.parquet(f"{workdir}/shards").select(dealt.columns).collect())) == sorted(map(str, dealt.collect()))
    file = spark.read.parquet(f"{workdir}/shards/shard=1").withColumn("file", F.input_file_name()).collect()
    assert len({r["file"] for r in file}) == 3
    runs = defaultdict(list)
    for r in file:
        runs[r["file"]].append(r["slot"])
    assert all(s == sorted(s) and len(s) <= 500 for s in runs.values())
