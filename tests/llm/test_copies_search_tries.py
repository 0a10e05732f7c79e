"""Exact copies, ranked search and the conversation trie, each against a plain-Python statement of its result."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtally.llm import conversations, exact_copies, ranked_search

WORDS = ["tide", "Ebbe", "ÜBER", "42", "mer,", "a", "日本", "x-y", "Flut.", "umi"]


def made_up_documents():
    """Random words with copies, other white space, null, empty and very long texts, made up for the tests."""
    rng = random.Random(11)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [texts[3], texts[3].replace(" ", " \t\n"), f" {texts[3]}", texts[7] + " ", texts[7], "", None, " ", "\n", "tide " * 200_000]
    texts += ["ebbe"] * 50
    rows = [(i * 3 - 40, text, "clash") for i, text in enumerate(texts)]
    return rows + [(None, texts[5], "clash"), (None, "nowhere else", "clash")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id bigint, text string, fingerprint string").repartition(5)


def test_exact_copies_match_plain_grouping(documents):
    groups = defaultdict(list)
    for i, text, _ in made_up_documents():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_copies.exact_copies(documents).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("part_bits", [0, 3])
def test_filters_merge_without_loss(spark, part_bits):
    rng = random.Random(2)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    rows = [v for v in values for _ in range(rng.randrange(1, 4))] + [0, -1, 1, -1, 2**63 - 1, -(2**63)]
    first, second = (spark.createDataFrame([(v,) for v in half], "fingerprint bigint") for half in (rows[::2], rows[1::2]))
    build = exact_copies.build_filters
    merged = exact_copies.merge_filters(build(first, part_bits).unionAll(build(second, part_bits)), part_bits)
    assert merged.count() == merged.select("part").distinct().count() == 2**part_bits
    assert merged.select(F.explode("counts").alias("n")).agg(F.sum("n")).first()[0] == len(rows)
    found = {r.fingerprint for r in exact_copies.repeated_fingerprints(merged, part_bits).collect()}
    assert found == {v for v, n in Counter(rows).items() if n > 1}


def terms(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


@pytest.mark.parametrize("block_entries", [1000, 4])
def test_search_ranks_as_the_formula_says(spark, documents, block_entries):
    items = [(1, "TIDE mer tide x"), (2, "日本 umi"), (3, None), (4, ""), (5, "unheard"), (6, "42"), (6, "flut 42"), (6, "42"), (None, "tide")]
    sought = {i: sum((terms(t) for _, t in {row for row in items if row[0] == i}), Counter()) for i in range(1, 7)}
    held = [(i, terms(text)) for i, text, _ in made_up_documents()]
    held = [(i, t) for i, t in held if t]
    total, df = sum(sum(t.values()) for _, t in held), Counter(term for _, t in held for term in t)
    want = []
    for item, query in sought.items():
        scores = []
        for i, t in held:
            scale = 25 + 75 * sum(t.values()) * len(held) // total
            weights = {term: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1))) for term in query}
            score = sum(n * weights[term] * (10**9 * t[term] // (1000 * t[term] + 8 * scale)) for term, n in query.items() if term in t)
            if score and i is not None:
                scores.append((-score, i))
        want += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:10])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = ranked_search.best_documents(documents, benchmark, block_entries=block_entries).collect()
    assert sorted(tuple(r) for r in got) == want


def test_sums_stay_exact_beyond_doubles():
    values = np.array([2**60 + 1, 1, 2**59 + 3], dtype=np.int64)
    assert ranked_search._sums(np.array([0, 0, 1]), values, 2).tolist() == [2**60 + 2, 2**59 + 3]


def made_up_chats():
    """Chats that share openings, with copies, missing numbers, nulls and one very long chat, made up for the tests."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        says = ["hello" if rng.random() < 0.7 else "moin"] + [rng.choice(["tide?", "ebbe?", "flut?", None]) for _ in range(rng.randrange(6))]
        rows += [(i, None if turn == 0 and i % 2 else turn, "user" if turn % 2 == 0 else None, text) for turn, text in enumerate(says)]
    rows += [(1000 + i, turn, "user", f"copy {turn} ü") for i in range(60) for turn in range(4)]
    return rows + [(2000, turn, "user", "again") for turn in range(120)] + [(-7, 1, "user", "hello")]


@pytest.mark.parametrize("run_turns", [500_000, 25])
def test_trie_matches_all_prefixes(spark, run_turns):
    chats = defaultdict(list)
    for chat, turn, role, text in made_up_chats():
        chats[chat].append(((turn is not None, turn or 0), (role or "", text or "")))
    chats = {chat: [said for _, said in sorted(turns, key=lambda t: t[0])] for chat, turns in chats.items()}
    opening = {chat: zlib.crc32(str(chat).encode()) % 9 for chat in chats}
    opener = {chat: chat - (chat % 5 if chat > 0 else -(-chat % 5)) for chat in chats}
    members, ends = defaultdict(list), defaultdict(list)
    for chat in sorted(chats):
        path = tuple(chats.get(opener[chat], [])[: opening[chat]] + chats[chat][opening[chat] :])
        ends[path].append(chat)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(chat)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1].encode()) if path else 0
    want = [
        (inside[0], len(path), members[path[:-1]][0] if path else None, len(inside), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, inside in members.items()
    ]
    rows = spark.createDataFrame([(*row, "clash") for row in made_up_chats()], "conv_id bigint, turn bigint, role string, text string, depth string")
    turns = conversations.conversation_turns(rows)
    length = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    chats = conversations.with_shared_openings(turns, F.col("conv_id") - F.col("conv_id") % 5, length)
    got = [tuple(r) for r in conversations.prefix_trie(chats, run_turns).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_tables_give_empty_results(spark, documents):
    no_chats = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.prefix_trie(conversations.conversation_turns(no_chats)).count() == 0
    items = spark.createDataFrame([(1, "tide")], "item_id bigint, text string")
    assert exact_copies.exact_copies(documents.limit(0)).count() == 0
    assert ranked_search.best_documents(documents.limit(0), items).count() == 0
    assert ranked_search.best_documents(documents, items.limit(0)).count() == 0
