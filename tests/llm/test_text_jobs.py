"""Jobs over document text, each against a plain-Python statement of what it should find."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from viewtally.llm import decontaminate, mixing, near_copies, passages, repeats, suffixes

SPACED = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id bigint, text string, source string, n_words string, kept string"


def lowered(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def made_up_texts():
    """Random words with copies, near copies, shared passages and odd rows, made up for the tests."""
    rng = random.Random(5)
    words = ["tide", "Ebbe", "über", "42", "mer,", "a", "日本", "x-y", "Flut.", "umi"] + [f"w{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = text(60)
    base = text(200).split(" ")
    texts = [text(rng.randrange(1, 300)) for _ in range(30)]
    texts += [f"{text(20)} {passage}\t{text(15)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[3].upper()]
    for changed in range(10):
        copy = list(base)
        for _ in range(changed):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += ["la la " * 90, "la la " * 60 + "end", None, "", "  \n ", "one", "one two", "One Two", "é" * 80, "é" * 80, text(9000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_windows_are_found_exactly(spark, documents, texts):
    passage = re.findall(ALNUM, lowered(texts[31]))
    items = {1: " ".join(passage[25:50]), 2: "ONE two", 3: None, 4: "", 5: "nowhere at all", 6: " ".join(passage[25:37])}
    benchmark = spark.createDataFrame(list(items.items()) + [(6, items[6]), (None, "one")], "item_id bigint, text string")
    index = decontaminate.build_index(documents).cache()
    found = decontaminate.find_passages(index, benchmark, block_words=20)
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontaminate.contamination(index, found).collect()}
    for i, text in texts.items():
        words, hit, names = re.findall(ALNUM, lowered(text)), set(), set()
        for name, item in items.items():
            sought = re.findall(ALNUM, lowered(item))
            size = min(10, len(sought))
            for at in range(len(sought) - size + 1 if size else 0):
                for begin in range(len(words) - size + 1):
                    if words[begin : begin + size] == sought[at : at + size]:
                        hit |= set(range(begin, begin + size))
                        names.add(name)
        assert got[i] == (len(words), len(hit), sorted(names))


def test_rows_of_one_item_keep_their_own_windows(spark):
    text = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, text[:-7]), (1, "two three four"), (1, "eleven")], "item_id bigint, text string")
    index = decontaminate.build_index(documents).cache()
    [row] = decontaminate.contamination(index, decontaminate.find_passages(index, benchmark)).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (11, 11, [1])
    [row] = decontaminate.contamination(index, decontaminate.find_passages(index, benchmark.where("text <> 'eleven'"))).collect()
    assert row.n_hit == 10


def test_proximity_allows_words_to_stray(spark):
    documents = spark.createDataFrame([(1, "the red small boat sails home"), (2, "boat the home")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "the red boat sails home")], "item_id bigint, text string")
    index = decontaminate.build_index(documents).cache()
    assert decontaminate.find_passages(index, benchmark).count() == 0
    assert {r.doc_id for r in decontaminate.find_passages(index, benchmark, slop=1).collect()} == {1}


def test_near_copies_match_brute_force(documents, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(documents, 3, 85).collect()}
    sets = {}
    for i, text in texts.items():
        words = re.findall(SPACED, lowered(text))
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 8


def test_repeated_passages_go(documents, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeated_passages(documents).collect()}
    words = {i: re.findall(SPACED, t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    removed = 0
    for i, w in words.items():
        gone = {k for at in range(len(w) - 34) if seen[tuple(w[at : at + 35])] > 1 for k in range(at, at + 35)}
        removed += len(gone)
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert removed > 500


def test_strings_of_earlier_documents_go(documents, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.without_repeated_strings(documents).collect()}
    seen = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = bytearray(len(data))
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + 50] = b"\1" * 50
        seen |= set(strings)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert got[i] == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)


def test_empty_tables_give_empty_results(empty):
    assert near_copies.near_copy_groups(empty).count() == 0
    assert passages.without_repeated_passages(empty).count() == 0
    assert suffixes.without_repeated_strings(empty).count() == 0
    assert mixing.training_order(empty).count() == 0
    assert decontaminate.build_index(empty).count() == 0


def test_mix_meets_targets_and_keeps_order(documents, texts):
    uses = mixing.training_order(documents).collect()
    assert [u.moment for u in uses] == sorted(u.moment for u in uses)
    size = {i: len(re.findall(SPACED, t or "")) for i, t in texts.items()}
    taken = Counter()
    for use in uses:
        assert 0 < use.words <= size[use.doc_id] and 0 <= use.moment <= 1
        taken[use.doc_id] += use.words
    assert all(taken[i] <= 3 * size[i] for i in size)
    assert abs(sum(taken.values()) - sum(size.values())) <= 5
    assert hashlib.sha256(repr(uses).encode()).digest() == hashlib.sha256(repr(mixing.training_order(documents).collect()).encode()).digest()


def test_rows_without_an_id_of_their_own_are_all_used(spark):
    texts = [f"tide {i} ebbe" for i in range(40)]
    rows = [(None if i < 20 else 7, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # Further columns stay, whatever their names.
    documents = documents.selectExpr("*", "text AS used", "text AS `row`", "text AS document")
    uses = mixing.training_order(documents).collect()
    assert sorted(u.text for u in uses) == sorted(texts) and all(u.text == u.used == u.row == u.document for u in uses)


def test_strings_of_stretches_are_told_apart_on_both_sides_of_their_anchors():
    rng = np.random.default_rng(2)
    window, anchor = 50, b"sixteen bytes ok"
    # Made-up stretches: one anchor, and few different letters around it.
    before, count = rng.integers(0, 35, 300), rng.integers(1, 36, 300)
    count = np.minimum(count, before + 1)
    texts = [rng.choice([65, 66], b, p=[0.97, 0.03]).astype(np.uint8).tobytes() + anchor for b in before]
    texts = [t + rng.choice([65, 66], 50, p=[0.97, 0.03]).astype(np.uint8).tobytes() for t in texts]
    texts = [t[: c + window - 1] for t, c in zip(texts, count, strict=True)]
    doc = rng.permutation(300) // 2
    begin = window + np.cumsum([0, *map(len, texts)])[:-1]
    data = np.frombuffer(bytes(window) + b"".join(texts) + bytes(window), dtype=np.uint8)
    least = {}
    for text, number, c in zip(texts, doc, count, strict=True):
        for i in range(c):
            least[text[i : i + window]] = min(number, least.get(text[i : i + window], number))
    want = {(s, i) for s, text in enumerate(texts) for i in range(count[s]) if doc[s] > least[text[i : i + window]]}
    stretch, first, number = suffixes.later_strings(data, begin + before, before, count, doc, window)
    assert want == {(s, i) for s, f, n in zip(stretch, first, number, strict=True) for i in range(f, f + n)} and len(want) > 100


def test_strings_that_repeat_their_anchor_are_found_wherever_they_stand(spark):
    # Made-up texts: one passage with a short period, further on in each text.
    passage = "abcdefghijk" * 7 + "."
    texts = {i: "".join(chr(200 + i) for _ in range(5 * i)) + passage for i in range(14)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(14)
    got = {r.doc_id: r.n_removed for r in suffixes.without_repeated_strings(documents).collect()}
    assert got == {i: len(passage) if i else 0 for i in texts}


def test_many_slices_share_the_rows_sent_to_a_part():
    ids = np.array([3, 5, 2**60, 5])
    slices = [(np.array([1, 0, 1, 0]), {"doc_ids": ids, "places": np.array([at, 7, -1, 9])}, at % 2 == 1) for at in range(50)]
    rows = list(repeats.dealt(iter(slices)))
    assert sum(map(len, rows)) == 4
    held, sure = repeats.gathered(iter(rows), ["doc_ids", "places"])
    for found, first in ((held, 0), (sure, 1)):
        got = sorted(zip(*(found[n].tolist() for n in ("part", "doc_ids", "places")), strict=True))
        assert got == sorted(x for at in range(first, 50, 2) for x in [(1, 3, at), (0, 5, 7), (1, 2**60, -1), (0, 5, 9)])


def test_mixed_documents_have_places_in_the_training_order(spark, documents, texts, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.mixed_documents(spark, str(tmp_path)).collect()
    used = [r for r in rows if r.taken]
    assert len(rows) == len(texts) and all(r.first_place is None for r in rows if not r.taken)
    assert [r.doc_id for r in sorted(used, key=lambda r: r.first_place)] == [r.doc_id for r in sorted(used, key=lambda r: (r.first_moment, r.doc_id))]
    assert min(r.first_place for r in used) == 1 and len({r.last_place for r in used}) == len(used)
    assert max(r.last_place for r in used) > len(used)
