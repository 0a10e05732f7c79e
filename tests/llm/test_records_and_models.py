"""Archives, vectors, personal data and the trained classifiers."""

import math
import random
import re
import time

import numpy as np

from viewtally.llm import embeddings, personal_data, secrets, toxicity, warc


def test_archive_and_index_round_trip(spark, scratch):
    # Made-up pages: a shared payload, short equal ones, nulls, odd URLs and a repeated id.
    long = "<p>tide</p>" * 20
    rows = [
        (5, "http://b.example.com/x?q=1#top", long), (3, "https://a.example.com/", long), (9, None, long),
        (1, "http://a.example.com/s", "short"), (2, "http://a.example.com/t", "short"), (4, "http://a b\n.com/é", None),
        (6, "not a url", "\r\n\r\nWARC/1.1\r\n" + "ü" * 90), (6, "not a url", "again"), (None, "http://c.example.com/", "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archive(pages, f"{scratch}/records")
    warc.write_index(warc.read_archive(spark, f"{scratch}/records"), f"{scratch}/index")
    found = warc.read_index(spark, f"{scratch}/index").collect()
    assert len(found) == 8
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in found}
    assert {(3, "response", None), (5, "revisit", 3), (9, "revisit", 3), (1, "response", None), (2, "response", None)} <= kinds
    assert {r.payload_bytes for r in found if r.page_id in (3, 5, 9)} == {len(long)}
    [(capture, payload)] = warc.look_up(spark, f"{scratch}/index", "https://a.example.com/")
    assert capture["page_id"] == 3 and payload.decode() == long
    assert sorted(p.decode() for _, p in warc.look_up(spark, f"{scratch}/index", "not a url")) == sorted([rows[6][2], "again"])
    assert warc.look_up(spark, f"{scratch}/index", "http://nowhere.example.com/") == []


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [list(map(float, centres[i % 40] + rng.normal(size=16) * (i % 5) * 0.08)) for i in range(600)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(rows).collect()}
    good = np.array(vectors[:602])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    linked = good @ good.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(602)
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], 602).min(axis=1))
        if (least == group).all():
            break
        group = least
    want = {i: (int(linked[i].sum()), int(group[i])) for i in range(602)} | {i: (0, i) for i in range(602, len(vectors))}
    missed = sum(want[i][0] - got[i][0] for i in want)
    assert 0 <= missed <= 0.02 * linked.sum()
    assert sum(got[i] != want[i] for i in want) <= 0.05 * len(want)


def test_personal_data_spans(spark):
    # Made-up personal data; the card number passes its check digit.
    text = "é mail a.b@mail.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, host 10.0.0.1 not 300.1.1.1"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "nothing here 12345")], "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows).collect()}
    exact = [(personal_data.KINDS[s.kind], text[s["first"] : s.end]) for s in got[1] if s.exact]
    assert exact == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert got[2] == [] and got[3] == []


def test_exact_spans_match_the_plain_patterns(spark):
    rng = random.Random(8)
    # Made-up pieces of personal data and of what resembles it.
    pieces = ["a@b.co", "@", ".", "x_y@z-1.de", "_", "10.0.0.1", "255.256.1.1", "007.1.2.3", "4111 1111 1111 1111", "1", "-", " ", "+49 (30) 12345", "+", "é", "(", "12", "a@b"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 30))) for _ in range(400)]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and doubled % 10 == 0
        return all(int(part) <= 255 for part in found.split(".")) if kind == "ip" else kind == "email" or 9 <= len(digits) <= 15

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(personal_data.KINDS[s.kind], s["first"], s.end) for s in r.spans if s.exact] for r in personal_data.find_personal_data(documents).collect()}
    for i, text in enumerate(texts):
        assert found[i] == [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]


def test_very_long_numbers_and_names_are_read_once(spark):
    texts = ["1.2.3." + "5" * 5_000, "1." + "7" * 1_000_000, "a" * 1_000_000 + "@", "ip 0000000255.1.1.1"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    began = time.monotonic()
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1}
    assert time.monotonic() - began < 30


def test_announced_look_alikes_are_reported(spark):
    # Made-up numbers and addresses; the look-alikes lack a country code or have a wrong check digit.
    rows = ["card 4111 1111 1111 1111", "phone +1 (555) 010-7713", "mail a.b@mail.example.com"] * 30
    rows += ["please call (555) 010-7714", "credit card 4111 1111 1111 1112", "order 9999 9999 9999 9998", "serial 555-010-7714"] * 5
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {rows[r.doc_id]: len(r.spans) for r in personal_data.find_personal_data(documents).collect()}
    assert found == {text: int(not text.startswith(("order", "serial"))) for text in rows}


def test_labeler_reliabilities_follow_agreement():
    votes = np.array([[2, 2, 2], [2, 2, 1], [0, 1, 0], [0, 1, 1]])
    likely = personal_data.reliabilities(votes, np.array([50, 50, 50, 50]))
    assert likely[0] > 0.9 and likely[1] > 0.8 and likely[2] < 0.1 and likely[3] < 0.3


def made_up_comments(n):
    """Random syllables; every third text holds made-up insults."""
    rng = random.Random(1)
    out = []
    for i in range(n):
        words = ["".join(rng.choice(["ta", "ri", "mo", "ne", "lu"]) for _ in range(3)) for _ in range(60)]
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["grobvik", "snarfel"])
        out.append((i, " ".join(words), int(i % 3 == 0)))
    return out


def test_toxicity_is_learned_from_labels(spark):
    rows = made_up_comments(600)
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, c) for i, _, c in rows if i < 450] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(documents, labels).collect()}
    unseen = [(i, c) for i, _, c in rows if i >= 450]
    assert sum((i in kept) == (c == 0) for i, c in unseen) >= 0.97 * len(unseen)
    assert {900, 901} <= kept
    # Labels of one class alone, or none, tell nothing.
    for few in ("toxic = 0", "toxic = 1", "false"):
        assert toxicity.without_toxic(documents, labels.where(few)).count() == documents.count()
    assert toxicity.without_toxic(documents.limit(0), labels).count() == 0


def test_rare_toxic_words_count(spark):
    # Made-up insults: one in most toxic texts, another in four of them.
    rows = [(i, f"{t} {'zwumpix' if i % 90 == 0 else 'grobvik'}" if c else t) for i, t, c in made_up_comments(360) for t in [t.replace("grobvik", "tarimo").replace("snarfel", "nelumo")]]
    documents = spark.createDataFrame([*rows, (900, rows[1][1] + " zwumpix"), (901, rows[2][1])], "doc_id bigint, text string")
    labels = documents.where("doc_id < 900").selectExpr("doc_id", "CAST(doc_id % 3 = 0 AS int) AS toxic")
    kept = {r.doc_id for r in toxicity.without_toxic(documents, labels).collect()}
    assert 900 not in kept and 901 in kept


def test_a_bounded_sample_keeps_the_share_of_toxic_texts(spark):
    # One text for all: only the labels' share, one in ten, tells how likely it is toxic.
    documents = spark.range(1000).selectExpr("id AS doc_id", "'tide and ebbe' AS text")
    labels = documents.selectExpr("doc_id", "CAST(doc_id % 10 = 0 AS int) AS toxic")
    model = toxicity.train(documents, labels, per_class=50)
    score = documents.limit(1).select(model.score(documents.text)).first()[0]
    assert abs(score - 0.1) < 0.01


def test_secrets_are_masked_and_words_are_not(spark):
    rng = random.Random(2)
    # Made-up tokens and long made-up words.
    tokens = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    rows = [(i, f'the tide and token = "{t}" the ebbe', "x") for i, t in enumerate(tokens)]
    rows += [(100 + i, f"the {'thetideandebbe' * 2} and tide ebbe", "x") for i in range(40)] + [(500, None, "x"), (501, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(documents).collect()}
    assert len(masked) == len(rows) and masked[500] is None
    assert all(masked[i] == 'the tide and token = "[secret]" the ebbe' for i in range(40))
    assert all(masked[i] == text for i, text, _ in rows if i >= 100)


def test_texts_without_secrets_stay_unchanged(spark):
    # Made-up address, mail and number.
    texts = ["see https://tide.example.com/ebbe/flut/index.html", "ask harbourmaster@tide-tables.example.org", "4000123412341234 internationalisation"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in secrets.mask_secrets(documents).orderBy("doc_id").collect()] == texts


def test_named_values_are_masked_whatever_their_form(spark):
    rng = random.Random(3)
    # Made-up tokens and passwords.
    tokens = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    forms = [
        (f"API_KEY={tokens[0]} ebbe", "API_KEY=[secret] ebbe"),
        ("password: h7&Kq!2z tide h7", "password: [secret] tide h7"),
        ("{'db_pwd':'x9$w'}", "{'db_pwd':'[secret]'}"),
        (f"Authorization: Bearer {tokens[1]}", "Authorization: Bearer [secret]"),
        ("/harbour/tables/ebbe?token=q1w2&to=token", "/harbour/tables/ebbe?token=[secret]"),
        ("the author: Smith, password: Please enter", "the author: Smith, password: Please enter"),
    ]
    harmless = ["token: 2021-05-03", "password = os.environ[DB_PASS1]", "auth: https://tide.example.com/a1b2/c3", "api_key=${API_KEY_2}"]
    forms += [(text, text) for text in harmless]
    schema = "doc_id bigint, text string"
    few = spark.createDataFrame([(None, text) for text, _ in forms], schema).selectExpr("*", "'x' AS _id", "'y' AS _hash", "'z' AS _judged")
    assert {r.text for r in secrets.mask_secrets(few).collect()} == {masked for _, masked in forms}
    # The same beside many secrets of one form, which a forest is trained on.
    many = few.select("doc_id", "text").unionAll(spark.createDataFrame([(i, f'tide token = "{t}" and {"tideebbe" * 3}') for i, t in enumerate(tokens)], schema))
    assert {r.text for r in secrets.mask_secrets(many).where("doc_id IS NULL").collect()} == {masked for _, masked in forms}
