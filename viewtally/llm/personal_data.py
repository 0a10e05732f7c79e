"""Personal data in text: exact patterns, and further spans found by weak supervision.

Well-formed e-mail addresses, IP addresses, card numbers and telephone numbers
are always reported. Looser look-alikes (a card number with a wrong check digit, a
telephone number without a country code, an address without a domain ending) are
judged by labelers that each vote yes, no, or not at all: the exact pattern (which
votes on no look-alike), a gazetteer of endings, issuer prefixes and area codes, and the words before the
span. Expectation-maximisation over all spans of the corpus estimates how reliable
each labeler is, and with it how likely each span is personal data. A logistic
classifier learns these likelihoods from votes and the shape of the span, and
decides which look-alikes to report.

Only counts of vote and shape patterns leave the tasks; their number is fixed.
Offsets are in characters, ends exclusive. Null texts are empty. Rows without an id
are left out, and rows that repeat an id are reported together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textkernel import Texts, text_slices
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Exact patterns by kind. Where a run of characters may begin a span, the pattern takes the run even if no
#: "rest" follows, so that very long runs are read once and not again from each of their characters.
PATTERNS = {
    "email": re.compile(rb"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+"),
    "ip": re.compile(rb"[0-9]++(?P<rest>(?:\.[0-9]++){3})?+"),
    "card": re.compile(rb"[0-9](?P<rest>(?:[\x20-]?[0-9])++)"),
    "phone": re.compile(rb"\+[0-9](?P<rest>[\x20().0-9-]+[0-9])"),
}
#: Look-alikes by kind, where they differ from the exact pattern.
LOOSE = {
    "email": re.compile(rb"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++)?+"),
    "card": PATTERNS["card"],
    "phone": re.compile(rb"\(?[0-9]{2,4}\)?(?P<rest>[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4})"),
}
#: Characters that a kind's patterns can match, a character they need, and the least number of digits.
RUNS = {
    "email": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@", b"@", 0),
    "ip": (b"0123456789.", b".", 4),
    "card": (b"0123456789 -", b"", 13),
    "phone": (b"0123456789 ().+-", b"", 9),
}
#: What speaks for a kind in the span itself: common domain endings, issuer prefixes, routable addresses, area codes.
GAZETTEER = {
    "email": re.compile(rb"\.(com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|us)$"),
    "ip": re.compile(rb"^(?!0|127\.|22[4-9]\.|2[3-5][0-9]\.)"),
    "card": re.compile(rb"^(4|5[1-5]|2[2-7]|3[4-7]|6011|65)"),
    "phone": re.compile(rb"^\+?[0-9]{0,3}[\x20]?\([0-9]{3}\)"),
}
#: Words that announce a kind, and words that announce another sort of number.
ANNOUNCED = {
    "email": re.compile(rb"(?i)\b(e-?mail|contact|kontakt|correo|courriel)\W*$"),
    "ip": re.compile(rb"(?i)\b(ip|host|server|address|adresse)\W*$"),
    "card": re.compile(rb"(?i)\b(card|credit|visa|mastercard|karte|carte|tarjeta)\W*$"),
    "phone": re.compile(rb"(?i)\b(phone|tel|call|mobile|fax|telefon|telefono|appeler)\W*$"),
}
OTHERWISE = re.compile(rb"(?i)\b(version|isbn|order|invoice|id|serial|number|no|nr|token|key)\W*$")
CONTEXT_BYTES = 24
LABELERS = 3
SHAPES = 3
#: How likely a look-alike must be to be reported.
LIKELY = 0.9


def luhn(digits: bytes) -> bool:
    doubled = [d - 48 if i % 2 == 0 else sum(divmod(2 * (d - 48), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def well_formed(kind: str, found: bytes) -> bool:
    """What the exact pattern leaves to check."""
    digits = re.sub(rb"[^0-9]", b"", found)
    if kind == "ip":
        parts = [part.lstrip(b"0") for part in found.split(b".")]
        return all(len(part) < 3 or len(part) == 3 and part <= b"255" for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _plausible(kind: str, found: bytes) -> bool:
    digits = len(re.sub(rb"[^0-9]", b"", found))
    return 13 <= digits <= 19 if kind == "card" else kind == "email" or 9 <= digits <= 15


def _runs(texts: Texts, kind: str) -> Iterator[tuple[int, int, int]]:
    """Stretches of a slice that may hold a kind, and the text of each."""
    allowed, needed, digits = RUNS[kind]
    table = np.zeros(256, dtype=bool)
    table[list(allowed)] = True
    words = texts.words(table)
    is_digit = (texts.data >= 48) & (texts.data <= 57)
    held = np.append(0, np.cumsum(is_digit))
    good = held[words.end] - held[words.start] >= digits
    if needed:
        marks = np.append(0, np.cumsum(texts.data == needed[0]))
        good &= marks[words.end] > marks[words.start]
    at = np.flatnonzero(good)
    return zip(words.start[at].tolist(), words.end[at].tolist(), words.owner()[at].tolist(), strict=True)


def _pattern(kind: str, found: bytes, before: bytes, after: bytes, exact: bool) -> int:
    """Votes (0 no, 1 none, 2 yes) and shape bits of a span, as one small number."""
    context = 2 if ANNOUNCED[kind].search(before) else 0 if OTHERWISE.search(before) else 1
    # The exact pattern has no say in look-alikes: all of them miss it.
    votes = [2 if exact else 1, 2 if GAZETTEER[kind].search(found) else 1, context]
    digits = re.sub(rb"[^0-9]", b"", found)
    shape = [bool(re.search(rb"[\x20().-]", found)), len(set(digits)) > 4, not (before[-1:].isalnum() or after[:1].isalnum())]
    code = 0
    for vote in votes:
        code = code * 3 + vote
    for bit in shape:
        code = code * 2 + bit
    return code


def _unpack(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shape = (code[:, None] >> np.arange(SHAPES)[::-1]) & 1
    votes = (code >> SHAPES)[:, None] // 3 ** np.arange(LABELERS)[::-1] % 3
    return votes, shape


def candidate_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, kind, first, end, exact, pattern``: exact spans and look-alikes that overlap none of them."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for texts in text_slices(batch.column("text")):
                data, rows = texts.data.tobytes(), []
                taken = np.zeros(len(data) + 1, dtype=bool)
                runs = {kind: list(_runs(texts, kind)) for kind in KINDS}
                for exact, patterns in ((True, PATTERNS), (False, LOOSE)):
                    for kind, pattern in patterns.items():
                        for start, end, text in runs[kind]:
                            for match in pattern.finditer(data, start, end):
                                low, high = match.span()
                                if match["rest"] is None or not (well_formed if exact else _plausible)(kind, match[0]) or not exact and taken[low:high].any():
                                    continue
                                taken[low:high] = True
                                before = data[max(low - CONTEXT_BYTES, texts.bounds[text]) : low]
                                after = data[high : min(high + 1, texts.bounds[text + 1])]
                                code = _pattern(kind, match[0], before, after, exact)
                                rows.append((text, KINDS.index(kind), low, high, exact, code))
                text, kind, low, high, exact, code = np.array(rows, dtype=np.int64).reshape(-1, 6).T
                characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
                begin = characters[texts.bounds[text]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[texts.rows][text],
                    "kind": kind.astype(np.int32),
                    "first": characters[low] - begin,
                    "end": characters[high] - begin,
                    "exact": exact.astype(bool),
                    "pattern": code.astype(np.int32),
                })

    return documents.mapInArrow(spans, "doc_id bigint, kind int, first bigint, end bigint, exact boolean, pattern int")


def reliabilities(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern is personal data, by expectation-maximisation over its labelers' error rates."""
    likely = np.clip((votes - 1).sum(axis=1) / 4 + 0.5, 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for side, weight in enumerate((count * (1 - likely), count * likely)):
            score[side] = np.log(weight.sum() + 1)
            for labeler in range(LABELERS):
                # Prior counts hold each labeler to be right more often than wrong.
                seen = np.bincount(votes[:, labeler], weight, minlength=3) + np.array([[4, 2, 1], [1, 2, 4]])[side]
                score[side] += np.log(seen / seen.sum())[votes[:, labeler]]
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -30, 30)))
    return likely


def classify(votes: np.ndarray, shape: np.ndarray, likely: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A ridge logistic classifier of spans, fitted by Newton steps to the estimated likelihoods."""
    features = np.hstack([np.ones((len(votes), 1)), votes - 1.0, shape])
    weight, share = np.zeros(features.shape[1]), count / count.sum()
    for _ in range(25):
        score = 1 / (1 + np.exp(-np.clip(features @ weight, -30, 30)))
        slope = features.T @ (share * (score - likely)) + 1e-3 * weight
        curve = features.T * (share * score * (1 - score)) @ features + 1e-3 * np.eye(len(weight))
        weight = weight - np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weight, -30, 30)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: each document's personal data as ``kind, first, end, exact``, in order of kind and place."""
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with Workspace(documents.sparkSession, "personal-data") as work:
        found = work.table(candidate_spans(documents), "spans")
        # At most one row per kind and pattern: fewer than a thousand.
        seen = np.array(found.groupBy("kind", "pattern").count().collect(), dtype=np.int64).reshape(-1, 3)
        accepted = []
        for kind in np.unique(seen[:, 0]):
            code, count = seen[seen[:, 0] == kind, 1:].T
            votes, shape = _unpack(code)
            score = classify(votes, shape, reliabilities(votes, count), count)
            accepted += [int(kind) << 16 | int(c) for c in code[score >= LIKELY]]
        reported = found.where("exact" if not accepted else F.col("exact") | (F.shiftleft("kind", 16) + F.col("pattern")).isin(accepted))
        spans = reported.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("kind", "first", "end", "exact"))).alias("spans"))
        empty = F.array().cast("array<struct<kind:int,first:bigint,end:bigint,exact:boolean>>")
        ids = documents.select("doc_id").distinct()
        return ids.join(spans, "doc_id", "left").select("doc_id", F.coalesce("spans", empty).alias("spans")).checkpoint()


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: exact spans of each kind, a digest of them, and all spans."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s["first"], s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.exact & (s.kind == KINDS.index(kind)))).cast("bigint")

    exact = F.filter("spans", lambda s: s.exact)
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
