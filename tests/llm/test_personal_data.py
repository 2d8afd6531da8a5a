"""Personal data: strict spans against Python's regular expressions, added spans, odd rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from odocheck.llm.personal_data import personal_data, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text: str | None) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def card(rng: random.Random, right: bool = True) -> str:
    body = "".join(rng.choice("0123456789") for _ in range(15))
    return next(body + d for d in "0123456789" if luhn(body + d) == right)


def made_up_texts() -> list[str | None]:
    """Random strings of the characters that matter, and sentences around invented personal data."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " ", "a@b.c.d_x@y.z", "1.2.3.4.5.6.7.8.9", "0000.1.02.255 1.2.3.256", "é1.2.3.4😀 x@é.fr a@b",
                               "+1 (234) 555-6789", "++12 345 67 89.", "x" * 50_000, "1" * 50_000, "1 " * 5_000, "a@b.co " * 500]
    texts += ["".join(rng.choice("ab1..@@+- 2é(0") for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [f"Write to {card(rng, i % 2 > 0)} or call +1 ({i:03}) 555-{i:04} at 10.0.{i % 300}.1, user{i}@mail.example.org" for i in range(400)]
    texts += ["An ordinary sentence without anything to hide, of 12 words in 2024."] * 30
    return texts


def test_strict_spans_equal_plain_expressions_and_alike_numbers_are_added(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, known int")
    rows = {r["doc_id"]: r for r in personal_data(docs.repartition(4)).collect()}
    assert len(rows) == len(texts)
    missed = 0
    for i, text in enumerate(texts):
        wanted = plain_spans(text)
        row = rows[i]
        assert row["base_sha256"] == hashlib.sha256(",".join(wanted).encode()).hexdigest(), text
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(w.startswith(k) for w in wanted) for k in PLAIN], text
        assert row["spans"].split(",")[:len(wanted)] == (wanted or row["spans"].split(",")[:0])
        if text and text.startswith("Write to") and not any(w.startswith("card") for w in wanted):
            missed += "number:9:25" not in row["spans"]
        if text and text.startswith("An ordinary"):
            assert row["spans"] == ""
    assert missed == 0


def test_rare_confirmed_candidates_among_many_others_still_count(spark):
    # Made-up tokens and numbers: a busy source of long names, and a few secrets and cards elsewhere.
    rng = random.Random(3)

    def token() -> str:
        return "".join(rng.choice("0123456789abcdef") for _ in range(40))

    texts = [" ".join("/".join(rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(6)) for _ in range(100)) for _ in range(600)]
    texts += [f'Set token = "{token()}" here' for _ in range(4)] + [f"Paid with {card(rng)} today" for _ in range(4)]
    alike = len(texts)
    texts += [f'Set value = "{token()}" here' for _ in range(4)] + [f"Paid with {card(rng, False)} today" for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data(docs).where("doc_id >= 600").collect()}
    assert [spans[600 + i] for i in range(4)] == ["secret:13:53"] * 4
    assert [spans[alike + i] for i in range(8)] == ["secret:13:53"] * 4 + ["number:10:26"] * 4


def test_numbers_side_by_side_are_found_one_by_one(spark):
    # Made-up numbers and addresses.
    rng = random.Random(5)
    texts = [f"Paid with {card(rng)} or call +1 ({i:03}) 555-{i:04} from 10.0.{i % 250}.1 on {2000 + i % 30}-{i % 12 + 1:02}-{i % 28 + 1:02}, "
             f"by user{i}@mail.example.org." for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, "Des +1 (826) 555-4081 190.137.223.204 du"), (1001, f"With {card(rng)} {card(rng)} now"),
                                  (1002, "-" * 60)], "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"].split(",") for r in personal_data(docs).collect()}
    assert {"ip:22:37", "number:5:21"} <= set(spans[1000])
    assert {"number:5:21", "number:22:38"} <= set(spans[1001])
    assert spans[1002] == [""]
    assert all(len(spans[i]) == 4 for i in range(300))


def test_secrets_are_found_where_every_candidate_is_one(spark):
    # A made-up secret.
    docs = spark.createDataFrame([(1, "password: " + "aB3" * 10)], "doc_id long, text string")
    assert personal_data(docs).first()["spans"] == "secret:10:40"


def test_no_rows_and_no_personal_data(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data(nothing).count() == 0
    twice = spark.createDataFrame([(None, "plain text")] * 2, "doc_id long, text string")
    assert [r["spans"] for r in personal_data(twice).collect()] == ["", ""]


def test_redaction_replaces_spans_whole(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.org now"), (2, None)], "doc_id long, text string")
    found = personal_data(docs).join(docs, "doc_id").select(redacted(F.col("text"), F.col("found")).alias("t"), "doc_id")
    assert {r["doc_id"]: r["t"] for r in found.collect()} == {1: "é mail [email] now", 2: None}


def test_a_text_with_very_many_addresses(spark):
    # Made-up addresses, side by side and in great number.
    docs = spark.createDataFrame([(1, "ab@cd.ef " * 100_000), (2, "none")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data(docs).drop("found").collect()}
    assert rows[1]["n_email"] == 100_000 and rows[2]["spans"] == ""
    assert rows[1]["base_sha256"] == hashlib.sha256(",".join(f"email:{9 * i}:{9 * i + 8}" for i in range(100_000)).encode()).hexdigest()
