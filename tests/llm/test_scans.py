"""Secrets, pseudonyms and benchmark leaks on small made-up texts."""

import random
import re
import string
import sysconfig
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crossline.llm import decontamination, pseudonyms, secrets

# The keys and passwords below are made up for the test.
SECRETS = [
    ("token = 'abcdefghijkl' x", [("assign", 0, 21)]),
    ("PassWord:\"short\" é AKIAABCDEFGHIJKLMN", [("access", 19, 37)]),
    ("é 0123456789abcdef 0123456789abcde", [("hex", 2, 18)]),
    ("see q7Zk9XwR2mVb4TnY8LpD now", [("random", 4, 24)]),
    ("api_key=q7Zk9XwR2mVb4TnY8LpD", [("assign", 0, 28)]),
    ("password: token = abcdefghijklmnop", []),
    ("the internationalization of things", []), ("", []), (None, []),
]
IDENTIFIERS = ["internationalization", "abcdefghijklmnop", "thequickbrownfoxjumpsoverthelazydog", "sphinxofblackquartzjudgemyvow"]


def test_secret_spans(spark):
    ratio = secrets.fit_ratio(secrets.random_strings(), IDENTIFIERS * 500)
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SECRETS)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(rows, ratio).collect()}
    assert found == {i: spans for i, (_, spans) in enumerate(SECRETS)}


def test_identifiers_of_all_documents_count(spark):
    # Made-up texts: 2,500 documents, each with one identifier behind 300 others.
    many = " ".join(f"plain{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno")
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit(f"{many} qzqzqz qzqzqz Token=qzqzqzqzqzqzqz").alias("text"))
    counts = secrets.identifier_pairs(docs.union(spark.createDataFrame([(None, None), (None, "")], "doc_id long, text string")))
    assert counts[ord("q"), ord("z")] == 3 * 2500 and counts[ord("z"), ord("q")] == 2 * 2500
    assert counts[ord("p"), ord("l")] == 301 * 2500 and counts.sum() == (300 * 6 + 5) * 2500


def replaced(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]


def test_pseudonyms_keep_format_and_link_values(spark):
    card, spaced, again, phone, mail, address, date, slashed = replaced(spark, [
        "4111111111111111", "4111 1111 1111 1111", "(4111111111111111)", "+1 (017) 555-7713", "ann.b9@mail.example.com",
        "10.0.0.255", "2024-02-29", "on 29/02/2024."])
    assert re.fullmatch(r"\d{16}", card) and card != "4111111111111111"
    assert spaced.replace(" ", "") == card and again == f"({card})"
    digits = [int(d) for d in reversed(card)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com", mail)
    assert all(int(part) < 256 for part in address.split("."))
    year, month, day = date.split("-")
    assert slashed == f"on {day}/{month}/{year}." and date != "2024-02-29"


def test_invalid_values_and_odd_texts_stay(spark):
    texts = ["4111111111111112", "2024-02-30", "1.2.3.256", "", None, "x" * 50_000]
    assert replaced(spark, texts) == texts


def test_values_beside_other_numbers(spark):
    # The card numbers are well-known test numbers; all other values are made up.
    card, spaced, other, long, short = "4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "3056 930902 5904"
    address, date, phone = "170.106.47.218", "2024-01-01", "555-123-4567"
    values = [card, spaced, other, long, short, address, date, phone]
    new = dict(zip(values, replaced(spark, values)))
    assert all(old != changed for old, changed in new.items())
    rows = [(card, " ", address), (spaced, " 12/26"), (spaced, " 123"), ("12345 ", date), ("123 ", phone), ("2024 ", spaced),
            ("2023 2024 ", spaced, " 7 ", date), (spaced, " ", date), (spaced, " ", phone), (spaced, " ", address), (spaced, " ", spaced),
            (other, "-", other, " ", spaced), (spaced, " ", card), ("1234 5678 9012 3456 ", card), (long, " ", short, " 09/27"),
            ("2021 2022 2023 ", long), (date, " ", card, " ", phone), ("10 20 30 40 50 60 70 80",), ("4 1111 1111 1111 111",),
            ("4111 1111-1111 1111",), ("1000 " * 20_000, spaced)]
    table = spark.createDataFrame([(i, "".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")
    found = [(r.text, r.n_values) for r in pseudonyms.pseudonymise(table, "key").orderBy("doc_id").collect()]
    assert found == [("".join(new.get(part, part) for part in row), sum(part in new for part in row)) for row in rows]


@pytest.mark.parametrize("start, part", [
    ("x@", "a."), ("", "a."), ("x@", "a"), ("", "1234 "), ("", "1234-"), ("+1 ", "(555) "), ("", "555-"),
    ("", "1."), ("", "2024-"), ("", "01/"), ("", "%"), ("a", "@b.c")])
def test_a_megabyte_of_a_pattern_s_repeated_part(spark, start, part):
    text = start + part * (1_000_000 // len(part))
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert len(found.text) == len(text)


def test_every_day_has_its_own_pseudonym(spark):
    days = spark.range(146_097).select(F.col("id").alias("doc_id"), F.date_add(
        F.lit(pseudonyms.FIRST_DAY).cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    found = pseudonyms.pseudonymise(days, "key").agg(F.countDistinct("text"), F.sum("n_values")).first()
    assert tuple(found) == (146_097, 146_097)


def test_leaks_match_a_direct_search(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(words, k=n))
    items = [(i, sentence(draw.randint(2, 40)), sentence(draw.randint(1, 8))) for i in range(50)]
    docs = [(i, sentence(draw.randint(0, 300))) for i in range(60)]
    leaked = {(i, i % 50) for i in range(0, 60, 3)}
    docs = [(i, f"{t}, {items[i % 50][1].upper()}.\n{items[i % 50][2]}%%% {t}" if (i, i % 50) in leaked else t) for i, t in docs]
    docs += [(60, None), (61, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaked


def test_no_benchmark_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, question string, answer string")
    assert decontamination.remove_contaminated(docs, none).count() == 2


def test_random_strings_are_told_from_names_of_code(spark):
    """Names that the model hasn't seen, from packages whose modules it doesn't read, and made-up random strings."""
    known = secrets.code_identifiers()
    ratio = secrets.fit_ratio(secrets.random_strings(), known, IDENTIFIERS * 500)
    library = Path(sysconfig.get_paths()["stdlib"])
    seen = {name for package in ("asyncio", "email", "unittest", "xml") for module in (library / package).rglob("*.py")
            for name in re.findall("[A-Za-z_]{16,}", module.read_text("utf-8"))}
    names = sorted(seen - set(known)) + ["getUserAccountSettingsById", "/opt/service/lib/python3/site-packages"]
    draw = random.Random(11)
    randoms = ["".join(draw.choices(string.ascii_letters + string.digits, k=24)) for _ in range(1000)]
    docs = spark.createDataFrame([(0, "\n".join(names)), (1, "\n".join(randoms))], "doc_id long, text string")
    found = {r.doc_id: sum(span.kind == "random" for span in r.secrets) for r in secrets.find_secrets(docs, ratio).collect()}
    assert len(names) > 1000
    assert found[0] < 0.01 * len(names)
    assert found[1] >= 0.95 * len(randoms)
