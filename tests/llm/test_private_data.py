"""Personal data: certain spans against plain regular expressions, and what
the classifier adds."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from forumtone.llm import private_data


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def certain(text: str | None) -> list[tuple]:
    return sorted((m.start(), private_data.KINDS.index(kind), m.end()) for kind, (pattern, ok) in RULES.items()
                  for m in re.finditer(pattern, text or "") if ok(m[0]))


def check(rows):
    for r in rows:
        found = [(s.start, s.kind, s.end) for s in r.spans if s.certain]
        assert found == certain(r.text), r.text


def test_certain_spans(spark, documents, odd_docs, noise):
    check(private_data.find_private_data(spark, documents).collect())
    check(private_data.find_private_data(spark, odd_docs).collect())
    texts = noise(["1", "4", "25", "0", ".", ".", "-", " ", "+", "@", "a", "(", "😀"], 2000, 50)
    texts += noise(["a", "@", ".", "b", "-", "%", "1", "_"], 1000, 30) + noise(["41", "7", " ", "-", "+1"], 1000, 20)
    check(private_data.find_private_data(
        spark, spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect())


def test_classifier_adds_announced_numbers(spark):
    # Numbers and keys made up for the test.
    rows = [f"Please call me: phone {200 + i}-555-{1000 + i} today." for i in range(40)]
    rows += [f"The order had {10 ** 10 + 7919 * i} parts in stock." for i in range(40)]
    docs = spark.createDataFrame(enumerate(rows), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private_data.find_private_data(spark, docs).collect()}
    assert all(len(got[i]) == 1 for i in range(40)) and not any(got[i] for i in range(40, 80))


def test_redact(spark, odd_docs, no_docs):
    found = private_data.find_private_data(spark, odd_docs.where("doc_id = 12"))
    text = found.select(private_data.redact(F.col("text"), F.col("spans"))).first()[0]
    assert text == "Mail <EMAIL> or call <PHONE>, card <CARD>, host <IP>."
    assert private_data.find_private_data(spark, no_docs).count() == 0
