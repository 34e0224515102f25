"""Personal data by form against Python's regular expressions, and by context in made-up texts."""

import random
import re

from logpulse.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(map(int, str(2 * v))) for i, v in enumerate(values)) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(form, text or "") if is_valid(kind, m[0])]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def find(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as row", "'x' as kind")
    rows = personal_data.find_personal_data(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: [tuple(s) for s in r["found"]] for r in rows}


def test_known_forms(spark):
    # All of this data is made up for the test.
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a@b.c+d@e.f g@h, 1.2.3.4.5.6.7.8 001.002.003.255 256.1.1.1 é😀 x@y.z",
        "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4012888888881881 9",
        "+1 (743) 555-3824 +49-30-123 +123456789012345678 +1..2 +4",
        "1" * 50_000,
        "a." * 5_000,
        "x@y.z " * 4_000,
        "0.1.2.3 " * 2_000 + "+1 234 567 890",
    ]
    texts += ["".join(rng.choices(["1", "23", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "é", "4111"], k=60)) for _ in range(300)]
    found = find(spark, texts)
    for i, text in enumerate(texts):
        known = [s for s in found[i] if not s[2].startswith("context_")]
        assert known == plain_spans(text), text


def test_identifiers_by_context(spark):
    # All of this data is made up for the test.
    texts = [f"You can call me at +1 743 555 38{i:02} after work {i}." for i in range(12)]
    texts += ["You can call me at 743 555 9911 after work.", "Or ask Jo, who is in room 12345 today."]
    # Two numbers known from the first pattern make a second one trusted, which leads to a third number.
    texts += ["You can call me at 743 555 9922 after work."]
    texts += [f"my number {n} is new" for n in ("743 555 9911", "743 555 9922", "+1 743 555 7001", "+1 743 555 7002", "700 100 2003")]
    texts += [f"the order {70_000 + i} of +1 743 555 40{i:02}" for i in range(9)]
    texts += ["server +1 743 555 1111 went down with code 999111"] * 50
    found = find(spark, texts)
    by_context = {i: [texts[i][s:e] for s, e, kind in spans if kind == "context_phone"] for i, spans in found.items()}
    expected = {12: "743 555 9911", 14: "743 555 9922", 15: "743 555 9911", 16: "743 555 9922", 19: "700 100 2003"}
    assert {i: spans for i, spans in by_context.items() if spans} == {i: [value] for i, value in expected.items()}


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
