"""All addresses and numbers in these texts are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from dbvitals.llm import pii

BRUTE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def brute_spans(text):
    out = []
    for kind, pattern in BRUTE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                  "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_match_plain_regular_expressions(spark):
    rng = random.Random(4)
    texts = [None, "", "é😀 a@b.c_d@e.f.g@h", "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.00001", "4111 1111-1111 1111 4111111111111112",
             "+1 (555) 010-9999.", "+12 +3 4 5 6 7 8 9 0 1", "x" * 60000 + "@", "12345678 " * 4000, "a.b." * 30000 + "@x.y" + ".z" * 30000,
             "1 " * 20000]
    texts += ["".join(rng.choice("ab1234.@+- _()é\n") for _ in range(rng.randrange(80))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    got = pii.with_personal_data(df)
    assert got.columns == ["doc_id", "text", "value", "_base", "_spans"]
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(x) for x in r["_base"]] == brute_spans(texts[r["doc_id"]]), texts[r["doc_id"]][:200]


def test_contexts_reveal_unseen_numbers(spark):
    rng = random.Random(1)
    seeds = [f"Please call me at +1 555 {rng.randrange(1000, 9999)} {rng.randrange(1000, 9999)} today" for _ in range(30)]
    texts = [*seeds, "so call me at 555-0100-777 then", "part number is 555-0100-888 here"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.with_personal_data(df).withColumn("clean", pii.redacted()).collect()}
    assert rows[30]["clean"] == "so call me at [PHONE] then"
    assert rows[31]["clean"] == texts[31]
    assert rows[0]["clean"] == "Please call me at [PHONE] today"


def masked(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.with_personal_data(df).select("doc_id", pii.redacted().alias("clean")).collect()
    return [clean for _, clean in sorted(map(tuple, rows))]


def test_lists_pairs_and_first_words_have_contexts(spark):
    seeds = [f"Phone: +1 555 010 {k}\nPhone: +1 555 011 {k}" for k in range(1000, 1030)]
    seeds += [f"a{k}@b.com or c{k}@d.com" for k in range(30)] + [f"+1 555 012 {k}" for k in range(1000, 1030)]
    got = masked(spark, [*seeds, "Phone: 555-0100-777\nPhone:  555-0100-778", "a@b.com or joe@host", "555-0100-779 is new"])
    assert got[-3:] == ["Phone: [PHONE]\nPhone:  [PHONE]", "[EMAIL] or [EMAIL]", "[PHONE] is new"]


def test_numbers_with_spaces_are_found_whole(spark):
    seeds = [f"call me at +1 555 010 {k}" for k in range(1000, 1060)]
    numbers = {"555 010 7777": "[PHONE]", "(555) 010-7777": "[PHONE]", "0555 / 010777 3rd floor": "[PHONE] 3rd floor",
               "555 010 7777, 24 hours": "[PHONE] 24 hours", "555 010 7777 10.20.30.40": "[PHONE] [IP]",
               "555 010 7777 +1 555 010 8888": "[PHONE] [PHONE]", "555 010": "555 010", "555  010  7777": "555  010  7777"}
    got = masked(spark, [*seeds, *(f"call me at {number}" for number in numbers)])
    assert got[len(seeds):] == [f"call me at {clean}" for clean in numbers.values()]
    pairs = masked(spark, [*(f"{s} or" for s in seeds), "call me at 5550107 5550108"])
    assert pairs[-1] == "call me at [PHONE] 5550108"


def test_found_numbers_reveal_further_contexts(spark):
    texts = [f"call me at +1 555 010 {k}" for k in range(1000, 1030)]
    for before, first, end in (("call me at", 100, 116), ("please dial now", 100, 124), ("my new fax", 116, 124)):
        texts += [f"{before} 555-0100-{k}" for k in range(first, end)]
    got = masked(spark, [*texts, "my new fax 555-0100-999", "part number is 555-0100-998"])
    assert got[-2:] == ["my new fax [PHONE]", "part number is 555-0100-998"]


def test_redaction_merges_overlaps_and_keeps_the_rest(spark):
    row = spark.sql("""select 'é0123456789' text, array(named_struct('kind','ip','start',5L,'end',7L),
        named_struct('kind','card','start',1L,'end',3L), named_struct('kind','phone','start',2L,'end',4L)) _spans""")
    assert row.select(pii.redacted()).first()[0] == "é[CARD]3[IP]6789"
    assert pii.with_personal_data(row.select("text").where(F.lit(False))).count() == 0


def test_time_grows_with_the_number_of_addresses(spark):
    took = {}
    for n in (10, 4000, 16000):
        text = " ".join(f"1.2.{i % 250}.{i % 199}" for i in range(n))
        start = time.monotonic()
        assert masked(spark, [text]) == [" ".join(["[IP]"] * n)]
        took[n] = time.monotonic() - start
    assert took[16000] < 6 * took[4000]
