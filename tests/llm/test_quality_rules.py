import random
import re
from collections import Counter

from dbvitals.llm import quality_rules
from dbvitals.llm.text_statistics import with_text_statistics

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_text_statistics(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b", "a a a a", "x\ny\nx\n x\n\n\n", "é😀 #*| b\x0bc", "a b c " * 9000, "z" * 99999]
    texts += [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(60))).replace("f", "\n") for _ in range(60)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in with_text_statistics(df).select("doc_id", "_stats.*").collect():
        assert tuple(r)[1:6] == brute_counts(texts[r["doc_id"]]), texts[r["doc_id"]]


def made_up_corpus(spark, seed, n=900):
    """Invented plain texts (quality 1), shouted ones and ones full of symbols (quality 0)."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
        kind = i % 6
        text = " ".join(words)
        text = text.upper() if kind == 0 else text.replace(" ", "% ") if kind == 1 else text
        rows.append((i, text, int(kind > 1)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_rules_hold_on_unseen_documents(spark):
    rules = quality_rules.learn_rules(*made_up_corpus(spark, 1))
    assert 1 <= len(rules) <= 12
    docs, labels = made_up_corpus(spark, 2)
    got = quality_rules.judged(docs, rules).join(labels, "doc_id").select("_kept", "quality").collect()
    assert sum(r["_kept"] == bool(r["quality"]) for r in got) >= 0.97 * len(got)


def test_without_usable_labels(spark):
    docs, labels = made_up_corpus(spark, 1, 30)
    odd = spark.createDataFrame([(None, 0), (1, None)], labels.schema)
    for given in (labels.limit(0), odd, labels.where("quality = 1")):
        assert quality_rules.learn_rules(docs, given) == []
    assert quality_rules.judged(docs.limit(0), []).count() == 0
    kept = quality_rules.judged(spark.createDataFrame([(1, None), (2, "a b")], docs.schema), [])
    assert [r["_kept"] for r in kept.collect()] == [False, False]
