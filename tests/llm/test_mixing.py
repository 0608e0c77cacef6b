import random
from collections import Counter, defaultdict

from dbvitals.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Targets found one source at a time: whoever reaches its limit first leaves."""
    out, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    waiting = sorted((s for s in sizes if sizes[s] and weights.get(s, 0)), key=lambda s: most * sizes[s] / weights[s])
    while waiting:
        s = waiting[0]
        out[s] = min(most * sizes[s], left * weights[s] / sum(weights[o] for o in waiting))
        left -= out[s]
        waiting.pop(0)
    return out


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    for sizes, weights in [({"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 5}),
                           ({"a": 10, "b": 100, None: 40}, {"a": 1, None: 3}), ({"a": 1, "b": 30, "c": 900, "d": 20000}, dict.fromkeys("abcd", 1))]:
        sized = spark.createDataFrame(list(sizes.items()), "source string, size long")
        rows = mixing.with_targets(mixing.weighted_sources(sized, weights), 1.5, 2).collect()
        expected = plain_targets(sizes, weights, 1.5, 2)
        assert {r["source"] for r in rows} == set(sizes)
        assert all(abs(r["target"] - expected[r["source"]]) < 1e-6 and r["target"] <= 2 * sizes[r["source"]] for r in rows)


def test_more_sources_than_are_broadcast(spark, monkeypatch):
    rows = [(i, "w " * (i % 7), f"host{i % 50}" if i % 9 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small = sorted(map(tuple, mixing.taken(df).collect()))
    monkeypatch.setattr(mixing, "broadcast_if_bounded", lambda plan: plan)
    assert sorted(map(tuple, mixing.taken(df).collect())) == small and len(small) == 900


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randrange(1, 90)), rng.choice(["s0"] * 5 + ["s1", "é", None]), "x") for i in range(4000)]
    rows += [(4000, None, "s1", "x"), (4001, "", "only empty", "x"), (None, "a b", "s0", "x"), (None, "a b", "s0", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mixing.taken(df).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.taken(df).collect()))
    source = {r[0]: r[2] for r in rows}
    words = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert all(r["size"] == words[r["doc_id"]] for r in got)
    size, target, total = Counter(), {}, Counter()
    for r in got:
        s = source[r["doc_id"]] if r["doc_id"] is not None else "s0"
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        size[s], target[s], total[s] = size[s] + r["size"], r["target"], total[s] + r["taken"]
    wanted = plain_targets(size, dict(zip(["only empty", "s0", "s1", "é", None], (3, 1, 2, 3, 1))), 1.5, 2)
    assert all(r["source_size"] == size[source[r["doc_id"]] if r["doc_id"] is not None else "s0"] for r in got)
    for s in size:
        assert abs(target[s] - wanted[s]) < 1e-6 and abs(total[s] - target[s]) <= 90

    times = defaultdict(int)
    for r in mixing.mixed(df).collect():
        times[r["doc_id"]] += 1
        assert r["target"] == "x"
    for r in got:
        if r["doc_id"] is not None and r["size"]:
            assert times[r["doc_id"]] * r["size"] == r["taken"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.taken(df).count() == 0 and mixing.mixed(df).count() == 0
