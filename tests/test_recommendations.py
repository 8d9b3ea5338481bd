"""Recommendations follow what people with similar purchases bought."""

import math
import random
from collections import Counter
from itertools import permutations

from orderlens.operators import recommendations
from orderlens.operators.recommendations import recommend
from orderlens.session import checkpointed

ROWS = "person string, item string"


def test_made_up_purchases(spark):
    bought = {"ann": "ab", "bob": "abc", "cid": "a", "dee": "a", "eve": "d", "fay": "bc"}  # made up for this test
    rows = [(p, i) for p, items in bought.items() for i in items]
    odd = [("ann", "a"), (None, "a"), ("ann", None), (None, None)]
    found = recommend(spark.createDataFrame(rows + odd, ROWS)).collect()
    ab, ac, bc = 2 / math.sqrt(4 * 3), 1 / math.sqrt(4 * 2), 2 / math.sqrt(3 * 2)
    expected = {("ann", 1, "c"): ac + bc, ("cid", 1, "b"): ab, ("cid", 2, "c"): ac, ("dee", 1, "b"): ab, ("dee", 2, "c"): ac,
                ("fay", 1, "a"): ab + ac}
    assert {(r.person, r.position, r.item): r.score for r in found} == {k: round(v, 6) for k, v in expected.items()}


def test_only_the_best_and_ties_by_item(spark):
    rows = [("all", f"i{n:02d}") for n in range(15)] + [("one", "i03")]
    found = recommend(spark.createDataFrame(rows, ROWS), most=3).orderBy("position").collect()
    assert [(r.person, r.item) for r in found] == [("one", "i00"), ("one", "i01"), ("one", "i02")]


def test_no_purchases(spark):
    assert recommend(spark.createDataFrame([], ROWS)).count() == 0


def test_few_candidates_leave_the_tasks_and_none_of_the_best_is_lost(spark, monkeypatch):
    """Popular items are similar to most others; still a set gives few candidates, and the best equal those of all scores."""
    monkeypatch.setattr(recommendations, "AT_ONCE", 50)
    draw = random.Random(7)
    bought = {p: {int(300 * draw.random() ** 3) for _ in range(draw.choice([1, 2, 2, 3, 5, 9, 40]))} for p in range(400)}  # made up for this test
    have = Counter(i for items in bought.values() for i in items)
    both = Counter(pair for items in bought.values() for pair in permutations(items, 2))
    scores = {p: Counter() for p in bought}
    for p, items in bought.items():
        for (i, other), n in both.items():
            if i in items and other not in items:
                scores[p][other] += n / math.sqrt(have[i] * have[other])

    rows = [(f"{p:03d}", f"{i:03d}") for p, items in bought.items() for i in items]
    found = {(int(r.person), r.position): (int(r.item), r.score) for r in recommend(spark.createDataFrame(rows, ROWS)).collect()}
    best = {p: sorted(((-round(s, 6), i) for i, s in of.items()))[:10] for p, of in scores.items()}
    assert found == {(p, n): (i, -s) for p, of in best.items() for n, (s, i) in enumerate(of, 1)}

    sets = spark.createDataFrame([(p, i, 1, len(items)) for p, items in bought.items() for i in items], "owner long, item long, people long, size long")
    candidates = recommendations.set_candidates(sets, checkpointed(recommendations.item_similarities(sets)), 300, 10).count()
    assert candidates < sum(map(len, scores.values())) / 4


def test_no_null_lists_go_to_python(spark):
    """Null lists make Spark's Arrow writer slow: for each row it goes through those before it again."""
    sets = spark.createDataFrame([(0, 0, 2, 2), (0, 1, 2, 2), (1, 0, 1, 1)], "owner long, item long, people long, size long")
    candidates = recommendations.set_candidates(sets, recommendations.item_similarities(sets), 2, 10)
    sent = candidates._jdf.queryExecution().analyzed().children().head().schema()
    assert not sent.apply("items").nullable()
    assert [(r.owner, r.item, round(r.score, 6)) for r in candidates.collect()] == [(1, 1, 0.816497)]
