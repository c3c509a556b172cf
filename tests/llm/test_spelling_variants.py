"""Spelling variants against a comparison of all words with each other."""

import itertools
import random
from collections import Counter

from keyedstreams.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    out = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 10 * n else None
        out[word] = (form, len(near[word]), counts.get(form))
    return out


def make_words(seed=1):
    """Invented words over few letters with all kinds of edits, so pairs repeat within words and are often near."""
    rnd = random.Random(seed)
    base = ["".join(rnd.choices("abé", k=rnd.randint(7, 10))) for _ in range(120)] + ["aaaaaaa", "aaaaaaaa", "abababab"]
    words = set(base)
    for w in base:
        i = rnd.randrange(len(w))
        words |= {w[:i] + w[i + 1:], w[:i] + "c" + w[i:], w[:i] + "b" + w[i + 1:]}
    return {w: rnd.choice([2, 3, 30, 31, 400, 5000]) for w in words if len(w) >= 7}


def test_variants_equal_brute_force(spark):
    counts = make_words()
    got = {r["word"]: r for r in spelling_variants.group_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()}
    want = expected(counts)
    assert {w: (r["form"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for word, r in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root
    assert any(r["form"] and r["root"] != r["form"] for r in got.values())


def test_pivots_are_the_cheapest_disjoint_pairs():
    rnd = random.Random(2)
    for _ in range(300):
        cost = {i: rnd.randint(1, 9) for i in sorted(rnd.sample(range(8), 4))}
        a, b = spelling_variants.pick_pivots(list(cost.items()))
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[i] + cost[j] for i, j in itertools.combinations(cost, 2) if j - i >= 2)


def test_counted_words(spark):
    texts = ["Reading reading, READING", None, "", "short wordé-Élan", "réponses réponses RéPONSES Ärgerlich ärgerlich",
             "longword1longword longword" * 500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r["word"]: r["n"] for r in spelling_variants.count_words(docs).collect()}
    assert got == {"reading": 3, "réponses": 3, "longword": 502, "longwordlongword": 499}
    assert spelling_variants.group_variants(spelling_variants.count_words(docs.where("false"))).count() == 0
