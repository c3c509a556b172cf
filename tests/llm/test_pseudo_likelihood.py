"""The network that scores documents: its probabilities, its slopes, and odd documents."""

import numpy as np
import pytest

from keyedstreams.llm import pseudo_likelihood as pl

GROUPS = 2


@pytest.fixture(scope="module")
def network():
    vocabulary = pl.Vocabulary(np.arange(pl.TOP + GROUPS * pl.ROW**2), GROUPS)
    counts = np.random.default_rng(1).integers(0, 50, vocabulary.rare + 1).astype(float)
    return pl.start_weights(counts, int(vocabulary.inputs.max()) + 1), vocabulary


def test_probabilities_of_all_words_at_a_place_sum_to_one(network):
    net, vocabulary = network
    line = np.random.default_rng(2).integers(0, vocabulary.rare, 2 * pl.WINDOW + 1).astype(np.uint16)
    total = 0
    for word in range(vocabulary.rare + 1):
        line[pl.WINDOW] = word
        total += np.exp(float(pl.predict(net, vocabulary, line)[0]))
    assert total == pytest.approx(1, abs=1e-3)


def test_slopes_equal_small_differences(network):
    net, vocabulary = network
    net = pl.Network(*(w.astype(np.float64) for w in net))
    random = np.random.default_rng(3)
    edges = np.full(pl.WINDOW, vocabulary.edge)
    text = lambda: random.choice([3, 7, 20, 900, 1500, vocabulary.rare], 40)
    line = np.concatenate([edges, text(), edges, text(), edges]).astype(np.uint16)
    loss = lambda: -pl.predict(net, vocabulary, line).sum(dtype=np.float64) / 80
    for name, slope in pl.predict(net, vocabulary, line, learn=True).items():
        weights = getattr(net, name)
        for at in [np.unravel_index(np.abs(slope).argmax(), slope.shape), (0, 0), (1, 5)]:
            before = weights[at]
            weights[at] = before + 0.01
            above = loss()
            weights[at] = before - 0.01
            below = loss()
            weights[at] = before
            assert slope[at] == pytest.approx((above - below) / 0.02, abs=2e-4), (name, at)


def test_odd_documents(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "a b c d e " * 50), (5, "a b c d e " * 50), (None, "b c")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, line string")
    got = sorted(((r["doc_id"] or 0, r["n_tokens"], r["log_likelihood"], r["mean_log_likelihood"])
                  for r in pl.score(docs.repartition(2)).collect()), key=lambda r: r[0])
    assert [r[:2] for r in got] == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 1), (5, 250), (5, 250)]
    assert [r[2:] for r in got[1:4]] == [(0, None)] * 3
    assert got[5][2] == pytest.approx(got[6][2]) and all(r[2] < 0 for r in (got[0], *got[4:]))
