import itertools
import random

import numpy as np
import pytest

from blockwatch.llm.line_quality import fit_field, learn_quality, line_features, marginals, quality_score


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(4)
    starts = np.array([0, 1, 5, 5, 9])
    scores, change = draw.normal(0, 2, 9), draw.normal(0, 1, (2, 2))
    good, pairs = marginals(scores, change, starts)
    wanted, wanted_pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in itertools.pairwise(starts):
        if a == b:
            continue
        total, inside, inside_pairs = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product([0, 1], repeat=int(b - a)):
            steps = list(itertools.pairwise(labels))
            p = np.exp(scores[a:b] @ np.array(labels) + sum(change[s] for s in steps))
            total += p
            inside += p * np.array(labels)
            for s in steps:
                inside_pairs[s] += p
        wanted[a:b] = inside / total
        wanted_pairs += inside_pairs / total
    assert good == pytest.approx(wanted) and pairs == pytest.approx(wanted_pairs)


def made_up_pages(n, seed):
    """Made-up texts: prose, or mostly menus and shouting."""
    draw = random.Random(seed)
    pages = []
    for _ in range(n):
        good = draw.random() < 0.7
        prose = [" ".join(["Some"] + [f"word{draw.randrange(99)}" for _ in range(9)]) + "." for _ in range(draw.randrange(1, 9))]
        debris = [draw.choice(["HOME | ABOUT | $$$ BUY!!", "*** CLICK!! ***", "x x x x x x x x"]) for _ in range(draw.randrange(4, 20))]
        pages.append(("\n".join(prose if good else prose[:1] + debris), int(good)))
    return pages


def test_scores_whole_texts(spark):
    pages = made_up_pages(500, 1)
    field = fit_field(pages)
    fresh = made_up_pages(300, 2)
    found = field.score([t for t, _ in fresh]) >= 0.3
    assert np.mean(found == np.array([y for _, y in fresh], bool)) > 0.97
    rows = [(i, t) for i, (t, _) in enumerate(fresh)] + [(700, None), (701, ""), (702, "\n" * 5000), (703, "ü" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", quality_score(docs.text, field).alias("s")).collect()
    assert len(got) == len(rows) and all(0 <= r.s <= 1 for r in got)
    none = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.score(["a", None]).tolist() == pytest.approx([none.score([""])[0]] * 2)


def test_every_line_has_features():
    for text in ["", None, "\n", "a\n\nb\n", "a\r\nb", "no end"]:
        own, length = line_features(text)
        assert len(own) == len(length) and length.sum() == len((text or "").encode()) and np.isfinite(own).all()
