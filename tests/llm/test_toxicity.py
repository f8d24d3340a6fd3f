import random

import numpy as np

from blockwatch.llm.labelled import held_out
from blockwatch.llm.toxicity import learn_toxicity, toxicity_score


def made_up_texts(n, seed, word_share=0.5, together=0.0):
    """Made-up sentences: an insult is toxic only together with the mention of a group."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [f"word{draw.randrange(400)}" for _ in range(draw.randrange(5, 60))]
        insult, group = draw.random() < word_share, draw.random() < word_share
        if draw.random() < together:
            insult = group = True
        words += ["Grubbles!"] * insult + ["zorbians"] * group
        draw.shuffle(words)
        texts.append((" ".join(words), int(insult and group)))
    return texts


def learnt(spark, texts, **options):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    return learn_toxicity(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int"), **options)


def test_learns_a_pair_that_weights_alone_cannot(spark):
    machine = learnt(spark, made_up_texts(3000, 1))
    texts = made_up_texts(1000, 2)
    found = machine.score([t for t, _ in texts]) >= 0.3
    assert np.mean(found == np.array([y for _, y in texts], bool)) > 0.97


def test_learns_a_pair_of_rare_words_that_are_mostly_harmless(spark):
    texts = made_up_texts(8000, 4, word_share=0.07, together=0.02)
    machine = learnt(spark, texts)
    probes = made_up_texts(2000, 5, word_share=0.3)
    found = machine.score([t for t, _ in probes]) >= 0.3
    toxic = np.array([y for _, y in probes], bool)
    assert found[toxic].mean() > 0.9 and found[~toxic].mean() < 0.01


def test_scores_every_row(spark):
    rows = [(i, t, i % 7) for i, (t, _) in enumerate(made_up_texts(400, 3))] + [(900, None, 1), (901, "", 1), (902, "x " * 200_000, 1), (None, "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made_up_texts(400, 3))] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = learn_toxicity(docs, labels.where(~held_out("doc_id", 4, 2)))
    got = docs.select(toxicity_score(docs.text, machine).alias("s")).collect()
    assert len(got) == len(rows) and all(0 <= r.s <= 1 for r in got)
    # Without any label every text scores the same, and nothing fails.
    none = learn_toxicity(docs, labels.where("false"))
    assert machine.informed and not none.informed
    assert {r.s for r in docs.select(toxicity_score(docs.text, none).alias("s")).collect()} == {0.5}
