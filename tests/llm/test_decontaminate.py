import random
import re
from collections import Counter

from blockwatch.llm.decontaminate import benchmark_passages


def runs(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def by_hand(docs, items):
    """Best similarity of each document's windows with each item."""
    found = {}
    for d, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for i, item in items:
            wanted = re.findall(r"[^\W_]+", (item or "").lower())
            n = len(wanted)
            if n < 5:
                continue
            for at in range(max(1, len(words) - n + 1)):
                a, b = runs(words[at : at + n]), runs(wanted)
                share = (a & b).total() / max((a | b).total(), 1)
                if share >= 0.8:
                    found[d, i] = max(found.get((d, i), 0), share)
    return found


def test_finds_what_brute_force_finds(spark):
    draw = random.Random(8)

    def words(n):
        return [f"w{draw.randrange(2000)}" for _ in range(n)]

    items = [(i, " ".join(words(draw.randrange(12, 60)))) for i in range(40)] + [(90, "too short"), (91, None), (92, "")]
    docs = []
    for d in range(120):
        _, text = items[d % 40]
        quoted = text.upper().split()
        if d % 3 == 1:  # a passage whose end is cut or changed
            quoted = quoted[: -1 - d % 2]
        if d % 3 == 2 and len(quoted) > 50:
            quoted[20] = "changed"
        docs.append((d, " ".join(words(draw.randrange(0, 90))) + " *" + "?? ".join(quoted) + ".\n" + " ".join(words(d % 30))))
    docs += [(500 + i, " ".join(words(80))) for i in range(30)] + [(600, None), (601, ""), (602, "a b")]
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(df, bench).collect()}
    wanted = by_hand(docs, items)
    assert set(got) <= set(wanted) and all(abs(got[k] - wanted[k]) < 1e-9 or got[k] >= 0.8 for k in got)
    assert len(got) >= 0.98 * len(wanted) and len(wanted) > 80
    assert {k for k, s in wanted.items() if s == 1} <= set(got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert benchmark_passages(docs, bench).count() == 1
    assert benchmark_passages(docs.where("false"), bench).count() == 0
    assert benchmark_passages(docs, bench.where("false")).count() == 0
