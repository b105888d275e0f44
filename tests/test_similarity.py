"""Near-duplicate groups against exact pairwise similarity; classifier on held-out rows."""

from __future__ import annotations

import collections
import itertools
import random

from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.operators import classify
from vitrina.operators.prefixes import possible_pairs

from conftest import data_dir


def _words(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def _products(spark):
    # Made-up catalog: families of near copies plus unrelated products.
    rng = random.Random(7)
    rows, pid = [], 0
    for family in range(12):
        base = _words(rng, 60)
        for copy in range(1 + family % 4):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
            pid += 1
            rows.append((pid, f"name {family}", " ".join(text)))
    for _ in range(30):
        pid += 1
        rows.append((pid, "other", " ".join(_words(rng, 60))))
    pid += 1
    rows.append((pid, "", ""))
    return spark.createDataFrame(rows, "id long, name string, description_text string"), rows


def _sh(name, text):
    words = f"{name} {text}".lower().split()
    return {" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def _pairwise_groups(sets, percent=80):
    group = {pid: pid for pid in sets}

    def top(pid):
        while group[pid] != pid:
            pid = group[pid]
        return pid

    for (a, sa), (b, sb) in itertools.combinations(sets.items(), 2):
        if sa and sb and 100 * len(sa & sb) >= percent * len(sa | sb):
            a, b = sorted((top(a), top(b)))
            group[b] = a
    named = {pid: top(pid) for pid in sets}
    sizes = collections.Counter(named.values())
    return {(pid, g, sizes[g]) for pid, g in named.items() if sizes[g] > 1}


def test_classifier_beats_majority_on_held_out(spark):
    # Made-up products whose words depend on their category.
    rng = random.Random(3)
    vocab = {c: [f"c{c}k{i}" for i in range(8)] for c in range(1, 6)}
    rows = []
    for pid in range(1, 1501):
        c = 1 + (pid * 7919) % 5
        words = [rng.choice(vocab[c]) for _ in range(5)] + [f"n{rng.randrange(300)}" for _ in range(10)]
        rows.append((pid, str(c), " ".join(words), pid % 7 == 0))
    data = spark.createDataFrame(rows, "product_id long, category string, text string, held_out boolean")
    _, pred = classify.train_and_predict(data)
    held = pred.filter("held_out")
    accuracy = held.agg(F.avg(F.col("correct").cast("double"))).collect()[0][0]
    majority = held.groupBy("category_id").count().agg(F.max("count")).collect()[0][0] / held.count()
    assert accuracy > 0.9 > majority


def test_wording_suggests_the_category(spark):
    held = jobs.product_text_categories(spark, data_dir("sf0.1")).filter("held_out").checkpoint()
    majority = held.groupBy("category_id").count().agg(F.max("count")).first()[0]
    assert held.filter("correct").count() > 3 * majority


def test_sets_over_few_items_are_not_all_compared(spark):
    draw = random.Random(5)
    sets = [set(draw.sample(range(200), 50)) for _ in range(280)]
    sets += [set(sorted(own)[2:]) | {200 + k} for k, own in enumerate(sets[:20])]
    similar = {(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) == 20
    table = spark.createDataFrame([(k, k, sorted(own)) for k, own in enumerate(sets)], "node long, label long, items array<long>")
    pairs = {(max(row), min(row)) for row in possible_pairs(table, 80).collect()}
    assert similar <= pairs and len(pairs) < 100
