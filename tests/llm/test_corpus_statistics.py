"""Resampling, mixing and source divergence against plain readings of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from conftest import data_dir

from vitrina.llm import divergence, jobs, mixing, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gain long, value string, number long"


def _odd_documents() -> list[tuple]:
    """Made-up rows: nulls, blanks, repeats, ties, non-ASCII words and a text longer than a block."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma7", "δέλτα", "épsilon", "ZETA", "eta", "x", "it's", "naïve-ish", "тест", " "]
    rows = [(k, " ".join(rng.choices(words, weights=range(1, 13), k=rng.randrange(60))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "c", None, ""])) for k in range(150)]
    rows += [(200, None, "en", "a"), (201, "", None, None), (202, " \t\n--- ", "en", "only blank"), (203, "solo", "fr", "a"),
             (204, "", "fr", "b"), rows[3], rows[3], (None, "alpha beta " * 15, "en", "a"),
             (205, "one Two three " * 100_000, "en", "long")]
    return [(*row, 1, 2, "clash", 3) for row in rows]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(_odd_documents(), SCHEMA).repartition(5)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _resampled(docs: list[tuple], target: list[str | None], longest: int, buckets: int) -> list[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(words), [crc32(" ".join(words[k:k + n]).encode()) % buckets
                            for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    own = [(key, *features(text)) for key, text in docs]
    have, want = Counter(f for _, _, found in own for f in found), Counter(f for t in target for f in features(t)[1])
    s, t = have.total() + buckets, want.total() + buckets
    rows = []
    for key, n, found in own:
        weight = sum(math.floor(1000 * math.log((want[f] + 1) * s / ((have[f] + 1) * t))) for f in found)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((-row[4], -1 if row[0] is None else row[0]) for row in rows if row[1] >= 20)
    places = defaultdict(list)
    for place, row in enumerate(able[:len(able) // 10], 1):
        places[row].append(place)
    out = []
    for key, n, size, weight, score in rows:
        drawn = places[-score, -1 if key is None else key] if n >= 20 else []
        out.append((key, size, weight, score, drawn.pop() if drawn else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_resampling_agrees_with_a_plain_reading(spark, odd_docs, longest, buckets):
    target = ["alpha alpha δέλτα", None, "", "Zeta! naïve x"]
    found = resampling.resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"),
                                longest=longest, buckets=buckets)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    docs = [row[:2] for row in _odd_documents()]
    assert sorted(map(tuple, found.collect()), key=repr) == _resampled(docs, target, longest, buckets)


def test_runs_of_words_are_found_across_stretches_of_a_text(monkeypatch):
    text = b"One two three four five six"
    whole = [Counter(), Counter(), Counter()]
    monkeypatch.setattr(resampling, "word_blocks", lambda t, table: ([w] for w in t.translate(table).split()))
    for widths in resampling.ngram_hashes(text, 3):
        for own, hashes in zip(whole, widths):
            own.update(hashes)
    words = text.lower().split()
    assert whole == [Counter(crc32(b" ".join(words[k:k + n])) for k in range(7 - n)) for n in (1, 2, 3)]


def _divergence(docs: list[tuple], least_docs: int) -> list[tuple]:
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        counts[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    out = []
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least_docs]
        own = {s: {t: counts[l, s][t] for t in kept} for l, s in list(counts) if l == lang}
        every = {t: sum(found[t] for found in own.values()) for t in kept}

        def share(found, term):
            return 1 + 10 ** 9 * (found[term] + 2) // (sum(found.values()) + 2 * len(kept))

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for source, found in own.items():
            pair = [(-sum(differ(share(found, t), share(other, t)) for t in kept), name.encode())
                    for name, other in own.items() if name != source]
            term = [(-differ(share(found, t), share(every, t)), t.encode()) for t in kept
                    if found[t] and share(found, t) > share(every, t)]
            out += [(lang, source, part, item.decode(), -value, rank) for part, listed in
                    (("pair", sorted(pair)), ("term", sorted(term)[:10])) for rank, (value, item) in enumerate(listed, 1)]
    return sorted(out)


def test_source_divergence_agrees_with_a_plain_reading(spark, odd_docs):
    for least in (1, 10):
        found = divergence.source_divergence(odd_docs, least_docs=least)
        assert sorted(map(tuple, found.collect())) == _divergence(_odd_documents(), least)


def test_source_divergence_with_many_tied_terms_and_small_memory(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_HELD", 5)
    docs = [(k, " ".join(f"w{chr(97 + j)}{chr(97 + k % 2)}" for j in range(26)), "en", f"s{k % 2}") for k in range(40)]
    found = divergence.source_divergence(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string"))
    assert sorted(map(tuple, found.collect())) == _divergence(docs, 10)


def test_targets_stop_at_the_cap_and_share_the_excess():
    assert mixing.targets([100, 100, 800], [5, 2, 1], 1000, 3) == pytest.approx([300, 300, 400])
    assert mixing.targets([10, 0, 990], [1, 1, 0], 1000, 3) == [30, 0, 0]
    assert mixing.targets([500, 500], [3, 1], 1000, 3) == [750, 250]


def _words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mixture_takes_each_target_to_the_word(spark, odd_docs):
    mixture = mixing.mix(odd_docs, {"a": 5, "b": 1, "c": 2, "": 1, None: 1, "long": 1, "missing": 3}, block_words=64)
    docs = {row["row"]: row for row in mixture.documents.collect()}
    texts = Counter((row[0], row[3], _words(row[1])) for row in _odd_documents())
    assert Counter((d["doc_id"], d["source"], d["size"]) for d in docs.values()) == texts
    taken, slots = defaultdict(Counter), defaultdict(Counter)
    for piece in mixture.pieces.collect():
        assert 0 < piece["words"] <= 64 and piece["start"] + piece["words"] <= docs[piece["row"]]["size"]
        taken[docs[piece["row"]]["source"]][piece["row"]] += piece["words"]
        slots[piece["slot"]][docs[piece["row"]]["source"]] += piece["words"]
    for row in docs.values():
        assert sum(taken[row["source"]].values()) == round(row["target"])
        assert taken[row["source"]][row["row"]] <= 3 * row["size"]
        if 0 < row["target"] < row["source_size"]:
            assert taken[row["source"]][row["row"]] <= row["size"]
    assert all(len(sources) == 1 and sources.total() <= 64 for sources in slots.values())


def test_every_stretch_of_a_mixture_has_the_target_shares(spark):
    docs = spark.createDataFrame([(k, "w " * 50, "ab"[k % 2]) for k in range(4000)], "doc_id long, text string, source string")
    mixture = mixing.mix(docs, {"a": 3, "b": 1}, block_words=100)
    rows = mixture.pieces.join(mixture.documents, "row").filter("source = 'a'")
    shares = rows.groupBy((rows["slot"] / 200).cast("int").alias("stretch")).agg({"words": "sum"}).collect()
    assert len(shares) == 10 and all(abs(share[1] / 20_000 - 0.75) < 0.02 for share in shares)


def test_jobs_report_on_every_document(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    benchmark = [row["text"] for row in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert sorted(map(tuple, jobs.benchmark_like_documents(spark, root).collect()), key=repr) == _resampled(
        [(d["doc_id"], d["text"]) for d in docs], benchmark, 1, 10_000)
    assert sorted(map(tuple, jobs.source_divergence(spark, root).collect())) == _divergence(
        [tuple(d[c] for c in ("doc_id", "text", "lang", "source")) for d in docs], 10)
    mixed = jobs.source_mixture(spark, root).collect()
    assert sorted((r["doc_id"], r["size"]) for r in mixed) == sorted((d["doc_id"], _words(d["text"])) for d in docs)
    by_source = defaultdict(int)
    for row in mixed:
        assert row["taken"] <= 3 * row["size"]
        by_source[row["source"], row["target"]] += row["taken"]
    assert all(taken == round(target) for (_, target), taken in by_source.items())
    assert sum(by_source.values()) == pytest.approx(sum(r["size"] for r in mixed), abs=len(by_source))
    assert sorted(mixed) == sorted(jobs.source_mixture(spark, root).collect())


def test_empty_tables(spark, odd_docs):
    none = odd_docs.filter("false")
    assert resampling.resample(none, odd_docs).collect() == []
    assert resampling.resample(odd_docs, none).count() == odd_docs.count()
    assert divergence.source_divergence(none).collect() == []
    mixture = mixing.mix(none, {"a": 1})
    assert mixture.documents.collect() == [] and mixture.pieces.collect() == []
    assert mixing.mix(odd_docs, {}).pieces.collect() == []
