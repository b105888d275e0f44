"""Text operators against plain readings of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from vitrina.llm import bpe, decontaminate, near_duplicates, quality, secrets, token_files, toxicity
from vitrina.llm.ftrl import labelled_sample
from vitrina.session import work_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, bucket string"


def docs_of(spark, texts):
    """Made-up documents, with extra columns named like ones the operators use inside."""
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "x", "y") for k, t in enumerate(texts)], DOCS)


def made_up_texts():
    rng = random.Random(4)
    words = [f"wörd{i}" if i % 9 == 0 else f"Word{i}," for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randrange(30, 120))) for _ in range(40)]
    out = [None, "", "   \n", "one", "One", "two words", "a b a b a b", "x" * 3000, *base, base[0], base[0].upper()]
    for text in base[:15] * 3:
        parts = text.split()
        for _ in range(rng.randrange(1, 4)):
            parts[rng.randrange(len(parts))] = "changed"
        out.append(" ".join(parts))
    return out


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, texts), percent=85, width=3).collect()}
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]:
                    group[a] = group[b] = min(group[a], group[b])
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(got[k].kept == (group[k] == k) for k in got)


def test_near_duplicates_within_a_template_family(spark):
    # Made-up texts on one template, most pairs just below the threshold, some with a closer copy.
    rng = random.Random(5)
    template = [f"t{k}" for k in range(300)]

    def changed(words, count):
        words = list(words)
        for at in rng.sample(range(len(words) // 3), count):
            words[3 * at] = f"x{rng.randrange(10 ** 9)}"
        return words

    texts = [changed(template, 6) for _ in range(500)]
    texts += [changed(text, 7) for text in texts[:60]]
    sets = [{tuple(words[k:k + 3]) for k in range(len(words) - 2)} for words in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 50 < sum(g != k for k, g in enumerate(group)) < 100
    docs = docs_of(spark, [" ".join(words) for words in texts])
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, percent=85, width=3).collect()}
    assert [got[k] for k in range(len(texts))] == group


def test_contamination_by_hand(spark):
    item = " ".join(f"q{k}" for k in range(15))
    texts = [None, "", item.upper(), "before " + " ".join(item.split()[1:14]) + "! after", " ".join(item.split()[:12]),
             "is it really short", "x " * 600 + item, item + " " + item]
    benchmark = spark.createDataFrame([(1, item), (10, item), (2, "Really, SHORT."), (3, None), (4, " ")],
                                      "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(docs_of(spark, texts), benchmark).collect()}
    assert [rows[k].n_hit for k in range(8)] == [0, 0, 15, 13, 0, 2, 15, 30]
    assert [rows[k].items for k in range(8)] == [[], [], ["1", "10"], ["1", "10"], [], ["2"], ["1", "10"], ["1", "10"]]
    assert [rows[k].contaminated for k in range(8)] == [False, False, True, True, False, True, False, True]


def test_contamination_in_several_passes(spark, monkeypatch):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    benchmark = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet")
    want = sorted(map(tuple, decontaminate.contamination(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "TOKENS_AT_ONCE", 300)
    assert sorted(map(tuple, decontaminate.contamination(docs, benchmark).collect())) == want


def odd_texts():
    rng = random.Random(2)
    marks = ["a", "aa", " ", "  ", "\n", "é", "é", "中", "\U0001F642", "1", "22", "'s", "'ll", "!", "...", "<|endoftext|>",
             "<|startoftext|>", "　", "\x00", "\x1c", "the", "Th", "İ", "Σ", "ß"]
    return [None, "", *("".join(rng.choice(marks) for _ in range(rng.randrange(25))) for _ in range(800)), "ab" * 40_000]


def test_encoding_equals_the_library_and_decodes(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), odd_texts()
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encoded = bpe.encode(docs_of(spark, texts), "doc_id", "text", definition)
    rows = {r.doc_id: r for r in encoded.withColumn("back", bpe.decode(F.col("ids"), definition)).collect()}
    library = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        assert rows[k].ids == library.encode(text or "", add_special_tokens=False).ids
        assert rows[k].back == (text or "")


def test_token_files_round_trip(spark):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), odd_texts()
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    folder = work_folder(spark, "token_files_test")
    token_files.write_token_files(docs_of(spark, texts), folder, definition, end=2)
    rows = {r.key: r for r in token_files.read_token_files(spark, folder).collect()}
    library, start = Tokenizer.from_file(path), 0
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == ids and rows[k].start == start
        start += len(ids)


def test_token_files_of_no_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = work_folder(spark, "token_files_test")
    token_files.write_token_files(docs_of(spark, ["x"]).limit(0), folder, definition, end=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_coder_decodes_from_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 3_000_000).clip(max=40_000).astype("<u4")
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids)))
    words, checkpoints = coder.encode(ids)
    each = token_files.LANES * token_files.STEPS
    assert len(checkpoints) > 2 and len(words) < 2 * len(ids)
    for k in reversed(range(len(checkpoints))):
        own = ids[k * each:(k + 1) * each]
        assert (coder.decode(words, checkpoints[k], len(own)) == own).all()


def test_models_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    docs, labels = spark.read.parquet(root + "/documents.parquet"), spark.read.parquet(root + "/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    good = quality.train_quality(labelled_sample(docs, labels.filter(~held_out), "doc_id", "text", "quality", 20_000))
    harm = toxicity.train_toxicity(labelled_sample(docs, labels.filter(~held_out), "doc_id", "text", "toxic", 20_000))
    seen = docs.select("doc_id", quality.quality_score(F.col("text"), good).alias("good"),
                       toxicity.toxicity(F.col("text"), harm)["score"].alias("harm")) \
        .join(labels.filter(held_out), "doc_id").toPandas()
    assert ((seen.good >= 0.5) == (seen.quality == 1)).mean() > 0.95
    assert ((seen.harm >= 0.5) == (seen.toxic == 1)).mean() > 0.93
    # Made-up texts; the second sentence of the last one is the offending one.
    odd = docs_of(spark, [None, "", "The and of.  You idiot, you moron!  To in that."]).select(
        quality.quality_score(F.col("text"), good).alias("good"), toxicity.toxicity(F.col("text"), harm).alias("harm"))
    rows = odd.collect()
    assert rows[0] == rows[1] and rows[0].harm.score == 0 and 0 < rows[0].good < 1
    assert [(s.start, s.end) for s in rows[2].harm.sentences] == [(11, 34)]


def test_models_without_labels(spark):
    docs = docs_of(spark, ["some text", None])
    none = labelled_sample(docs, spark.createDataFrame([(0, None)], "doc_id long, quality int"), "doc_id", "text",
                           "quality", 10)
    scores = docs.select(quality.quality_score(F.col("text"), quality.train_quality(none)).alias("s"),
                         toxicity.toxicity(F.col("text"), toxicity.train_toxicity(none))["score"].alias("t")).collect()
    assert [r.s for r in scores] == [0.5, 0.5] and all(0 <= r.t < 0.1 for r in scores)


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(6)
    texts = [None, ""]
    for k in range(120):  # made-up credentials and harmless long runs
        value = hashlib.sha1(str(k).encode()).hexdigest()
        texts += [f'some words token = "{value}" and more', f"write to longishname.{k}@mail.example.com today",
                  "an extraordinarilylongword here", f"number {rng.randrange(10 ** 15, 10 ** 16)} is fine"]
    docs = docs_of(spark, texts)
    found = {(r.doc_id, r.start, r.end) for r in secrets.find_secrets(docs).filter("score >= 0.5").collect()}
    assert found == {(k, 20, 60) for k, t in enumerate(texts) if t and "token" in t}
    clean = corpus_pipeline.redact_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert clean[2].text == 'some words token = "[secret]" and more' and clean[2].n_chars == len(clean[2].text)
    assert [r.text for r in clean if r.doc_id % 4 != 2] == [t for k, t in enumerate(texts) if k % 4 != 2]


def test_stages_drop_only_the_found_text_of_an_id(spark, tmp_path):
    # Made-up documents: clean texts share a null id or an id with a near copy and with a benchmark passage.
    clean = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    copy, passage = clean[0] + " more", " ".join(f"q{k}" for k in range(20))
    rows = [(1, clean[0]), (None, copy), (None, clean[1]), (7, copy + " words"), (7, clean[2]), (7, clean[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[4], rows[5]}
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage), (None, clean[1]), (7, passage + " end"), (7, clean[2])]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[3]}


def test_short_and_odd_passwords_are_redacted(spark):
    # Made-up credentials, and harmless words after the same names.
    texts = [f'login with token = "{hashlib.sha1(str(k).encode()).hexdigest()}" please' for k in range(60)]
    texts += ["the password: required field is the key: the one", "an extraordinarilylongword here"] * 60
    texts += ['set password = "Xy7kd92q" now', 'use "pwd": "p@ss!word#2024$x", then', "dbPassword=a1&b2;c3; user=me",
              "key: 'two w0rds and/0123456789abcdefX'."]
    clean = [r.text for r in corpus_pipeline.redact_secrets(spark, docs_of(spark, texts), "").orderBy("doc_id").collect()]
    assert clean[-4:] == ['set password = "[secret]" now', 'use "pwd": "[secret]", then', "dbPassword=[secret]; user=me",
                          "key: '[secret]'."]
    assert clean[60:180] == texts[60:180] and all("[secret]" in text for text in clean[:60])


def test_rare_secrets_are_learnt_from(spark):
    # Made-up texts: five credentials among many addresses, and a value whose name does not give it away.
    value = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(6)]
    rows = [(k, f"write to extraordinarilylong{k}@mail.example.com today") for k in range(45_000)]
    rows += [(k, f'some words token = "{v}" and more') for k, v in zip((50000, 50002, 50004, 50005, 50007), value)]
    rows.append((60_000, f'some words other = "{value[5]}" and more'))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [r.score for r in secrets.find_secrets(docs).filter("doc_id >= 50000").collect()]
    assert len(scores) == 6 and min(scores) > 0


def test_long_texts_are_searched_in_one_go():
    # Made-up texts that a search from every place would read again and again.
    for text in (" " * 1_000_000, "key=" * 250_000, "key= " * 200_000, "password = 'a' " * 60_000, "= " * 300_000,
                 'token="' * 100_000, "key=x," * 100_000):
        begun = time.perf_counter()
        secrets._spans(text)
        assert time.perf_counter() - begun < 8
    spans = lambda text: [text[a:b] for a, b in secrets._spans(text)]
    assert spans("password=secret=Xy7kd92q; key = 'a b' ") == ["Xy7kd92q", "a b"]
    assert spans("pwd" + " " * 100_000 + "= abc") == []


def test_the_forest_is_checked_on_labels_it_has_not_seen(spark):
    # Made-up credentials and harmless long runs.
    rng = random.Random(3)
    texts = [f'some words token = "{hashlib.sha1(str(k).encode()).hexdigest()}" and more' for k in range(200)]
    texts += [f"the {''.join(rng.choices(['ung', 'ber', 'lich', 'ent'], k=7))} here" for _ in range(300)]
    found = secrets.find_secrets(docs_of(spark, texts))
    checked = found.filter("held_out").collect()
    assert 40 < len(checked) < 200 and {row.known for row in checked} == {True, False}
    assert sum((row.score >= 0.5) == row.known for row in checked) > 0.95 * len(checked)


def test_own_labels_replace_the_built_in_ones(spark):
    # Made-up texts: runs of capitals are what this caller wants to find.
    texts = [("ABCDEFGHIJKLMNOPQRST"[k % 3:] if k % 2 else "abcdefghijklmnopqrst"[k % 3:]) + " is here" for k in range(100)]
    labels = [(k, 0, len(text) - 8, bool(k % 2)) for k, text in enumerate(texts) if k < 80]
    found = secrets.find_secrets(docs_of(spark, texts), labels=spark.createDataFrame(
        labels + labels[:3], "doc_id long, start int, end int, is_secret boolean")).collect()
    assert len(found) == 100 and all((row.score >= 0.5) == bool(row.doc_id % 2) for row in found)


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    text = " ".join(f"w{k}" for k in range(100))
    docs = spark.createDataFrame([(k % 3, text + " more" * (k % 2)) for k in range(400)], "doc_id long, text string")
    sets = []
    groups = near_duplicates.similar_groups
    monkeypatch.setattr(near_duplicates, "similar_groups", lambda m, s, p: sets.append(s.count()) or groups(m, s, p))
    found = near_duplicates.near_duplicates(docs).collect()
    assert sets == [2] and len(found) == 400 and {row.component_id for row in found} == {0}


def test_a_worker_remembers_a_bounded_number_of_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "MOST_PIECES", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    text = " ".join(f"word{k % 70}x{k}" for k in range(3000))
    first = encoder(text)
    assert len(encoder.known) <= 50 and len(encoder.known.older) <= 50 and first == encoder(text)
    assert len(encoder.pairs) * encoder.pairs.itemsize < 20 << 20
    encoder.forget()
    assert not encoder.known and not encoder.known.older


def test_stages_accept_extra_columns_of_any_name(spark, tmp_path):
    # Made-up texts with a credential, a benchmark passage and a near copy.
    passage = " ".join(f"q{k}" for k in range(20))
    plain = " ".join(f"w{k}" for k in range(60))
    value = hashlib.sha1(b"made up").hexdigest()
    docs = docs_of(spark, [plain, plain + " end", passage, f'token = "{value}" ' + passage[::-1]]).drop("n_chars")
    for name in ("gone", "gone_hash", "spans", "found_id", "found_hash", "text_hash", "start", "kept", "n_words"):
        docs = docs.withColumn(name, F.lit("own"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.redact_secrets):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and left.filter("spans = 'own' and gone = 'own'").count() == left.count() > 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, folder):
    root = data_dir(folder)
    docs = spark.read.parquet(root + "/documents.parquet")
    encoded = corpus_pipeline.run(spark, root)
    assert 0 < encoded.count() < docs.count() and encoded.columns == ["doc_id", "ids"]
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, none, root)
        assert left.columns == docs.columns and left.count() == 0
