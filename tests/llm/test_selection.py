from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import language, mixing, quality, secrets, shards
from corpus_rows import no_docs, odd_docs, write


def test_languages_are_told_apart(spark, write, odd_docs, no_docs):
    rows = [(i, write(i, 1 + i % 40, lang), lang) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 200"))
    held = language.identify(docs.where("doc_id >= 200"), model).join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97 and all(0 <= r.score <= 1 for r in held)
    odd = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert {odd[i].lang_pred for i in (0, 1, 2)} == {"und"} and odd[0].rejected and odd[0].score == 0
    kept = language.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns and {0, 1, 2}.isdisjoint(r.doc_id for r in kept.collect())
    assert language.keep_identified(no_docs).count() == 0


def test_subwords_of_blocks(write, monkeypatch):
    letters, text = language.letter_table(), write(3, 300) + " Ñandú"
    whole, seen = language.subwords(text, letters)
    monkeypatch.setattr(language, "_BLOCK", 17)
    parts, again = language.subwords(text, letters)
    assert sorted(whole) == sorted(parts) and seen == again == sum(c.isalpha() for c in text)


def test_quality_vote(spark, write, no_docs):
    """Shouted and repeated texts count as bad here."""
    def text(i):
        good = write(i, 20 + i % 50)
        return good if i % 4 else (good.upper() + "!!" if i % 8 else (good.split()[0] + " ") * 30)
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 4) for i in range(300, 400)]) > 0.97
    assert got[900] == got[901] == model.share == 0.75
    unlearned = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, unlearned).collect()} == {0.5}
    assert quality.score_quality(no_docs, model).count() == 0


def test_quality_shows_in_the_vocabulary(spark):
    """Both kinds of made-up texts have the same shape and differ in their words only."""
    rng = np.random.default_rng(5)
    words = [["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(60)] for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[i % 2], 40))) for i in range(300)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = quality.score_quality(docs.where("doc_id >= 200"), quality.fit_quality_model(docs, labels)).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in got]) > 0.95


def test_targets_share_what_small_sources_leave():
    got = mixing.targets({"b": 100, None: 1000, "a": 10})
    assert got == {"a": 20.0, "b": 200.0, None: 1.5 * 1110 - 220}


def test_flow_repeats_only_when_needed():
    sizes = {("a",): 100, ("a", "b"): 100, ("b",): 50}
    flow = mixing.route(sizes, {"a": 150, "b": 100})
    assert flow == {("a",): 100, ("a", "b"): 100, ("b",): 50}
    assert mixing.route(sizes, {"a": 0, "b": 300})[("b",)] == 100
    assert sum(mixing.route(sizes, {"a": 1000, "b": 1000}).values()) == 500


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(1, 200)), [["a", "b"], ["b"], ["c", None], []][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quotas = {"a": 30000, "b": 70000, "c": 20000, None: 10000}
    got = mixing.mix(docs, quotas).collect()
    assert len(got) == 2000 and all(0 <= r.passes <= 2 for r in got)
    assert abs(sum(r.passes * r["size"] for r in got) - sum(quotas.values())) < 60
    assert all(r.passes == 0 for r in got if not r.sources)
    assert sorted(mixing.mix(docs.repartition(7), quotas).collect()) == sorted(got)
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("text is null").count() == 0
    assert mixing.mix_documents(no_docs).count() == 0


def test_mix_meets_targets_beside_very_long_documents(spark):
    rows = [(i, 5000 if i < 24 else 20 + i % 50, [f"s{i % 24}"]) for i in range(24 * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    sizes = {f"s{i}": sum(n for _, n, s in rows if s == [f"s{i}"]) for i in range(24)}
    quotas = {s: round(n * (0.3, 0.5, 0.9)[i % 3]) for i, (s, n) in enumerate(sizes.items())}
    taken = dict(mixing.mix(docs, quotas).groupBy(F.col("sources")[0]).agg(F.sum(F.col("passes") * F.col("size"))).collect())
    assert all(abs(taken[s] - n) < 70 for s, n in quotas.items())


def test_shards_have_exact_sizes_and_a_uniform_order(spark, odd_docs, no_docs):
    got = shards.shuffle_into_shards(spark.range(10000).repartition(5), 7, block_bytes=2400).collect()
    assert sorted(r.id for r in got) == list(range(10000))
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert {len(s) for s in slots} == {1428, 1429} and all(s == list(range(len(s))) for s in slots)
    assert abs(np.corrcoef([r.id for r in got], [r.slot for r in got])[0, 1]) < 0.05
    assert abs(np.mean([r.id for r in got if r.shard == 3]) - 5000) < 400
    assert shards.shuffle_into_shards(odd_docs, 3).count() == odd_docs.count() and shards.shuffle_into_shards(no_docs, 3).count() == 0
    assert sorted((r.shard, r.slot) for r in shards.shuffle_into_shards(spark.range(2), 5).collect()) == [(0, 0), (1, 0)]


def _matrix(rows, columns, seed):
    out = np.zeros((len(rows), len(columns)), int)
    for i in range(len(rows)):
        at, counts = shards.matrix_row(np.cumsum(rows), np.array(columns), i, seed)
        out[i, at] = counts
    return out


def test_rows_worked_out_apart_form_one_matrix():
    for rows, columns in (([5, 0, 70, 25], [40, 60]), ([300, 1, 0, 0, 699], [250, 0, 750]), ([7], [3, 4])):
        got = _matrix(rows, columns, 1)
        assert got.sum(1).tolist() == rows and got.sum(0).tolist() == columns
    many = _matrix([3 * 10**9, 10**9, 2 * 10**9], [10**9] * 6, 1)
    assert many.sum(1).tolist() == [3 * 10**9, 10**9, 2 * 10**9] and many.sum(0).tolist() == [10**9] * 6


def test_dealing_is_as_likely_as_under_a_plain_shuffle():
    """Counts of all matrices of a small table against those that shuffles of the table give."""
    rows, columns, runs = [2, 1, 3], [3, 3], 6000
    rng, owner = np.random.default_rng(8), np.repeat([0, 1, 2], rows)
    plain, dealt = Counter(), Counter()
    for seed in range(runs):
        order = rng.permutation(owner)
        plain[tuple(np.bincount(order[:3], minlength=3))] += 1
        dealt[tuple(_matrix(rows, columns, seed)[:, 0])] += 1
    assert plain.keys() == dealt.keys() and all(abs(plain[x] - dealt[x]) < 5 * (2 * plain[x]) ** 0.5 for x in plain)


def test_large_draws_follow_the_hypergeometric_law():
    got = np.array([shards.draw(np.random.default_rng(i), np.array([600, 300, 100]), 500) for i in range(4000)])
    assert (got.sum(1) == 500).all() and np.allclose(got.mean(0), [300, 150, 50], atol=0.6)
    assert np.allclose(got.var(0), [500 * p * (1 - p) * 500 / 999 for p in (0.6, 0.3, 0.1)], rtol=0.12)


def test_secrets_are_told_from_other_strings(spark, write, odd_docs):
    """The keys and numbers are made up."""
    rng = np.random.default_rng(3)
    def line(i):
        secret = f'token = "{rng.bytes(20).hex()}"' if i % 2 else f"order number {rng.integers(10**15, 10**16)}"
        return f"{write(i, 12)} {secret} {write(i + 1, 5)}"
    docs = spark.createDataFrame([(i, line(i)) for i in range(300)], "doc_id long, text string")
    found = secrets.candidates(docs)
    texts = dict(docs.collect())
    assert all(texts[r.doc_id][r.start:r.start + len(r.value)] == r.value for r in found.collect()) and found.count() == 300
    model = secrets.fit_secret_model(found.where("doc_id < 200").withColumn("is_secret", (F.col("doc_id") % 2).cast("int")))
    got = secrets.scan(docs.where("doc_id >= 200"), model).collect()
    assert len(got) == 100 and all(r.is_secret == (r.doc_id % 2 == 1) for r in got)
    assert secrets.scan(odd_docs, model).count() == 0
    nothing = secrets.fit_secret_model(found.limit(0).withColumn("is_secret", F.lit(1)))
    assert secrets.scan(docs, nothing).where("is_secret").count() == 300


def test_assigned_secrets_of_any_form_are_candidates(spark):
    """The passwords and keys are made up."""
    lines = {'password = "a!b c"': ["a!b c"], "pwd: hunter": ["hunter"], "API_KEY=QWERTYUIOPASDFGH": ["QWERTYUIOPASDFGH"],
             "{'secret': 'p@ss.w0rd$', 'n': 1}": ["p@ss.w0rd$"], "/get?token=ab.c&key=d#e": ["ab.c", "d#e"],
             '{"key":12,"x":"y"}': ["12"], 'token: ""': [], "the key to the house": [], r'secret="a\"b"': [r'a\"b']}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {i: [] for i in range(len(lines))}
    for r in secrets.candidates(docs).orderBy("doc_id", "start").collect():
        got[r.doc_id].append(r.value)
        assert list(lines)[r.doc_id][r.start:].startswith(r.value)
    assert list(got.values()) == list(lines.values())
