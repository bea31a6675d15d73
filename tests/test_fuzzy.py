from cadenza.plans import fuzzy


def _table(spark, words):
    return spark.createDataFrame([(k, label, ("", i)) for i, (k, label) in enumerate(words)], fuzzy.VOCABULARY)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _score(a, b):
    longer = max(len(a), len(b))
    s = 100.0 if longer == 0 else 100.0 * (1 - _lev(a, b) / longer)
    if a and b and (a in b or b in a):
        s = max(s, 90.0)
    return s


def test_best_match_brute_force(spark, small):
    table = fuzzy.keyword_vocabulary(spark, small)
    vocab = [(r.keyword, r.label) for r in table.orderBy("place").collect()]
    labels = [r.genre for r in spark.read.parquet(f"{small}/tracks.parquet").select("genre").distinct().collect()]
    got = {r.label: (r.keyword, r.score, r.family)
           for r in fuzzy.assign_families(spark.createDataFrame([(x,) for x in labels], "genre string"), "genre",
                                          table).collect()}
    for label in labels:
        if label is None:
            assert got[None][2] == "unknown"
            continue
        scores = [(_score(label.lower(), k.lower()), -i) for i, (k, _) in enumerate(vocab)]
        best_score, neg_i = max(scores)
        keyword, family = vocab[-neg_i]
        assert got[label][0] == keyword.lower() and abs(got[label][1] - best_score) < 1e-9
        assert got[label][2] == (family if best_score >= 60 else "other")


def test_related_and_closest(spark):
    vocab = _table(spark, [("rock", "rock"), ("indie", "rock"), ("jazz", "jazz"), ("bebop", "jazz")])
    q = spark.createDataFrame([("Indy Rock",), ("bebopp",), (None,)], "text string")
    rel = {r.text: (r.family, r.similar_genres) for r in fuzzy.related_genres(q, vocab).collect()}
    assert rel["Indy Rock"] == ("rock", ["rock", "indie"])
    assert rel["bebopp"] == ("jazz", ["jazz", "bebop"])
    close = {r.text: r.match for r in fuzzy.best_string_match(q, _table(spark, [("Rock", ""), ("Bebop", "")])).collect()}
    assert close["bebopp"] == "Bebop" and close["Indy Rock"] == "Rock"
    assert close[None] is None
    far = spark.createDataFrame([("zzz",)], "text string")
    assert fuzzy.best_matches(far, "text", _table(spark, [("a", "x")])).first().label == "x"


def test_blocks_of_keywords_give_one_answer(spark):
    vocab = _table(spark, [(f"{a}{b}{c}", f"{a}{b}{c}") for a in "abcde" for b in "abcde" for c in "abcde"])
    q = spark.createDataFrame([("abz",), ("EDC",), ("",)], "text string")
    whole, split = (sorted(map(tuple, fuzzy.best_matches(q, "text", vocab, block=n).collect())) for n in (1000, 7))
    assert whole == split and ("abz", "aba", "aba") == whole[-1][:3]


def test_typed_texts_are_all_answered(spark, small):
    typed = {r.typed for r in spark.read.parquet(f"{small}/genre_queries.parquet").select("typed").collect()}
    valid = {r.keyword for r in fuzzy.keyword_vocabulary(spark, small).collect()}
    close = fuzzy.best_string_match_job(spark, small).collect()
    assert {r.text for r in close} == typed and all(r.match in valid for r in close if r.text is not None)
    related = {r.text: r for r in fuzzy.related_genres_job(spark, small).collect()}
    assert set(related) == typed and all(r.similar_genres for r in related.values() if r.score and r.score >= 60)


def test_slips_ties_and_containment_match_brute_force(spark):
    import random
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    words = list(dict.fromkeys(some(rng.randrange(1, 12)) for _ in range(150)))
    texts = [some(rng.randrange(0, 14)) for _ in range(120)] + ["abcdabcd" * 6, "zzz", "Z", ""]
    for word in rng.sample(words, 80):  # made-up slips: a letter dropped, doubled or replaced
        at = rng.randrange(len(word))
        texts.append(word[:at] + rng.choice(["", word[at] * 2, "x"]) + word[at + 1:])
    table = _table(spark, [(w, str(i)) for i, w in enumerate(words)])
    got = fuzzy.best_matches(spark.createDataFrame([(t,) for t in texts], "text string"), "text", table, block=50).collect()
    assert len(got) == len(set(texts))
    for r in got:
        score, turn = max((_score(r.text.lower(), w), -i) for i, w in enumerate(words))
        assert (r.label, round(r.score, 9)) == (str(-turn), round(score, 9)), r.text
