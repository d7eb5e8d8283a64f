"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

from retailyard.llm import spelling
from retailyard.llm.spelling import LETTERS, count_words, near_words, spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, letters=5, least=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts if t for w in LETTERS.findall(t))
    n = {w: k for w, k in n.items() if len(w) >= letters and k >= least}
    form, count = {}, {}
    for w in n:
        others = [v for v in n if near(w, v)]
        count[w] = len(others)
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, form[w] or "", root(w), n[w], count[w], n.get(form[w], 0)) for w in n)


def rows(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_equals_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 40)
    monkeypatch.setattr(spelling, "SEARCH_WORDS", 7)
    rng = random.Random(3)
    for alphabet in ("ab", "abcé÷"):
        words = ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(250)]
        texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(60)]
        docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
        assert rows(spelling_variants(docs)) == plain(texts)


def test_odd_texts(spark):
    long = "x" * 5_000
    # Made up for the test: chains of misspellings, each rarer than the next.
    texts = [None, "", "1234 ½ !", "Éclair éclair ÉCLAIR éclair éclair", f"{long} {long}y {long} {long}y {long} {long}y {long}z",
             "letters " * 16, "leters " * 8, "leterz " * 4, "liters " * 8, "straße STRASSE strasse strasse", "naïve-naïve_naïve1naive"]
    docs = spark.createDataFrame([(t, None) for t in texts + texts[-2:]], "text string, n long")
    assert rows(spelling_variants(docs)) == plain(texts + texts[-2:])
    assert spelling_variants(docs.where("false")).count() == 0
    assert near_words(count_words(docs).where("false")).count() == 0


def test_short_words_too(spark):
    words = ["a", "b", "ab", "ba", "abc", "bc", "é"]
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert {r.word: r.n_near for r in found} == {w: k for w in words if (k := sum(near(w, v) for v in words))}
