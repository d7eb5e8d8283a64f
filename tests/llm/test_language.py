"""Language identification: accuracy on documents it never saw, and odd texts."""

import math
import random
from collections import Counter

from retailyard.llm.language import (Model, document_languages, grams, identify, keep_identified, train)

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, small).join(docs, "doc_id").where("held_out").collect()
    assert len(got) > 30
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_unseen_words_fall_back_to_shorter_pieces():
    model = Model([("xx", "known", 0, 9), ("yy", "other", 0, 9), ("xx", "abcd", 4, 5), ("yy", "abc", 3, 50),
                   ("yy", "qqqq", 4, 5), ("xx", "qqq", 3, 50),
                   ("yy", "z", 1, 5), ("xx", "q", 1, 1)])
    best = lambda w: model.languages[max(range(2), key=model.score(w).__getitem__)]
    assert [best(w) for w in ("known", "other", "abcd", "abcx", "zzz")] == ["xx", "yy", "xx", "yy", "yy"]
    assert model.score("€").tolist() == [0.0, 0.0]


def test_equals_a_plain_reading_of_the_counts(spark):
    rng = random.Random(4)
    # Made up for the test: three languages of random syllables, one with very few texts.
    texts = [(lang, " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(30)))
             for lang, letters, n in (("xx", "abcde", 300), ("yy", "cdefg", 300), ("zz", "fghij", 2)) for _ in range(n)]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    counts = {size: {lang: Counter() for lang in ("xx", "yy", "zz")} for size in range(5)}
    for lang, text in texts:
        for word in text.split():
            counts[0][lang][word] += 1
    for lang, words in counts[0].items():
        for word, n in words.items():
            for size in range(1, 5):
                for gram in grams(word, size):
                    counts[size][lang][gram] += n
    known = {size: set().union(*by_lang.values()) for size, by_lang in counts.items()}

    def score(word, lang):
        for size in (0, 4, 3, 2, 1):
            found = [g for g in (grams(word, size) if size else [word]) if g in known[size]]
            if found:
                total = sum(counts[size][lang].values()) + 0.5 * len(known[size])
                return sum(math.log((counts[size][lang][g] + 0.5) / total) for g in found) / len(found)
        return 0.0

    def best(text):
        return max(("xx", "yy", "zz"), key=lambda lang: sum(score(w, lang) for w in text.split()))

    asked = [t for _, t in texts[::25] + texts[-2:]] + ["abcdefg hij", "jjjjj", "cdcd efef cc", "m² abab"]
    got = identify(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: best(t) for i, t in enumerate(asked)}


def test_odd_texts_and_nothing_learned(spark):
    rows = [(1, "the cat and the dog", "en", ""), (2, "der hund und die katze", "de", None), (3, None, "en", None),
            (4, "123 ½ _ !!", "en", None), (5, "", None, None), (6, "the dog " * 100_000, None, None),
            (None, "und die katze", None, None), (7, "THE", None, None), (7, "THE", None, None), (8, "m²", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = identify(docs, train(docs)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [
        ("1", "en"), ("2", "de"), ("3", "und"), ("4", "und"), ("5", "und"), ("6", "en"), ("7", "en"), ("7", "en"), ("8", "de"),
        ("None", "de")]
    assert {r.lang_pred for r in identify(docs, train(docs.where("lang = 'zz'"))).collect()} == {"und"}
    kept = keep_identified(spark, docs.withColumnRenamed("score", "lang_pred"), "")
    assert kept.columns == ["doc_id", "text", "lang", "lang_pred"]
    assert identify(docs.where("false"), train(docs)).count() == 0
