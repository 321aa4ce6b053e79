"""Language and quality models on small texts made up for the test."""

import random

from shopflow.llm import language, quality

SCHEMA = "doc_id bigint, text string, lang string, score string"


def _prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ung", "sch", "ein", "ö"], "cc": ["eau", "que", "é", "ment"]}
    rows = [(i, _prose(rng, parts[lang], 30), lang, "x") for i, lang in enumerate(rng.choices(list(parts), k=300))]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = spark.createDataFrame([(900, None, None, "x"), (901, "", "aa", "x"), (902, "12 !? ½ ²", "aa", "x"), (903, "the " * 400_000, None, "x")], SCHEMA)
    model = language.fit(docs.where("doc_id % 5 != 0").unionByName(odd))
    out = language.predict(docs.where("doc_id % 5 = 0").unionByName(odd), model)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = out.collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got if r.doc_id < 900)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "und", 901: "und", 902: "und", 903: "aa"}
    unknown = language.fit(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in language.predict(docs.limit(3), unknown).collect()} == {("und", 0.0)}


def test_grades_of_unseen_texts(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("al", "en", "ir", "os", "um")]
    rows, grades = [], []
    for i in range(900):
        grade = rng.choice([0, 1, 2, 2])
        text = rng.choices(words, k=60)
        if grade == 0:
            text[rng.randrange(60)] = "vile"
        if grade == 1:
            text = text[:3] * 20
        rows.append((i, " ".join(text), None, "x"))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows, SCHEMA)
    ratings = spark.createDataFrame([g for g in grades if g[0] % 3] + [(3, None), (6, 7), (None, 1), (5000, 1)], "doc_id bigint, grade int")
    model = quality.fit(docs, ratings, 3)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    got = {r.doc_id: r for r in quality.grade(docs, model).collect()}
    unseen = [(got[i].expected_grade, g) for i, g in grades if i % 3 == 0]
    assert sum(round(e) == g for e, g in unseen) > 0.9 * len(unseen)
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", None, "x")], SCHEMA)
    assert all(0 <= r.top_probability <= 1 for r in quality.grade(odd, model).collect())
    assert quality.grade(odd, quality.fit(odd.limit(0), ratings, 3)).count() == 2
