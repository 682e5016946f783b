import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import language
from tests.llm.rows import frame, odd_texts
from vitalflow.llm.language import fit_languages, identify_languages
from vitalflow.sources.tables import read_table

# Syllables of four invented languages under the codes of real ones, two of each family.
SOUNDS = {"en": "the ing th wh sh ed ly", "de": "sch ung keit ver ich der en", "fr": "eau eux tion é è que ou", "es": "ción ado ez ll ñ ar os"}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_learns_languages_and_marks_silent_texts(spark):
    rng = random.Random(1)
    train = [(i, text(rng, lang, rng.randint(3, 80)), "s", lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    train += [(900, None, "s", "en"), (901, "123", "s", "fr"), (902, "text", "s", None)]
    model = fit_languages(frame(spark, train), per_language=30)
    asked = [(i, text(rng, lang, 12).upper() if i % 3 else text(rng, lang, 9), "s", lang) for i, lang in enumerate(list(SOUNDS) * 40)]
    odd = [(1000 + i, t, "s") for i, t in enumerate(odd_texts(rng) + ["12 %% _", "é"])]
    docs = frame(spark, asked + odd).withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(asked) + len(odd)
    assert sum(got[i].lang_pred == lang for i, _, _, lang in asked) >= 0.97 * len(asked)
    for i, t, _ in odd:
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in t or ""))
        assert 0 <= got[i].score <= 1


@pytest.mark.parametrize("langs", [[], ["en"], ["xx", "en"]])
def test_few_or_no_languages(spark, langs):
    rows = [(i, f"some words {lang}", "s", lang) for i, lang in enumerate(langs)]
    got = identify_languages(frame(spark, [(1, "words", "s")]), fit_languages(frame(spark, rows))).collect()
    assert got[0].lang_pred in (langs or ["und"])


@pytest.mark.parametrize("label", [None, "und", "en"])
def test_stage_keeps_every_text_with_a_letter(spark, tmp_path, label):
    texts = ["some words", None, "", "12 %% _", "é", "日本語"]
    docs = frame(spark, [(i, t, "s", label) for i, t in enumerate(texts)])
    got = language(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 4, 5]


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, fit_languages(docs.where(~held_out))).join(docs, "doc_id").where(held_out)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
