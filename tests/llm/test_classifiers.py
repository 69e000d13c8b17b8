"""Tests for the three classifiers' held-out accuracy and edge-case handling."""

import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopline.llm import jobs, language, lexicons, quality, toxicity
from hoopline.llm.sampling import SampleBounds, sample_by_labels, training_rows
from hoopline.llm.subwords import SubwordSettings, fit_subwords
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    random_text,
    read_rows,
    table,
    with_clashing_columns,
)

LONG_TEXT = random_text(0, 250_000)
EDGE_CASE_ROWS = [(None, None), (1, ""), (1, ""), (2, " \n"), (3, LONG_TEXT)]


def held_out(report, data_dir: str, label_table: str) -> pd.DataFrame:
    results = report.toPandas()
    assert (
        len(results) == len(read_rows(data_dir, "documents"))
        and results.score.between(0, 1).all()
    )
    assert results.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in results.doc_id
    ]
    return results[results.held_out].merge(
        pd.DataFrame(read_rows(data_dir, label_table))
    )


def make_labels(spark, label_col: str, values: list):
    """Build labels for ids starting at 0, plus duplicate, null, invalid and unmatched rows."""
    edge_cases = [(0, values[0]), (1, None), (2, 7), (None, 1), (10**6, 1)]
    return with_clashing_columns(
        table(spark, [*enumerate(values), *edge_cases], f"doc_id long, {label_col} int")
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_accuracy_on_held_out_documents(spark, medium_data, size):
    data_dir = str(Path(medium_data).with_name(size))
    results = held_out(jobs.quality_scores(spark, data_dir), data_dir, "labels")
    assert (results.predicted == (results.score >= 0.7)).all()
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() >= 0.9


def test_toxicity_error_rates_on_held_out_documents(spark, medium_data):
    results = held_out(jobs.toxicity_scores(spark, medium_data), medium_data, "labels")
    assert (results.predicted == (results.score >= 0.3)).all()
    false_positive_rate, recall = results.groupby("toxic").predicted.mean()
    assert false_positive_rate <= 0.03 and recall >= 0.75


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    results = held_out(
        jobs.document_languages(spark, medium_data), medium_data, "documents"
    )
    assert (
        results.lang_pred == results.lang
    ).mean() >= 0.98 and results.rejected.mean() <= 0.02


def test_sample_is_bounded_deterministic_and_excludes_held_out_rows(spark):
    texts = [f"{doc_id} {random_text(doc_id, 10)}" for doc_id in range(999)] + [
        LONG_TEXT
    ]
    docs = table(spark, enumerate(texts))
    bounds = SampleBounds(max_rows=100, max_bytes=4000)
    labels = training_rows(
        make_labels(spark, "toxic", [int(n % 10 == 9) for n in range(1000)])
    )
    sample = sample_by_labels(docs.union(docs), labels, "toxic", bounds)
    sampled_texts = sample.texts.to_pylist()
    assert 3900 < sum(map(len, sampled_texts)) <= 4000 and len(
        set(sampled_texts)
    ) == len(sampled_texts)
    assert all(zlib.crc32(text.split()[0].encode()) % 4 != 2 for text in sampled_texts)
    assert sample.labels.tolist() == [
        text.split()[0].endswith("9") for text in sampled_texts
    ]
    assert 0.3 < sample.labels.mean() < 0.7
    assert (sample.class_weights[1] * sample.labels).mean() == pytest.approx(
        0.1, abs=0.02
    )
    assert (
        sample_by_labels(docs.repartition(5), labels, "toxic", bounds).texts
        == sample.texts
    )


def test_embedding_is_independent_of_other_texts_in_batch():
    texts = pa.array(["aa bb aa", "cc é dd", None, "bb"])
    model = fit_subwords(
        texts, np.array([0, 1, 0, 0]), 2, SubwordSettings(min_steps=50)
    )
    unbatched = [model.embed(texts[i : i + 1])[0] for i in range(4)]
    assert np.array_equal(model.embed(texts), unbatched) and not unbatched[2].any()


def test_quality_scoring_handles_edge_cases(spark):
    # Synthetic low-quality text: every word is repeated five times in a row.
    low_quality_texts = [
        " ".join(word for word in random_text(n, 8).split() for _ in range(5))
        for n in range(41)
    ]
    texts = (
        low_quality_texts[:40] + [random_text(n, 40) for n in range(100, 140)] + [None]
    )
    docs = with_clashing_columns(table(spark, enumerate(texts)))
    model = quality.fit_quality(
        docs, make_labels(spark, "quality", [0] * 40 + [1] * 41)
    )
    unseen_docs = with_clashing_columns(
        table(spark, [*EDGE_CASE_ROWS, (4, low_quality_texts[40])]), "score"
    )
    assert_clashing_columns_preserved(
        rows := quality.score_quality(unseen_docs, model).collect()
    )
    assert len({row.score for row in rows[:4]}) == 1 and 0 <= rows[0].score <= 1
    assert [row.predicted for row in rows[4:]] == [1, 0]
    assert "Exchange" not in final_plan(quality.score_quality(unseen_docs, model))


def test_language_identification_handles_edge_cases(spark):
    alphabets = {"xx": "bdfgklmnprstaeiou", "ру": "бвгджзаеиоу"}
    rows = [
        (n, random_text(n, 30, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(30)
    ]
    rows += [(None, "qqq", None), (1, None, "xx"), rows[0]]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    extra_rows = [(4, "12 + 3!"), (5, random_text(99, 9, alphabets["ру"]).upper())]
    unseen_docs = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS + extra_rows), "score"
    )
    results = language.identify_language(
        unseen_docs, language.fit_languages(docs)
    ).collect()
    assert_clashing_columns_preserved(results)
    assert [row.lang_pred for row in results] == ["und"] * 4 + ["xx", "und", "ру"]
    assert all(
        (row.lang_pred == "und") == row.rejected == (row.score == 0) for row in results
    )


def test_calibration_corrects_overconfidence_and_respects_max_error():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-margins))).astype(int)
    logits = np.column_stack([np.zeros(5000), 3 * margins])
    temperature, threshold = language.calibrate(logits, labels, max_error=0.02)
    accepted = 1 / (1 + np.exp(-3 * np.abs(margins) / temperature)) >= threshold + 1e-12
    assert temperature == pytest.approx(3, rel=0.15)
    assert 0.015 < ((margins > 0) != labels)[accepted].mean() <= 0.02


def test_normalises_obfuscated_words():
    # The insults are synthetic test data.
    words = pa.array(
        ["1D10T!", "i.d.i.o.t", "idiooot", "Idiot.", "you're", "2024", "ÉTÉ", "***"]
    )
    normalised, is_obfuscated = lexicons.normalise_words(words)
    assert normalised.to_pylist()[:5] + normalised.to_pylist()[6:] == ["idiot"] * 4 + [
        "youre",
        "été",
        "",
    ]
    assert is_obfuscated.tolist() == [True] * 3 + [False] * 5


def test_dense_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(["YOU are an id10t, zork!", None, "stupid", "you"])
    features = toxicity.dense_features(
        texts, lexicons.LearnedLexicon(["zork"], ["are"])
    )
    assert {
        name: values[0] for name, values in features.items() if values[0]
    } == pytest.approx(
        {
            **dict.fromkeys(
                ("insult_density", "learned_density", "second_person_density"), 1 / 5
            ),
            **dict.fromkeys(
                ("shouting_rate", "obfuscation_rate", "obfuscated_hit_rate"), 1 / 5
            ),
            **{
                "hit_density": 2 / 5,
                "hit_or_stem_density": 3 / 5,
                "n_hits": 2,
                "largest_burst": 2,
            },
            **{
                "capital_rate": 3 / 23,
                "punctuation_rate": 2 / 23,
                "exclamation_rate": 1 / 23,
            },
            "second_person_proximity": 1 / 3 + 1 / 4,
        }
    )
    assert not any(values[1] for values in features.values())
    assert features["second_person_proximity"][2] == 0


def test_toxicity_scoring_handles_edge_cases_with_learned_lexicon(spark):
    def make_toxic_text(seed: int) -> str:
        # These abusive terms are invented for the test.
        return f"{random_text(seed, 50)} {' '.join(random.Random(seed).sample(['wix', 'yoq', 'zuv'], 2))}"

    texts = (
        [make_toxic_text(n) for n in range(60)]
        + [random_text(n, 50) for n in range(100, 300)]
        + [None]
    )
    docs = with_clashing_columns(table(spark, enumerate(texts)))
    model = toxicity.fit_toxicity(
        docs, make_labels(spark, "toxic", [1] * 60 + [0] * 201), n_trees=3
    )
    toxic_rows = [(4, make_toxic_text(999)), (5, f"{random_text(998, 50)} W1X y.o.q")]
    unseen_docs = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS + toxic_rows), "score"
    )
    assert_clashing_columns_preserved(
        rows := toxicity.score_toxicity(unseen_docs, model).collect()
    )
    assert [row.predicted for row in rows] == [0] * 5 + [1] * 2
    assert_rows(
        toxicity.drop_toxic(unseen_docs, model),
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "score"),
    )


def test_empty_training_set_gives_default_predictions(spark):
    empty_df = table(
        spark, [], "doc_id long, text string, lang string, quality int, toxic int"
    )
    docs = table(spark, [(1, "words")])
    for score_fn, model, expected in [
        (quality.score_quality, quality.fit_quality(empty_df, empty_df), (0.5, 0)),
        (toxicity.score_toxicity, toxicity.fit_toxicity(empty_df, empty_df), (0.0, 0)),
        (
            language.identify_language,
            language.fit_languages(empty_df),
            ("und", 0.0, True),
        ),
    ]:
        assert_rows(score_fn(docs, model), [(1, "words", *expected)])
        assert score_fn(empty_df, model).collect() == []


def test_single_class_training_set_predicts_that_class(spark):
    docs = table(spark, [(1, "some words"), (2, "more words")])
    labels = docs.withColumns({"quality": F.lit(1), "toxic": F.lit(1)})
    assert (
        quality.score_quality(docs, quality.fit_quality(docs, labels)).first().predicted
        == 1
    )
    assert (
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).first().score
        == 1
    )
