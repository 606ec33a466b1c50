"""Tests for hierarchical language identification, evaluated on held-out texts."""

import math
import random
import unicodedata
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from nearshelf.llm import queries
from nearshelf.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.support import (
    collect_column_by_id,
    make_documents_df,
    stored,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sko hu ler den bøj æg",
    "nb": "sko hu ler den øy kj",
    "sv": "sko hu ler den ö ck",
    "es": "ma ra do la ción ñ",
    "pt-BR": "ma ra do la ção nh",
    "x-isolate": "भा षा कि ता",
}
SCHEMA = "doc_id bigint, text string, lang string"


def make_sentence(language, seed, length=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(120)
    ]
    noise_rows = [
        (None, None, "da"),
        (1, "123", "fi"),
        (2, make_sentence("sv", 0), None),
        *[rows[0]] * 100,
    ]
    training_df = with_conflicting_columns(
        spark.createDataFrame(rows + noise_rows, SCHEMA), "draw", "place", "side"
    )
    return fit_language_model(training_df, examples_per_language=60)


def test_groups_languages_into_families(model):
    families = {
        family: classifier.labels for family, classifier in model.languages.items()
    }
    assert families == {
        "Germanic": ("da", "nb", "sv"),
        "Romance": ("es", "pt-BR"),
        "x": ("x-isolate",),
    }
    assert [
        len(classifier.weights)
        for classifier in (model.families, *model.languages.values())
    ] == [3, 3, 1, 0]


def test_distinguishes_closely_related_languages(model):
    languages = [language for language in SYLLABLES for _ in range(40)]
    texts = [
        make_sentence(language, seed).upper()
        for seed, language in enumerate(languages, 999)
    ]
    predicted, scores = model.predict(texts)
    assert predicted.tolist() == languages and 0.5 < scores.min() <= scores.max() <= 1


def compute_dense_features(text, bits):
    """Compute a dense reference feature vector of hashed character n-grams (n <= 3)."""
    characters = [
        (character.lower()[0], unicodedata.category(character)[0])
        for character in f"  {text}  "
    ]
    symbols = [
        2 * ord(character) + (category == "L") if category in "LM" else 0
        for character, category in characters
    ]
    counts = np.zeros(1 << bits)
    for start in range(len(text) + 2):
        hash_state = 1
        for symbol in symbols[start : start + 3]:
            hash_state = ((hash_state ^ hash_state >> 15) + symbol) * 0x9E3779B1 % 2**32
            counts[hash_state >> 32 - bits] += 1
    return np.sqrt(counts / counts.sum())


def reference_predict(classifier, features):
    margins = {label: [] for label in classifier.labels}
    for (first, second), weights in zip(
        combinations(classifier.labels, 2), classifier.weights
    ):
        margin = features[weights["bucket"]] @ weights["value"]
        margins[first].append(margin)
        margins[second].append(-margin)
    confidence = {
        label: 1 / (1 + math.exp(-4 * min(label_margins, default=math.inf)))
        for label, label_margins in margins.items()
    }
    best_label = max(
        margins,
        key=lambda label: (sum(m > 0 for m in margins[label]), confidence[label]),
    )
    return best_label, confidence[best_label]


def test_predictions_match_dense_reference(model):
    texts = [
        f"{make_sentence(lang_a, 1, 2)}, {make_sentence(lang_b, 2, 2).upper()}!"
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]
    for text, predicted, score in zip(texts, *model.predict(texts)):
        features = compute_dense_features(text, model.hasher.bits)
        family, family_confidence = reference_predict(model.families, features)
        language, confidence = reference_predict(model.languages[family], features)
        assert (predicted, score) == (
            language,
            pytest.approx(family_confidence * confidence),
        )


def test_clusters_unknown_labels_by_ngrams_and_rejects_oversized_model(spark):
    labels = {
        "da": "dan_Latn",
        "nb": "nob_Latn",
        "sv": "swe_Latn",
        "es": "spa_Latn",
        "pt-BR": "por_Latn",
    }
    labels["x-isolate"] = "hin_Deva"
    rows = [
        (seed, make_sentence(language, seed), label)
        for language, label in labels.items()
        for seed in range(30)
    ]
    fitted_model = fit_language_model(
        spark.createDataFrame(rows, SCHEMA), bucket_bits=12
    )
    assert {
        family: classifier.labels
        for family, classifier in fitted_model.languages.items()
    } == {
        "dan": ("dan_Latn", "nob_Latn", "swe_Latn"),
        "hin": ("hin_Deva",),
        "por": ("por_Latn", "spa_Latn"),
    }
    assert fitted_model.predict([make_sentence(language, 999) for language in labels])[
        0
    ].tolist() == list(labels.values())
    with pytest.raises(ValueError, match="raise model_bytes"):
        fit_language_model(spark.createDataFrame(rows, SCHEMA), model_bytes=100)


def test_keeps_all_hash_buckets_with_hundreds_of_labels(spark):
    def make_text(label_index):
        return f"{chr(0x4E00 + label_index % 17) * 3} {chr(0x5000 + label_index)} " * 3

    fitted_model = fit_language_model(
        spark.createDataFrame(
            [(n, make_text(n), f"label{n}") for n in range(260)], SCHEMA
        )
    )
    assert fitted_model.hasher.bits == 16 and len(fitted_model.languages) == 17
    assert fitted_model.predict([make_text(n) for n in range(260)])[0].tolist() == [
        f"label{n}" for n in range(260)
    ]


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    docs_df = queries.read_table(spark, small_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", when(queries.held_out(), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(queries.document_languages(spark, data_dir).collect())
        for data_dir in (small_dir, tmp_path)
    )
    assert after == before


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    long_text = f"{make_sentence('es', 1, 2000)} {make_sentence('sv', 2, 200_000)}"
    batch_result = model.predict(["ñ", long_text, "", "ck"])
    assert batch_result[0].tolist() == ["es", "sv", "und", "sv"]
    assert [
        model.predict([text])[1][0] for text in ("ñ", long_text, "", "ck")
    ] == batch_result[1].tolist()


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = ["", *(make_sentence(language, 777, 3) for language in SYLLABLES)]
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert list(zip(*loaded_model.predict(texts))) == list(zip(*model.predict(texts)))


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = ½ \u0301🙂",
        make_sentence("da", 500),
        make_sentence("da", 500),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang_pred", "lang"
    ).coalesce(2)
    predictions_df = identify_languages(df, model)
    assert sorted(predictions_df.columns) == sorted(df.columns)
    assert collect_column_by_id(predictions_df, "lang_pred") == dict(
        enumerate(["und"] * 4 + ["da"] * 2)
    )
    assert collect_column_by_id(
        predictions_df.where("lang_pred = 'und'"), "score"
    ) == dict.fromkeys(range(4), 0.0)
    assert sorted(filter_by_language_confidence(df, model).collect()) == sorted(
        df.where("doc_id >= 4").collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "hello", "en")], ("en", 1.0))]
)
def test_predicts_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    assert (
        tuple(
            identify_languages(
                make_documents_df(spark, ["word"]).coalesce(1), model
            ).collect()[0]
        )[2:]
        == expected
    )
    assert (
        identify_languages(make_documents_df(spark, []).coalesce(1), model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )
