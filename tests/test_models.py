"""Tests for trained models and re-ranking, checked against NumPy reference implementations."""

import numpy as np
import pytest

from nearshelf.functions.text import TableModel
from nearshelf.jobs import products as jobs
from nearshelf.jobs.embeddings import train_text_embedder
from nearshelf.operators import categories
from nearshelf.operators.text_embedder import load_latest_model
from nearshelf.plans import products, search
from nearshelf.sources.tables import PRODUCTS
from tests.support import (
    assert_same_rows,
    load_catalog_vectors,
    make_df,
    load_query_vectors,
    rank_by_similarity,
    collect_dicts,
    collect_sorted_tuples,
    normalize_rows,
    write_rows,
)


def collect_arrays_by_row_id(df, catalog):
    rows = sorted(collect_dicts(df), key=lambda row: row["row_id"])
    assert [row["row_id"] for row in rows] == catalog.ids
    return {name: np.array([row[name] for row in rows]) for name in df.columns}


def assert_duplicates_match(catalog, values):
    value_by_vector = {}
    for unit_vector, value in zip(catalog.units, values):
        assert np.array_equal(
            value_by_vector.setdefault(unit_vector.tobytes(), value), value
        )


def test_product_quantization_assigns_nearest_codewords_and_retains_most_variance(
    spark, data_dir, tmp_path
):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    outputs = jobs.train_vector_codebooks(spark, PRODUCTS.path(data_dir), str(tmp_path))
    result = collect_arrays_by_row_id(outputs["codes"], catalog)
    codewords = [
        row.codeword
        for row in outputs["codebooks"].orderBy("position", "code").collect()
    ]
    codebooks = np.reshape(codewords, (48, -1, 8))
    assert codebooks.shape[1] <= 256
    squared_errors = within_cluster_sse = 0
    for position, codebook in enumerate(codebooks):
        subvectors, codes = (
            catalog.units[:, 8 * position : 8 * position + 8],
            result["codes"][:, position],
        )
        distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        assert np.allclose(
            distances[np.arange(len(codes)), codes],
            distances.min(axis=1),
            rtol=0,
            atol=1e-15,
        )
        squared_errors += distances.min(axis=1)
        within_cluster_sse += sum(
            subvectors[codes == code].var(axis=0).sum() * (codes == code).sum()
            for code in set(codes)
        )
    assert np.allclose(result["squared_error"], squared_errors)
    assert within_cluster_sse <= 0.4 * catalog.units.var(axis=0).sum() * len(
        catalog.ids
    )
    assert_duplicates_match(catalog, result["codes"])


def test_pca_projection_maximizes_explained_variance(spark, data_dir, tmp_path):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    outputs = jobs.reduce_embeddings(spark, PRODUCTS.path(data_dir), str(tmp_path))
    result = collect_arrays_by_row_id(outputs["reduced"], catalog)
    model = outputs["projection"].first()
    centred = catalog.units - catalog.units.mean(axis=0)
    components = np.array(model.directions)
    assert np.allclose(model["mean"], catalog.units.mean(axis=0))
    assert np.allclose(components @ components.T, np.eye(48))
    assert np.allclose(result["reduced"], centred @ components.T)
    assert np.allclose(
        (result["reduced"] ** 2).sum(axis=1) + result["residual"],
        (centred**2).sum(axis=1),
    )
    assert (result["reduced"] ** 2).sum() == pytest.approx(
        (np.linalg.svdvals(centred)[:48] ** 2).sum()
    )
    assert_duplicates_match(catalog, result["reduced"])


def test_category_model_is_fitted_on_training_rows_only(spark, data_dir, tmp_path):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    outputs = jobs.predict_category(spark, PRODUCTS.path(data_dir), str(tmp_path))
    result = collect_arrays_by_row_id(outputs["predictions"], catalog)
    labels = np.array(
        [
            (category or "").strip(" ").lower() or None
            for category in catalog.column("category")
        ]
    )
    held_out = np.array(
        [
            label is not None and row_id % 5 == 0
            for label, row_id in zip(labels, catalog.ids)
        ]
    )
    classes = np.array(sorted(set(labels[~held_out]) - {None}), object)
    centroids = normalize_rows(
        np.array(
            [
                catalog.units[~held_out & (labels == label)].mean(axis=0)
                for label in classes
            ]
        )
    )
    predicted = classes[catalog.similarities(centroids).argmax(axis=0)]
    assert (result["label"] == labels).all() and (result["held_out"] == held_out).all()
    assert (result["predicted"] == predicted).all()
    assert outputs["summary"].first().accuracy == pytest.approx(
        (predicted == labels)[held_out].mean()
    )


def test_predictions_are_null_without_training_labels(spark):
    rows = [
        {"row_id": 5, "category": "tea", "embedding": [1.0, 0.0]},
        {"row_id": 6, "category": " ", "embedding": [0.0, 1.0]},
    ]
    labelled = categories.build_labelled_vectors(make_df(spark, PRODUCTS, rows), dim=2)
    predictions = categories.predict_categories(
        labelled, categories.train_category_model(labelled), dim=2
    )
    expected = [(5, "tea", True, None), (6, None, False, None)]
    assert (
        collect_sorted_tuples(predictions, "row_id", "label", "held_out", "predicted")
        == expected
    )


def average_word_vectors(row_ids, names, unit_vectors):
    names, vectors_by_word = [
        set((name or "").lower().split(" ")) - {""} for name in names
    ], {}
    for row_id, words, unit_vector in zip(row_ids, names, unit_vectors):
        for word in words if row_id % 5 else ():
            vectors_by_word.setdefault(word, []).append(unit_vector)
    smoothed_means = {
        word: sum(vectors) / (len(vectors) + 5)
        for word, vectors in vectors_by_word.items()
    }
    return normalize_rows(
        np.array(
            [
                sum(
                    (smoothed_means.get(word, 0) for word in words), 0 * unit_vectors[0]
                )
                for words in names
            ]
        )
    )


def test_text_model_matches_averaged_word_vectors_on_held_out_names(spark, data_dir):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    result = collect_arrays_by_row_id(
        search.train_text_embedder(spark, data_dir), catalog
    )
    expected = average_word_vectors(catalog.ids, catalog.column("name"), catalog.units)
    assert result["held_out"].tolist() == [row_id % 5 == 0 for row_id in catalog.ids]
    assert np.allclose(result["name_vec"], expected, rtol=0, atol=1e-6)
    assert np.allclose(
        result["similarity"],
        (result["name_vec"] * catalog.units).sum(axis=1),
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "lowered",
    [{}, {"broadcast_bytes": 100_000, "task_rows": 5000}],
    ids=["shared", "joined"],
)
def test_large_vocabulary_has_no_word_vector_collisions(
    spark, limits, tmp_path, lowered
):
    rng = np.random.default_rng(0)
    word_vectors = rng.standard_normal((30_000, 32))
    word_ids = rng.permutation(120_000).reshape(-1, 3) % 30_000
    names = [
        " ".join(["The", *(f"Wörd{word}" for word in words)]) for words in word_ids
    ]
    names[:5] = ["unheard", None, "", names[5].upper(), f"  {names[5]} "]
    unit_vectors = normalize_rows(word_vectors[word_ids].sum(axis=1))
    rows = [
        {"row_id": n, "name": name, "embedding": vector}
        for n, (name, vector) in enumerate(zip(names, unit_vectors.tolist()))
    ]
    with limits(**lowered):
        outputs = train_text_embedder(
            spark, write_rows(tmp_path, PRODUCTS, rows), f"{tmp_path}/model", dim=32
        )
        model = load_latest_model(spark, f"{tmp_path}/model")
    actual = np.array(
        outputs["names"].toArrow().sort_by("row_id")["name_vec"].to_pylist()
    )
    assert np.allclose(
        actual,
        average_word_vectors(range(len(names)), names, unit_vectors),
        rtol=0,
        atol=1e-6,
    )
    assert actual[3].tolist() == actual[4].tolist() == actual[5].tolist()
    assert (
        isinstance(model, TableModel) == bool(lowered)
        and model.model_name == outputs["summary"].first().model
    )


def test_diversify_recommendations(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    expected = []
    is_eligible = catalog.column("price", float) > 20
    for query_id, similarities in zip(
        queries.ids, catalog.similarities(queries.units).tolist()
    ):
        redundancy = {
            position: None
            for position in sorted(rank_by_similarity(np.array(similarities))[:20])
            if is_eligible[position]
        }
        for rank in range(1, min(10, len(redundancy)) + 1):
            selected = max(
                redundancy,
                key=lambda position: similarities[position]
                - (redundancy[position] or 0) / 2,
            )
            row = (
                query_id,
                rank,
                catalog.ids[selected],
                similarities[selected],
                redundancy.pop(selected),
            )
            expected.append(
                dict(
                    zip(("query_id", "rank", "row_id", "similarity", "redundancy"), row)
                )
            )
            for position, current_max in redundancy.items():
                pair_similarity = round(
                    float(catalog.units[position] @ catalog.units[selected]), 9
                )
                redundancy[position] = (
                    pair_similarity
                    if current_max is None
                    else max(current_max, pair_similarity)
                )
    assert_same_rows(
        collect_dicts(search.diversify_recommendations(spark, data_dir)), expected
    )


def test_refine_queries(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    initial_nearest = nearest = rank_by_similarity(catalog.similarities(queries.units))[
        :, :10
    ]
    for _ in range(3):
        similarities = catalog.similarities(
            normalize_rows(queries.units + catalog.units[nearest].mean(axis=1))
        )
        nearest = rank_by_similarity(similarities)[:, :10]
    expected = [
        {
            "query_id": query_id,
            "rank": rank,
            "row_id": catalog.ids[position],
            "similarity": float(similarities[query_idx, position]),
            "is_new": position not in initial_nearest[query_idx],
        }
        for query_idx, query_id in enumerate(queries.ids)
        for rank, position in enumerate(nearest[query_idx], 1)
    ]
    assert_same_rows(collect_dicts(search.refine_queries(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "query",
    [
        products.train_vector_codebooks,
        products.reduce_embeddings,
        products.predict_category,
        search.train_text_embedder,
        search.embed_with_model,
        search.diversify_recommendations,
        search.refine_queries,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
