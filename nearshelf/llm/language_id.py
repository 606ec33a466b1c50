"""Two-stage language identification: predict the language family, then the language within it.

Each stage is a one-vs-one classifier of linear support vector machines (SVMs) over hashed character
n-grams. An SVM that only separates two closely related languages can focus on the few features that
distinguish them, and the second stage only evaluates the SVMs of the predicted family.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline_outer,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from nearshelf.functions.matrices import unit_rows
from nearshelf.llm.batches import (
    SMALL_CHUNK_BYTES,
    CharacterPropertyCache,
    to_code_points,
    lengths_to_offsets,
    broadcast_per_worker,
    iter_text_chunks,
    sanitize_text,
)
from nearshelf.llm.relational import deterministic_rand, sampling_rate
from nearshelf.session import get_task_count
from nearshelf.sources.storage import checkpoint_with_stats

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Bantu": "rw sn sw xh zu",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

BUCKET_BITS = 16
MAX_MODEL_BYTES = 1 << 29

_MAX_NGRAM_LENGTH = 3
_SVM_PENALTY = 10.0
_EPOCHS = 12
# Slope of the sigmoid that maps a margin to a confidence; a margin of 1 maps to 0.98.
_CONFIDENCE_SLOPE = 4.0
_MODEL_SCHEMA = "family string, labels array<string>, weights array<binary>, bits int"
# SVM weights are stored sparsely, as (bucket, value) pairs for the non-zero buckets.
_WEIGHT_DTYPE = np.dtype([("bucket", "<u4"), ("value", "<f4")])


def _encode_character(character: str) -> int:
    """Encode a letter or mark as twice its lowercase code point, plus 1 for a letter. Anything else is 0."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse matrix with ``width`` columns and one row per text; ``sizes`` holds each row's entry count."""

    width: int
    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def select(self, row_mask: np.ndarray) -> _SparseFeatures:
        entry_mask = np.repeat(row_mask, self.sizes)
        return _SparseFeatures(
            self.width,
            self.sizes[row_mask],
            self.buckets[entry_mask],
            self.values[entry_mask],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        dense = np.zeros(self.width, np.float32)
        dense[weights["bucket"]] = weights["value"]
        return np.add.reduceat(
            self.values * dense.take(self.buckets), lengths_to_offsets(self.sizes)[:-1]
        )


class _NgramHasher:
    """Encodes a full text as a unit vector: the square roots of its hashed n-grams' relative frequencies."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self._symbols = CharacterPropertyCache(_encode_character, np.int32)

    def describe(self, texts: list[str]) -> tuple[_SparseFeatures, np.ndarray]:
        """Return the feature matrix and a mask of the texts that contain a letter."""
        padding = " " * (_MAX_NGRAM_LENGTH - 1)
        offsets = lengths_to_offsets(len(padding) + len(text) for text in texts)
        symbols = self._symbols.of(to_code_points(padding.join(["", *texts, ""]))).view(
            np.uint32
        )
        has_letter = np.bitwise_or.reduceat(symbols, offsets[:-1]) & 1 == 1

        row_keys = (
            np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) << self.bits))
            << self.bits
        )
        key_prefixes = np.repeat(row_keys[:-1], np.diff(offsets))
        ngram_hashes = np.uint32(1)
        keys = []
        for i in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = (
                (ngram_hashes ^ (ngram_hashes >> 15))
                + symbols[i : i + len(key_prefixes)]
            ) * np.uint32(0x9E3779B1)
            keys.append(key_prefixes | ngram_hashes >> (32 - self.bits))
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        sizes = np.diff(np.searchsorted(unique_keys, row_keys))
        frequencies = counts / np.repeat(_MAX_NGRAM_LENGTH * np.diff(offsets), sizes)
        width = 1 << self.bits
        return (
            _SparseFeatures(
                width,
                sizes,
                (unique_keys & (width - 1)).astype(np.int32),
                np.sqrt(frequencies),
            ),
            has_letter,
        )


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One SVM per pair of ``labels``, in ``combinations`` order. A positive margin favours the first label."""

    labels: tuple[str, ...]
    weights: list[np.ndarray]

    def decide(self, features: _SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted label index and a confidence based on that label's smallest margin."""
        votes = np.zeros((len(self.labels), len(features.sizes)))
        min_margins = np.full_like(votes, np.inf)
        for pair, weights in zip(
            combinations(range(len(self.labels)), 2), self.weights
        ):
            margin = features.dot(weights)
            for label, label_margin in zip(pair, (margin, -margin)):
                votes[label] += label_margin > 0
                min_margins[label] = np.minimum(min_margins[label], label_margin)
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * min_margins)) / 2
        label_indices = (votes + confidence / 2).argmax(axis=0)
        return label_indices, confidence[label_indices, np.arange(len(label_indices))]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with one family classifier, plus a language classifier per family."""

    hasher: _NgramHasher
    families: _OneVsOneClassifier
    languages: dict[str, _OneVsOneClassifier]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return predicted, scores
        features, has_letter = self.hasher.describe(texts)
        families, family_scores = self.families.decide(features)
        for family in np.unique(families[has_letter]):
            in_family = has_letter & (families == family)
            classifier = self.languages[self.families.labels[family]]
            label_indices, confidence = classifier.decide(features.select(in_family))
            predicted[in_family] = np.array(classifier.labels, object)[label_indices]
            scores[in_family] = family_scores[in_family] * confidence
        return predicted, scores

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per classifier. The family classifier has a null ``family``."""
        rows = [
            (
                family,
                classifier.labels,
                [weights.tobytes() for weights in classifier.weights],
                self.hasher.bits,
            )
            for family, classifier in {None: self.families, **self.languages}.items()
        ]
        spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model, for use on unlabelled corpora."""
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        classifiers = {
            row.family: _OneVsOneClassifier(
                tuple(row.labels),
                [np.frombuffer(weights, _WEIGHT_DTYPE) for weights in row.weights],
            )
            for row in rows
        }
        return cls(_NgramHasher(rows[0].bits), classifiers.pop(None), classifiers)


def _fit_svm(examples: pa.Table, bits: int) -> pa.Table:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("side", "ascending")])
    rows = [
        (buckets.values.to_numpy().astype(np.intp), sign * values.values.to_numpy())
        for buckets, values, sign in zip(
            examples["buckets"], examples["values"], examples["side"].to_pylist()
        )
    ]
    weights = np.zeros(1 << bits)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)).tolist():
            buckets, values = rows[i]
            dual = min(max(duals[i] + 1 - weights[buckets] @ values, 0.0), _SVM_PENALTY)
            if dual != duals[i]:
                weights[buckets] += (dual - duals[i]) * values
                duals[i] = dual
    nonzero_buckets = np.flatnonzero(weights)
    sparse_weights = np.rec.fromarrays(
        [nonzero_buckets, weights[nonzero_buckets]], _WEIGHT_DTYPE
    )
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [sparse_weights.tobytes()]}
    )


def _sample_training_examples(
    labelled_df: DataFrame,
    counts: dict[str, int],
    sample_size: int,
    hasher: _NgramHasher,
) -> DataFrame:
    """Sample and featurize up to ``sample_size`` texts per language; ``place`` is the row number per language."""

    @arrow_udf("struct<buckets: array<int>, values: array<double>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, SMALL_CHUNK_BYTES):
            features, _ = hasher.describe(texts)
            offsets = lengths_to_offsets(features.sizes)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (features.buckets, features.values)
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["buckets", "values"])

    rates = map_from_arrays(
        lit(list(counts)),
        lit([sampling_rate(sample_size, count) for count in counts.values()]),
    )
    return (
        labelled_df.where(col("draw") < rates[col("lang")])
        .distinct()
        .select("lang", "draw", inline_outer(array(extract_features("text"))))
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= sample_size)
    )


def _fit_pairwise_svms(
    examples_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    class_size: int,
    bits: int,
    model_bytes: int,
) -> list[np.ndarray]:
    """Fit one SVM per pair of language groups, each within one task on about ``class_size`` texts per class."""
    assignments = [
        (language, svm_id, sign, math.ceil(class_size / len(group)))
        for svm_id, class_pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), class_pair)
        for language in group
    ]
    spark = examples_df.sparkSession
    assignments_df = spark.createDataFrame(
        assignments, "lang string, machine int, side int, quota int"
    )
    fitted_df = (
        examples_df.join(broadcast(assignments_df), "lang")
        .where("place <= quota")
        .repartition(min(4 * len(class_pairs), get_task_count(spark)), "machine")
        .groupBy("machine")
        .applyInArrow(
            lambda table: _fit_svm(table, bits), "machine int, weights binary"
        )
    )
    svms = checkpoint_with_stats(fitted_df)
    if svms.size_bytes > model_bytes:
        raise ValueError(
            f"the model takes {svms.size_bytes} bytes; raise model_bytes or lower bucket_bits"
        )
    weights = dict(svms.rows.collect())
    return [
        np.frombuffer(weights.get(svm_id, b""), _WEIGHT_DTYPE)
        for svm_id in range(len(class_pairs))
    ]


def _cluster_language_families(
    groups: dict[str, list[str]], examples_df: DataFrame, bits: int
) -> dict[str, list[str]]:
    """Cluster n label groups into about sqrt(n) families, to keep the number of SVMs low.

    Uses average linkage on the cosine similarity of n-gram profiles. A merged cluster keeps the earlier name.
    """
    names = list(groups)
    clusters = {group_id: [group_id] for group_id in range(len(groups))}
    if len(names) <= 2:
        return groups
    labels, group_ids = zip(
        *(
            (label, group_id)
            for group_id, name in enumerate(names)
            for label in groups[name]
        )
    )
    grouped_df = examples_df.withColumn(
        "number", map_from_arrays(lit(list(labels)), lit(list(group_ids)))[col("lang")]
    )
    entries_df = grouped_df.where("number IS NOT NULL").selectExpr(
        "number", "inline(arrays_zip(buckets, values))"
    )
    group_id, bucket, total = (
        entries_df.groupBy("number", "buckets").sum("values").toArrow().columns
    )
    profiles = np.zeros((len(names), 1 << bits))
    profiles[group_id.to_numpy(), bucket.to_numpy()] = total.to_numpy()
    similarity = unit_rows(profiles) @ unit_rows(profiles).T

    np.fill_diagonal(similarity, -np.inf)
    while len(clusters) > math.ceil(math.sqrt(len(names))):
        first, second = sorted(np.unravel_index(similarity.argmax(), similarity.shape))
        merged = np.average(
            similarity[[first, second]],
            axis=0,
            weights=[len(clusters[first]), len(clusters[second])],
        )
        (
            similarity[first],
            similarity[:, first],
            similarity[second],
            similarity[:, second],
        ) = (merged, merged, -np.inf, -np.inf)
        clusters[first] += clusters.pop(second)
    return {
        names[first]: sorted(label for n in members for label in groups[names[n]])
        for first, members in clusters.items()
    }


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 2000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    bucket_bits: int = BUCKET_BITS,
    model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``examples_per_language`` documents per language.

    ``doc_id`` is only used for sampling. Rows with a null ``lang`` or no letters are ignored, and
    duplicate rows count once. ``families`` maps each family to its language codes; a label such as
    ``pt-BR`` is matched on its primary subtag. Unlisted labels, such as ``deu_Latn``, are clustered
    into families by n-gram similarity.

    N-grams are hashed into ``2 ** bucket_bits`` buckets, regardless of the number of labels. The model
    size is checked before collecting it to the driver; exceeding ``model_bytes`` raises ``ValueError``.
    """
    labelled_df = documents.select(
        col("lang").cast("string"),
        sanitize_text("text").alias("text"),
        deterministic_rand("doc_id", "text").alias("draw"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labels = checkpoint_with_stats(labelled_df.groupBy("lang").count())
    if not labels.broadcastable:
        raise ValueError(
            f"lang has {labels.count} values, which is too many to be languages"
        )
    counts = dict(sorted(labels.rows.collect()))
    hasher = _NgramHasher(bucket_bits)
    examples_df = (
        _sample_training_examples(labelled_df, counts, examples_per_language, hasher)
        if len(counts) > 1
        else None
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    listed = defaultdict(list)
    unlisted = defaultdict(list)
    for language in counts:
        code = re.split("[-_]", language.lower())[0]
        (
            listed[family_by_code[code]] if code in family_by_code else unlisted[code]
        ).append(language)
    groups = listed | _cluster_language_families(unlisted, examples_df, bucket_bits)
    class_pairs = [*combinations(groups.values(), 2)]
    class_pairs += [
        ([first], [second])
        for group in groups.values()
        for first, second in combinations(group, 2)
    ]

    svm_weights = (
        _fit_pairwise_svms(
            examples_df, class_pairs, examples_per_language, bucket_bits, model_bytes
        )
        if class_pairs
        else []
    )
    weights_iter = iter(svm_weights)

    def build_next_classifier(labels: list[str]) -> _OneVsOneClassifier:
        return _OneVsOneClassifier(
            tuple(labels), [next(weights_iter) for _ in combinations(labels, 2)]
        )

    family_classifier = build_next_classifier(list(groups))
    return LanguageModel(
        hasher,
        family_classifier,
        {family: build_next_classifier(group) for family, group in groups.items()},
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, computed map-side from each row's full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model had no
    training data. Ties go to the label that sorts first. Duplicate rows are preserved, and empty
    input gives empty output. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    get_model = broadcast_per_worker(df.sparkSession, model)

    # Feeding the UDF to a generator evaluates it once; otherwise Spark would re-evaluate it for a downstream filter.
    @arrow_udf("array<struct<lang_pred: string, score: double>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, SMALL_CHUNK_BYTES):
            predictions = pa.StructArray.from_arrays(
                get_model().predict(texts), ["lang_pred", "score"]
            )
            yield pa.ListArray.from_arrays(np.arange(len(texts) + 1), predictions)

    passthrough_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in df.drop("lang_pred", "score").columns
    ]
    return df.select(
        *passthrough_columns, inline_outer(predict(sanitize_text(text_column)))
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that have no letters or whose predicted language scores below ``min_score``.

    All input columns are preserved, whatever their names, as are duplicate rows. Empty input gives empty output.
    """
    scored_df = identify_languages(
        documents.select(struct("*").alias("document"), "text"), model
    )
    return scored_df.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("document.*")
