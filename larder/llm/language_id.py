"""Two-stage language identification: predict the language family, then the language by one-vs-one voting.

Every classifier is a linear SVM over hashed byte n-grams. Family classifiers are trained one-vs-rest. A pairwise
classifier is trained only on its two languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.parts import (
    Batches,
    to_binary_array,
    compute_partition_count,
    from_binary_array,
    map_parts,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from larder.llm.rows import join_by_id, select_texts
from larder.llm.words import slices
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.storage.scratch import IntermediateTables, stored_steps

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
MAX_LANGUAGES = 2000

# Closely related languages, by their ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_SLICE_BYTES = 2**19
_HASH_BITS = 12
_NGRAM_BYTES = (2, 3, 4)
_NUM_FEATURES = 2**_HASH_BITS + 1

# Constant value of the last feature, whose weight acts as the SVM's bias term.
_BIAS_FEATURE = 0.1

_SVM_COST = 4.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.02

# Slope of the logistic function that maps a margin to a confidence; a margin of 1 gives 0.98.
_SHARPNESS = 4.0

BinarySplit = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and the weights of each SVM keyed by its (positive, negative) languages."""

    families: list[tuple[str, ...]]
    machines: dict[BinarySplit, np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and score (the family confidence times the lowest pairwise confidence)."""
        languages = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if not self.families:
            return languages, scores
        margins = np.zeros((len(features), len(self.families)))
        for family_id, split in enumerate(_build_family_splits(self.families)):
            margins[:, family_id] = features @ self.machines[split]
        predicted_families = margins.argmax(axis=1)
        scores = 1 / np.exp(
            _SHARPNESS / 2 * (margins - margins.max(axis=1, keepdims=True))
        ).sum(axis=1)
        for family_id in np.unique(predicted_families):
            mask = predicted_families == family_id
            languages[mask], min_margins = self._vote(
                self.families[family_id], features[mask]
            )
            scores[mask] /= 1 + np.exp(-_SHARPNESS * min_margins)
        return languages, scores

    def _vote(
        self, family: tuple[str, ...], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its minimum margin, which also breaks ties."""
        margins = np.full((len(features), len(family), len(family)), np.inf)
        for i, j in combinations(range(len(family)), 2):
            margins[:, i, j] = features @ self.machines[(family[i],), (family[j],)]
            margins[:, j, i] = -margins[:, i, j]
        min_margins = margins.min(axis=2)
        winners = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 2).argmax(axis=1)
        return (
            np.array(family, object)[winners],
            min_margins[np.arange(len(features)), winners],
        )


def fit_language_model(
    labelled: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the full texts of a seeded sample of at most `sample_per_language` rows per `lang`.

    Each SVM is fitted in its own task, on about that many rows per class. Rows without `doc_id`, `lang`
    or a letter in their text are dropped, and rows are deduplicated by `doc_id`.
    """
    spark = labelled.sparkSession
    texts = select_texts(labelled, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    with stored_steps(spark) as intermediates:
        languages, sampled_ids = _draw_sample(
            intermediates, texts, sample_per_language, seed
        )
        family_groups = _group_by_family(languages, families)
        pairwise_splits = [
            ((left,), (right,))
            for family in family_groups
            for left, right in combinations(family, 2)
        ]
        splits = _build_family_splits(family_groups) + pairwise_splits
        if not splits:
            return LanguageModel(family_groups, {})

        assignments = [
            {
                "lang": language,
                "part": split_id,
                "sign": label,
                "quota": compute_partition_count(
                    sample_per_language, len(class_languages)
                ),
            }
            for split_id, split in enumerate(splits)
            for label, class_languages in zip((1, -1), split, strict=True)
            for language in class_languages
        ]
        sample = join_by_id(texts, sampled_ids)
        examples = sample.mapInArrow(
            _build_training_examples, "lang string, rank int, features binary"
        )
        examples = examples.join(
            spark.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
        ).filter("rank <= quota")
        fit = partial(_fit_binary_classifier, seed)
        fitted = map_parts(
            examples, len(splits), fit, "part int, weights binary", "rank", "lang"
        ).collect()
    return LanguageModel(
        family_groups,
        {splits[part]: np.frombuffer(weights, np.float32) for part, weights in fitted},
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each document, based only on its full text.

    A text that is null or has no letter gets `und` with score 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. Rows without `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    # Safe to broadcast: the model's size is bounded by the family table and by MAX_LANGUAGES.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.families, model.machines)
    )
    texts = select_texts(documents).withColumn("has_letter", _has_letter())
    return texts.mapInArrow(
        partial(_predict, broadcast_model),
        "doc_id long, lang_pred string, score double",
    )


def fit_svm(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    The two classes, labelled +1 and -1, are weighted equally regardless of their row counts.
    """
    ridge_terms = (
        np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0)) / _SVM_COST
    )
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge_terms
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + ridge_terms[row] * duals[row]
            )
            step = max(-gradient / hessian_diag[row], -duals[row])
            if step:
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of each lowercased text's hashed byte n-grams.

    Non-letter ASCII characters and both ends of the text are treated as blanks.
    """
    text_bytes, lengths = from_binary_array(
        pc.utf8_lower(texts.fill_null("")), np.uint8
    )
    letters = np.where(
        (text_bytes >= 0x80) | ((text_bytes >= ord("a")) & (text_bytes <= ord("z"))),
        text_bytes,
        0,
    )
    padding = max(_NGRAM_BYTES) - 1
    letters = np.insert(letters, np.repeat(lengths_to_offsets(lengths), padding), 0)
    # View each sliding window of four bytes as one uint32.
    windows = np.ndarray(len(letters) - padding, "<u4", letters, strides=1)
    row_ids = lengths_to_run_ids(lengths + padding)

    counts = np.zeros(len(lengths) * _NUM_FEATURES, np.float32)
    for start in range(0, len(windows), _SLICE_BYTES):
        chunk = windows[start:][:_SLICE_BYTES].copy()
        row_offsets = row_ids[start:][:_SLICE_BYTES] * np.int64(_NUM_FEATURES)
        for size in _NGRAM_BYTES:
            # Multiplicative hashing, which maps the all-blank n-gram to bucket 0.
            buckets = (chunk & (256**size - 1)) * np.uint32(
                0x9E3779B1**size % 2**32
            ) >> (32 - _HASH_BITS)
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(-1, _NUM_FEATURES)
    counts[:, 0] = 0
    features = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    features[:, -1] = _BIAS_FEATURE
    return features


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _draw_sample(
    intermediates: IntermediateTables, texts: DataFrame, sample_size: int, seed: int
) -> tuple[list[str], DataFrame]:
    """Return the languages, and the `doc_id` and `rank` of the documents with the lowest seeded hashes per language."""
    hashed = intermediates.store(
        texts.select("doc_id", "lang", F.xxhash64(F.lit(seed), "doc_id").alias("lot"))
    )
    counts = intermediates.store(hashed.groupBy("lang").count())
    languages = sorted(row.lang for row in counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Prefilter by hash so that few rows are ranked, however many documents a language has.
    is_candidate = F.col("lot") / 2.0**64 + 0.5 <= (2 * sample_size + 100) / F.col(
        "count"
    )
    candidates = lookup(hashed, counts, ["lang"], "inner").filter(is_candidate)
    return languages, intermediates.store(
        top_n_per_group(candidates, ["lang"], ["lot"], sample_size, "rank").select(
            "doc_id", "rank"
        )
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_by_language = {
        code: tuple(codes) for codes in families.values() for code in codes
    }
    grouped = {}
    for language in languages:
        grouped.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    return [tuple(family) for family in grouped.values()]


def _build_family_splits(families: list[tuple[str, ...]]) -> list[BinarySplit]:
    languages = [language for family in families for language in family]
    splits = [
        (family, tuple(other for other in languages if other not in family))
        for family in families
    ]
    return splits if len(families) > 1 else []


def _iter_small_slices(batches: Batches) -> Batches:
    """Slice batches to bound memory use, given that even a short text expands to a full feature vector."""
    return slices(batches, _SLICE_BYTES, bytes_per_row=2**10)


def _build_training_examples(batches: Batches) -> Batches:
    for batch in _iter_small_slices(batches):
        features = to_binary_array(
            extract_text_features(batch["text"]).ravel(),
            np.full(batch.num_rows, _NUM_FEATURES),
        )
        yield batch.select(["lang", "rank"]).append_column("features", features)


def _fit_binary_classifier(seed: int, part: int, batches: Batches) -> Batches:
    examples = pa.Table.from_batches(batches)
    features = from_binary_array(examples["features"], np.float32)[0].reshape(
        -1, _NUM_FEATURES
    )
    weights = fit_svm(features, examples["sign"].to_numpy(), seed)
    yield pa.record_batch(
        {"part": pa.array([part], pa.int32()), "weights": [weights.tobytes()]}
    )


def _predict(shared: Broadcast, batches: Batches) -> Batches:
    model = LanguageModel(*shared.value)
    for documents in _iter_small_slices(batches):
        languages, scores = model.predict(extract_text_features(documents["text"]))
        has_letter = documents["has_letter"].to_numpy(zero_copy_only=False)
        languages = pa.array(np.where(has_letter, languages, UNDETERMINED), pa.string())
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "lang_pred": languages,
                "score": scores * has_letter,
            }
        )
