"""Quality filtering by importance resampling (Xie et al., NeurIPS 2023).

Two generative bag-of-n-grams models with hashed features are fitted, one on the target text and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents, without replacement, in proportion to their weights.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.parts import Batches, lengths_to_offsets, sum_runs
from larder.llm.rows import select_texts
from larder.llm.words import Words, hash_strings, mix_bits, slices
from larder.operators.ordering import with_preceding_sums
from larder.storage.scratch import stored_steps

NUM_BUCKETS = 2**14
MAX_LABELS = 100_000

# A word shape is a bitmask of the patterns the word matches: uppercase letter, lowercase letter, digit,
# trailing punctuation, any other symbol, and two consecutive non-alphanumeric characters.
_SHAPE_PATTERNS = (
    r"\p{Lu}",
    r"\p{Ll}",
    r"\p{N}",
    r"[.,;:?!]$",
    r"[^\p{L}\p{M}\p{N}.,;:?!]",
    r"[^\p{L}\p{M}\p{N}]{2}",
)

# One extra bit flags a word that repeats the previous word.
_NUM_SHAPES = 2 ** (len(_SHAPE_PATTERNS) + 1)

# Per-bucket pseudocounts that smooth the target model towards the raw model. Word counts are bursty,
# so they need a stronger prior than shapes to generalize beyond the labelled documents.
_WORD_PRIOR = 100.0
_SHAPE_PRIOR = 5.0

_SCORES_SCHEMA = "doc_id long, n_words long, log_weight double"


def importance_resample(
    documents: DataFrame,
    labels: DataFrame,
    keep_fraction: float | None = None,
    buckets: int = NUM_BUCKETS,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Score and sample documents, returning `doc_id`, `n_words`, `log_weight`, a 1-based `rank` and a `kept` flag.

    The target model is fitted on the documents with quality 1 in a seeded sample of at most `max_labels` rows of
    `labels` (doc_id, quality). The raw model is fitted on the full corpus. Both hash unigrams and bigrams into
    `buckets` buckets and count word shape bigrams, which distinguish prose from lists, all caps and repeated words.

    `keep_fraction` is the fraction of documents with words to keep. It defaults to the fraction of labelled input
    documents with quality 1, or to 1 if none are labelled. Texts that are null or have no words get a null rank and
    are never kept. Rows with a null `doc_id` and labels with a null quality are dropped, duplicate `doc_id` values
    count once, and other columns are ignored. Ties go to the smaller doc_id. Texts are never truncated, and results
    are deterministic.
    """
    if keep_fraction is not None and not 0 <= keep_fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {keep_fraction}")
    texts = select_texts(documents)
    with stored_steps(documents.sparkSession) as steps:
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(F.min(F.col("quality").cast("int") == 1).alias("is_good"))
            .dropna()
        )
        doc_labels = steps.store(doc_labels.join(texts, "doc_id", "left_semi"))
        if keep_fraction is None:
            keep_fraction = doc_labels.agg(
                F.coalesce(F.avg(F.col("is_good").cast("int")), F.lit(1.0))
            ).first()[0]
        sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_labels
        )
        log_ratios = _fit_log_ratios(
            texts.join(F.broadcast(sample), "doc_id", "left"), buckets
        )

        scores = steps.store(
            texts.mapInArrow(
                partial(_score_documents, buckets, log_ratios), _SCORES_SCHEMA
            )
        )
        eligible_count = scores.filter("n_words > 0").count()
        return gumbel_top_k(scores, round(keep_fraction * eligible_count), seed)


def gumbel_top_k(scores: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `rank` and `kept` to rows of (doc_id, n_words, log_weight). The noise depends only on seed and doc_id."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), F.lit(seed), "doc_id"), 12)
        + 0.5
    ) / 2**52
    has_words = F.col("n_words") > 0
    perturbed = scores.withColumn(
        "key", F.when(has_words, F.col("log_weight") - F.log(-F.log(uniform)))
    )
    ranked = with_preceding_sums(
        perturbed, [F.desc_nulls_last("key"), "doc_id"], {"ahead": F.lit(1)}
    )
    rank = F.when(has_words, F.col("ahead") + 1)
    is_kept = has_words & (F.col("ahead") < k)
    return ranked.select(
        "doc_id", "n_words", "log_weight", rank.alias("rank"), is_kept.alias("kept")
    )


def _hash_features(words: Words, buckets: int) -> list[np.ndarray]:
    """Return each word's unigram, bigram and shape bigram bucket. Bigrams pair a word with the previous word."""
    is_first = np.zeros(len(words.codes), bool)
    is_first[lengths_to_offsets(words.per_text)[:-1][words.per_text > 0]] = True

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first, 0, np.roll(values, 1))

    matches = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _SHAPE_PATTERNS
    )
    shapes = sum(
        mask.cast(pa.int32()).to_numpy() << bit
        for bit, mask in enumerate(matches, start=1)
    )
    hashes = hash_strings(words.vocabulary)[words.codes]
    shapes = shapes[words.codes] + (hashes == lag(hashes))
    bigram_hashes = mix_bits(lag(hashes) * np.uint64(3) + hashes)
    ngram_buckets = [
        (values % buckets).astype(np.int32) for values in (hashes, bigram_hashes)
    ]
    return [*ngram_buckets, buckets + lag(shapes) * _NUM_SHAPES + shapes]


def _count_features(buckets: int, batches: Batches) -> Batches:
    raw, target = np.zeros((2, buckets + _NUM_SHAPES**2), np.int64)
    for documents in slices(batches):
        words = Words.of(documents["text"])
        is_target = np.repeat(
            documents["is_good"].fill_null(False).to_numpy(zero_copy_only=False),
            words.per_text,
        )
        for feature in _hash_features(words, buckets):
            raw += np.bincount(feature, minlength=len(raw))
            target += np.bincount(feature[is_target], minlength=len(raw))
    bucket_ids = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": bucket_ids, "raw": raw[bucket_ids], "target": target[bucket_ids]}
    )


def _fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Return the smoothed log ratio of target probability to raw probability for each bucket."""
    counts = texts.mapInArrow(
        partial(_count_features, buckets), "bucket long, raw long, target long"
    )
    totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    bucket_ids, raw, target = (column.to_numpy() for column in totals.columns)
    log_ratios = np.zeros(buckets + _NUM_SHAPES**2)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    prior = np.where(bucket_ids < buckets, _WORD_PRIOR, _SHAPE_PRIOR)
    log_ratios[bucket_ids] = np.log((target + prior) / (expected + prior))
    return log_ratios


def _score_documents(buckets: int, log_ratios: np.ndarray, batches: Batches) -> Batches:
    for documents in slices(batches):
        words = Words.of(documents["text"])
        word_scores = sum(
            log_ratios[feature] for feature in _hash_features(words, buckets)
        )
        log_weights = sum_runs(word_scores, words.per_text, np.float64)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_words": words.per_text,
                "log_weight": log_weights,
            }
        )
