"""Language identification with a nearest-centroid classifier.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Each language is
clustered into several centroids, since one mean may not represent all its scripts, registers or text
lengths. The centroid with the highest cosine similarity determines the language, subject to a
distance threshold.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from billweave.llm.batches import (
    Batches,
    decode,
    list_column,
    map_batches,
    sum_vectors,
    iter_text_slices,
)
from billweave.llm.corpus import document_id, repartition_if_small, text_or_empty

UNDETERMINED = "und"
FEATURES = 1 << 15
# Limits the size of the collected and broadcast model, at 128 KB per centroid.
MAX_CENTROIDS = 1024

# Odd multipliers for hashing character unigrams, bigrams and trigrams.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_WINDOW_CHARACTERS = 1 << 20
_MAX_ITERATIONS = 20
_BINS_PER_DOUBLING = 8
_VECTORS_SCHEMA = (
    "lang string, draw bigint, features array<bigint>, weights array<float>"
)
_CENTROIDS_SCHEMA = "lang string, number bigint, centroid array<float>, radius double"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and a ``centroids`` matrix with one column per entry in ``languages``.

    A text is rejected if its cosine distance to the nearest centroid exceeds that centroid's entry in ``radii``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.25,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Each language is clustered with spherical
    k-means on at most ``sample_per_language`` distinct texts sampled by hash, so duplicates add no
    weight and the model is independent of row order. The rejection threshold is ``1 - tolerance`` times
    the sample's 1st-percentile cosine similarity. Empty input produces a model with no languages.
    """
    labelled_df = repartition_if_small(
        docs.select(col("lang").cast("string"), text_or_empty())
    )
    labelled_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    frequencies = sum_vectors(labelled_df, _document_frequencies, FEATURES)
    idf = (1 + np.log((1 + frequencies[0]) / (1 + frequencies))).astype(np.float32)

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        return _cluster(vectors.sort_by("draw"), centroids_per_language, tolerance)

    sample_df = _sample_per_language(
        labelled_df, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    vectors_df = map_batches(sample_df, _vectorise, _VECTORS_SCHEMA, idf=idf)
    centroid_table = (
        vectors_df.groupBy("lang")
        .applyInArrow(fit_centroids, _CENTROIDS_SCHEMA)
        .toArrow()
    )
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURES)
    )
    return LanguageModel(
        idf,
        centroid_table["lang"].to_pylist(),
        np.ascontiguousarray(centroids.T),
        centroid_table["radius"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, breaking ties alphabetically.

    Returns ``doc_id``, ``nearest_lang``, ``score`` (cosine similarity), ``rejected`` (whether the distance
    exceeds the threshold) and ``lang`` (``und`` if rejected). If a text has no letters or the model has
    no languages, the row is rejected with ``und`` as its nearest language and a score of 0.
    """
    schema = "doc_id bigint, nearest_lang string, score double, rejected boolean"
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = map_batches(
        repartition_if_small(docs.select(document_id(), text_or_empty())),
        _classify,
        schema,
        shared=broadcast_model,
    )
    return scored_df.withColumn(
        "lang", when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
    )


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return a text's feature indices and L2-normalised TF-IDF weights, using sublinear term frequency."""
    counts = _ngram_counts(text)
    features = np.flatnonzero(counts != 0)
    weights = (1 + np.log(counts[features].astype(np.float32))) * idf[features]
    return features, weights / max(np.sqrt(weights @ weights), np.float32(1))


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps the rest to 0 (word boundary)."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )


def _ngram_counts(text: str) -> np.ndarray:
    """Count hashed n-gram features. N-grams containing only word boundaries hash to feature 0, which is ignored."""
    overlap = len(_HASH_MULTIPLIERS) - 1
    text = " " * overlap + text + " " * overlap
    counts = None
    for start in range(0, len(text) - overlap, _WINDOW_CHARACTERS):
        window = text[start : start + _WINDOW_CHARACTERS + overlap]
        codes = _letter_codes().take(np.frombuffer(window.encode("utf-32-le"), "<u4"))
        size = len(codes) - overlap
        hashes = np.empty((len(_HASH_MULTIPLIERS), size), np.uint32)
        prefix_hashes = np.uint32(0)
        for order, multiplier in enumerate(_HASH_MULTIPLIERS):
            prefix_hashes = np.multiply(
                prefix_hashes + codes[order : order + size],
                multiplier,
                out=hashes[order],
            )
        window_counts = np.bincount(
            hashes.ravel() >> (33 - FEATURES.bit_length()), minlength=FEATURES
        )
        counts = window_counts if counts is None else counts + window_counts
    counts[0] = 0
    return counts


def _document_frequencies(batches: Batches) -> Iterator[np.ndarray]:
    """Yield document frequencies for each slice of texts. Index 0 holds the document count."""
    for _, texts in iter_text_slices(batches):
        frequencies = np.zeros(FEATURES, np.int64)
        for text in texts:
            frequencies[np.flatnonzero(_ngram_counts(decode(text)) != 0)] += 1
        frequencies[0] = len(texts)
        yield frequencies


def _sample_per_language(
    labelled_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample between 1 and ``size`` texts per language, taking those with the smallest hashes.

    Thresholds come from a histogram of the hashes, which avoids sorting each language or shuffling unsampled texts.
    """
    hashed_df = labelled_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    binned_df = (
        hashed_df.select("lang", "draw")
        .distinct()
        .withColumn("bin", floor(_BINS_PER_DOUBLING * log2("draw")))
    )
    aggregations = [
        count("*").alias("count"),
        F.min("draw").alias("min"),
        F.max("draw").alias("max"),
    ]
    histogram_df = binned_df.groupBy("lang", "bin").agg(*aggregations)
    cumulative_df = histogram_df.withColumn(
        "texts", F.sum("count").over(Window.partitionBy("lang").orderBy("bin"))
    )
    hash_threshold = coalesce(
        F.max(when(col("texts") <= size, col("max"))), F.min("min")
    )
    thresholds = (
        cumulative_df.groupBy("lang")
        .agg(hash_threshold.alias("last_draw"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(thresholds) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; choose fewer centroids for each"
        )
    sample_df = hashed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(thresholds)), "lang"
    ).filter("draw <= last_draw")
    return sample_df.select("lang", "draw", "text").distinct()


def _vectorise(batches: Batches, idf: np.ndarray) -> Batches:
    for batch, texts in iter_text_slices(batches):
        features, weights = map(
            list_column, zip(*[tf_idf(decode(text), idf) for text in texts])
        )
        yield batch.drop_columns("text").append_column(
            "features", features
        ).append_column("weights", weights)


def _cluster(sample: pa.Table, num_clusters: int, tolerance: float) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from an even random split. Drop empty clusters."""
    vectors = list(zip(sample["features"].to_numpy(), sample["weights"].to_numpy()))
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_MAX_ITERATIONS):
        assignments = np.unique(assignments, return_inverse=True)[1]
        centroids = np.zeros((FEATURES, assignments.max() + 1), np.float32)
        for (features, weights), cluster_id in zip(vectors, assignments):
            centroids[features, cluster_id] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1e-9)
        similarities = np.array(
            [
                weights @ centroids.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        if (similarities.argmax(axis=1) == assignments).all():
            break
        assignments = similarities.argmax(axis=1)
    num_centroids = centroids.shape[1]
    radius = 1 - (1 - tolerance) * float(np.quantile(similarities.max(axis=1), 0.01))
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], num_centroids),
            "number": np.arange(num_centroids),
            "centroid": list_column(list(centroids.T)),
            "radius": np.full(num_centroids, radius),
        }
    )


def _classify(batches: Batches, shared: Broadcast) -> Batches:
    for batch, texts in iter_text_slices(batches):
        languages, scores, rejected = zip(
            *[_find_nearest_centroid(decode(text), shared.value) for text in texts]
        )
        predictions = {"nearest_lang": languages, "score": scores, "rejected": rejected}
        yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})


def _find_nearest_centroid(text: str, model: LanguageModel) -> tuple[str, float, bool]:
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    features, weights = tf_idf(text, model.idf)
    similarities = weights @ model.centroids.take(features, axis=0)
    nearest = similarities.argmax()
    return (
        model.languages[nearest],
        min(float(similarities[nearest]), 1.0),
        bool(1 - similarities[nearest] > model.radii[nearest]),
    )
