"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

Each document is represented by two views with disjoint features. The *content* view contains its words and
character-class bigrams. The *metadata* view contains page-level features: source, language, size, layout and
compression ratio. Each view has its own logistic regression, and both are calibrated on a holdout set. In every
co-training round, both models score all unlabelled documents and each is refitted with the other's high-confidence
pseudo-labels. The final score combines their log odds.

Words and metadata are each hashed into 2^18 buckets and stored as sparse features. The views are computed once and
materialized, so later rounds never read the text. Each training set is bounded in size and fitted in a single task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.corpus import (
    bounded_sample,
    resolve_labels,
    sigmoid,
    unique_column_name,
)
from termwatch.llm.logistic import (
    NUM_HASH_BUCKETS,
    FeatureMatrix,
    LinearModel,
    fit_calibrated,
)
from termwatch.llm.pieces import (
    Pieces,
    sizes_to_offsets,
    split_on_whitespace,
    to_python_strings,
    to_utf8_bytes,
    hash_words,
)
from termwatch.llm.workers import apply_text_udf, prepare_workers
from termwatch.operators.joins import union_by_name
from termwatch.session import materialize

VIEWS = ("content", "metadata")
_OTHER_VIEW = dict(zip(VIEWS, reversed(VIEWS)))

# Byte classes: lowercase and non-ASCII, uppercase, digits, whitespace, punctuation. All other bytes are class 0.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
_PUNCTUATION = ".,;:!?'\"()"
# Number of bins per log2 unit for each layout feature, at the finest of three resolutions.
_LAYOUT_BINS = {
    "bytes": 2,
    "line_words": 2,
    "word_length": 16,
    "word_length_spread": 16,
    "compression": 16,
}
_VIEW_SCHEMA = "struct<numbers array<tinyint>, slots array<int>>"


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    The classifiers use a deterministic sample of at most ``max_labelled`` labelled documents, a quarter of which
    is held out for calibration. Round ``n`` adds at most ``n * pseudo_labels_per_exchange`` documents to a view's
    training set, sampled from those that the other view labels with a probability of at least ``confidence``.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 2
    pseudo_labels_per_exchange: int = 5_000
    confidence: float = 0.95
    regularisation: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and the input columns of the metadata view."""

    classifiers: Mapping[str, LinearModel]
    metadata_columns: Sequence[str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a model as ``score_quality`` does, and return it for scoring new documents."""
    return _fit_views(
        materialize(extract_document_views(docs, settings.metadata_columns)),
        labels,
        settings,
    )


def with_quality_scores(
    docs: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Add a struct column with the three ``score_quality`` scores. There is no shuffle, so ``docs`` may be a stream."""
    featurized = _with_both_views(docs, model.metadata_columns, output)
    log_odds = (
        _predict_log_odds(docs, F.col(output)[view], model.classifiers[view]).alias(
            view
        )
        for view in VIEWS
    )
    scored = featurized.withColumn(output, F.struct(*log_odds))
    return scored.withColumn(
        output,
        F.struct(*_score_columns(*(F.col(output)[view] for view in VIEWS), model)),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return each input row's ``doc_id`` and the predicted probability that its ``labels.quality`` is 1.

    ``score`` combines both views; ``content_score`` and ``metadata_score`` use one view each. Null or empty texts
    and null metadata are scored like any other value, and duplicate rows get identical scores. Null labels are
    ignored. If the labelled documents do not cover both classes, every score is the smoothed positive rate, which
    is 0.5 when there are no labels. Columns other than the id, the text and the metadata columns are ignored.
    """
    views = materialize(extract_document_views(docs, settings.metadata_columns))
    model = _fit_views(views, labels, settings)
    return _judged(views, model.classifiers).select(
        "doc_id", *_score_columns(*map(F.col, VIEWS), model)
    )


def _score_columns(
    content: Column, metadata: Column, model: QualityModel
) -> list[Column]:
    """Build the combined and per-view score columns from each view's log odds."""
    return [
        # Both views' log odds include the prior, so subtract it once to avoid double counting.
        sigmoid(content + metadata - model.classifiers["content"].prior).alias("score"),
        sigmoid(content).alias("content_score"),
        sigmoid(metadata).alias("metadata_score"),
    ]


def _fit_views(
    views: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> QualityModel:
    known_labels = materialize(resolve_labels(labels, "quality"))
    is_holdout = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    sampled = bounded_sample(known_labels, settings.max_labelled).withColumn(
        "is_held_back", is_holdout
    )
    labelled = materialize(_join_views(sampled, views))
    class_counts = dict(
        labelled.filter(~F.col("is_held_back")).groupBy("label").count().collect()
    )
    if len(class_counts) < 2:
        positives, total = labelled.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        prior = math.log((positives + 1) / (total - positives + 1))
        return QualityModel(
            dict.fromkeys(VIEWS, LinearModel(prior, prior, [])),
            settings.metadata_columns,
        )
    return QualityModel(
        _co_train(views, known_labels, labelled, class_counts, settings),
        settings.metadata_columns,
    )


def _co_train(
    views: DataFrame,
    known_labels: DataFrame,
    labelled: DataFrame,
    class_counts: Mapping[int, int],
    settings: CoTrainingSettings,
) -> dict[str, LinearModel]:
    """Fit a model per view on ``labelled``, then refit each with the other's pseudo-labels for unlabelled documents."""
    models = {view: _fit_view_model(labelled, view, settings) for view in VIEWS}
    for round_num in range(1, settings.exchanges + 1):
        scored = _judged(views.filter(F.col("doc_id").isNotNull()), models)
        pseudo_labels = scored.select(
            "doc_id", *(_pseudo_label(view, settings.confidence) for view in VIEWS)
        )
        pseudo_labels = materialize(
            pseudo_labels.join(known_labels, "doc_id", "left_anti")
        )
        # Stratify by label, or the class that is easier to predict confidently would dominate the training set.
        total_quota = round_num * settings.pseudo_labels_per_exchange
        quotas = {
            label: total_quota * count // sum(class_counts.values())
            for label, count in class_counts.items()
        }
        for view in VIEWS:
            candidates = pseudo_labels.select(
                "doc_id", F.col(_OTHER_VIEW[view]).alias("label")
            )
            sampled = union_by_name(
                bounded_sample(candidates.filter(F.col("label") == label), quota)
                for label, quota in quotas.items()
            )
            pseudo_labelled = _join_views(
                sampled.withColumn("is_held_back", F.lit(False)), views
            )
            models[view] = _fit_view_model(
                labelled.unionByName(pseudo_labelled), view, settings
            )
    return models


def extract_document_views(
    docs: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and the ``content`` and ``metadata`` views, each as dense ``numbers`` and hashed ``slots``."""
    return _with_both_views(docs, metadata_columns, "views").select("doc_id", "views.*")


def _with_both_views(
    docs: DataFrame, metadata_columns: Sequence[str], output: str
) -> DataFrame:
    features_col = unique_column_name()
    schema = f"content {_VIEW_SCHEMA}, " + ", ".join(
        f"{name} double" for name in _LAYOUT_BINS
    )
    categorical = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
        for name in metadata_columns
    ]
    featurized = docs.withColumn(
        features_col, apply_text_udf(docs.sparkSession, _describe, schema)
    )
    layout = [
        F.concat(
            F.lit(f"{name}/{bin_width}:"),
            F.floor(F.log2(F.col(features_col)[name] + 1) * bins / bin_width),
        )
        for name, bins in _LAYOUT_BINS.items()
        for bin_width in (1, 2, 4)
    ]
    buckets = F.transform(
        F.array(*categorical, *layout),
        lambda feature: F.pmod(F.hash(feature), F.lit(NUM_HASH_BUCKETS)),
    )
    metadata = F.struct(F.array(), F.array_distinct(buckets)).cast(_VIEW_SCHEMA)
    views = F.struct(
        F.col(features_col)["content"].alias("content"), metadata.alias("metadata")
    )
    return featurized.withColumn(output, views).drop(features_col)


def _describe(texts: pa.Array) -> pa.StructArray:
    words = split_on_whitespace(texts)
    content = pa.StructArray.from_arrays(
        [_frequency_features(texts, words), _hash_word_features(words)],
        ["numbers", "slots"],
    )
    return pa.record_batch(
        {"content": content, **_layout_features(texts, words)}
    ).to_struct_array()


def _hash_word_features(words: Pieces) -> pa.ListArray:
    """Return the distinct hash buckets of each text's words, after lowercasing and trimming punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    buckets = (
        hash_words(to_python_strings(normalized)) % np.uint64(NUM_HASH_BUCKETS)
    ).astype(np.int64)
    keys = np.sort(words.owners * NUM_HASH_BUCKETS + buckets[words.codes])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = keys.searchsorted(np.arange(len(words.bounds)) * NUM_HASH_BUCKETS)
    return pa.ListArray.from_arrays(offsets, (keys % NUM_HASH_BUCKETS).astype(np.int32))


def _frequency_features(texts: pa.Array, words: Pieces) -> pa.ListArray:
    """Return the quantized square-root frequencies of byte-class bigrams and of words repeated at lags 1 and 2."""
    data, offsets = to_utf8_bytes(texts)
    byte_classes = np.split(
        np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8), offsets[1:-1]
    )
    bigram_counts = np.array(
        [
            np.bincount(
                seq[:-1] * _NUM_BYTE_CLASSES + seq[1:], minlength=_NUM_BYTE_CLASSES**2
            )
            for seq in byte_classes
        ]
    )
    text_indices, repeats_by_lag = words.owners, []
    for lag in (1, 2):
        is_repeat = (words.codes[lag:] == words.codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        repeats_by_lag.append(
            np.bincount(text_indices[lag:][is_repeat], minlength=len(texts))
        )
    repeat_counts = np.column_stack(repeats_by_lag)
    frequencies = np.hstack(
        [
            bigram_counts / np.diff(offsets).clip(1)[:, None],
            repeat_counts / words.counts.clip(1)[:, None],
        ]
    )
    values = np.rint(127 * np.sqrt(frequencies)).astype(np.int8)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * values.shape[1], values.ravel()
    )


def _layout_features(texts: pa.Array, words: Pieces) -> dict[str, np.ndarray]:
    contents = texts.cast(pa.large_binary()).to_pylist()
    lengths = pc.utf8_length(words.distinct).to_numpy()
    mean, mean_square = (
        words.totals(lengths**power) / words.counts.clip(1) for power in (1, 2)
    )
    return {
        "bytes": np.array([len(content) for content in contents], float),
        "line_words": words.counts
        / np.array([content.count(b"\n") + 1 for content in contents]),
        "word_length": mean,
        "word_length_spread": np.sqrt((mean_square - mean**2).clip(0)) / mean.clip(1),
        "compression": np.array(
            [len(content) / len(zlib.compress(content, 1)) for content in contents]
        ),
    }


def _join_views(sampled: DataFrame, views: DataFrame) -> DataFrame:
    """Join ``views`` to a bounded sample of ids, deduplicating documents that share a ``doc_id``."""
    grouped = views.join(F.broadcast(sampled), "doc_id").groupBy(*sampled.columns)
    return grouped.agg(F.min(F.struct(*VIEWS)).alias("views")).select(
        *sampled.columns, "views.*"
    )


def _fit_view_model(
    df: DataFrame, view: str, settings: CoTrainingSettings
) -> LinearModel:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        labels = table["label"].to_numpy()
        is_holdout = table["is_held_back"].to_numpy()
        model = fit_calibrated(
            _features(table[view].combine_chunks()),
            labels,
            is_holdout,
            settings.regularisation,
        )
        yield pa.RecordBatch.from_pylist(
            [model._replace(weights=model.weights.tobytes())._asdict()]
        )

    examples = df.select("doc_id", "label", "is_held_back", view).repartition(1)
    (fitted,) = examples.mapInArrow(
        fit_partition, "prior double, intercept double, weights binary"
    ).collect()
    return LinearModel(fitted.prior, fitted.intercept, np.frombuffer(fitted.weights))


def _features(view: pa.StructArray) -> FeatureMatrix:
    dense, buckets = view.flatten()
    matrix = dense.flatten().to_numpy().reshape(len(view), -1)
    return FeatureMatrix(
        matrix,
        buckets.flatten().to_numpy(),
        sizes_to_offsets(buckets.value_lengths().to_numpy()),
    )


def _judged(views: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Replace each view column with the log odds predicted by its model."""
    return views.withColumns(
        {view: _predict_log_odds(views, F.col(view), models[view]) for view in VIEWS}
    )


def _predict_log_odds(df: DataFrame, view: Column, model: LinearModel) -> Column:
    """Predict log odds for a view. The model has ``NUM_HASH_BUCKETS`` hashed weights, so the broadcast is 2 MB."""
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.log_odds(_features(batch)))

    return F.arrow_udf(predict_batch, "double").asNondeterministic()(view)


def _pseudo_label(view: str, confidence: float) -> Column:
    """Return the label predicted by a view's log odds, or null if its probability is below ``confidence``."""
    return F.when(
        sigmoid(F.abs(view)) >= confidence, (F.col(view) > 0).cast("int")
    ).alias(view)
