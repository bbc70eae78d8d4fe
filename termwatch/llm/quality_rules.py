"""Rule-based quality filtering using tokenizer fertility.

Public vocabularies were trained on ordinary prose. They split all-caps text, markup, symbol noise and mojibake into
short tokens and raw bytes, and repetition shows up as low token entropy. Normal values depend on the language, so
each document is checked against a *band*: the thresholds for its language and script, derived from the corpus
medians. A small sample's median may come from a low-quality text, so each band is shrunk towards the wide default
band of its script, less so as the sample grows. The same formula applies to corpora of all sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.corpus import nested_literal, unique_column_name
from termwatch.llm.text_measures import NO_SCRIPT, with_measures
from termwatch.llm.vocabularies import BYTE_FALLBACK_MODEL, MULTILINGUAL_RANKS
from termwatch.operators.joins import join_lookup
from termwatch.session import materialize

# Entropy grows with length, but starts to saturate at about this many tokens.
_ENTROPY_HORIZON = 256
# A length bucket is the bit length of the word count, and a Spark string has fewer than 2 ** 31 bytes.
_NUM_LENGTH_BUCKETS = 31
# When estimating one length bucket from another, the weight decays by this factor per bucket of distance.
_WEIGHT_PER_DOUBLING = 0.25
# Prose with a small vocabulary retains only about this fraction of its entropy share each time its length doubles.
_DECAY_PER_DOUBLING = 0.97


@dataclass(frozen=True)
class QualityBand:
    """Inclusive fertility thresholds. Entropy is relative to that of non-repetitive text of the same length."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy_share: float


# Wide enough for prose in any language of the script, under the default vocabularies.
SCRIPT_BANDS = {
    "Latin": QualityBand(1.5, 8.0, 0.25, 0.5),
    "Cyrillic": QualityBand(1.2, 6.0, 0.2, 0.5),
    "Greek": QualityBand(0.7, 4.0, 0.3, 0.4),
    "Hebrew": QualityBand(0.6, 4.0, 0.4, 0.35),
    "Arabic": QualityBand(0.6, 4.0, 0.4, 0.35),
    "Devanagari": QualityBand(0.5, 4.0, 0.5, 0.35),
    "Thai": QualityBand(0.5, 4.0, 0.5, 0.35),
    "Han": QualityBand(0.4, 3.0, 0.85, 0.4),
    "Hangul": QualityBand(0.35, 3.0, 0.85, 0.35),
    "Other": QualityBand(0.2, 8.0, 1.0, 0.25),
    NO_SCRIPT: QualityBand(1.5, 8.0, 0.25, 0.5),
}
_BAND_SCHEMA = (
    "struct<"
    + ", ".join(f"{threshold.name} double" for threshold in fields(QualityBand))
    + ">"
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules, the vocabularies and the allowed deviation from the medians.

    A median of ``n`` texts has weight ``1 - median_doubt ** (n - 1)``, so a lone text never sets its own baseline. If
    20% of texts are low quality, the chance that they determine the median falls by about the default factor per text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    piece_model: str = BYTE_FALLBACK_MODEL
    rank_file: str = MULTILINGUAL_RANKS
    script_bands: Mapping[str, QualityBand] = field(default_factory=SCRIPT_BANDS.copy)
    median_doubt: float = 0.8
    chars_per_token_ratios: tuple[float, float] = (0.86, 2.0)
    fallback_share_margin: float = 0.15
    entropy_ratio: float = 0.93


def with_quality_verdict(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    output: str = "quality",
    keep_text: bool = True,
) -> DataFrame:
    """Add a struct column with the metrics from ``with_measures`` and the results of the quality checks.

    ``chars_per_token`` uses the mean token count of the two vocabularies; it, ``fallback_share`` and
    ``entropy_share`` are null for a text without tokens. ``base_failed`` flags texts with too few words or too many
    repeated words, including null and empty texts. ``faults`` lists the band thresholds that the text violates;
    thresholds are inclusive. ``kept`` is true if all checks pass. The language is read from the ``lang`` column;
    null is treated as a separate language, and if the column is missing, texts are grouped by script alone.

    The rows are materialized once with their metrics, because the bands depend on the whole corpus. If only the
    results are needed, ``keep_text=False`` drops the text column before materializing.
    """
    group_col = unique_column_name()
    band_col = unique_column_name()
    language = (
        F.col("lang").cast("string")
        if "lang" in docs.columns
        else F.lit(None).cast("string")
    )
    metrics = F.col(output)
    metrics_df = with_measures(
        docs.withColumn(group_col, language), rules.piece_model, rules.rank_file, output
    )
    metrics_df = metrics_df if keep_text else metrics_df.drop("text")
    group_key = F.struct(
        F.col(group_col).alias("lang"), metrics["script"].alias("script")
    )
    metrics_df = materialize(
        metrics_df.withColumns(
            {output: _with_ratios(metrics, rules), group_col: group_key}
        )
    )

    bands = compute_language_bands(
        metrics_df.select(
            F.col(group_col).alias("language"), metrics.alias("measures")
        ),
        rules,
    )
    min_entropy = F.try_element_at(
        F.col(band_col)["min_entropy_share"], _length_bucket(metrics["n_words"])
    )
    language_band = F.col(band_col).withField("min_entropy_share", min_entropy)
    violations = _failed_rules(
        metrics, F.coalesce(language_band, _script_band(metrics["script"], rules))
    )
    verdict = metrics.withField("faults", violations).withField(
        "kept", ~metrics["base_failed"] & (F.size(violations) == 0)
    )
    joined = join_lookup(
        metrics_df, materialize(bands.toDF(group_col, band_col)), [group_col], "left"
    )
    return joined.withColumn(output, verdict.dropFields("copy_key", "words_hash")).drop(
        group_col, band_col
    )


def without_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the base rules and fall within their band."""
    quality_col = unique_column_name()
    return (
        with_quality_verdict(docs, rules, quality_col)
        .filter(F.col(quality_col)["kept"])
        .drop(quality_col)
    )


def compute_language_bands(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``band`` of each ``language`` from the ``measures`` of its texts that pass the base rules.

    Texts are deduplicated by ``copy_key`` so that a heavily duplicated text cannot skew its language's baseline.
    The text with the lowest ``words_hash`` is kept, which is unbiased by length or fertility and needs no id.
    Entropy depends on length, so its threshold is an array with one entry per length bucket. Ratios are rounded to
    two decimals before taking medians, which bounds the aggregation state for a language of any size.
    """
    ratio_cols = ("chars_per_token", "fallback_share", "entropy_share")
    passing = metrics_df.select("language", "measures.*").filter(~F.col("base_failed"))
    text_stats = F.struct(
        _length_bucket(F.col("n_words")).alias("length"),
        *(F.round(c, 2).alias(c) for c in ratio_cols),
    )
    representative = F.min(F.struct("words_hash", text_stats.alias("text")))["text"]
    deduplicated = (
        passing.groupBy("language", "copy_key")
        .agg(representative.alias("text"))
        .select("language", "text.*")
    )

    def compute_medians(*keys: str) -> DataFrame:
        weight = 1 - F.pow(F.lit(rules.median_doubt), F.count("*") - 1)
        return deduplicated.groupBy(*keys).agg(
            weight.alias("trust"), *(F.median(c).alias(c) for c in ratio_cols)
        )

    def shrink_to_default(name: str, estimate: Column) -> Column:
        return _weighted_mean(estimate, F.col("trust"), F.col("fixed")[name])

    bucket_stats = F.sort_array(
        F.collect_list(F.struct("length", "trust", "entropy_share"))
    )
    by_length = (
        compute_medians("language", "length")
        .groupBy("language")
        .agg(bucket_stats.alias("classes"))
    )
    min_ratio, max_ratio = rules.chars_per_token_ratios
    estimates = {
        "min_chars_per_token": F.col("chars_per_token") * min_ratio,
        "max_chars_per_token": F.col("chars_per_token") * max_ratio,
        "max_fallback_share": F.col("fallback_share") + rules.fallback_share_margin,
    }
    buckets = F.sequence(F.lit(1), F.lit(_NUM_LENGTH_BUCKETS))
    expected = F.transform(
        buckets,
        lambda bucket: _expected_entropy(
            bucket, F.col("classes"), F.col("entropy_share")
        ),
    )
    min_entropies = F.transform(
        expected,
        lambda share: shrink_to_default(
            "min_entropy_share", share * rules.entropy_ratio
        ),
    )
    band = F.struct(
        *(
            shrink_to_default(name, value).alias(name)
            for name, value in estimates.items()
        ),
        min_entropies.alias("min_entropy_share"),
    )
    by_language = compute_medians("language").withColumn(
        "fixed", _script_band(F.col("language")["script"], rules)
    )
    return by_language.join(by_length, "language").select(
        "language", band.alias("band")
    )


def _expected_entropy(
    bucket: Column, bucket_stats: Column, language_median: Column
) -> Column:
    """Estimate a length bucket's entropy share by shrinking its median towards a weighted mean of the other buckets.

    The other medians are discounted by distance, so texts of other lengths set only a lenient lower bound.
    """

    def array_sum(array: Column, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + term(x))

    def apply_decay(other: Column, name: str, factor: float) -> Column:
        return other[name] * F.pow(F.lit(factor), F.abs(other["length"] - bucket))

    def neighbour_weight(other: Column) -> Column:
        return apply_decay(other, "trust", _WEIGHT_PER_DOUBLING)

    current = F.get(F.filter(bucket_stats, lambda x: x["length"] == bucket), 0)
    others = F.filter(bucket_stats, lambda x: x["length"] != bucket)
    weighted_sum = array_sum(
        others,
        lambda x: neighbour_weight(x)
        * apply_decay(x, "entropy_share", _DECAY_PER_DOUBLING),
    )
    neighbour_mean = F.try_divide(weighted_sum, array_sum(others, neighbour_weight))
    return _weighted_mean(
        current["entropy_share"],
        current["trust"],
        F.coalesce(neighbour_mean, language_median),
    )


def _weighted_mean(value: Column, weight: Column, fallback: Column) -> Column:
    """Return ``weight * value + (1 - weight) * fallback``, or whichever of the two values is not null."""
    return F.coalesce(weight * value + (1 - weight) * fallback, value, fallback)


def _script_band(script: Column, rules: QualityRules) -> Column:
    bands = {name: asdict(band) for name, band in rules.script_bands.items()}
    return F.try_element_at(
        nested_literal(bands, f"map<string, {_BAND_SCHEMA}>"), script
    )


def _length_bucket(n_words: Column) -> Column:
    return F.length(F.bin(n_words))


def _with_ratios(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    n_tokens = metrics["n_piece_tokens"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    mean_tokens = (n_tokens + metrics["n_byte_level_tokens"]) / 2
    reference_entropy = F.log2(
        1 + _ENTROPY_HORIZON * n_tokens / (_ENTROPY_HORIZON + n_tokens)
    )
    return (
        metrics.withField("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withField("chars_per_token", F.try_divide(metrics["word_chars"], mean_tokens))
        .withField(
            "fallback_share", F.try_divide(metrics["n_fallback_tokens"], n_tokens)
        )
        .withField(
            "entropy_share", F.try_divide(metrics["token_entropy"], reference_entropy)
        )
    )


def _failed_rules(metrics: Column, band: Column) -> Column:
    violations = {
        "short_tokens": metrics["chars_per_token"] < band["min_chars_per_token"],
        "long_tokens": metrics["chars_per_token"] > band["max_chars_per_token"],
        "byte_fallback": metrics["fallback_share"] > band["max_fallback_share"],
        "low_entropy": metrics["entropy_share"] < band["min_entropy_share"],
    }
    return F.array_compact(
        F.array(
            *(F.when(is_violated, name) for name, is_violated in violations.items())
        )
    )
