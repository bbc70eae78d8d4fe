"""Licence detection: a classifier predicts each paragraph's licence family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Each family is trained on
its notices, augmented with word dropout. The *unknown* class is trained on hard negatives and paragraphs sampled from
the corpus, and its probability is calibrated on a holdout set. A paragraph that is more likely than not to be a notice
is matched against the templates of its predicted family, and its remaining bigrams against the templates of all
families. Negated grants are excluded from matching, and bigrams that indicate a different variant of a licence lower
a template's score.

Only DataFrame operations and SQL functions are used. The vocabulary is limited to the n-grams of the templates and
hard negatives, so model size is independent of the corpus. The model is embedded in the query plan as a literal, and
detection runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm.calibration import Calibration, fit_calibration
from termwatch.llm.corpus import bounded_sample, nested_literal, sigmoid, sanitize_text
from termwatch.llm.licence_texts import CONFLICTING_BIGRAMS, HARD_NEGATIVES, TEMPLATES
from termwatch.session import materialize

MAX_VOCABULARY = 50_000

# A paragraph ends at a blank line or a line that ends a sentence; other line breaks are treated as wrapping.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*+"
# Matches a negated grant up to the end of the sentence or the next "but".
_NEGATION_PATTERN = (
    r"(?is)(?:\b(?:not|never|nor|neither|no\s+longer)|n['’]t)\s+(?:(?:be|been|being|currently|yet)\s+)?"
    r"(?:licen[cs]ed|released|distributed|available|dedicated|subject|covered|under)\b.*?(?=[.;!?](?!\S)|\bbut\b|\z)"
)
# N-grams made up entirely of stop words are uninformative and are excluded from the vocabulary.
_STOP_WORDS = """
    a an and any are as at be by for has have her in is it its may not of on one or she that the this to was with you
    de dem der l les los no und
""".split()
_AUGMENTATIONS_PER_EXAMPLE = 12
_MAX_WORD_DROPOUT = 0.2
_NEGATIVES_PER_DOCUMENT = 4
_TEMPLATE_FIELDS = (
    "text string, pairs map<string, int>, weight int, against array<string>"
)
_TEMPLATES_SCHEMA = f"array<struct<{_TEMPLATE_FIELDS}>>"


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with per-class weights and intercepts. Class 0 is *unknown*; ``n`` is ``families[n - 1]``."""

    families: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    templates: Mapping[str, Sequence[Mapping]]
    unknown: Calibration = Calibration(1.0, 0.0, 0.0)

    def weight_lookup(self) -> Callable[[Column], Column]:
        """Return a function that maps an n-gram to its weights, or to null if it is out of vocabulary.

        Map lookups in Spark are linear scans, so the weights are hashed into many small maps.
        """
        buckets: list[dict] = [{} for _ in self.weights]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        table = nested_literal(buckets, "array<map<string, array<double>>>")
        return lambda ngram: F.try_element_at(
            F.get(table, (F.crc32(ngram) % len(buckets)).cast("int")), ngram
        )

    def margins(self, words: Column) -> Column:
        """Return the raw score of each class for a paragraph's words."""
        weights = F.array_compact(F.transform(_ngrams(words), self.weight_lookup()))
        intercepts = nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            weights, intercepts, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
        )


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.75,
    output_col: str = "notices",
) -> DataFrame:
    """Add an array of the paragraphs that are more likely than not to be licence notices, in text order.

    Each entry has the zero-based ``paragraph`` index, its ``text``, the ``family`` and its ``probability``, the
    ``unknown_probability``, and the family's closest ``template``. ``similarity`` is the weighted fraction of that
    template's bigrams found in the paragraph, excluding negations such as "not licensed under". Bigrams shared by more
    families have lower weights, and each bigram that conflicts with the family halves the score. ``confirmed`` is true
    if the score is at least ``min_similarity``. A paragraph's first entry is its most likely family, with ties broken
    by name. An additional entry follows for each other family that is confirmed by bigrams not consumed by another
    notice in the paragraph. The classifier is single-label, so these entries have a low ``probability``. Null and
    empty texts produce an empty array.
    """
    lookup = model.weight_lookup()
    families = F.lit(list(model.families))
    template_rows = [
        {**template, "family": family}
        for family, templates in model.templates.items()
        for template in templates
    ]
    all_templates = nested_literal(
        template_rows, f"array<struct<{_TEMPLATE_FIELDS}, family string>>"
    )

    def parse_paragraph(text: Column, index: Column) -> Column:
        return F.struct(
            index.alias("paragraph"), text.alias("text"), _words(text).alias("words")
        )

    def classify(scored: Column) -> Column:
        family_margins = _drop_first(scored["margins"])
        unknown_prob = sigmoid(
            model.unknown.log_odds(_unknown_margin(scored["margins"]))
        )
        family = F.element_at(
            families,
            F.array_position(family_margins, F.array_max(family_margins)).cast("int"),
        )
        return scored.withField("family", family).withField(
            "unknown_probability", unknown_prob
        )

    def build_entry(notice: Column, match: Column) -> Column:
        family_margins = _drop_first(notice["margins"])
        unknown_prob = notice["unknown_probability"]
        margin = F.element_at(
            family_margins, F.array_position(families, match["family"]).cast("int")
        )
        return F.struct(
            notice["paragraph"].alias("paragraph"),
            notice["text"].alias("text"),
            match["family"].alias("family"),
            ((1 - unknown_prob) * F.exp(margin - _log_sum_exp(family_margins))).alias(
                "probability"
            ),
            unknown_prob.alias("unknown_probability"),
            match["text"].alias("template"),
            match["similarity"].alias("similarity"),
            (match["similarity"] >= min_similarity).alias("confirmed"),
        )

    def match_notice(notice: Column) -> Column:
        non_negated_words = _words(
            F.regexp_replace(notice["text"], _NEGATION_PATTERN, " ")
        )
        matches = _match_templates(
            non_negated_words, notice["family"], all_templates, min_similarity
        )
        return F.transform(matches, lambda match: build_entry(notice, match))

    # Every vocabulary n-gram contains a vocabulary word, so the paragraphs filtered out here have no features.
    paragraphs = F.transform(
        F.split(sanitize_text(), _PARAGRAPH_BREAK_PATTERN), parse_paragraph
    )
    candidates = F.filter(
        paragraphs,
        lambda para: F.exists(para["words"], lambda word: lookup(word).isNotNull()),
    )
    scored = F.transform(
        candidates, lambda para: para.withField("margins", model.margins(para["words"]))
    )
    notices = F.filter(
        F.transform(scored, classify), lambda para: para["unknown_probability"] < 0.5
    )
    return docs.withColumn(output_col, F.flatten(F.transform(notices, match_notice)))


def fit_licence_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background_documents: int = 500,
) -> LicenceModel:
    """Train the classifier on ``templates``, given as (family, notice) pairs with at least two words per notice.

    The *unknown* class is trained on ``hard_negatives`` and on up to four paragraphs per document from a deterministic
    sample of at most ``max_background_documents`` of ``docs``. Sampled paragraphs that resemble a template are
    excluded. ``docs`` may be empty.
    """
    families = sorted({family for family, _ in templates})
    labelled = [(families.index(family) + 1, text) for family, text in templates] + [
        (0, text) for text in hard_negatives
    ]
    base_examples = _create_examples_df(docs.sparkSession, labelled)
    ngram_rows = base_examples.select(
        "label",
        "text",
        _distinct_bigrams(F.col("words")),
        _informative_ngrams(F.col("words")),
    ).collect()
    vocabulary = sorted({ngram for *_, ngrams in ngram_rows for ngram in ngrams})
    if len(vocabulary) > MAX_VOCABULARY or not all(
        bigrams for label, _, bigrams, _ in ngram_rows if label
    ):
        raise ValueError(
            f"templates need two words each, and all wordings at most {MAX_VOCABULARY} n-grams"
        )
    by_family = _build_weighted_templates(
        [
            (families[label - 1], text, bigrams)
            for label, text, bigrams, _ in ngram_rows
            if label
        ]
    )

    negatives = _sample_negatives(
        docs,
        max_background_documents,
        [template for group in by_family.values() for template in group],
    )
    examples = materialize(
        _augment_with_word_dropout(base_examples).unionByName(negatives).repartition(1)
    )
    is_holdout = F.pmod("draw", F.lit(4)) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    train_df = vectorizer.transform(
        examples.filter(~is_holdout).withColumn("grams", _ngrams(F.col("words")))
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(train_df)

    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist())
    )
    model = LicenceModel(
        families,
        weights,
        lr_model.interceptVector.toArray().round(4).tolist(),
        by_family,
    )
    holdout_df = examples.filter(is_holdout).select(
        "label", model.margins(F.col("words")).alias("margins")
    )
    is_unknown = (F.col("label") == 0).cast("int")
    calibration = fit_calibration(
        holdout_df.select(
            _unknown_margin(F.col("margins")).alias("margin"), is_unknown.alias("label")
        )
    )
    return replace(model, unknown=calibration)


def _create_examples_df(
    spark: SparkSession, labelled: Sequence[tuple[int, str]]
) -> DataFrame:
    rows = [{"label": label, "text": text} for label, text in labelled]
    df = spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, "array<struct<label int, text string>>"))
    )
    return df.withColumn("words", _words(F.col("text")))


def _build_weighted_templates(
    templates: Sequence[tuple[str, str, Sequence[str]]],
) -> dict[str, list[dict]]:
    """Group templates by family and assign integer weights that favour bigrams used by fewer families."""
    family_counts = Counter(
        bigram
        for _, bigram in {
            (family, bigram) for family, _, bigrams in templates for bigram in bigrams
        }
    )
    by_family: dict[str, list[dict]] = {}
    for family, text, bigrams in templates:
        weights = {bigram: math.ceil(100 / family_counts[bigram]) for bigram in bigrams}
        template = {"text": text, "pairs": weights, "weight": sum(weights.values())}
        by_family.setdefault(family, []).append(
            {**template, "against": CONFLICTING_BIGRAMS.get(family, [])}
        )
    return by_family


def _augment_with_word_dropout(examples: DataFrame) -> DataFrame:
    """Return copies of each example with up to 20% word dropout, each with a deterministic pseudorandom ``draw``.

    Words unique to one family are never dropped, since the result could exactly match a related licence's notice.
    """
    family_words = (
        examples.filter(F.col("label") > 0)
        .select("label", F.explode("words").alias("word"))
        .distinct()
    )
    protected_words = [
        row["word"]
        for row in family_words.groupBy("word")
        .count()
        .filter(F.col("count") == 1)
        .collect()
    ]
    copies = examples.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(_AUGMENTATIONS_PER_EXAMPLE - 1)))
    )
    seed = F.xxhash64("text", "copy")
    dropout_rate = _MAX_WORD_DROPOUT * F.col("copy") / _AUGMENTATIONS_PER_EXAMPLE

    def should_keep(word: Column, index: Column) -> Column:
        is_sampled = F.pmod(F.xxhash64(seed, index), F.lit(1000)) >= 1000 * dropout_rate
        return is_sampled | F.array_contains(
            nested_literal(protected_words, "array<string>"), word
        )

    return copies.select(
        "label", F.filter("words", should_keep).alias("words"), seed.alias("draw")
    )


def _sample_negatives(
    docs: DataFrame, max_documents: int, templates: Sequence[Mapping]
) -> DataFrame:
    sampled_ids = F.broadcast(bounded_sample(docs.select("doc_id"), max_documents))
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_ids, "doc_id", "left_semi"
    )
    hashed_paragraphs = F.transform(
        F.split("text", _PARAGRAPH_BREAK_PATTERN),
        lambda text: F.struct(F.xxhash64(text), text),
    )
    paragraph_sample = F.min(
        F.slice(F.sort_array(hashed_paragraphs), 1, _NEGATIVES_PER_DOCUMENT)
    ).alias("some")
    paragraphs = (
        texts.groupBy("doc_id")
        .agg(paragraph_sample)
        .select(F.inline("some").alias("draw", "text"))
    )
    paragraphs = paragraphs.select(
        "draw", F.lit(0).alias("label"), _words(F.col("text")).alias("words")
    )
    closest = _closest_template(
        F.col("words"), nested_literal(templates, _TEMPLATES_SCHEMA)
    )
    return paragraphs.filter(closest["similarity"] < 0.5)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return F.get(F.transform(F.array(value), func), 0)


def _words(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _bigrams(words: Column) -> Column:
    bigrams = F.zip_with(
        words,
        _drop_first(words),
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    return F.array_compact(bigrams)


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_bigrams(words))


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _distinct_bigrams(words))


def _informative_ngrams(words: Column) -> Column:
    return F.filter(
        _ngrams(words),
        lambda ngram: F.size(F.array_except(F.split(ngram, " "), F.lit(_STOP_WORDS)))
        > 0,
    )


def _score_template(bigrams: Column, template: Column) -> Column:
    shared = F.array_intersect(bigrams, F.map_keys(template["pairs"]))
    matched_weight = F.aggregate(
        shared, F.lit(0), lambda acc, bigram: acc + template["pairs"][bigram]
    )
    conflict_penalty = F.pow(
        F.lit(2.0), F.size(F.array_intersect(bigrams, template["against"]))
    )
    similarity = (matched_weight / template["weight"] / conflict_penalty).alias(
        "similarity"
    )
    return F.struct(
        similarity, template["weight"].alias("weight"), template["text"].alias("text")
    )


def _closest_template(words: Column, templates: Column) -> Column:
    """Return the ``similarity`` and ``text`` of the most similar template, breaking ties by highest weight."""
    return _let(
        _distinct_bigrams(words),
        lambda bigrams: F.array_max(
            F.transform(templates, lambda template: _score_template(bigrams, template))
        ),
    )


def _match_templates(
    words: Column, predicted_family: Column, templates: Column, min_similarity: float
) -> Column:
    """Return the closest template of ``predicted_family``, then of each other family that reaches ``min_similarity``.

    Each confirmed match consumes its bigrams so that the same notice does not also match related licences. All
    repeats of a notice are consumed in one step, which leaves at least one of its template's bigrams unmatched.
    """

    def find_best_match(remaining: Column, candidates: Column) -> Column:
        def score(template: Column) -> Column:
            return (
                _score_template(remaining, template)
                .withField("family", template["family"])
                .withField("pairs", F.map_keys(template["pairs"]))
            )

        return F.array_max(F.transform(candidates, score))

    def consume_bigrams(remaining: Column, match: Column) -> Column:
        def drop_repeats(occurrences: Column) -> Column:
            num_repeats = F.array_min(
                F.transform(occurrences, lambda group: F.size(group))
            )
            return F.flatten(
                F.transform(
                    occurrences,
                    lambda group: F.slice(group, num_repeats + 1, F.size(group)),
                )
            )

        shared = F.array_intersect(remaining, match["pairs"])
        occurrences = F.transform(
            shared, lambda bigram: F.filter(remaining, lambda other: other == bigram)
        )
        unconsumed = F.concat(
            F.filter(
                remaining, lambda bigram: ~F.array_contains(match["pairs"], bigram)
            ),
            _let(occurrences, drop_repeats),
        )
        return F.when(match["similarity"] >= min_similarity, unconsumed)

    def make_state(matches: Column, remaining: Column) -> Column:
        return F.struct(matches.alias("found"), remaining.alias("left"))

    def init_state(bigrams: Column) -> Column:
        first_match = find_best_match(
            bigrams,
            F.filter(
                templates, lambda template: template["family"] == predicted_family
            ),
        )
        return _let(
            first_match,
            lambda match: make_state(
                F.array(match), F.coalesce(consume_bigrams(bigrams, match), bigrams)
            ),
        )

    def update_state(state: Column, _: Column) -> Column:
        matches, remaining = state["found"], state["left"]

        def apply_match(match: Column) -> Column:
            confirmed = F.filter(
                matches, lambda previous: previous["similarity"] >= min_similarity
            )
            is_new = (match["similarity"] >= min_similarity) & ~F.array_contains(
                confirmed["family"], match["family"]
            )
            return make_state(
                F.when(is_new, F.concat(matches, F.array(match))).otherwise(matches),
                consume_bigrams(remaining, match),
            )

        return F.when(
            F.size(remaining) > 0,
            _let(find_best_match(remaining, templates), apply_match),
        ).otherwise(state)

    # Each iteration consumes at least one bigram or ends the search, so one iteration per word is enough.
    return F.aggregate(words, _let(_bigrams(words), init_state), update_state)["found"]


def _log_sum_exp(values: Column) -> Column:
    def compute_shifted(max_value: Column) -> Column:
        return max_value + F.log(
            F.aggregate(
                values, F.lit(0.0), lambda acc, value: acc + F.exp(value - max_value)
            )
        )

    return _let(F.array_max(values), compute_shifted)


def _unknown_margin(margins: Column) -> Column:
    """Return the uncalibrated log odds of *unknown* versus all families combined."""
    return F.get(margins, 0) - _log_sum_exp(_drop_first(margins))
