"""Toxicity scoring with a weighted lexicon, normalised by text length.

A text's *density* is the total weight of its lexicon hits divided by its word count plus a smoothing constant, the
padding, which stops a single hit from inflating the density of a very short text. The score is
``density / (density + threshold)``: 0 with no hits, 0.5 at the threshold, and approaching 1 above it.
``fit_lexicon`` learns terms, weights, padding and threshold from labelled documents, so the lexicon adapts to the
languages of the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.corpus import (
    bounded_sample,
    resolve_labels,
    unique_column_name,
    sanitize_text,
)
from termwatch.llm.lexicon import (
    STEM_WILDCARD,
    LexiconMatcher,
    normalize_words,
    readings,
)
from termwatch.llm.pieces import (
    hash_bigrams,
    split_on_whitespace,
    to_python_strings,
    hash_words,
)
from termwatch.llm.workers import apply_text_udf
from termwatch.session import materialize

# Seed list of common English abusive terms. Terms with fewer benign uses have higher weights.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard": 0.7,
    "bitch*": 0.8,
    "cretin": 0.9,
    "dickhead*": 1.0,
    "dumbass*": 1.0,
    "fuck off": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.8,
    "imbecile*": 0.9,
    "kill yourself": 1.0,
    "piece of shit": 1.0,
    "shut up": 0.4,
}
# Allowlist of benign phrases containing words that are abusive or likely to be learnt as abusive.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

MAX_TERMS = 100_000
_PADDINGS = (20, 60, 200)
_STEM_LENGTHS = range(4, 9)
_MIN_DOCUMENTS = 2
# In nats. Fewer than one in 20,000 benign terms reach this value by chance.
_CONCLUSIVE_LOG_LIKELIHOOD_RATIO = 10
# Cap on per-document term frequency during fitting, so that one repetitive text cannot dominate.
_MAX_TERM_FREQUENCY = 5
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 32
_HITS_SCHEMA = "n_words long, n_hits long, weight double, terms array<string>"
_HIT_FIELDS = {
    "n_words": pa.int64(),
    "n_hits": pa.int64(),
    "weight": pa.float64(),
    "terms": pa.list_(pa.string()),
}


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, padding (in words) and the density threshold for flagging a text as toxic."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    padding: int = _PADDINGS[0]
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if len(self.weights) + len(self.exceptions) > MAX_TERMS:
            raise ValueError(
                f"a lexicon goes to every task and may hold {MAX_TERMS} entries"
            )
        if min([self.padding, self.threshold, *self.weights.values()]) <= 0:
            raise ValueError("weights, padding and threshold must be positive")


class _Candidate(NamedTuple):
    weight: float
    is_proven: bool


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with ``score``, ``is_toxic``, ``n_words``, ``n_hits``, total ``weight`` and sorted ``terms``.

    Only the ``text`` column is used. Null or empty text scores 0, and a score of exactly 0.5 counts as toxic.
    """
    matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions)

    def match_terms(texts: pa.Array) -> pa.StructArray:
        rows = []
        for variants in map(readings, to_python_strings(texts)):
            hits = matcher.hits_in_any(variants)
            rows.append(
                (
                    len(variants[0]),
                    len(hits),
                    math.fsum(map(lexicon.weights.get, hits)),
                    sorted(set(hits)),
                )
            )
        return pa.array(rows, pa.struct(_HIT_FIELDS))

    hit_stats = F.col(output_col)
    density = hit_stats["weight"] / (hit_stats["n_words"] + lexicon.padding)
    score = density / (density + lexicon.threshold)
    toxicity = hit_stats.withField("score", score).withField("is_toxic", score >= 0.5)
    return docs.withColumn(
        output_col, apply_text_udf(docs.sparkSession, match_terms, _HITS_SCHEMA)
    ).withColumn(output_col, toxicity)


def remove_toxic_docs(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows with a toxicity score below 0.5."""
    toxicity_col = unique_column_name()
    return (
        with_toxicity(docs, lexicon, toxicity_col)
        .filter(~F.col(toxicity_col)["is_toxic"])
        .drop(toxicity_col)
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_labelled: int = 10_000,
    min_precision: float = 0.75,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict ``labels.toxic`` = 1, and tune its threshold.

    Fits on a deterministic sample of at most ``max_labelled`` labelled documents, with exact and near duplicates
    removed. Candidates are terms that appear in at least two toxic documents and have at least ``min_precision`` of
    their occurrences in toxic documents. A term's weight is its smoothed precision. Null labels are ignored, and
    ``base_lexicon`` is returned unchanged if there are no toxic examples.
    """
    sampled_labels = bounded_sample(resolve_labels(labels, "toxic"), max_labelled)
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = deduplicated.groupBy("text").agg(F.max("label").alias("label"))
    sample = _drop_near_duplicates(
        materialize(
            sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
    )

    candidates = _find_candidate_terms(sample, min_precision)
    terms = _select_covering_terms(
        sample.filter(F.col("label") == 1), candidates, base_lexicon.exceptions
    )
    lexicon = replace(
        base_lexicon,
        weights={
            **base_lexicon.weights,
            **{term: candidates[term].weight for term in terms},
        },
    )

    scored = with_toxicity(sample, lexicon).select(
        "toxicity.weight", "toxicity.n_words", "label"
    )
    return _tune_threshold(lexicon, scored.filter(F.col("weight") > 0).collect())


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near duplicates from a bounded sample.

    A text is kept if, within its label and in hash order, it is the first to contain at least half of its sketched
    shingles. Without this, every word of a toxic text with many edited copies would look abusive.
    """
    keyed = sample.withColumn("key", F.xxhash64("text"))
    sketches = keyed.select(
        "key",
        "label",
        apply_text_udf(
            sample.sparkSession, _compute_minhash_sketches, "array<long>"
        ).alias("sketch"),
    )
    owner = F.struct("key", F.size("sketch").alias("shingles")).alias("holder")
    shingles = sketches.select("label", owner, F.explode("sketch").alias("shingle"))
    first_seen_counts = (
        shingles.groupBy("label", "shingle")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    retained_keys = materialize(
        first_seen_counts.filter(2 * F.col("count") >= F.col("holder.shingles")).select(
            "holder.key"
        )
    )
    return keyed.join(F.broadcast(retained_keys), "key", "left_semi").drop("key")


def _compute_minhash_sketches(texts: pa.Array) -> pa.ListArray:
    """Return each text's bottom-k MinHash sketch: its smallest shingle hashes, which near duplicates mostly share."""
    words, sketches = split_on_whitespace(texts), []
    for hashes in np.split(
        hash_words(to_python_strings(words.distinct))[words.codes], words.bounds[1:-1]
    ):
        for _ in range(min(_SHINGLE_WORDS, len(hashes)) - 1):
            hashes = hash_bigrams(hashes)
        sketches.append(np.unique(hashes)[:_SKETCH_SHINGLES].view(np.int64))
    return pa.array(sketches, pa.list_(pa.int64()))


def _count_term_frequencies(texts: pa.Array) -> pa.MapArray:
    """Count the occurrences of each word and stem in each text."""
    rows = []
    for text in to_python_strings(texts):
        words = normalize_words(text)
        stems = [
            word[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
        rows.append(list(Counter(words + stems).items()))
    return pa.array(rows, pa.map_(pa.string(), pa.int32()))


def _find_candidate_terms(
    sample: DataFrame, min_precision: float
) -> dict[str, _Candidate]:
    """Return the terms that meet the minimum document frequency and precision for the lexicon."""
    terms = sample.select(
        "label",
        apply_text_udf(
            sample.sparkSession, _count_term_frequencies, "map<string, int>"
        ).alias("terms"),
    )
    label = F.col("label")
    capped_frequency = F.least("uses", F.lit(_MAX_TERM_FREQUENCY))
    counts = terms.select(label, F.explode("terms").alias("term", "uses")).groupBy(
        "term"
    )
    counts = counts.agg(
        F.sum(label * capped_frequency).alias("toxic_uses"),
        F.sum(capped_frequency).alias("uses"),
        F.sum(label).alias("toxic_documents"),
        F.count("*").alias("documents"),
    )
    is_candidate = (F.col("toxic_documents") >= _MIN_DOCUMENTS) & (
        F.col("toxic_uses") >= min_precision * F.col("uses")
    )
    base_rate = sample.agg(F.avg(label)).first()[0]
    return {
        row.term: _Candidate(
            weight=row.toxic_uses / (row.uses + _MAX_TERM_FREQUENCY),
            is_proven=_log_likelihood_ratio(
                row.toxic_documents, row.documents, base_rate
            )
            >= _CONCLUSIVE_LOG_LIKELIHOOD_RATIO,
        )
        for row in counts.filter(is_candidate).collect()
    }


def _log_likelihood_ratio(n_toxic: int, n_documents: int, base_rate: float) -> float:
    """Return the one-sided log-likelihood ratio that documents with a term are toxic more often than ``base_rate``."""
    if n_toxic <= base_rate * n_documents:
        return 0.0
    outcomes = ((n_toxic, base_rate), (n_documents - n_toxic, 1 - base_rate))
    return sum(
        observed * math.log(observed / (rate * n_documents))
        for observed, rate in outcomes
        if observed
    )


def _select_covering_terms(
    toxic_docs: DataFrame,
    candidates: Mapping[str, _Candidate],
    exceptions: Sequence[str],
) -> list[str]:
    terms = sorted(candidates)
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    matcher = LexiconMatcher(
        {term: candidates[term].weight for term in terms}, exceptions
    )

    def count_occurrences(texts: pa.Array) -> pa.Array:
        matched_ids = (
            [term_ids[term] for _, term in matcher.occurrences(normalize_words(text))]
            for text in to_python_strings(texts)
        )
        return pa.array(
            [list(Counter(ids).items()) for ids in matched_ids],
            pa.map_(pa.int32(), pa.int32()),
        )

    postings: list[dict[int, int]] = [{} for _ in terms]
    doc_term_counts = toxic_docs.select(
        apply_text_udf(toxic_docs.sparkSession, count_occurrences, "map<int, int>")
    )
    for doc_index, (term_counts,) in enumerate(doc_term_counts.collect()):
        for term_id, count in term_counts.items():
            postings[term_id][doc_index] = min(count, _MAX_TERM_FREQUENCY)
    return _greedy_set_cover(terms, [candidates[term] for term in terms], postings)


def _greedy_set_cover(
    terms: Sequence[str],
    candidates: Sequence[_Candidate],
    postings: Sequence[Mapping[int, int]],
) -> list[str]:
    """Greedily select terms by marginal gain, given each term's frequency per toxic document in ``postings``.

    A document's weight starts at 1 and halves with each selected term it contains. A term's support, the total
    weight of its documents, must be at least 2, which excludes rare words that a few toxic documents share by
    chance. Statistically significant terms (``is_proven``) are exempt, since one may be the only match in an unseen
    document. Ties go to the most specific term.
    """
    doc_weights: dict[int, float] = defaultdict(lambda: 1.0)

    def priority(term_id: int) -> tuple[float, float, int]:
        term = terms[term_id]
        coverage = math.fsum(
            doc_weights[doc_index] * count
            for doc_index, count in postings[term_id].items()
        )
        return (
            -candidates[term_id].weight * coverage,
            1.5 * term.endswith(STEM_WILDCARD) - len(term),
            -term_id,
        )

    # Lazy greedy: coverage never increases, so a priority is only recomputed when it reaches the top of the heap.
    heap = sorted(map(priority, range(len(terms))))
    selected = {}
    selected_stems = set()
    while heap:
        term_id = -heapq.heappop(heap)[-1]
        term, support = terms[term_id], math.fsum(
            doc_weights[doc_index] for doc_index in postings[term_id]
        )
        stems = {
            stem + STEM_WILDCARD for stem in _stems(term.removesuffix(STEM_WILDCARD))
        }
        overlaps = term in selected_stems or any(stem in selected for stem in stems)
        if overlaps or not (candidates[term_id].is_proven or support >= _MIN_DOCUMENTS):
            continue
        if heap and priority(term_id) > heap[0]:
            heapq.heappush(heap, priority(term_id))
            continue
        selected[term] = None
        selected_stems |= stems
        for doc_index in postings[term_id]:
            doc_weights[doc_index] /= 2
    return list(selected)


def _stems(word: str) -> list[str]:
    return [word[:length] for length in _STEM_LENGTHS if length <= len(word)]


def _tune_threshold(
    lexicon: Lexicon, docs_with_hits: Sequence[tuple[float, int, int]]
) -> Lexicon:
    """Choose the padding and threshold that minimise misclassifications over ``(weight, n_words, label)`` rows."""
    best_lexicon, best_gain = lexicon, 0
    for padding in _PADDINGS:
        gains: Counter[float] = Counter()
        for weight, n_words, label in docs_with_hits:
            gains[weight / (n_words + padding)] += 1 if label else -1
        densities = sorted(gains, reverse=True)
        for total_gain, (min_flagged, max_unflagged) in zip(
            accumulate(map(gains.get, densities)), pairwise([*densities, 0.0])
        ):
            if total_gain > best_gain:
                # Use the geometric mean of the two densities, floored at a third of the lowest flagged density.
                threshold = max(math.sqrt(min_flagged * max_unflagged), min_flagged / 3)
                best_lexicon = replace(lexicon, padding=padding, threshold=threshold)
                best_gain = total_gain
    return best_lexicon
