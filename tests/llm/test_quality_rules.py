"""The all-caps, garbled and encoded texts in these tests are synthetic."""

import base64
import math
import random
import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termwatch.llm import jobs
from termwatch.llm.pieces import hash_bigrams, hash_words
from termwatch.llm.quality_rules import (
    QualityRules,
    compute_language_bands,
    with_quality_verdict,
    without_low_quality,
)
from termwatch.llm.text_measures import with_measures
from termwatch.llm.vocabularies import (
    BYTE_FALLBACK_MODEL,
    MULTILINGUAL_RANKS,
    resolve_vocabulary_path,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    library_encoding,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of

RUSSIAN_TEXT = """
    Утром над рекой стоял густой туман, и старый рыбак долго не решался отвязать лодку. Он курил у воды, слушал, как
    просыпается деревня, и вспоминал прошлую осень. Когда солнце наконец поднялось над лесом, ветер разогнал облака, а
    на другом берегу показались дети с корзинами. Они смеялись, махали руками и звали его скорее плыть к ним за грибами.
"""


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0d]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def get_quality_verdicts(spark, rows):
    docs = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    return [
        row["quality"]
        for row in rows_of(with_quality_verdict(docs.coalesce(2)).orderBy("doc_id"))
    ]


def make_unknown_language_text(text):
    """Reverse the text to simulate a language the vocabularies do not cover."""
    return text[::-1]


def test_measures_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "é#", " ", " ", "\n", "\r", "\u00a0"], k=n))
        for n in range(80)
    ]
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + list(enumerate(random_texts)))
    )
    model = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(BYTE_FALLBACK_MODEL))
    )
    for row in assert_only_column_added(
        docs, with_measures(docs, output="measured"), "measured"
    ):
        words = re.findall(r"[^\x20\x09-\x0d]+", row["text"] or "")
        tokens = [token for word in words for token in model.encode(word)]
        expected = reference_counts(row["text"]) | {
            "n_piece_tokens": len(tokens),
            "n_byte_level_tokens": sum(
                len(library_encoding(MULTILINGUAL_RANKS).encode(f" {word}"))
                for word in words
            ),
            "n_fallback_tokens": sum(map(model.is_byte, tokens)),
            "token_entropy": sum(
                n / len(tokens) * math.log2(len(tokens) / n)
                for n in Counter(tokens).values()
            ),
        }
        assert {name: row["measured"][name] for name in expected} == pytest.approx(
            expected
        )


def test_rare_languages_fall_back_to_script_band(spark):
    rng = random.Random(2)
    cases = [
        (generate_text(1), "Latin", []),
        (RUSSIAN_TEXT, "Cyrillic", []),
        (
            " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)),
            "Latin",
            ["short_tokens"],
        ),
        (
            generate_text(2).replace("e", ""),
            "Latin",
            ["short_tokens", "byte_fallback"],
        ),
        (
            " ".join("-".join(rng.choices(["yes", "no"], k=6)) for _ in range(90)),
            "Latin",
            ["low_entropy"],
        ),
    ]
    verdicts = get_quality_verdicts(spark, [(text, None) for text, _, _ in cases])
    assert [
        (verdict["script"], verdict["faults"], verdict["kept"]) for verdict in verdicts
    ] == [(script, faults, not faults) for _, script, faults in cases]


def test_bands_are_per_language_and_not_skewed_by_near_duplicates(spark):
    probes = [
        (generate_text(0), "en"),
        (generate_text(0).upper(), "en"),
        (make_unknown_language_text(generate_text(0)), "en"),
        (make_unknown_language_text(generate_text(0)), None),
    ]
    baseline = [(generate_text(n), "en") for n in range(1, 41)] + [
        (make_unknown_language_text(generate_text(n)), None) for n in range(1, 41)
    ]
    near_duplicates = [
        (f"{generate_text(99, 400).upper()} {n}", "en") for n in range(100)
    ]
    kept_flags = [
        verdict["kept"]
        for verdict in get_quality_verdicts(spark, probes + baseline + near_duplicates)
    ]
    assert kept_flags == [True, False, False, True] + [True] * len(baseline) + [
        False
    ] * len(near_duplicates)


@pytest.mark.parametrize("texts", [10, 18, 19])
def test_rejects_all_caps_text_in_language_with_few_documents(spark, texts):
    verdicts = get_quality_verdicts(
        spark,
        [(generate_text(0).upper(), "en")]
        + [(generate_text(n), "en") for n in range(1, texts + 1)],
    )
    assert [verdict["kept"] for verdict in verdicts] == [False] + [True] * texts


def test_rare_language_does_not_use_common_language_band(spark):
    rows = [(generate_text(n), "en") for n in range(40)] + [
        (make_unknown_language_text(generate_text(n)), "rare") for n in range(2)
    ]
    assert all(verdict["kept"] for verdict in get_quality_verdicts(spark, rows))


def test_sparse_length_bucket_derives_entropy_threshold_from_nearest_buckets(spark):
    small_vocabulary = sorted(set(generate_text(0, 2_000).split()))[::3]
    low_entropy_text = " ".join(random.Random(3).choices(small_vocabulary, k=3_000))
    texts = [
        low_entropy_text,
        generate_text(0, 5_000),
        *(generate_text(n, 1_500) for n in range(1, 31)),
    ]
    verdicts = get_quality_verdicts(spark, [(text, "en") for text in texts])
    assert [verdict["faults"] for verdict in verdicts] == [["low_entropy"]] + [[]] * 31


def test_long_clean_texts_are_kept_among_short_ones(spark):
    texts = [generate_text(100 + n, 120 << n) for n in range(1, 10)] + [
        generate_text(n) for n in range(60)
    ]
    assert all(
        verdict["kept"]
        for verdict in get_quality_verdicts(spark, [(text, "en") for text in texts])
    )


def test_language_band_matches_reference(spark):
    rng = random.Random(5)
    word_counts = [60] * 9 + [300] * 4 + [5_000] * 2 + [90_000]
    rows = [
        (n, n_words, *(rng.randrange(60, 99) / divisor for divisor in (25, 100)))
        for n, n_words in enumerate(word_counts)
    ]
    schema = "copy_key long, n_words long, chars_per_token double, entropy_share double"
    measures_df = create_local_dataframe(spark, rows, schema).selectExpr(
        "struct('en' AS lang, 'Latin' AS script) AS language",
        "struct(*, 0L AS words_hash, false AS base_failed, 0D AS fallback_share) AS measures",
    )

    def shrink_to_prior(estimate, n_docs, prior):
        return estimate + (prior - estimate) * 0.8 ** (n_docs - 1)

    shares_by_bucket = {
        n_words.bit_length(): [row[3] for row in rows if row[1] == n_words]
        for n_words in word_counts
    }
    entropy_thresholds = []
    for bucket in range(1, 32):
        neighbours = [
            (abs(other_bucket - bucket), shares)
            for other_bucket, shares in shares_by_bucket.items()
            if other_bucket != bucket
        ]
        weights = [
            shrink_to_prior(1, len(shares), 0) * 0.25**distance
            for distance, shares in neighbours
        ]
        baseline = math.sumprod(
            weights,
            [median(shares) * 0.97**distance for distance, shares in neighbours],
        ) / sum(weights)
        baseline = (
            shrink_to_prior(
                median(shares_by_bucket[bucket]),
                len(shares_by_bucket[bucket]),
                baseline,
            )
            if bucket in shares_by_bucket
            else baseline
        )
        entropy_thresholds.append(shrink_to_prior(0.93 * baseline, len(rows), 0.5))
    (actual,) = rows_of(compute_language_bands(measures_df, QualityRules()))
    assert actual["band"]["min_entropy_share"] == pytest.approx(entropy_thresholds)
    min_chars_per_token = 0.86 * median(row[2] for row in rows)
    assert actual["band"]["min_chars_per_token"] == pytest.approx(
        shrink_to_prior(min_chars_per_token, len(rows), 1.5)
    )


def test_texts_sharing_a_bigram_all_contribute_to_band(spark):
    words = generate_text(0, 100_000).split()
    min_hash_index = hash_bigrams(hash_words(words)).view("int64").argmin()
    bigram = " ".join(words[min_hash_index : min_hash_index + 2])
    rows = [(generate_text(0).upper(), "en")] + [
        (f"{generate_text(n)} {bigram}", "en") for n in range(1, 41)
    ]
    assert [verdict["kept"] for verdict in get_quality_verdicts(spark, rows)] == [
        False
    ] + [True] * 40


def test_band_ignores_shorter_lower_quality_duplicate(spark):
    schema = "words_hash long, n_words long, chars_per_token double"
    measures_df = create_local_dataframe(
        spark, [(2, 60, 2.0), (1, 70, 4.0)], schema
    ).selectExpr(
        "struct('en' AS lang, 'Latin' AS script) AS language",
        "struct(*, 7L AS copy_key, false AS base_failed, 0D AS fallback_share, 0.9D AS entropy_share) AS measures",
    )
    other_key_df = measures_df.withColumn(
        "measures", measures_df["measures"].withField("copy_key", F.lit(8).cast("long"))
    )
    (row,) = rows_of(
        compute_language_bands(measures_df.union(other_key_df), QualityRules())
    )
    assert row["band"]["min_chars_per_token"] == pytest.approx(
        0.2 * 0.86 * 4.0 + 0.8 * 1.5
    )


def test_base_rules_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    word_lists = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:75] + distinct_words[:25],
        distinct_words[:74] + distinct_words[:26],
        [],
    ]
    verdicts = get_quality_verdicts(
        spark, [(" ".join(words), "en") for words in word_lists]
    )
    assert [verdict["base_failed"] for verdict in verdicts] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert (verdicts[-1]["chars_per_token"], verdicts[-1]["kept"]) == (None, False)


def test_filtering_keeps_rows_unchanged(spark):
    clean_rows = [
        (None, generate_text(1)),
        (30, generate_text(2)),
        (30, generate_text(2)),
    ]
    docs = with_clashing_columns(documents(spark, make_edge_case_rows() + clean_rows))
    expected = with_clashing_columns(
        documents(
            spark, clean_rows + [row for row in make_edge_case_rows() if row[0] == -5]
        )
    )
    assert_same_rows(without_low_quality(docs), expected)
    assert rows_of(without_low_quality(docs.limit(0))) == []


def test_job_matches_reference_counts_and_keeps_high_quality_documents(
    spark, medium_dir
):
    results_by_id = index_by_id(jobs.fertility_rules(spark, medium_dir))
    for row in read_table_rows(medium_dir, "documents"):
        assert (
            reference_counts(row["text"]).items()
            <= results_by_id[row["doc_id"]].items()
        )
    eligible_labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if not results_by_id[row["doc_id"]]["base_failed"]
    ]
    confusion_matrix = Counter(
        (row["quality"], results_by_id[row["doc_id"]]["kept"])
        for row in eligible_labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
