"""The insults in these tests, and the language with the stem 'zorg', are synthetic."""

import random
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termwatch.llm import jobs
from termwatch.llm.corpus import is_held_out, read_table
from termwatch.llm.lexicon import LexiconMatcher, normalize_words, readings
from termwatch.llm.toxicity import (
    Lexicon,
    fit_lexicon,
    with_toxicity,
    remove_toxic_docs,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of

LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 0.5, "trash*": 0.5, "trashy": 0.25, "shut up": 0.25},
    threshold=0.02,
)


def hits(text):
    return sorted(
        LexiconMatcher(LEXICON.weights, LEXICON.exceptions).hits_in_any(readings(text))
    )


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200bio\u0336t",
    ],
)
def test_obfuscated_terms_are_normalized(text):
    assert hits(f"what an {text}, really") == ["idiot"]


def test_digit_one_matches_both_i_and_l():
    matcher = LexiconMatcher(
        {"kill yourself": 1.0, "fail": 0.5, "fall": 0.25}, ["will kill yourself"]
    )
    expected = {
        "k111 yourse1f": ["kill yourself"],
        "w111 k111 yourse1f": [],
        "klii yourseif": [],
        "fall": ["fall"],
        "fail": ["fail"],
        "fa1l": ["fail"],
        "fal1": ["fall"],
    }
    assert {text: matcher.hits(normalize_words(text)) for text in expected} == expected


def test_normalization_preserves_numbers_and_accents():
    assert normalize_words("In 1337, $5 bought thé!") == [
        "in",
        "1337",
        "$5",
        "bought",
        "thé",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("closer idiotic", []),
        ("1o$er l053r loser", ["loser"] * 3),
        ("Shut...  UP", ["shut up"]),
        ("trashy", ["trash*"]),
        ("@loser go away", ["loser"]),
        ("Stop!loser, you id!ot", ["idiot", "loser"]),
        ("Shut up!Loser!You", ["loser", "shut up"]),
        ("@lo$er loser!lo$er", ["loser"] * 3),
        ("idiot, mail me@example.org", ["idiot"]),
        ("an idiot-proof trash can", []),
        ("idiot, a trash can is no trash canal", ["idiot", "trash*"]),
    ],
)
def test_matching_respects_word_boundaries_stems_and_exceptions(text, expected):
    assert hits(text) == expected


@given(
    st.lists(st.text("ab", min_size=1, max_size=3)),
    st.sets(st.from_regex(r"[ab]{1,2}( [ab])?\*?", fullmatch=True)),
)
def test_automaton_matches_per_term_regex_search(words, terms):
    text = f" {' '.join(words)} "
    expected = {
        (match.start(), term)
        for term in terms
        for match in re.finditer(
            f"(?= {term[:-1] if term.endswith('*') else term + ' '})", text
        )
    }
    assert set(LexiconMatcher(dict.fromkeys(terms, 1.0)).occurrences(words)) == expected


def test_scores_decrease_with_length_and_edge_case_rows_score_zero(spark):
    insult_rows = [
        (50, "you idiot"),
        (51, f"{generate_text(1, 29)} idiot"),
        (52, f"{generate_text(1, 50_000)} idiot"),
    ]
    docs = with_clashing_columns(documents(spark, make_edge_case_rows() + insult_rows))
    rows = assert_only_column_added(docs, with_toxicity(docs, LEXICON), "toxicity")
    scores = {
        row["doc_id"]: row["toxicity"]["score"]
        for row in rows
        if row["toxicity"]["score"] != 0
    }
    assert scores == pytest.approx({50: 1 / 1.44, 51: 0.5, 52: 1 / 1001.42})
    assert_same_rows(
        remove_toxic_docs(docs, LEXICON),
        docs.filter("doc_id IS NULL OR doc_id NOT IN (50, 51)"),
    )
    assert rows_of(with_toxicity(docs.limit(0), LEXICON)) == []


def test_fit_learns_stems_and_ignores_words_from_duplicated_text(spark):
    rng = random.Random(5)

    def append_insults(text):
        return " ".join(
            [text, *("zorg" + "".join(rng.choices("aeoukt", k=5)) for _ in range(3))]
        )

    benign_text = " ".join(f"{letter}quux" for letter in "abcdefghjkmnop")
    examples = [(generate_text(n), 0) for n in range(80)] + [
        (append_insults(generate_text(n)), 1) for n in range(80, 100)
    ]
    examples += [
        (append_insults(f"{generate_text(0)} {benign_text}"), 1) for _ in range(30)
    ] + [(None, 1), ("unlabelled", None)]
    docs = with_clashing_columns(
        documents(spark, [(n, text) for n, (text, _) in enumerate(examples)] * 2)
    )
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    lexicon = fit_lexicon(docs, labels)

    learned_terms = lexicon.weights.keys() - Lexicon().weights.keys()
    assert "zorg*" in learned_terms and len(learned_terms) < 5
    unseen_docs = documents(
        spark,
        [
            (1, append_insults(generate_text(500))),
            (2, generate_text(501)),
            (3, f"{generate_text(502)} Z0RGED z0rgish zorgs"),
        ],
    )
    assert list(index_by_id(remove_toxic_docs(unseen_docs, lexicon))) == [2]


def test_fit_ignores_benign_words_in_toxic_near_duplicates(spark):
    benign_text = " ".join(f"{letter}quux" for letter in "abcdefghjkmnop")
    examples = [(generate_text(n), 0) for n in range(400)] + [
        (f"{generate_text(n)} zorg zorg", 1) for n in range(400, 420)
    ]
    examples += [
        (f"{generate_text(999)} {benign_text} zorg zorg {generate_text(n, 2)}", 1)
        for n in range(210)
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    lexicon = fit_lexicon(docs, labels)

    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"zorg"}
    unseen_docs = documents(
        spark, [(1, f"{generate_text(500)} {benign_text}"), (2, examples[-1][0])]
    )
    assert list(index_by_id(remove_toxic_docs(unseen_docs, lexicon))) == [1]


def test_fit_learns_all_co_occurring_insults(spark):
    insults = ["zorg", "snarg", "fnord", "gronk", "plugh", "xyzzy"]
    examples = [(generate_text(n), 0) for n in range(90)] + [
        (" ".join([generate_text(n), *insults]), 1) for n in range(90, 98)
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    assert fit_lexicon(docs, labels).weights.keys() - Lexicon().weights.keys() == set(
        insults
    )


def test_fit_learns_rare_long_term_among_many_frequent_candidates(spark):
    rng = random.Random(6)
    rare_term = "housework" + "zorg" * 10
    frequent_terms = ["".join(rng.choices("bcdfgkpqvxz", k=8)) for _ in range(1_500)]
    examples = [(f"{generate_text(n)} housework", 0) for n in range(40)] + [
        (f"{generate_text(n)} {rare_term}", 1) for n in range(40, 43)
    ]
    examples += [(" ".join(rng.sample(frequent_terms * 2, 3_000)), 1) for _ in range(3)]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = create_local_dataframe(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    assert rare_term in fit_lexicon(docs, labels).weights


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_fit_returns_default_lexicon_without_toxic_examples(spark, rows):
    labels = create_local_dataframe(spark, rows, "doc_id long, toxic int")
    assert (
        fit_lexicon(
            documents(spark, [(doc_id, "shut up") for doc_id, _ in rows]), labels
        )
        == Lexicon()
    )


def test_job_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = index_by_id(jobs.toxicity_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert index_by_id(jobs.toxicity_scores(spark, str(tmp_path))) == scores
