"""Tests for extracting categories, tokens and bigrams from a synthetic row."""

from termwatch.models.vectors import InputColumns
from termwatch.session import materialize, create_local_dataframe


def test_tokens_are_extracted_once_before_explode(spark, capsys):
    df = materialize(
        create_local_dataframe(
            spark,
            [(None, "a b a b", None)],
            "level string, events string, profile string",
        )
    )
    values_df = InputColumns([], ["level"], ["events", "profile"]).values(df)
    values_df.explain()
    assert sorted(values_df.collect()) == [
        (0, None),
        (1, "a"),
        (1, "b"),
        (2, "a b"),
        (2, "b a"),
        (3, None),
        (4, None),
    ]
    (plan_node,) = (
        node
        for node in capsys.readouterr().out.split("+- ")
        if "regexp_extract_all" in node
    )
    assert "Project" in plan_node
