"""Deciles of many cohorts. All features are made up for the test."""

from termwatch.analytics.dropout import feature_deciles
from termwatch.features.families import MOVEMENT


def test_deciles_are_aggregated_before_unpivoting_features(spark, capsys):
    null_feature, *populated_features = MOVEMENT.numeric_features
    feature_exprs = (
        f"nullif(id DIV 12, 0) + {100 * index} AS {name}"
        for index, name in enumerate(populated_features)
    )
    features_df = spark.range(12 * 12).selectExpr(
        "string(nullif(id % 12, 0)) AS cohort",
        f"int(NULL) AS {null_feature}",
        *feature_exprs,
    )
    deciles_df = feature_deciles({"movement": features_df})
    deciles_df.explain()
    assert sorted(map(tuple, deciles_df.collect()), key=str) == sorted(
        (
            ("movement", cohort, name, decile, 11, 100.0 * index + decile + 1)
            for cohort in (None, *map(str, range(1, 12)))
            for index, name in enumerate(populated_features)
            for decile in range(1, 10)
        ),
        key=str,
    )
    assert (
        "Generate"
        not in capsys.readouterr().out.rpartition("partial_percentile_approx")[2]
    )
