"""Feature configuration and hyperparameters for the dropout classifier."""

from __future__ import annotations

from dataclasses import dataclass

from termwatch.operators.splitting import SEED
from termwatch.vocabulary import LABEL, TEXT_COLUMNS

MAX_DEPTH = 8
# Size limit for the trees of one model group, which are broadcast together.
MAX_GROUP_BYTES = 160 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. Every column except the label and ``drop_columns`` is a feature.

    ``text_columns`` are tokenized into unigrams and bigrams. Other string columns and ``category_columns`` are
    categorical, and the first ``paired_categories`` of them are also combined into pairwise feature crosses.

    There is no minimum leaf size. ``leaf_penalty`` is an L2 regularization term added to a leaf's total weight,
    which shrinks the values of small leaves towards 0. Each split is the best among ``inputs_per_split`` randomly
    sampled features, and must reduce the regularized loss by more than ``min_split_gain``. Each pass over the data
    completes ``trees_per_pass`` trees for each of up to ``models_per_group`` models.
    """

    label: str = LABEL
    drop_columns: tuple[str, ...] = (
        "target_id",
        "cohort",
        "student_id",
        "end_date",
        "file_id",
        "id",
    )
    text_columns: tuple[str, ...] = TEXT_COLUMNS
    category_columns: tuple[str, ...] = ("edu_year",)
    paired_categories: int = 16
    rounds: int = 1000
    depth: int = 6
    learning_rate: float = 0.1
    leaf_penalty: float = 10.0
    min_split_gain: float = 0.0
    inputs_per_split: int = 16
    trees_per_pass: int = 10
    seed: int = SEED
    models_per_group: int = 256

    def __post_init__(self) -> None:
        counts = (
            self.rounds,
            self.depth,
            self.inputs_per_split,
            self.trees_per_pass,
            self.models_per_group,
        )
        if min(*counts, self.learning_rate, self.leaf_penalty) <= 0:
            raise ValueError(
                "the counts, the learning rate and the leaf penalty of a model must be positive"
            )
        if self.depth > MAX_DEPTH or self.group_size == 0:
            raise ValueError(
                f"a model may have depth {MAX_DEPTH} and take {MAX_GROUP_BYTES >> 20} MiB"
            )

    @property
    def group_size(self) -> int:
        """The number of models trained together: ``models_per_group``, capped to fit in ``MAX_GROUP_BYTES``."""
        model_bytes = self.rounds * (12 * self.depth + 8 * 2**self.depth)
        return min(self.models_per_group, MAX_GROUP_BYTES // model_bytes)
