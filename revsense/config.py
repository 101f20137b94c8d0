"""Defaults shared by training, evaluation and scoring.

The values reproduce the original review-polarity job: two text fields,
30,000 terms per field kept from terms seen in at least two rows, an 80/20
split keyed on the review id with seed 42, and 3-fold tuning.  As many
folds are scored concurrently as the session has cores, but at most ``parallelism``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

TEXT_FIELDS = ("title", "review")

# Files of the labelled table.
TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"

# Token pattern: maximal runs of ASCII letters, digits and underscore after
# lower-casing (the complement of Java's ASCII \W).
TOKEN_PATTERN = "[a-z0-9_]+"

# Model names in voter order: the vote breaks ties toward the earlier voter.
MODEL_NAMES = ("naive_bayes", "logistic_regression", "linear_svm")
ENSEMBLE = "ensemble"

# Grids of the original tuning.
LR_GRID = ((0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5))
SVM_GRID = (0.01, 0.1)


@dataclass(frozen=True)
class TrainConfig:
    """Settings of one training run; saved inside the bundle."""

    text_fields: tuple = TEXT_FIELDS
    token_pattern: str = TOKEN_PATTERN
    stem: bool = True
    vocab_size: int = 30000
    min_df: float = 2.0
    seed: int = 42
    train_percent: int = 80
    num_folds: int = 3
    parallelism: int = 16
    max_iter: int = 100
    nb_smoothing: float = 1.0
    lr_grid: tuple = LR_GRID
    svm_grid: tuple = SVM_GRID

    def to_dict(self) -> dict:
        d = asdict(self)
        d["text_fields"] = list(self.text_fields)
        d["lr_grid"] = [list(p) for p in self.lr_grid]
        d["svm_grid"] = list(self.svm_grid)
        return d

    @classmethod
    def from_dict(cls, d: dict) -> "TrainConfig":
        d = dict(d)
        d["text_fields"] = tuple(d["text_fields"])
        d["lr_grid"] = tuple(tuple(p) for p in d["lr_grid"])
        d["svm_grid"] = tuple(d["svm_grid"])
        return cls(**d)
