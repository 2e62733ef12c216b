"""The schema of a labelled corpus, and constants shared across reports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

DEFAULT_THRESHOLD = 0.5

# The models in a study, in report order.
BASELINE = "baseline"
THRESHOLD_TUNED = "threshold_tuned"
BALANCED = "class_weight_balanced"
NEURAL = "distilbert"
LINEAR_MODELS = (BASELINE, THRESHOLD_TUNED, BALANCED)
MODEL_ORDER = (*LINEAR_MODELS, NEURAL)

_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class LabelSpec:
    """The columns of a labelled corpus and the roles of its labels.

    Attributes:
        labels: The binary label columns. All label lists and pairs follow this order.
        id_col: The text ID column. Values need not be unique.
        text_col: The column that holds the text.
        parent: A general label of which the others are subtypes. Required for partial-miss reports.
        rare: The minority labels tracked by the class imbalance reports.
    """

    labels: tuple[str, ...]
    id_col: str = "id"
    text_col: str = "comment_text"
    parent: str | None = None
    rare: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.labels) < 2:
            raise ValueError("A multi-label corpus needs at least two labels")
        if invalid_names := [
            name for name in self.required if not _PLAIN_NAME.fullmatch(name)
        ]:
            raise ValueError(
                f"Column names may hold only letters, digits and underscores: {invalid_names}"
            )
        if len({name.lower() for name in self.required}) < len(self.required):
            raise ValueError(f"Column names repeat: {list(self.required)}")
        referenced_labels = [*self.rare, *([self.parent] if self.parent else [])]
        if unknown_labels := [
            name for name in referenced_labels if name not in self.labels
        ]:
            raise ValueError(f"Not among the labels: {unknown_labels}")

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that a corpus must have."""
        return (self.id_col, self.text_col, *self.labels)

    def require_parent(self) -> None:
        """Raise ``ValueError`` if no parent label is set. Jobs call this first to fail fast."""
        if self.parent is None:
            raise ValueError("Partial misses need a parent label")

    @property
    def specific(self) -> tuple[str, ...]:
        """The child labels, i.e. all labels except the parent."""
        self.require_parent()
        return tuple(label for label in self.labels if label != self.parent)

    @property
    def pairs(self) -> tuple[tuple[str, str], ...]:
        """All pairs of distinct labels, in label order."""
        return tuple(combinations(self.labels, 2))

    @property
    def caught_col(self) -> str:
        """The partial-miss report column that counts rows where the parent label was predicted."""
        return f"{self.parent}_caught_count"

    def per_label(self, *prefixes: str) -> list[str]:
        """Return ``<prefix>_<label>`` column names, grouped by label."""
        return [f"{prefix}_{label}" for label in self.labels for prefix in prefixes]


# The six toxicity labels of a toxic-comment corpus.
TOXIC_COMMENTS = LabelSpec(
    labels=("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"),
    parent="toxic",
    rare=("severe_toxic", "threat", "identity_hate"),
)
