"""Brute-force reference implementations of the library's algorithms, for in-memory tables."""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np


def assign_split(key: object) -> tuple[str, str | None]:
    def is_held_out(salt: str) -> bool:
        return (
            int(hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()[:8], 16) % 100 < 20
        )

    if is_held_out("outer"):
        return "validation", None
    return "train", "tune" if is_held_out("inner") else "inner_train"


def terms_of(text: str, longest: int = 2, lower: bool = True) -> list[str]:
    words = re.findall(r"\w{2,}", text.lower() if lower else text)
    return [
        " ".join(words[start : start + n])
        for n in range(1, longest + 1)
        for start in range(len(words) - n + 1)
    ]


def fit_idf(
    texts: Sequence[str],
    max_features: int = 50_000,
    max_df: float = 0.95,
    split: Callable = terms_of,
) -> dict[str, float]:
    documents = [split(text) for text in texts]
    term_freq = Counter(term for terms in documents for term in terms)
    doc_freq = Counter(term for terms in documents for term in set(terms))
    candidates = [
        term for term in doc_freq if 3 <= doc_freq[term] <= max_df * len(texts)
    ]
    vocabulary = sorted(candidates, key=lambda term: (-term_freq[term], term))[
        :max_features
    ]
    return {
        term: np.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
        for term in sorted(vocabulary)
    }


def tfidf_matrix(
    texts: Sequence[str], idf: Mapping[str, float], split: Callable = terms_of
) -> np.ndarray:
    term_to_index = {term: index for index, term in enumerate(idf)}
    matrix = np.zeros((len(texts), len(idf)))
    for row, text in zip(matrix, texts):
        for term in split(text):
            if term in term_to_index:
                row[term_to_index[term]] += idf[term]
        row /= np.linalg.norm(row) or 1
    return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def predict_probabilities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    return sigmoid(x @ params[:-1] + params[-1])


def compute_sample_weights(y: np.ndarray, balanced: bool) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))


def compute_objective(
    x: np.ndarray, y: np.ndarray, balanced: bool, params: np.ndarray
) -> float:
    logits = x @ params[:-1] + params[-1]
    return params @ params / 2 + compute_sample_weights(y, balanced) @ (
        np.logaddexp(0, logits) - y * logits
    )


def solve_newton_dual(
    x: np.ndarray, y: np.ndarray, balanced: bool = False, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression coefficients and intercept using Newton's method in dual form."""
    if len(set(y)) == 1:
        return np.append(np.zeros(x.shape[1]), np.inf if y[0] else -np.inf)
    design_matrix = np.column_stack([x, np.ones(len(x))])
    gram = design_matrix @ design_matrix.T
    weights = c * compute_sample_weights(y, balanced)
    dual_coef = np.zeros(len(x))
    for _ in range(60):
        p = sigmoid(gram @ dual_coef)
        residual = dual_coef + weights * (p - y)
        if np.abs(residual).max() < 1e-9:
            return dual_coef @ design_matrix
        dual_coef -= np.linalg.solve(
            np.eye(len(x)) + (weights * p * (1 - p))[:, None] * gram, residual
        )
    raise AssertionError("Newton's method did not converge")


def solve_newton_primal(x: np.ndarray, y: np.ndarray, balanced: bool) -> np.ndarray:
    """Fit logistic regression using the primal Newton method, suited to more rows than features."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    weights = compute_sample_weights(y, balanced)
    params = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        p = sigmoid(design_matrix @ params)
        hessian = (
            np.eye(len(params))
            + design_matrix.T * (weights * p * (1 - p)) @ design_matrix
        )
        step = np.linalg.solve(hessian, params + design_matrix.T @ (weights * (p - y)))
        params -= step
        if np.abs(step).max() < 1e-7:
            return params
    raise AssertionError("Newton's method did not converge")


def auc(y: np.ndarray, scores: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    score_diffs = scores[y == 1][:, None] - scores[y != 1][None, :]
    return (
        float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))
        if score_diffs.size
        else None
    )


def f1(y: np.ndarray, predicted: np.ndarray) -> float:
    return 2 * np.sum(predicted & (y == 1)) / max(predicted.sum() + y.sum(), 1)


def best_threshold(y: np.ndarray, scores: np.ndarray) -> float:
    best = max(np.unique(scores), key=lambda threshold: f1(y, scores >= threshold))
    return float(np.clip(best, 0.01, 0.99))


@dataclass
class Corpus:
    """An in-memory corpus, excluding rows with a null id, input or label."""

    ids: list
    inputs: list
    truth: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Mapping], columns: Sequence[str]) -> Corpus:
        """Build a corpus from rows. ``columns`` lists the id, input and label columns, in order."""
        values = [[row.get(column) for column in columns] for row in rows]
        complete_rows = [row for row in values if None not in row]
        ids = [row[0] for row in complete_rows]
        inputs = [row[1] for row in complete_rows]
        return cls(ids, inputs, np.array([row[2:] for row in complete_rows]))

    def part(self, split: str) -> Corpus:
        indices = [
            index for index, key in enumerate(self.ids) if split in assign_split(key)
        ]
        return Corpus(
            [self.ids[i] for i in indices],
            [self.inputs[i] for i in indices],
            self.truth[indices],
        )


def predict_text_probabilities(
    train: Corpus, texts: Sequence[str], balanced: bool = False
) -> np.ndarray:
    """Fit the exact model on ``train`` and return a probability for each text and label."""
    idf = fit_idf(train.inputs)
    x_train = tfidf_matrix(train.inputs, idf)
    x_test = tfidf_matrix(texts, idf)
    return np.column_stack(
        [
            predict_probabilities(x_test, solve_newton_dual(x_train, y, balanced))
            for y in train.truth.T
        ]
    )


def _is_standalone_token(character: str) -> bool:
    is_ideograph = "CJK" in unicodedata.name(character, "") and character.isalpha()
    is_punctuation = unicodedata.category(character).startswith("P")
    return is_ideograph or is_punctuation or character in string.punctuation


def _split_wordpieces(word: str, vocabulary: Mapping[str, int]) -> list[str]:
    pieces, remainder = [], word
    while remainder and len(word) <= 100:
        prefix = "##" if pieces else ""
        match_lengths = [
            n
            for n in range(1, len(remainder) + 1)
            if prefix + remainder[:n] in vocabulary
        ]
        if not match_lengths:
            break
        pieces.append(prefix + remainder[: match_lengths[-1]])
        remainder = remainder[match_lengths[-1] :]
    return ["[UNK]"] if remainder else pieces


def encode_subwords(text: str, vocabulary: Mapping[str, int]) -> list[int]:
    """Encode a text as WordPiece token ids, without padding."""
    cleaned_text = "".join(
        c for c in " ".join(text.split()) if unicodedata.category(c) not in ("Cc", "Cf")
    )
    decomposed = unicodedata.normalize("NFD", cleaned_text.lower())
    unaccented_chars = [c for c in decomposed if unicodedata.category(c) != "Mn"]
    words = "".join(
        f" {c} " if _is_standalone_token(c) else c for c in unaccented_chars
    ).split()
    tokens = [piece for word in words for piece in _split_wordpieces(word, vocabulary)]
    return [vocabulary[token] for token in ["[CLS]", *tokens[:126], "[SEP]"]]
