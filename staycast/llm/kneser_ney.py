"""A character n-gram language model with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from dataclasses import dataclass

import numpy as np

from staycast.llm.arrays import GOLDEN_RATIO_64

_DISCOUNT_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class HashArray:
    """A read-only map from hashes to floats, backed by arrays sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> "HashArray":
        """Build a map from several ``(keys, values)`` array pairs."""
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """P(character | context) = ``discounted[ngram] + leftover[context] * P(character | shorter context)``."""

    discounted: HashArray
    leftover: HashArray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit the model from highest-order n-grams (rows of code points) and their counts. Duplicates are summed.

        Lower orders use continuation counts: the number of distinct characters that precede each n-gram, rather than
        its frequency.
        """
        discounted, backoff_weights = [], []
        while ngrams.shape[1]:
            keys, first_indices, ngram_ids = np.unique(
                hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), *_DISCOUNT_RANGE
            )
            context_keys, context_ids = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            discounted.append((keys, (counts - discount) / context_totals[context_ids]))
            backoff_weights.append(
                (context_keys, discount * np.bincount(context_ids) / context_totals)
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(HashArray.of(discounted), HashArray.of(backoff_weights))


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.full(len(ngrams), GOLDEN_RATIO_64)
    for column in ngrams.T:
        hashes ^= column
        hashes *= GOLDEN_RATIO_64
    return hashes


def ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray, alphabet: int
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, with one row per model.

    The lowest order is interpolated with a uniform distribution over ``alphabet`` characters.
    """
    probabilities = np.full((len(models), len(ngrams)), 1 / alphabet)
    for start in reversed(range(ngrams.shape[1])):
        keys, ngram_ids = np.unique(hash_ngrams(ngrams[:, start:]), return_inverse=True)
        context_keys, context_ids = np.unique(
            hash_ngrams(ngrams[:, start:-1]), return_inverse=True
        )
        for row, model in zip(probabilities, models):
            row *= model.leftover.get(context_keys, 1.0)[context_ids]
            row += model.discounted.get(keys, 0.0)[ngram_ids]
    return probabilities
