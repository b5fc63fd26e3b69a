"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by previously seen windows. Texts must be in corpus order."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                covered[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        result.append([match.span() for match in re.finditer(b"x+", covered)])
    return result


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return all index pairs (i < j) of unsigned fingerprints within Hamming distance ``max_distance``."""
    values = np.array(fingerprints, np.uint64)
    return [
        (int(i), j)
        for j in range(len(values))
        for i in np.flatnonzero(
            np.bitwise_count(values[:j] ^ values[j]) <= max_distance
        )
    ]


def least_reachable(n_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels, changed = list(range(n_nodes)), True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
