"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Base secret type -> (regex, capture group to measure, minimum length of that group).
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def without_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple], bytes]]:
    """Remove duplicated byte n-grams and return each text's removed spans and remaining bytes."""
    blobs = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(blob[i : i + width]) for i in range(len(blob) - width + 1)]
        for blob in blobs
    ]
    counts = Counter(ngram_hash for hashes in hashes_by_doc for ngram_hash in hashes)
    results = []
    for blob, hashes in zip(blobs, hashes_by_doc):
        mask = bytearray(len(blob))
        for start in (
            start for start, ngram_hash in enumerate(hashes) if counts[ngram_hash] > 1
        ):
            mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(blob, mask) if not removed))
        )
    return results


def find_duplicate_passages(texts: list[str | None], width: int) -> list[list[tuple]]:
    """Return each text's word spans covered by `width`-word n-grams that occur more than once."""
    words_by_doc = [WORD_PATTERN.findall(text or "") for text in texts]
    ngrams_by_doc = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for ngrams in ngrams_by_doc:
        mask = bytearray(len(ngrams) + width)
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            mask[start : start + width] = b"x" * width
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def compute_base_signals(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Compute the base quality signals for a text.

    Return the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, followed by whether the text fails the base quality filter.
    """
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def compute_jaccard_groups(
    docs: list[tuple], width: int, threshold: str
) -> list[tuple]:
    """Group `(doc_id, text)` rows into connected components by Jaccard similarity.

    Return each document's ID, its shingle count, the minimum ID in its group and the group size.
    """
    shingle_sets = [shingles(text, width) for _, text in docs]
    min_similarity = Fraction(threshold)
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if labels[i] != labels[j] and (
            overlap := len(shingle_sets[i] & shingle_sets[j])
        ):
            if overlap >= min_similarity * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    members = defaultdict(list)
    for label, (doc_id, _) in zip(labels, docs):
        members[label].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_set),
            min({*members[label]} - {None}, default=None),
            len(members[label]),
        )
        for (doc_id, _), shingle_set, label in zip(docs, shingle_sets, labels)
    ]


def count_jaccard_neighbors(
    texts: list[str | None], width: int, threshold: str
) -> list[int]:
    """For each text, count the other texts with a Jaccard similarity of at least `threshold`."""
    shingle_sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(threshold)
    counts = Counter()
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            counts.update((i, j))
    return [counts[i] for i in range(len(texts))]
