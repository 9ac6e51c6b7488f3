"""Load a SentencePiece model file into arrays of pieces, scores and BPE merge rules."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class BpeMerges:
    """The byte-pair encoding (BPE) merge sequence that builds each piece from its characters.

    After `k` merges, piece `p` begins with the piece `first[p, k]` and ends with `last[p, k]`, and
    its next merge has score `next_score[p, k]`. `pairs` holds the sorted keys of all mergeable
    pairs, encoded as `left * n_pieces + right`, and `pair_scores` holds the merged pieces' scores.
    """

    first: np.ndarray
    last: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes back to the same two pieces.

        The merges of both pieces are replayed highest score first, with ties going to the leftmost.
        A pair is compatible unless a merge across the boundary takes priority at some step.
        """
        compatible = np.ones(len(left), bool)
        rows, i, j = np.arange(len(left)), np.zeros_like(left), np.zeros_like(right)
        while len(rows):
            pair_key = (
                self.last[left, i].astype(np.int64) * len(self.first)
                + self.first[right, j]
            )
            pos = np.searchsorted(self.pairs, pair_key)
            boundary_score = np.where(
                self.pairs[pos] == pair_key, self.pair_scores[pos], -np.inf
            )
            left_score = self.next_score[left, i]
            right_score = self.next_score[right, j]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[rows[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            i, j = i + (left_score >= right_score), j + (left_score < right_score)
            rows, left, right, i, j = (
                column[active] for column in (rows, left, right, i, j)
            )
        return compatible


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. `surfaces` maps each id to its bytes, with spaces unescaped.

    `matchable` lists the ids to search for in a text, and `byte_ids` lists the byte fallback ids
    for out-of-vocabulary characters. `merges` is only set for BPE models.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    matchable: np.ndarray
    byte_ids: np.ndarray
    dummy_prefix: bool
    merges: BpeMerges | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless BPE or unigram model: one with byte fallback and no normalisation."""
        model = _parse_message(Path(path).read_bytes())
        trainer = _parse_singular_fields(b"".join(model[TRAINER]))
        normalizer = _parse_singular_fields(b"".join(model[NORMALIZER]))
        entries = [_parse_singular_fields(entry) for entry in model[PIECES]]
        texts = [
            entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        kinds = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
        vocab = {texts[i]: i for i, kind in enumerate(kinds) if kind == NORMAL}
        _validate_model_supported(trainer, normalizer, kinds, vocab)
        surfaces = [
            _surface_bytes(text, kind) for text, kind in zip(texts, kinds, strict=True)
        ]
        byte_ids = [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        matchable, merges = list(vocab.values()), None
        if trainer.get(MODEL_KIND) == BPE:
            matchable, merges = _replay_merges(vocab, scores)
        dummy_prefix = bool(normalizer.get(DUMMY_PREFIX, True))
        return cls(
            surfaces,
            *map(np.array, (scores, matchable, byte_ids)),
            dummy_prefix,
            merges,
        )


def _validate_model_supported(
    trainer: dict, normalizer: dict, kinds: list[int], vocab: dict
) -> None:
    unsupported = {
        "is neither BPE nor unigram": trainer.get(MODEL_KIND, UNIGRAM)
        not in (UNIGRAM, BPE),
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "normalises text": normalizer.get(CHARACTER_MAP)
        or normalizer.get(SQUEEZE_SPACES, True),
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces of several words": any(" " in text.lstrip(" ") for text in vocab),
        "has characters that are no piece": set("".join(vocab)) - vocab.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {' and '.join(reasons)}."
        )


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}.get(kind, text).encode()


def _replay_merges(
    vocab: dict[str, int], scores: list[float]
) -> tuple[list[int], BpeMerges]:
    """Return the ids of the pieces reachable through BPE merges, and their merge sequences."""
    shape = (len(scores), max(map(len, vocab)))
    first, last = (np.indices(shape, np.int32)[0] for _ in range(2))
    next_score = np.full(shape, -np.inf, np.float32)
    reachable = []
    pairs = {np.iinfo(np.int64).max: -np.inf}
    for text, piece_id in vocab.items():
        for split in range(1, len(text)):
            if text[:split] in vocab and text[split:] in vocab:
                pairs[vocab[text[:split]] * len(scores) + vocab[text[split:]]] = scores[
                    piece_id
                ]
        parts = list(text)
        for step in range(len(text)):
            first[piece_id, step], last[piece_id, step] = (
                vocab[parts[0]],
                vocab[parts[-1]],
            )
            bigrams = enumerate(a + b for a, b in pairwise(parts))
            if not (
                candidates := [
                    (-scores[vocab[pair]], pos)
                    for pos, pair in bigrams
                    if pair in vocab
                ]
            ):
                break
            cost, pos = min(candidates)
            next_score[piece_id, step] = -cost
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 1:
            reachable.append(piece_id)
    keys, pair_scores = map(np.array, zip(*sorted(pairs.items()), strict=True))
    return reachable, BpeMerges(first, last, next_score, keys, pair_scores)


def _parse_message(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            _read_varint(data, pos)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], pos)
        )
        if wire_type:
            value, pos = data[pos : pos + value], pos + value
        fields[field_number].append(value)
    return fields


def _parse_singular_fields(data: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_message(data).items()
    }


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1
