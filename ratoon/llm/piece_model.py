"""SentencePiece model data used for encoding and decoding. Its size is bounded by the vocabulary."""

import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ratoon.llm.ragged import split_texts

SPACE = "▁"

# Serialized normalizer settings. Appending them to a model disables its character map, dummy prefix and trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece BPE or unigram model, loaded from a local file on the driver."""

    def __init__(self, model_file: str):
        serialized = Path(model_file).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=serialized)
        self._verbatim = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        all_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.ids = {
            processor.id_to_piece(id_): id_
            for id_ in all_ids
            if not any(check(id_) for check in reserved_checks)
        }
        self.scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        # A BPE model's scores are negated merge ranks, and a unigram model's are log probabilities.
        self.is_bpe = all(score.is_integer() for score in self.scores.values())
        self._letter_numbers, self._may_touch = self._neighbour_table()
        self.surfaces = [self._surface(id_) for id_ in all_ids]
        self.unknown_id = processor.unk_id()
        self.adds_space = processor.normalize("a").startswith(SPACE)

    def words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split the texts, returning the words and the word count of each text.

        Texts are split between any two characters that are never adjacent in a vocabulary piece. No piece can span
        such a boundary, so the words can be encoded independently.
        """
        return split_texts(
            [self._library.normalize(text) if text else b"" for text in texts],
            self._word_starts,
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode one normalized word to token ids with the SentencePiece library."""
        return self._verbatim.encode(word)

    def last_merge(self, piece: str) -> int | None:
        """Return the split offset of the final BPE merge that produces ``piece``.

        Returns the piece's length for a single character, and None if BPE never produces it. Raises ``ValueError`` if
        the library produces the piece other than by merges in descending score order.
        """
        bounds = list(range(len(piece) + 1))
        split_offset = len(piece)
        scores = []
        while len(bounds) > 2:
            pairs = [
                (piece[start:end], mid)
                for start, mid, end in zip(bounds, bounds[1:], bounds[2:])
            ]
            candidates = [
                (self.scores[merged], mid)
                for merged, mid in pairs
                if merged in self.scores
            ]
            if not candidates:
                break
            score, split_offset = max(candidates, key=lambda merge: merge[0])
            scores.append(score)
            bounds.remove(split_offset)
        if len(bounds) == 2 and scores == sorted(scores, reverse=True):
            return split_offset
        if self.encode_word(piece) == [self.ids[piece]]:
            raise ValueError(
                f"the piece {piece!r} is not built by merges in the order of their scores"
            )
        return None

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        char_ids = self._letter_numbers[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ]
        return np.flatnonzero(data & 0xC0 != 0x80)[1:][
            ~self._may_touch[char_ids[:-1], char_ids[1:]]
        ]

    def _neighbour_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a lookup from code point to character id, and an adjacency matrix of id pairs allowed within a word.

        Id 1 is for characters that occur only as single-character pieces. Id 0 is for out-of-vocabulary characters,
        which are not split apart because a run of them may encode to a single unknown token.
        """
        bigrams = {bigram for piece in self.ids for bigram in pairwise(map(ord, piece))}
        code_points = sorted(
            {code_point for bigram in bigrams for code_point in bigram}
        )
        char_ids = np.zeros(sys.maxunicode + 1, np.uint16)
        char_ids[[ord(piece) for piece in self.ids if len(piece) == 1]] = 1
        char_ids[code_points] = np.arange(2, len(code_points) + 2)
        adjacency = np.zeros((len(code_points) + 2,) * 2, bool)
        adjacency[0, 0] = True
        for first, second in bigrams:
            adjacency[char_ids[first], char_ids[second]] = True
        return char_ids, adjacency

    def _surface(self, id_: int) -> str:
        """Return a token's surface form, with one Latin-1 character per UTF-8 byte and ``SPACE`` left unchanged."""
        piece = self._library.id_to_piece(id_)
        if self._library.is_byte(id_):
            return chr(int(piece.strip("<>"), 16))
        text = piece if piece in self.ids else self._library.decode([id_])
        return SPACE.join(part.encode().decode("latin-1") for part in text.split(SPACE))
