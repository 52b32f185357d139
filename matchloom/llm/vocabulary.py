"""A SentencePiece vocabulary stored as NumPy arrays over UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from matchloom.llm.arrays import lengths_to_bounds

NO_PIECE = -1
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Piece ``i`` has the bytes ``spellings[bounds[i]:bounds[i + 1]]`` and the log probability ``log_probs[i]``.

    Regular pieces are also indexed in a trie: the child of node ``n`` for byte ``b`` is 1 plus the index of
    ``256 * n + b`` in the sorted ``steps``, and ``piece_at`` maps a node to the id of the piece ending there.
    ``adjacent[a, b]`` is true if any piece contains byte ``a`` immediately followed by byte ``b``.
    """

    spellings: np.ndarray
    bounds: np.ndarray
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray
    adjacent: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model. Byte fallback is required for lossless decoding.

        A unigram model's scores are log probabilities. A BPE model stores only its merge order, so piece
        probabilities are estimated from vocabulary rank using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in ids
            if not any(f(i) for f in special_checks)
        }

        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(pieces) + 1)
            scores[list(pieces)] = np.log(frequencies / frequencies.sum())
        adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls.build(pieces, scores, byte_pieces, adds_space)

    @classmethod
    def build(
        cls,
        pieces: dict[int, str],
        log_probs: np.ndarray,
        byte_pieces: list[int],
        adds_space: bool,
    ) -> "Vocabulary":
        """Build a vocabulary from regular ``pieces`` keyed by id. Byte pieces get the lowest regular probability."""
        encoded = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        bytes_by_id = encoded | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        piece_bytes = [
            bytes_by_id.get(piece_id, b"") for piece_id in range(len(log_probs))
        ]
        log_probs = np.array(log_probs, float)
        log_probs[byte_pieces] = log_probs[list(pieces)].min()

        # Number the nodes breadth-first, sorted within each level, so the transitions come out sorted.
        prefixes = {
            piece[:end] for piece in encoded.values() for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        transitions = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix],
            np.int32,
        )
        piece_at = np.full(len(nodes), NO_PIECE, np.int32)
        piece_at[[nodes[piece] for piece in encoded.values()]] = list(encoded)
        adjacent = np.zeros((256, 256), bool)
        for *_, prev_byte, next_byte in (prefix for prefix in nodes if len(prefix) > 1):
            adjacent[prev_byte, next_byte] = True

        data = np.frombuffer(b"".join(piece_bytes), np.uint8)
        bounds = lengths_to_bounds([len(text) for text in piece_bytes])
        return cls(
            data,
            bounds,
            log_probs,
            np.array(byte_pieces, np.int32),
            transitions,
            piece_at,
            adjacent,
            adds_space,
        )
