"""Encoding whole texts with a tokenizer file, word by word through a memo.

A text is cut before every run of white space. Byte-level and word-end BPE tokenizers start a
new word at each such place, and again between a letter or digit and a comma or full stop, so the
ids of a text are the ids of its pieces in order, and a piece seen before need not be encoded again.
Strings that the tokenizer treats as special hold no white space and end otherwise, so they stay
whole inside one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

# The control characters 1C-1F count as white space in Python but not in the tokenizers.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WIDE_SPACE = re.compile(r"\s\s|\0")
SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space
MEMO_PIECES = 800_000
MEMO_PIECE_CHARS = 64


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """The kind (``json`` or ``model``) and content of a tokenizer file."""
    with open(path, "rb") as file:
        return os.path.splitext(path)[1].lstrip("."), file.read()


def pieces_of(text: str) -> list[str]:
    """The pieces of a text, in order; joined they give the text."""
    if WIDE_SPACE.search(text):
        return PIECE.findall(text)
    return text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")


def default_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class PieceEncoder:
    """Turns texts into ids (little-endian unsigned 32-bit) with a bounded memo of pieces."""

    def __init__(self, kind: str, content: bytes):
        self.kind = kind
        self.memo: dict[str, bytes] = {}
        if kind == "model":
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(content.decode("utf-8"))
            self.library.no_truncation()
            self.library.no_padding()
        self.opening = self._opening_ids()

    def _opening_ids(self) -> np.ndarray | None:
        """For a byte-level vocabulary, which ids stand for text that begins with a space."""
        if self.kind == "model" or type(self.library.decoder).__name__ != "ByteLevel":
            return None
        opening = np.zeros(self.library.get_vocab_size(), bool)
        opening[[i for token, i in self.library.get_vocab(with_added_tokens=False).items() if token.startswith(SPACE_BYTE)]] = True
        return opening

    def vocabulary_size(self) -> int:
        return self.library.get_piece_size() if self.kind == "model" else self.library.get_vocab_size()

    def _library_ids(self, texts: list[str]) -> Iterable[bytes]:
        if self.kind == "model":
            found = self.library.encode(texts, add_bos=False, add_eos=False, num_threads=1)
        else:
            found = (e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False))
        return (np.array(ids, dtype="<u4").tobytes() for ids in found)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text, without begin, end or added special tokens."""
        if self.kind == "model":  # its words may span white space
            return next(iter(self._library_ids([text])))
        pieces = pieces_of(text)
        memo = self.memo
        missing = set(pieces).difference(memo)
        if missing:
            if len(memo) > MEMO_PIECES:
                memo.clear()
                missing = set(pieces)
            self._learn(missing)
        ids = b"".join(map(memo.__getitem__, pieces))
        for piece in missing:
            if len(piece) > MEMO_PIECE_CHARS:
                memo.pop(piece, None)
        return ids

    def _ends_word(self, word: str) -> bool:
        """Whether a comma or full stop after ``word`` starts a new word. Normalising can turn a last
        letter into a letter and a combining mark, which stays in one word with what follows."""
        if word.isascii() or self.library.normalizer is None:
            return word[-1:].isalnum()
        return word[-1].isalnum() and self.library.normalizer.normalize_str(word)[-1:].isalnum()

    def _learn(self, pieces: set[str]) -> None:
        """Add pieces to the memo. A closing comma or full stop after a word is encoded apart."""
        closed = {p for p in pieces if p[-1:] in (",", ".") and self._ends_word(p[:-1])}
        plain = (pieces - closed) | {p[:-1] for p in closed} | {p[-1] for p in closed}
        new = plain.difference(self.memo)
        if self.opening is not None:
            new -= self._learn_joined([p for p in new if p[:1] == " " and p.count(" ") == 1
                                       and not p[1:2].isspace() and not p[-1].isspace()])
        self.memo.update(zip(new, self._library_ids(list(new))))
        for piece in closed:
            self.memo[piece] = self.memo[piece[:-1]] + self.memo[piece[-1]]

    def _learn_joined(self, words: list[str]) -> set[str]:
        """Add words that hold one space, at their start, from one call on the joined words, which
        costs half of a call for each. A word begins at each id that opens with a space; when
        their number is not that of the words (a special string took a space), nothing is learnt."""
        if not words:
            return set()
        ids = next(iter(self._library_ids(["".join(words)])))
        begins = np.flatnonzero(self.opening[np.frombuffer(ids, "<u4")]) * 4
        if len(begins) != len(words) or begins[0] != 0:
            return set()
        begins = begins.tolist()
        self.memo.update(zip(words, map(ids.__getitem__, map(slice, begins, begins[1:] + [len(ids)]))))
        return set(words)


@lru_cache(maxsize=1)
def shared_encoder(kind: str, content: bytes) -> PieceEncoder:
    """The encoder of this Python process, so that its memo outlives a task."""
    return PieceEncoder(kind, content)
