"""Exact tokenizer ids of whole texts at a fraction of the usual cost.

The supported vocabularies never merge across the start of a run of white space, so a text's ids
are its pieces' ids in a row, where a piece is a white-space run with the word behind it. Words
repeat, so each worker process encodes a piece once and remembers its ids in a bounded memo; the
bound affects only speed. Character classes follow the tokenizers' own idea of white space, which
leaves out the four information separators U+001C to U+001F.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WIDE_GAP = re.compile(r"\s\s|\0")
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""  # a run of them behind a word is a unit of its own
MEMO_PIECES = 400_000  # pieces in each of a worker's two generations


def cut(text: str) -> list[str]:
    """A text's pieces as memo keys: a key starting with NUL is the rest of it, one starting with
    a line feed is itself, any other follows a space. Texts whose gaps are all single characters,
    most of them, are cut by the fast str.split."""
    plain = text.replace("\n", " ")
    if "  " in plain or not plain.isprintable() and WIDE_GAP.search(text):
        return ["\0" + piece for piece in PIECE.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    keys[0] = "\0" + keys[0]
    return keys


class LetterSpelling(dict):
    """How the tokenizer's model spells each letter, learned from the tokenizer itself; NUL marks
    letters that don't stay one unit."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        units = spell(self.tokenizer, chr(code))
        self[code] = units[0] if len(units) == 1 else "\0"
        return self[code]


def spell(tokenizer: Tokenizer, text: str) -> list[str]:
    """The units that the tokenizer hands to its model for a text."""
    plain = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [unit for unit, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain)]


class MarkIds(dict):
    """The ids of runs of marks; few different ones occur, and long ones aren't kept."""

    def __init__(self, plain_ids: Callable[[str], bytes]):
        self.plain_ids = plain_ids

    def __missing__(self, marks: str) -> bytes:
        ids = self.plain_ids(marks)
        if len(marks) <= 3:
            self[marks] = ids
        return ids


class PieceEncoder(dict):
    """Encodes whole texts with one tokenizer, remembering the ids of pieces already seen as bytes
    of unsigned 32-bit numbers. A full memo becomes the older generation, whose pieces are taken over
    when they are met again; the rest are forgotten with the next change."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is plain text
        self.model = self.tokenizer.model
        self.letters = LetterSpelling(self.tokenizer)
        self.fold = str.lower if self.letters[ord("A")] == "a" else str  # of ASCII letters
        self.gap = spell(self.tokenizer, " a")[0].removesuffix(spell(self.tokenizer, "a")[0])
        self.older: dict[str, bytes] = {}
        self.single: dict[bytes, bytes] = {}  # one object for all pieces with the same single id
        self.marks = MarkIds(self.plain_ids)

    def plain_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.piece_ids(key)
            if len(ids) == 4:
                ids = self.single.setdefault(ids, ids)
        self[key] = ids
        return ids

    def piece_ids(self, key: str) -> bytes:
        """The ids of one piece. A word of letters, alone or before marks, goes straight to the
        tokenizer's model; anything else takes the tokenizer's whole way."""
        first = key[:1]
        bare = first in ("\0", "\n")
        word = key[1:] if bare else key
        letters = word.rstrip(MARKS)
        mark = word[len(letters) :]
        if letters.isalpha():
            plain = letters.isascii()
            form = self.fold(letters) if plain else letters
            lead = self.marks["\n"] if first == "\n" else b""
            known = (self.get(form) or self.older.get(form)) if not (bare and self.gap) else None
            if known is not None:
                return lead + known + self.marks[mark]
            unit = form if plain else letters.translate(self.letters)
            if plain or "\0" not in unit and unicodedata.is_normalized("NFC", letters):
                found = array("I", [t.id for t in self.model.tokenize(unit if bare else self.gap + unit)])
                return lead + found.tobytes() + self.marks[mark]
        return self.plain_ids(word if first == "\0" else key if bare else " " + key)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as uint32; a null text has none."""
        if len(self) > MEMO_PIECES:
            self.older = dict(self)
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, cut(text or ""))), np.uint32)


_encoders: dict[str, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker process's encoder for the given tokenizer definition."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = PieceEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, read where the job is submitted and shipped to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
