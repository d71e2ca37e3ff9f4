"""Token ids of whole texts by a byte-level BPE file, with repeated words encoded once.

The splitting pattern of these vocabularies never joins a space with what
stands before it, so a text can be cut at its spaces and each part looked up.
Parts seen before come from a bounded table; only new ones go through the
tokenizer.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before it merges within each piece.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Runs of white space that a cut at single spaces would change.
SPACE_RUN = re.compile(r"[^\S ] \s")
#: The byte-level alphabet: each byte as a printable character.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_letters() -> dict[int, int]:
    """Bytes (as latin-1 characters) to the letters that byte-level vocabularies write for them."""
    rest = [b for b in range(256) if b not in PRINTABLE]
    return {b: b for b in PRINTABLE} | {b: 256 + k for k, b in enumerate(rest)}


class TextEncoder(dict):
    """Text parts (each standing for a space and the part) to their ids as little-endian 32-bit integers."""

    def __init__(self, path: str, special_as_text: bool = False, most: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        # Strings that the vocabulary has one id for, wherever they are in a text.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (t.special and special_as_text)]
        self.model, self.letters, self.most, self.pieces = self.tokenizer.model, byte_letters(), most, {}

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            letters = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
            found = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
            if len(self.pieces) >= self.most:
                self.pieces.clear()
            self.pieces[piece] = found
        return found

    def __missing__(self, part: str) -> bytes:
        found = b"".join(map(self.piece, PIECE.findall(" " + part)))
        if len(self) >= self.most:
            self.clear()
        self[part] = found
        return found

    def encode(self, text: str | None, end_id: int) -> bytes:
        """Ids of the whole text and then `end_id`, 4 bytes each; a null text counts as empty."""
        text = text or ""
        end = end_id.to_bytes(4, "little")
        if any(added in text for added in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + end
        if "  " in text or SPACE_RUN.search(text):
            return b"".join(map(self.piece, PIECE.findall(text))) + end
        first, *rest = text.split(" ")
        return b"".join(map(self.piece, PIECE.findall(first))) + b"".join(map(self.__getitem__, rest)) + end


@lru_cache(maxsize=1)
def encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """This process's encoder for a vocabulary file, kept between tasks.

    A special token's string in a text, such as an end mark, becomes that token,
    as the tokenizers library does it.  With `special_as_text` it is ordinary
    text, which is safer for texts from the web.
    """
    return TextEncoder(path, special_as_text)
