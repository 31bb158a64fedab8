"""Token ids of whole texts by the tokenizers library, each distinct word encoded once.

The tokenizer file used here drops white space and never joins tokens across
it, so the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from storeledger.llm.byte_pairs import byte_characters

# Distinct words a worker keeps encoded; the table is emptied when it is full.
MAX_WORDS = 1_000_000
# Python's split() also cuts at these, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

BYTE_CHARACTERS = {byte: char for char, byte in byte_characters().items()}


def default_tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class KnownWords(dict):
    """Ids of words as bytes. A word is encoded when it is first looked up.

    The tokenizer lowers letters (a final sigma like any other) and cuts
    between letters and punctuation. Letters, with or without a closing mark,
    can therefore go straight to the merge model, in the characters that stand
    for bytes there, which is far faster than a whole encoding of one word. They are
    merged once for all their spellings.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.marks = {mark: self.whole(mark) for mark in ".,"}
        self.merged: dict[str, bytes] = {}

    def whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        end = self.marks.get(word[-1], b"")
        core = word[:-1] if end else word
        lower = core.lower()
        if core.isascii():
            plain = lower if core.isalpha() else ""
        elif core.isalpha() and lower.isalpha() and "Σ" not in core and is_normalized("NFC", core):
            plain = lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        else:
            plain = ""
        if plain:
            ids = self.merged.get(plain)
            if ids is None:
                ids = array("I", [token.id for token in self.merge(plain)]).tobytes()
                self.merged[plain] = ids
            ids += end
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > MAX_WORDS:
            self.clear()
            self.merged.clear()


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[Tokenizer, KnownWords]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, KnownWords(tokenizer)


def forget_words(path: str) -> None:
    """Give back the memory of encoded words, for workers that go on with other work."""
    known = _loaded(path)[1]
    known.clear()
    known.merged.clear()


def vocabulary_size(path: str) -> int:
    return _loaded(path)[0].get_vocab_size(with_added_tokens=True)


def encode_texts(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Ids (unsigned 32-bit) of each text; a null text counts as empty."""
    tokenizer, known = _loaded(path)
    out = []
    for first in range(0, len(texts), 500):
        known.make_room()
        for text in texts.slice(first, 500).to_pylist():
            if text and any(c in text for c in SEPARATORS):
                out.append(np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                out.append(np.frombuffer(b"".join(map(known.__getitem__, (text or "").split())), np.uint32))
    return out
