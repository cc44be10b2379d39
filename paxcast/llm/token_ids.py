"""Token ids of whole texts, by a tokenizer file of the tokenizers library.

Most words of a corpus come back again and again.  A text is cut before every single space that
stands between two other characters; no token of a byte-level or white-space-dropping tokenizer
crosses such a cut, so each distinct piece is encoded once and its ids are looked up after that.
Plain byte-level files and files that mark word ends have faster encoders, which need no such table.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

from paxcast.llm.byte_level import ByteLevelTokenizer, is_byte_level
from paxcast.llm.word_ends import WordEndTokenizer, marks_word_ends

KEPT_PIECES = 1_000_000
CUT = re.compile(r"(?<=\S)(?= \S)")


class TokenIds:
    """Encodes texts to their ids as bytes, four to an id, in little-endian order."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._after_space: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; a null text is taken as empty."""
        split = [(text or "").split(" ") for text in texts]
        known = self._after_space
        if len(known) > KEPT_PIECES:
            known.clear()
        new = [word for word in set().union(*(words[1:] for words in split)) if word not in known]
        regular = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        known.update(dict.fromkeys(new))
        known.update(zip(regular, self._ids([f" {word}" for word in regular]), strict=True))
        firsts = self._ids([words[0] for words in split])
        out = []
        for text, words, first in zip(texts, split, firsts, strict=True):
            try:
                if words[0][-1:].isspace():
                    raise TypeError
                out.append(first + b"".join([known[word] for word in words[1:]]))
            except TypeError:  # white space beside a space: cut only where it is safe
                out.append(b"".join(self._ids(CUT.split(text))))
        return out

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(encoded.ids, "<u4").tobytes() for encoded in found]


@lru_cache(maxsize=2)
def token_ids(tokenizer_path: str) -> TokenIds | ByteLevelTokenizer | WordEndTokenizer:
    """One encoder for each tokenizer file and Python process."""
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = json.load(file)
    if is_byte_level(settings):
        return ByteLevelTokenizer(tokenizer_path)
    return WordEndTokenizer(tokenizer_path) if marks_word_ends(settings) else TokenIds(tokenizer_path)
