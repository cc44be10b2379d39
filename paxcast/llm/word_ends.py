"""Fast encoding with BPE files of the tokenizers library that lower-case words and mark where they end.

The encoder merges bytes and knows no word ends.  Words hold no white space, so a space after each
word stands for its end: a word's last byte and that space are merged before anything else.

No word crosses a space of the text, so each worker keeps the ids of pieces that it has met.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable

from paxcast.llm.byte_level import byte_symbols

WORD_END = "</w>"
KEPT_PIECES = 1 << 18
#: What is done to a text, and what counts as a word, in the files that this encoder reads.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {"type": "Split", "pattern": {"Regex": WORD}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


def marks_word_ends(settings: dict) -> bool:
    """Whether a tokenizer file is BPE over lower-case words with marked ends, ids ascending in the order of merges."""
    model, added = settings["model"], settings["added_tokens"]
    if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
        return False
    if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        return False
    if (settings["normalizer"] or {}).get("normalizers") != NORMALIZERS:
        return False
    if (settings["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS:
        return False
    if any(token["normalized"] or token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
        return False
    merged = [model["vocab"].get("".join(pair.split(" ") if isinstance(pair, str) else pair), -1) for pair in model["merges"]]
    return all(a < b for a, b in zip([511, *merged], merged))


class _Pieces(dict):
    """The ids of text pieces, worked out when a piece is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._encode(piece)
        return ids


class WordEndTokenizer:
    """Gives the same ids as the tokenizers library, several times faster."""

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        if not marks_word_ends(settings):
            raise ValueError(f"{path} has no marked word ends")
        self._special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        vocabulary, symbols = settings["model"]["vocab"], byte_symbols()
        self.vocabulary_size = max([*vocabulary.values(), *self._special.values()]) + 1

        def spelled(token: str) -> bytes:
            word = token.removesuffix(WORD_END)
            return bytes(symbols[character] for character in word) + b" " * (word != token)

        single = {token: k for token, k in vocabulary.items() if len(token.removesuffix(WORD_END)) == 1}
        ends_first = sorted(single, key=lambda token: (not token.endswith(WORD_END), single[token]))
        merged = sorted((token for token in vocabulary if token not in single and token not in self._special), key=vocabulary.get)
        ordered = [*ends_first, *merged]
        self._ids = [struct.pack("<I", vocabulary[token]) for token in ordered]
        ranks = {spelled(token): rank for rank, token in enumerate(ordered)}
        self._encoding = tiktoken.Encoding("word-ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._words = regex.compile(WORD).findall
        self._names = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._plain = Tokenizer.from_file(path)
        self._pieces = _Pieces(self._piece_ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, four to an id, in little-endian order; a null text has none."""
        return [self._encode(text or "") for text in texts]

    def _encode(self, text: str) -> bytes:
        if self._names is None or not self._names.search(text):
            if len(self._pieces) > KEPT_PIECES:
                self._pieces.clear()
            return b"".join([self._pieces[piece] for piece in text.split(" ")])
        parts = self._names.split(text)
        return b"".join(struct.pack("<I", self._special[part]) if k % 2 else self._encode(part) for k, part in enumerate(parts))

    def _piece_ids(self, piece: str) -> bytes:
        """The ids of a piece of text without spaces.

        Other libraries may know characters as letters that this Python's Unicode tables lack; the
        tokenizers library itself encodes such pieces.
        """
        if not piece.isascii():
            if "Cn" in map(unicodedata.category, piece):
                ids = self._plain.encode(piece, add_special_tokens=False).ids
                return struct.pack(f"<{len(ids)}I", *ids)
            # A capital sigma becomes the same small letter everywhere, also at a word's end.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        lowered = piece.lower()
        words = f"{lowered} " if lowered.isalpha() else " ".join([*self._words(lowered), ""])
        ranks = self._encoding.encode_ordinary(words)
        return b"".join([self._ids[rank] for rank in ranks])
