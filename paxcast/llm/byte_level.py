"""Fast encoding with byte-level BPE files of the tokenizers library."""

from __future__ import annotations

import json

import numpy as np

#: How byte-level BPE parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def is_byte_level(settings: dict) -> bool:
    """Whether a tokenizer file is plain byte-level BPE whose ids ascend in the order of merges."""
    model, parting = settings["model"], settings["pre_tokenizer"] or {}
    if settings["normalizer"] or parting.get("type") != "ByteLevel" or parting["add_prefix_space"] or not parting["use_regex"]:
        return False
    if model["type"] != "BPE" or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        return False
    merged = [model["vocab"].get("".join(pair.split(" ") if isinstance(pair, str) else pair), -1) for pair in model["merges"]]
    return all(a < b for a, b in zip([255, *merged], merged))


class ByteLevelTokenizer:
    """Gives the same ids as the tokenizers library, several times faster; knows the bytes of each id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        if not is_byte_level(settings):
            raise ValueError(f"{path} is no plain byte-level BPE")
        special, symbols = {token["content"]: token["id"] for token in settings["added_tokens"]}, byte_symbols()
        vocabulary = {token: k for token, k in settings["model"]["vocab"].items() if token not in special}
        self.id_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.id_bytes[k] = bytes(symbols[character] for character in token)
        ranks = {self.id_bytes[k]: k for k in vocabulary.values()}
        self.vocabulary_size = max([*vocabulary.values(), *special.values()]) + 1
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def plain_ids(self, text: str) -> list[int]:
        """The ids of ``text``, in which the names of special tokens are text like any other."""
        return self._encoding.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, four to an id, in little-endian order; a null text has none."""
        ids = (self._encoding.encode(text or "", allowed_special="all") for text in texts)
        return [np.array(found, "<u4").tobytes() for found in ids]
