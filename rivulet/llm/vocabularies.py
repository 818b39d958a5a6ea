"""Two kinds of public tokenizer files, read as encoders that also know the bytes of each token."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

# The split into words that byte-level vocabularies of this kind are made with.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"  # stands for a space in pieces
PART = 1 << 16


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` cut at single spaces between words, which are left out, about every ``size`` characters.

    No token of either kind runs over such a space, so long texts can be encoded part by part.
    """
    start, gap = 0, re.compile(r"(?<=\w) (?=\w)")
    while len(text) - start > size and (found := gap.search(text, start + size)):
        yield text[start: found.start()]
        start = found.end()
    yield text[start:] if start else text


class Vocabulary:
    """Encodes a space and a text; ``tokens`` holds the bytes of each id."""

    def __init__(self, encode, tokens: list[bytes]):
        self._encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.kind = np.uint16 if len(tokens) <= 1 << 16 else np.uint32

    def encode(self, text: str) -> list[int] | None:
        """Ids of the tokens; None if their bytes differ from those of a space and ``text``."""
        ids = [i for part in parts(text) for i in self._encode(part)]
        whole = b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode("utf-8", "surrogatepass")
        return ids if whole else None


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself where it is visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary (JSON). Special tokens are never used."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, letters = content["model"], _byte_letters()
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or content["normalizer"] or not content["pre_tokenizer"].get("use_regex"):
        raise ValueError(f"{path}: not a plain byte-level vocabulary whose ids follow the order of merges")
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    coder = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda text: coder.encode_ordinary(" " + text), tokens)


@lru_cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece model that puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in name.lstrip(SPACE) for name in names):
        raise ValueError(f"{path}: has pieces of more than one word")
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)
