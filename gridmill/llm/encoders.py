"""Token ids of texts for tokenizer files, loaded once per Python worker."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import regex

#: How byte-level vocabularies split text before merging bytes; {L}, {N} and {S} are sets of characters.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"""
PROPERTIES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


@functools.cache
def _patterns() -> tuple[re.Pattern[str], regex.Pattern[str]]:
    """The splitting pattern for texts of characters below 256 and for all texts.

    The first one lists its characters, which the standard library looks up much faster than properties.
    """
    narrow = "".join(map(chr, range(256)))
    sets = {k: re.escape("".join(regex.findall(p, narrow))) for k, p in PROPERTIES.items()}
    return re.compile(WORD_PATTERN.format(**sets)), regex.compile(WORD_PATTERN.format(**PROPERTIES))


def split_pieces(text: str) -> list[str]:
    narrow, wide = _patterns()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return wide.findall(text)
    return narrow.findall(text)


def _byte_level(path: str) -> tuple[object | None, list[str]]:
    """A tiktoken encoding with the ids of the tokenizer file, and the strings of its special tokens.

    There is one only for a byte-level vocabulary whose ids follow its merges.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    if not plain or spec.get("normalizer") or spec["model"].get("type") != "BPE":
        return None, []
    # Bytes that are no visible character stand as the characters from 256 on, in order.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    special = [t["content"] for t in spec["added_tokens"]]
    vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
    order = [vocabulary[t] for t in merged]
    if order != sorted(order) or len(vocabulary) != 256 + len(set(order)):
        return None, []
    import tiktoken

    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("from-file", pat_str=WORD_PATTERN.format(**PROPERTIES), mergeable_ranks=ranks, special_tokens={}), special


class Encoder:
    """Texts to token ids as the library for the file at ``path`` gives them, without begin, end or padding tokens.

    A ``.json`` file belongs to tokenizers, any other to sentencepiece. A byte-level vocabulary gives the
    same ids through tiktoken, which is several times faster; then the file's own library is only loaded
    for texts that contain a special token or are beyond tiktoken.
    """

    def __init__(self, path: str):
        self.path = path
        self.fast, self.special = _byte_level(path) if path.endswith(".json") else (None, [])

    @functools.cached_property
    def library(self) -> Callable[[str], list[int]]:
        if self.path.endswith(".json"):
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(self.path)
            whole.no_truncation()
            whole.no_padding()
            return lambda text: whole.encode(text, add_special_tokens=False).ids
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.path).encode

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.library(text), "<u4")
        try:
            return self.fast.encode_to_numpy(text).astype("<u4")
        except ValueError:  # a very long run of white space exceeds the stack of its expressions
            return np.array(self.library(text), "<u4")

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of a text that are encoded one by one; None if it can only be encoded as a whole."""
        if self.fast is None or any(s in text for s in self.special):
            return None
        return split_pieces(text)


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    return Encoder(path)
