"""Token ids of many texts with a tokenizer file, reusing the ids of words seen before."""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: Splitting rule of vocabularies whose tokens never cross white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = ["NFC", "Replace", "Lowercase"]
#: Texts of printable ASCII and composed Latin letters need no Unicode normalisation.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class _Kept(dict):
    """Results of ``make`` by argument; keeps the first ``limit``."""

    def __init__(self, make, limit: int) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        found = self.make(key)
        if len(self) < self.limit:
            self[key] = found
        return found


class TokenIds:
    """``encode(text)`` gives the token ids as little-endian 32-bit bytes.

    The ids are those of the tokenizers library without special tokens. For
    vocabularies that drop white space and never join text across it, each
    word's ids are kept and reused (up to ``limit`` words at a time).
    """

    def __init__(self, path: str, limit: int = 250_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self.tokenizer.to_str())
        steps = [x.get("type") for x in (setup.get("normalizer") or {}).get("normalizers", [])]
        splits = (setup.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (
            steps == _WORD_STEPS
            and [x.get("type") for x in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": WORD_PATTERN}
        )
        if self.by_word:
            spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {ord(c): spelled(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
            self.added = {x["content"] for x in setup["added_tokens"]}
            self.parts = _Kept(self._part, limit)
            self.words = _Kept(self._word, limit)
            self.words[""] = b""

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, part: str) -> bytes:
        found = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.spelling))
        return np.array([x.id for x in found], dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and not ("|" in word and any(x in word for x in self.added)):
            return b"".join([self.parts[x] for x in _PARTS.findall(word.lower())])
        return self._whole(word)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, TokenIds] = {}


def token_ids(path: str, limit: int = 250_000) -> TokenIds:
    """The encoder for ``path``, loaded once in each worker process; the first caller sets its ``limit`` of kept words."""
    if path not in _LOADED:
        _LOADED[path] = TokenIds(path, limit)
    return _LOADED[path]


def forget_words() -> None:
    """Free the encoders of this process and the words they keep."""
    _LOADED.clear()


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
