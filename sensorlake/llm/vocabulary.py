"""Apply a byte-pair vocabulary pre-token by pre-token, with the ``tokenizers`` library.

Byte-pair merges never cross a pre-token (roughly a word), so what a pre-token
turns into can be worked out once and looked up ever after.
"""

from __future__ import annotations

import json
import re
import unicodedata

import regex
from tokenizers import Tokenizer

#: White space, letters and numbers as the library's patterns understand them: in all of Unicode, and up to U+024F,
#: where explicit ranges and the standard library's matcher are faster.
_CLASSES = (r"\p{White_Space}", r"\p{L}", r"\p{N}")
_LATIN_CLASSES = (r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾")
_BEYOND_LATIN = re.compile("[^\x00-\u024f\u2010-\u2027\u20ac]")
#: The library's built-in pattern for byte-level pre-tokens.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Anything outside the usual letters of Latin, Greek, Cyrillic, Chinese, Japanese and Korean, or their punctuation.
_UNUSUAL = regex.compile("[^\x00-\u024f\u0370-\u04ff\u2010-\u2027\u20ac\u3000-\u3096\u30a1-\u30fa\u4e00-\u9fff\uac00-\ud7a3]")
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_OTHERS)}
CACHE_ENTRIES = 1_000_000


def _with_classes(pattern: str, space: str, letter: str, number: str) -> str:
    r"""``pattern`` with its \s, \S, \p{L} and \p{N} written as the given character classes."""
    for bracketed, plain in ((r"[\p{L}]", r"\p{L}"), (r"[\p{N}]", r"\p{N}"),
                             (r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")):
        pattern = pattern.replace(bracketed, plain)
    parts = re.split(r"(\\s|\\S|\\p\{L\}|\\p\{N\})(?![^\[]*\])", pattern)
    classes = {r"\s": f"[{space}]", r"\S": f"[^{space}]", r"\p{L}": f"[{letter}]", r"\p{N}": f"[{number}]"}
    return "".join(classes.get(part, part) for part in parts)


class Vocabulary(dict):
    """Maps a pre-token to ``emit(ids)``, computed on first use; the memory it takes is bounded."""

    def __init__(self, tokenizer_json: str, emit):
        super().__init__()
        self.emit = emit
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.normalizer, self.splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
        config = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        steps = config["pre_tokenizer"].get("pretokenizers", [config["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), _BYTE_LEVEL)
        self.find_any = regex.compile(_with_classes(pattern, *_CLASSES)).findall
        self.find_latin = re.compile(_with_classes(pattern, *_LATIN_CLASSES)).findall
        kinds = {n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])}
        if kinds - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unsupported normalizers: {sorted(kinds)}")
        self.lower = "Lowercase" in kinds
        self.nfc = "NFC" in kinds

    def __missing__(self, pre_token: str):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        mapped = pre_token.encode().decode("latin-1").translate(_BYTE_LETTERS)
        self[pre_token] = value = self.emit([t.id for t in self.model.tokenize(mapped)])
        return value

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which stand at the odd places."""
        return self._special.split(text) if self._special and "<" in text else [text]

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens of a text without special tokens."""
        latin = text.isascii() or not _BEYOND_LATIN.search(text)
        if not latin and _UNUSUAL.search(text):
            # Python's Unicode tables may be of another version; the library's own steps are exact but slow.
            text = self.normalizer.normalize_str(text) if self.normalizer else text
            return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]
        if self.nfc and not latin:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # Unlike Python, the library lowers a final sigma like any other.
            text = text.replace("Σ", "σ").lower()
            latin = latin and "\u0307" not in text  # from a dotted capital I
        return (self.find_latin if latin else self.find_any)(text)
