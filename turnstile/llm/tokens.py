"""Encoding texts with a public tokenizer file inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

# Words that a worker process remembers, and characters that it encodes at once.
CACHED_WORDS = 300_000
SLICE_CHARS = 1 << 20

# A blank that is surely followed by a word or a sign, not by more white space.
_SAFE_BLANK = re.compile(r" (?=[!-~¡-¬®-ᙿ])")
# Latin letters whose lower case is one letter, and signs other than the apostrophe after them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")
# Byte-level vocabularies write the bytes that don't print as the characters from 256 on.
_SHOWN = {b: chr(256 + n) for n, b in enumerate([*range(33), *range(127, 161), 173])}


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file (JSON of the ``tokenizers`` library), to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def tokenizer(content: str):
    """The tokenizer of a file's content, built once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(content)
    made.no_padding()
    made.no_truncation()
    return made


@lru_cache(maxsize=4)
def encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


class WordEncoder:
    """Encodes texts word by word, with the ids of recent words at hand.

    Merging letter pairs is by far the largest cost of encoding, and words recur. A text may be cut
    at blanks without changing its ids where the tokenizer itself always cuts there: if it drops
    white space, or if it is the usual byte-level one, whose words carry the blank before them.
    Other tokenizers, and texts that spell a special token, are encoded whole.

    Most new words are Latin letters with a few signs behind. Normalising and splitting these costs
    four times as much as merging them, and is known beforehand, so they go straight to the
    tokenizer's merging step, if that gives the same ids for every such letter.
    """

    def __init__(self, content: str):
        self.tokenizer = tokenizer(content)
        spec = json.loads(content)
        before = spec.get("pre_tokenizer") or {}
        self.drops_blanks = not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        self.keeps_blanks = spec.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.special = [t["content"] for t in spec.get("added_tokens") or ()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.lowers = self._encoded(["A"]) == self._encoded(["a"])
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x250))))
        probes = [*letters, *(a + "e" + b for a, b in zip(letters, letters[1:], strict=False)), "Stone...", "es$$$", "Under_", "a-"]
        self.merges = (self.drops_blanks or self.keeps_blanks) and [self._merged(w) for w in probes] == self._encoded([self._plain(w) for w in probes])

    def _plain(self, word: str) -> str:
        """What a word that :meth:`_words` gives stands for in the text."""
        return word if self.drops_blanks else word[1:] if word[:1] == "\n" else " " + word

    def _encoded(self, plain: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _merged(self, word: str) -> bytes | None:
        """Ids of a plain word by the merging step alone; None for any other word."""
        found = _PLAIN_WORD.fullmatch(word)
        if not found:
            return None
        letters, signs = found.groups()
        letters = letters.lower() if self.lowers else letters
        known = self.recent.get(letters) or self.older.get(letters)
        if known is None:
            known = self._pieces(letters, "" if self.drops_blanks else _SHOWN[0x20])
        self.recent[letters] = known
        if not signs:
            return known
        # The same mark as for a text's first word: there is no blank before it.
        after = self.recent.get("\n" + signs)
        if after is None:
            after = self.recent["\n" + signs] = self._pieces(signs)
        return known + after

    def _pieces(self, word: str, before: str = "") -> bytes:
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(_SHOWN)
        ids = [t.id for t in self.model.tokenize(before + shown)]
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _words(self, text: str) -> list[str] | None:
        """The text in parts that can be encoded apart, or None."""
        if any(t in text for t in self.special):
            return None
        if self.drops_blanks:
            return text.replace("\n", " ").split(" ")
        if self.keeps_blanks:
            # The first part has no blank before it; a mark keeps it apart in the cache.
            first, *rest = _SAFE_BLANK.split(text)
            return ["\n" + first, *rest]
        return None

    def _learn(self, words: set[str]) -> None:
        new = []
        for word in words:
            known = self.older.get(word)
            if known is None and self.merges:
                known = self._merged(word)
            if known is None:
                new.append(word)
            else:
                self.recent[word] = known
        for at in range(0, len(new), 1_000):
            part = new[at : at + 1_000]
            self.recent.update(zip(part, self._encoded([self._plain(w) for w in part]), strict=True))

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian integers of ``dtype``; a null text has none."""
        if not text:
            return b""
        parts = []
        for piece in self._slices(text):
            words = self._words(piece)
            if words is None:
                parts.append(np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.dtype).tobytes())
                continue
            try:
                parts.append(b"".join(map(self.recent.__getitem__, words)))
            except KeyError:
                if len(self.recent) > CACHED_WORDS:
                    self.recent, self.older = {}, self.recent
                self._learn({w for w in words if w not in self.recent})
                parts.append(b"".join(map(self.recent.__getitem__, words)))
        return b"".join(parts)

    def _slices(self, text: str):
        """A very long text in slices that begin where the tokenizer cuts, so that memory is bounded."""
        if len(text) <= SLICE_CHARS or not self.drops_blanks or any(t in text for t in self.special):
            yield text
            return
        low = 0
        while low < len(text):
            cut = len(text) if len(text) - low <= SLICE_CHARS else text.find(" ", low + SLICE_CHARS)
            cut = len(text) if cut < 0 else cut
            yield text[low:cut]
            low = cut
