"""Fast, exact token ids from a word-level BPE tokenizer file."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

# Byte-level vocabularies write the bytes that are no visible Latin-1 letters as letters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes whole texts word by word, remembering words it has seen.

    The tokenizer never lets a token reach across white space, so a text's ids
    are its words' ids in a row. Words repeat far more often than texts do, which
    makes looking them up several times faster than encoding each text afresh.
    The memory is emptied when it holds ``most_words`` words.
    """

    def __init__(self, path: str, most_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._most = most_words
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        known, wholes, new = self._known, {}, set()
        for word in words:
            # Marks after a letter are a token group of their own: the word before may be known.
            stem = word.rstrip(string.punctuation)
            if stem != word and stem[-1:].lower().isalpha() and "<|" not in word:
                wholes[word] = stem
                new |= {stem, word[len(stem) :]}
            else:
                new.add(word)
        mixed, tokenize = [], self._tokenizer.model.tokenize
        for word in new.difference(known):
            lower = word.lower()
            if lower.isalpha() and len(lower) == len(word) and is_normalized("NFC", word) and "Σ" not in word:
                # Letters alone are never split: only the byte-level alphabet has to be applied.
                text = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_BYTE_LETTERS)
                known[word] = np.array([token.id for token in tokenize(text)], "<u4").tobytes()
            else:
                mixed.append(word)
        for word, code in zip(mixed, self._tokenizer.encode_batch(mixed, add_special_tokens=False)):
            known[word] = np.array(code.ids, "<u4").tobytes()
        for word, stem in wholes.items():
            known[word] = known[stem] + known[word[len(stem) :]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit integers."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > self._most:
            self._known = {"": b""}
        missing = set().union(*split).difference(self._known)
        if missing:
            self._learn(missing)
        known, end = self._known, END_ID.to_bytes(4, "little")
        return [b"".join([known[w] for w in words]) + end for words in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(path)


def forget_words() -> None:
    """Frees the encoder that earlier tasks left in this Python worker, for tasks that need none."""
    word_encoder.cache_clear()
