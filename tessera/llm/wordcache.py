"""Tokenize texts word by word, each distinct word once."""

from __future__ import annotations

import hashlib
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tessera.llm.textbytes import joined_bytes

CACHED_WORDS = 400_000
LAST_LATIN = "\u024f"
# Byte-level vocabularies write a byte without a visible Latin-1 character as the next letter from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder:
    """Token ids of whole texts for tokenizers that never join text across a space or line feed.

    Such a tokenizer gives a text the ids of its words one after another. The
    cache of a worker process starts anew once it holds ``CACHED_WORDS`` words,
    which bounds its memory and changes no result.
    """

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        # A control character that is a token by itself parts the words of one call.
        self.mark = "\x01"
        ids = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        if len(ids) != 1:
            raise ValueError("the tokenizer has no single token for the character U+0001")
        self.mark_id = ids[0]
        self.model = self.tokenizer.model
        # Only vocabularies that mark the ends of words take letters and punctuation apart.
        self.letters_alone = bool(getattr(self.model, "end_of_word_suffix", None))

    @classmethod
    def shared(cls, tokenizer: str) -> WordEncoder:
        """One encoder for each tokenizer and worker process."""
        key = hashlib.sha256(tokenizer.encode()).hexdigest()
        if key not in cls._shared:
            cls._shared[key] = cls(tokenizer)
        return cls._shared[key]

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters, perhaps with punctuation after it; None for any other.

        Its letters are one unit of the vocabulary's merges and the punctuation
        is another, so neither needs the tokenizer's normalizer or patterns.
        """
        letters = word.rstrip(string.punctuation)
        if len(letters) < len(word):
            tail = word[len(letters) :]
            if tail not in self.known:
                self._learn_joined([tail])
            if not letters:
                return self.known[tail]
            ids = self.known.get(letters) or self._plain(letters)
            return ids and ids + self.known[tail]
        if not word.isalpha() or max(word) > LAST_LATIN:
            return None
        word = word.lower()
        if not word.isascii():
            if not word.isalpha():
                return None
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            ids = self._plain(word) if self.letters_alone else None
            if ids is None:
                rest.append(word)
            else:
                self.known[word] = ids
        self._learn_joined(rest)

    def _learn_joined(self, words: list[str]) -> None:
        for w in (w for w in words if self.mark in w):
            ids = self.tokenizer.encode(w, add_special_tokens=False).ids
            self.known[w] = np.array(ids, "<u4").tobytes()
        words = [w for w in words if self.mark not in w]
        for at in range(0, len(words), 4096):
            some = words[at : at + 4096]
            joined = f" {self.mark} ".join(some)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark_id)
            starts, ends, data = np.r_[0, cuts + 1] * 4, np.r_[cuts, len(ids)] * 4, ids.tobytes()
            self.known.update(zip(some, (data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))))

    def encode(self, texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
        """The ids of all texts as little-endian 32-bit numbers, and the n + 1 edges of the texts among the bytes."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn([w for w in distinct if w not in self.known])
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary())
        data, ends = joined_bytes(ids.take(words.indices))
        first = lists.offsets.to_numpy()
        return data.tobytes(), ends[first - first[0]]
