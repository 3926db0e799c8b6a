"""Token ids of many texts, with a bounded memory of the words already encoded."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np

from quotelake.llm.memory import hold

#: A run of white space and the word after it. (Python counts U+001C to U+001F
#: as white space; the tokenizers library doesn't.)
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A plain word: what stands before it, Latin letters, closing punctuation.
_PLAIN = re.compile(r"([\0\n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_REMEMBERED = 600_000
_LONGEST = 40


def _pieces(text: str) -> list[str]:
    """Pieces that encode alone, as keys that ``_source`` turns back into text.

    BPE vocabularies that split at white space never merge across the end of a
    word. A key is a word after one space; a word after a newline keeps it, and
    any other piece starts with a NUL. Texts with longer runs of white space or
    other kinds of it take the regular expression.
    """
    if not text:
        return []
    words = text.replace("\n", " \n").split(" ")
    if "" in words or "\n" in words or len(words) != len(text.split()) or "\0" in text:
        return ["\0" + piece for piece in _PIECE.findall(text)]
    if words[0][0] != "\n":
        words[0] = "\0" + words[0]
    return words


def _source(key: str) -> str:
    return key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, equal to the tokenizers library's.

    ``vocabulary`` is the path of a tokenizer file whose pre-tokenizer splits at
    white space. Words already seen are looked up; new ones are encoded
    together. Once the memory is full it holds the frequent words, and rare ones
    are encoded each time. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._spelled = {ord(letter): self._spell(letter) for letter in _LETTERS}
        self._spaced = self._spell(" a")[:-1]
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b"", "\0": b""}

    def _spell(self, text: str) -> str:
        """How the model's alphabet writes a piece."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, text: str) -> bytes:
        """A newline or a run of punctuation, of which there are few."""
        if text not in self._parts:
            if len(text) > _LONGEST or len(self._parts) > _REMEMBERED // 8:
                return self._whole([text])[0]
            self._parts[text] = self._whole([text])[0]
        return self._parts[text]

    def _learn(self, keys: list[str]) -> dict[str, bytes]:
        """Encode new pieces: plain words by the model at once, others by all of its steps."""
        fresh, others = {}, []
        for key in keys:
            plain = _PLAIN.fullmatch(key)
            if plain is None:
                others.append(key)
                continue
            before, word, after = plain.groups()
            spelled = word.translate(self._spelled)
            ids = [token.id for token in self._model.tokenize(spelled if before else self._spaced + spelled)]
            fresh[key] = self._part(before) + pack(f"<{len(ids)}I", *ids) + self._part(after)
        fresh.update(zip(others, self._whole([_source(key) for key in others]), strict=True))
        if len(self._known) < _REMEMBERED:
            self._known.update((key, value) for key, value in fresh.items() if len(key) <= _LONGEST)
        return fresh

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        get = self._known.get
        keys = [_pieces(text) for text in texts]
        found = [list(map(get, own)) for own in keys]
        new = {key for own, ids in zip(keys, found, strict=True) if None in ids for key, x in zip(own, ids, strict=True) if x is None}
        if new:
            fresh = self._learn(list(new))
            found = [
                [fresh[key] if x is None else x for key, x in zip(own, ids, strict=True)] if None in ids else ids
                for own, ids in zip(keys, found, strict=True)
            ]
        return [b"".join(ids) for ids in found]


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary file, loaded once."""
    hold("tokens", _encoders.clear)
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]


def encoded(texts: Iterable[str | None], vocabulary: str, end_id: int, at_once: int = 64) -> Iterator[bytes]:
    """Ids of each text followed by the end id; a null text counts as empty."""
    encode, end = encoder(vocabulary).encode_batch, np.array([end_id], "<u4").tobytes()
    waiting: list[str] = []
    for text in texts:
        waiting.append(text or "")
        if len(waiting) == at_once or len(waiting[-1]) > 1 << 20:
            yield from (ids + end for ids in encode(waiting))
            waiting = []
    yield from (ids + end for ids in encode(waiting))


def default_vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
