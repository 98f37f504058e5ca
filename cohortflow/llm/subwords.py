"""Subword ids of whole columns of text.

Byte-level vocabularies split a text before a space that a word follows, and
between a letter and a punctuation mark, so the parts between such places are
encoded independently of each other. Most parts recur; each distinct one is encoded once per Python worker
and its ids are then copied into place.

The vocabulary file is one of the ``tokenizers`` library. Short parts are
encoded several times faster by ``tiktoken``, which gives the same ids when
merges are ranked by id, as they are in such files; the encoder checks that.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa

from cohortflow.llm.textarrays import Words, byte_class, hash_words, text_buffer

#: Encoded parts kept in a worker; all are forgotten when there are more.
KEPT_PARTS = 1_500_000
_SLOTS = 1 << 21

_ANY_BYTE = byte_class(b"", lower=False)
#: Bytes that begin a character which is certainly no white space.
_WORD_FOLLOWS = np.zeros(256, bool)
_WORD_FOLLOWS[33:127] = True
_WORD_FOLLOWS[0xC3:0xE0] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: Second bytes, after 0xC3, of the accented Latin letters.
_ACCENTED = np.zeros(256, bool)
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def vocabulary_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """One more than the largest id in a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return max(json.load(file)["model"]["vocab"].values()) + 1


#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class SubwordEncoder:
    """Encodes with a byte-level BPE vocabulary file; strings of special
    tokens inside a text are ordinary text."""

    _loaded: dict[str, SubwordEncoder] = {}

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        ranks = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if content["pre_tokenizer"].get("type") != "ByteLevel" or content["pre_tokenizer"].get("add_prefix_space") or ranks != sorted(ranks):
            raise ValueError(f"{path} is not a byte-level vocabulary with merges ranked by id")
        byte = _byte_characters()
        tokens = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.size = max(vocabulary.values()) + 1
        self.forget()

    @classmethod
    def of(cls, path: str) -> SubwordEncoder:
        """The worker's own encoder for this file, loaded once."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def forget(self) -> None:
        """Forget all encoded parts."""
        #: Two tables by hash: a part is in its slot of the one or the other.
        self.keys = np.zeros((2, _SLOTS), np.uint64)
        self.places = np.zeros((2, _SLOTS), np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    @staticmethod
    def _slot(table: int, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(20 * table)) & np.uint64(_SLOTS - 1)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each part's ids, -1 for unknown parts."""
        slot = self._slot(0, hashes)
        place = np.where(self.keys[0][slot] == hashes, self.places[0][slot], -1)
        rest = np.flatnonzero(place < 0)
        slot = self._slot(1, hashes[rest])
        place[rest] = np.where(self.keys[1][slot] == hashes[rest], self.places[1][slot], -1)
        return place

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = list(map(self.encoding.encode_ordinary, parts))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + len(self.ids)
        new = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - len(self.ids))
        place = np.arange(len(parts), dtype=np.int32) + np.int32(len(self.first) - 1)
        self.ids = np.concatenate([self.ids, new])
        self.first = np.concatenate([self.first, ends])
        slot = self._slot(0, hashes)
        free = self.keys[0][slot] == 0
        for table, chosen in ((0, free), (1, ~free)):
            slot = self._slot(table, hashes[chosen])
            self.keys[table][slot] = hashes[chosen]
            self.places[table][slot] = place[chosen]

    def encode(self, texts: pa.Array, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (unsigned 32 bit), and where each text begins.
        ``fold`` says which byte stands for each byte."""
        data, offsets = text_buffer(texts)
        data = data if fold is None else fold[data]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & _WORD_FOLLOWS[data[1:]]
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        cut[1:] |= letter[:-1] & _MARK[data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes = hash_words(data, Words(start, start, end), _ANY_BYTE)
        if len(self.first) > KEPT_PARTS:
            self.forget()
        place = self._find(hashes)
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            place[new] = len(self.first) - 1 + back
            whole, chosen = data.tobytes(), new[at]
            self._learn(distinct, [whole[a:b].decode() for a, b in zip(start[chosen].tolist(), end[chosen].tolist(), strict=True)])
        begin = self.first[place]
        lengths = self.first[place + 1] - begin
        until = np.cumsum(lengths)
        ids = self.ids[np.arange(until[-1]) + np.repeat(begin - until + lengths, lengths)]
        return ids, np.concatenate([[0], until])[np.searchsorted(start, offsets)]
