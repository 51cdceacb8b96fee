"""Token ids of whole texts, with every distinct word encoded only once.

For tokenizers that drop white space and never join words across a space, a
text's ids are the ids of its space-separated words in order. If they also
split letters and digits from punctuation and ignore case, a word's ids are
those of its stem and of the punctuation after it, so that "the", "The" and
"the," share one stem. New stems are encoded many at a time, with a control
character between them that has an id of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts are encoded in slices of about this many bytes to bound working memory.
SLICE_BYTES = 4 << 20
# Stems remembered by a Python worker, across its tasks, before the memory is
# cleared; they take some 80 MB.
MAX_STEMS = 400_000
# Stems encoded as one text, and what stands between them.
TOGETHER, MARK = 1000, "\x01"
# ASCII punctuation without apostrophes, which tokenizers may join to letters.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _joined(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of the runs ``begin[i]`` to ``begin[i] + size[i] - 1``, one run after the other."""
    done = np.cumsum(size)
    return np.arange(done[-1] if len(done) else 0) + np.repeat(begin - (done - size), size)


# Letters but capitals, whose lower case may end in a combining mark, and digits.
LAST = r"[\p{Ll}\p{Lo}\p{Lm}\pN]"


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word's stem and the punctuation after it, which may be empty."""
    lower = pc.ascii_lower(words)
    stem = pc.utf8_rtrim(lower, characters=PUNCTUATION)
    split = pc.and_(pc.not_equal(pc.binary_length(stem), pc.binary_length(lower)), pc.match_substring_regex(stem, LAST + "$"))
    # What may be a special token is matched as it stands.
    special = pc.match_substring(words, "<|")
    split = pc.and_not(split, special)
    after = pc.replace_substring_regex(lower.filter(split), "(?s)^.*" + LAST, "")
    empty = pa.repeat(pa.scalar("", words.type), len(words))
    return pc.if_else(split, stem, pc.if_else(special, words, lower)), pc.replace_with_mask(empty, split, after)


class WordEncoder:
    """Encodes columns of texts with a tokenizer of the kind described above."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = self._encode([MARK])[0][0]
        self.clear()

    def clear(self) -> None:
        self.stems: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, stems: list[str]) -> None:
        fresh = [(self.ids, self.sizes)]
        for at in range(0, len(stems), TOGETHER):
            some = stems[at: at + TOGETHER]
            ids = np.array(self._encode([f" {MARK} ".join(some)])[0], np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(some) - 1:
                ids, sizes = np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
            else:  # a stem holds the mark itself
                found = self._encode(some)
                ids, sizes = np.array([i for f in found for i in f], np.uint32), np.array([len(f) for f in found])
            fresh.append((ids, sizes))
        self.stems.update(zip(stems, range(len(self.stems), len(self.stems) + len(stems)), strict=True))
        self.ids, self.sizes = map(np.concatenate, zip(*fresh, strict=True))

    def _lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        if len(self.stems) > MAX_STEMS:
            self.clear()
        coded = pa.concat_arrays(_parts(words)).dictionary_encode()
        parts = coded.dictionary.to_pylist()
        self._learn([p for p in parts if p not in self.stems])
        at = np.fromiter(map(self.stems.__getitem__, parts), np.int64, len(parts))
        at = at[coded.indices.to_numpy(zero_copy_only=False)].reshape(2, -1).T.ravel()
        size = self.sizes[at]
        return self.ids[_joined((np.cumsum(self.sizes) - self.sizes)[at], size)], size.reshape(-1, 2).sum(1)

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(first, last, ids, starts)`` for slices of ``texts``, the id ``end`` after each text."""
        texts = pc.fill_null(texts, "")
        reach = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(reach, reach[first] + SLICE_BYTES, "right")) - 1)
            split = pc.ascii_split_whitespace(texts.slice(first, last - first))
            stop = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
            coded = split.flatten().dictionary_encode()
            ids, sizes = self._lookup(coded.dictionary)
            # The end id is one more word after each text's own.
            word = np.insert(coded.indices.to_numpy(zero_copy_only=False), stop, len(sizes))
            ids, sizes = np.append(ids, np.uint32(end)), np.append(sizes, 1)
            size = sizes[word]
            starts = np.append(0, np.cumsum(size)[stop + np.arange(len(stop))])
            yield first, last, ids[_joined((np.cumsum(sizes) - sizes)[word], size)], starts
            first = last


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words it has met."""
    return WordEncoder(tokenizer_json)
