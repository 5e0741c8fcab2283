"""Token ids of whole texts by the tokenizers library, with each distinct word encoded once.

The byte-level tokenizers used here never join characters across a single space
between two words. A text can therefore be encoded word by word, and since most
words recur, most of them are looked up.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: When more words than this are remembered, those that don't recur before as many others are forgotten.
KNOWN_WORDS = 400_000

_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
#: Latin letters, then ASCII marks other than the apostrophe. The tokenizers split such a word just there
#: and nowhere else, so each part can go straight to the model, and the letters only once.
_PLAIN = re.compile(rf"([A-Za-z{_ACCENTED}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on the whole text."""

    def __init__(self, path: str):
        # Spark's tasks keep all cores busy already
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.lower = bool(normalizer) and normalizer.normalize_str("A") == "a"
        self.prefix = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ab")[0][0].removesuffix("ab")
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.mapped = {ord(c): spelled("a" + c)[0][0][1:] for c in _ACCENTED}
        self.model = self.tokenizer.model
        self.marks = lru_cache(10_000)(self._model)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _model(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _learn(self, words: list[str]) -> set[str]:
        """Remember the ids of words; returns those that touch further white space and so can't be encoded alone."""
        spaced, others = set(), []
        known, tokenize, prefix, mapped, lower = self.known, self.model.tokenize, self.prefix, self.mapped, self.lower
        for word in words:
            if parts := _PLAIN.fullmatch(word):
                letters, marks = parts.groups()
                if lower:
                    letters = letters.lower()
                ids = known.get(letters)
                if ids is None:
                    spelled = letters if letters.isascii() else letters.translate(mapped)
                    ids = known[letters] = array("I", [t.id for t in tokenize(prefix + spelled)]).tobytes()
                known[word] = ids + self.marks(marks) if marks else ids
            elif not word or word[0].isspace() or word[-1].isspace():
                spaced.add(word)
            else:
                others.append(word)
        known.update(zip(others, self._whole([" " + w for w in others])))
        return spaced

    def _stands_apart(self, first: str) -> bool:
        """Whether what stands before a text's first space has the same ids with and without the rest."""
        return not first[-1:].isspace()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty. Texts with runs of white space are encoded in one piece."""
        if not len(texts):
            return []
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        at = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        if len(self.known) > KNOWN_WORDS:
            self.known, self.earlier = {}, self.known
        self.known.update({w: self.earlier[w] for w in words if w in self.earlier})
        spaced = self._learn([w for w in words if w not in self.known])

        firsts = codes[at[:-1]]
        codes[at[:-1]] = len(words)
        apart = ~np.logical_or.reduceat(np.array([w in spaced for w in words] + [False])[codes], at[:-1])
        apart &= np.array([self._stands_apart(words[f]) for f in firsts.tolist()])
        whole = [words[f] if a else texts[i].as_py() for i, (f, a) in enumerate(zip(firsts.tolist(), apart.tolist()))]
        # each text's first entry has the ids of its first word or, where words can't be told apart, of all of it
        codes[np.repeat(~apart, np.diff(at))] = len(words)
        codes[at[:-1]] = len(words) + 1 + np.arange(len(texts))
        ids = [self.known.get(w, b"") for w in words] + [b""] + self._whole(whole)

        sizes = np.array([len(i) // 4 for i in ids])
        starts = np.cumsum(sizes) - sizes
        size = sizes[codes]
        ends = np.cumsum(size)
        found = np.frombuffer(b"".join(ids), "<u4")[np.repeat(starts[codes] - ends + size, size) + np.arange(ends[-1])].tobytes()
        cuts = [0, *(4 * ends[at[1:] - 1]).tolist()]
        return [found[a:b] for a, b in zip(cuts, cuts[1:])]


def slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[pa.Array]:
    """The texts in runs of about most_bytes, one text at least."""
    group = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def process_wide(kind: type, path: str):
    """kind(path), made once in each worker process and shared by its tasks.

    Functions that travel by value bring their own module variables along, so the
    object is kept by the interpreter's table of modules.
    """
    held = sys.modules.setdefault("demandkit_shared_objects", ModuleType("demandkit_shared_objects")).__dict__
    key = f"{kind.__name__}:{path}"
    if key not in held:
        held[key] = kind(path)
    return held[key]
