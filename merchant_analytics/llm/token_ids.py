"""Token ids of whole texts.

The tokenizers library takes several microseconds a word, and most words of a
corpus come again and again.  For vocabularies whose tokens never span white
space, the ids of a text are the ids of its words one after another, so each
worker encodes a word once and remembers it.  The result equals encoding the
whole text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark.sql import SparkSession

#: ASCII punctuation, without the apostrophe, after a letter.  A new piece starts there, as it would after a space.
MARK = re.compile(r"""[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)""")
#: Letters that normalization leaves alone and whose lower case is one letter.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Texts without these can be put in lower case as a whole.
OTHER = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
#: Characters that Python takes for white space but tokenizers may not.
ODD_SPACE = re.compile("[\x1c-\x1f\x85᠎]")


class TextEncoder:
    """Encodes texts with a word-wise tokenizer: lower case, white space dropped, tokens that end words marked.

    remembered: how many words a worker collects before it lets go of those
    not met since the last time, which bounds its memory.
    """

    def __init__(self, definition: str, remembered: int = 400_000) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.exact = Tokenizer.from_str(definition)
        self.words = Tokenizer.from_str(definition)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.exact.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self.memory: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: How special tokens start; they are looked for in the whole text.
        self.special = {t.content[:2] for t in self.exact.get_added_tokens_decoder().values()}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``dtype``."""
        return [ids for some in batched(texts, 256) for ids in self._encode(some)]

    def _encode(self, texts: tuple[str, ...]) -> list[bytes]:
        """Of a few texts, as all their words are held at once."""
        words = [*map(self._words, texts)]
        if len(self.memory) > self.remembered:
            self.older, self.memory = self.memory, {}
        fresh = set().union(*filter(None, words)) - self.memory.keys()
        again = fresh & self.older.keys()
        self.memory.update((w, self.older[w]) for w in again)
        self._learn(fresh - again)
        ids = self.memory.__getitem__
        return [self._exactly([t])[0] if w is None else b"".join(map(ids, w)) for t, w in zip(texts, words)]

    def _words(self, text: str) -> list[str] | None:
        """Parts of a text that can be encoded one by one, or None if it has to stay whole."""
        if ODD_SPACE.search(text) or any(start in text for start in self.special):
            return None
        parted = MARK.sub(r" \g<0>", text)
        if not OTHER.search(text):
            return parted.lower().split()
        return [w.lower() if w.isascii() or LATIN.fullmatch(w) else w for w in parted.split()]

    def _exactly(self, texts: list[str]) -> list[bytes]:
        found = self.exact.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _learn(self, fresh: set[str]) -> None:
        """Encode new words, those of plain letters many at a time."""
        plain = [w for w in fresh if w.isalpha() and (w.isascii() or LATIN.fullmatch(w))]
        others = [*fresh.difference(plain)]
        self.memory.update(zip(others, self._exactly(others)))
        lines = list(batched(plain, 100))
        size = self.dtype.itemsize
        for line, e in zip(lines, self.words.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(e.ids, self.dtype)
            raw, at = ids.tobytes(), 0
            for word, end in zip(line, ((np.flatnonzero(self.ends_word[ids]) + 1) * size).tolist(), strict=True):
                self.memory[word] = raw[at:end]
                at = end


@lru_cache(1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


class SharedEncoder:
    """Sends a tokenizer file's content to the executors; each worker builds its encoder once."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def get(self) -> TextEncoder:
        return _encoder(self.definition.value)


def default_tokenizer() -> str:
    """The vocabulary file used unless another is named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
