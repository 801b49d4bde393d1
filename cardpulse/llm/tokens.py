"""Token ids of whole texts from a tokenizer file, at the cost of its distinct words.

The tokenizer splits at white space and gives a word the same ids wherever it stands, so
each task encodes a word once and looks it up from then on. Words of letters only are
encoded many at a time and told apart by the end-of-word mark of their last piece.
Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import ctypes
import json
import os
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words remembered in a worker process, some 100 MB; beyond that it starts anew.
MOST_WORDS = 500_000
_SLICE_BYTES = 2 << 20
_JOINED = 500
#: Texts in one call of the tokenizer, whose encodings take far more memory than the ids.
_AT_ONCE = 50
#: Marks that form one piece of their own behind a word; an apostrophe may start a suffix.
_STOPS = string.punctuation.replace("'", "")


def tokenizer_text(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file for all tasks; by default the word tokenizer in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _only_letters(word: str) -> bool:
    """Whether ``word`` is letters alone, also after the tokenizer composed its characters and lower-cased it.

    Some letters fall apart into a letter and a mark then, and a mark belongs to what follows.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts with one tokenizer whose words end in a mark of their own."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer)["model"]
        mark = model["end_of_word_suffix"]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in model["vocab"].items() if piece.endswith(mark)]] = True
        self.dtype = np.dtype("<u2" if len(self.ends) <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for i in range(0, len(texts), _AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` that aren't known; a word of letters with stops behind it is two known parts."""
        known = self.known
        cores = {w: c for w in words if _only_letters(c := w.rstrip(_STOPS))}
        letters = [c for c in set(cores.values()) if c not in known]
        groups = [letters[i:i + _JOINED] for i in range(0, len(letters), _JOINED)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group):
                data, at = ids.tobytes(), (ends * self.dtype.itemsize).tolist()
                known.update(zip(group, (data[a:b] for a, b in zip([0, *at], at))))
            else:  # letters that normalise to something else
                known.update(zip(group, (x.tobytes() for x in self._ids(group))))
        stopped = {w: c for w, c in cores.items() if len(c) < len(w)}
        whole = [w for w in words if w not in cores]
        whole += [x for x in {w[len(c):] for w, c in stopped.items()} if x not in known]
        known.update(zip(whole, (x.tobytes() for x in self._ids(whole))))
        known.update({w: known[c] + known[w[len(c):]] for w, c in stopped.items()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and where each text's ids begin (and the last one's end)."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = pc.dictionary_encode(split.flatten())
        distinct = words.dictionary.to_pylist()
        if len(self.known) > MOST_WORDS:
            self.known = {}
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        found = [self.known[w] for w in distinct]
        pool = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        index = words.indices.to_numpy(zero_copy_only=False)
        size = sizes[index]
        behind = np.concatenate([[0], np.cumsum(size)])
        shift = (np.cumsum(sizes) - sizes)[index] - behind[:-1]
        ids = pool[np.repeat(shift, size) + np.arange(behind[-1])]
        borders = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, behind[borders]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each worker process, so that words stay known from task to task."""
    return WordEncoder(tokenizer)


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can do that; otherwise an idle worker keeps it."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
    pa.default_memory_pool().release_unused()


def forget_words() -> None:
    """Free the memory of this worker process's encoders.

    Workers outlive a job. A task that encodes nothing calls this, or the words of earlier jobs would take memory from it.
    """
    word_encoder.cache_clear()
    return_memory()


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of some MB of text, at least one row each; after the last one, memory is returned."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _SLICE_BYTES)))
            yield batch.slice(at, to - at)
            at = to
    return_memory()
