"""Token ids of whole Arrow text columns, encoding each distinct word once.

Byte-pair merges never cross a space that stands between two words, so a text's
ids are the ids of its words, one after the other. A column is split at single
spaces and line ends, its distinct words are encoded by the tokenizer, and the
results of frequent ones are kept for the next column of the same worker.
"""

from __future__ import annotations

import codecs
import ctypes
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# White space other than a plain space or line end, runs of it, white space at
# either end of a text, and the mark put before a text's first word.
_UNUSUAL_SPACE = (
    r"[\x01\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|\A[ \n]|[ \n]\z"
)
_FIRST = "\x01"
#: After letters, a run of these is a piece of its own. An apostrophe may belong to letters that follow it.
_SYMBOLS = string.punctuation.replace("'", "")
#: A worker keeps the first words of the column before, where frequent ones are: at most so many, none longer than so many characters.
_WORDS_KEPT = 100_000
_LONGEST_KEPT = 32
#: Bytes and rows of text to encode at once. Larger columns repeat more of their words, but take more memory.
COLUMN = 12_000_000, 10_000
_ENCODERS: dict[str, "WordEncoder"] = {}


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file: a path on the driver, or a URL that Spark can read."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> str:
    """For each byte, the printable character that byte-level vocabularies write for it.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from code point 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    return "".join(chr(others.get(b, b)) for b in range(256))


class WordEncoder:
    """Encodes text columns with one tokenizer, to the ids that it gives for whole texts."""

    def __init__(self, tokenizer_json: str):
        # A task has one core, and the tokenizer's threads would each keep memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.merges = self.plain.normalizer, self.plain.model.tokenize
        ids = lambda text: self.plain.encode(text, add_special_tokens=False).ids
        self.spaces_count = ids("a a") != ids("a") * 2
        # Texts with unusual spaces, or with the name of an added token, which is found before words are split, are encoded whole.
        names = [("(?i:%s)" if t.normalized else "%s") % re.escape(t.content) for t in self.plain.get_added_tokens_decoder().values()]
        self.apart = "|".join([_UNUSUAL_SPACE] * self.spaces_count + names)
        self.letters = byte_letters()
        self.space = self.letters[32]
        self.known: dict[str, bytes] = {}

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    @classmethod
    def shared(cls, tokenizer_json: str) -> "WordEncoder":
        """One encoder for each tokenizer in a worker process, with the words it has met."""
        if tokenizer_json not in _ENCODERS:
            _ENCODERS[tokenizer_json] = cls(tokenizer_json)
        return _ENCODERS[tokenizer_json]

    def _spelled(self, word: str) -> str:
        """The characters that ``word`` stands for: its space is left out of the key."""
        if not self.spaces_count or word == "\n":
            return word
        return word[1:] if word[:1] == _FIRST else " " + word

    def _merged(self, word: str) -> bytes | None:
        """The ids of a word of letters: one piece to the tokenizer, so only its merges are run.

        None if the normalizer turns a letter into a letter and a mark, where pieces end.
        """
        text = self._spelled(word)
        if self.normalizer:
            if text.isascii() or max(text) < "\u0100":
                text = text.lower()
            elif not (text := self.normalizer.normalize_str(text)).strip().isalpha():
                return None
        # In ASCII words, the space before them is all that byte-level vocabularies write otherwise.
        text = text.replace(" ", self.space) if text.isascii() else codecs.charmap_decode(text.encode(), "strict", self.letters)[0]
        return self.pack([t.id for t in self.merges(text)])

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode unseen words. Of letters with symbols after them, both parts are looked up or encoded by themselves."""
        known, learned, ends, rest = self.known, {}, {}, []
        mark = _FIRST if self.spaces_count else ""
        for w in words:
            core = w.rstrip(_SYMBOLS)
            if not core.removeprefix(mark).isalpha():
                rest.append(w)
                continue
            ids = learned.get(core) or known.get(core)
            if ids is None:
                ids = self._merged(core)
                if ids is None:
                    rest.append(w)
                    continue
                learned[core] = ids
            if len(core) < len(w):
                end = w[len(core) :]
                if end not in ends:
                    ends[end] = self.pack(self.plain.encode(end, add_special_tokens=False).ids)
                learned[w] = ids + ends[end]
        for w, e in zip(rest, self.plain.encode_batch_fast([self._spelled(w) for w in rest], add_special_tokens=False)):
            learned[w] = self.pack(e.ids)
        return learned

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word, of which there are no two equal ones."""
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        learned = self._learn([words[i] for i in new])
        for i in new:
            found[i] = learned[words[i]]
        self.known = {w: ids for w, ids in zip(words[:_WORDS_KEPT], found) if len(w) <= _LONGEST_KEPT}
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and where each text's ids start (one entry more than texts).

        A null text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n = len(texts)
        unusual = pc.match_substring_regex(texts, self.apart).to_numpy(zero_copy_only=False) if self.apart else np.zeros(n, bool)
        apart = np.flatnonzero(unusual)
        plain = pc.if_else(pa.array(unusual), "", texts) if len(apart) else texts
        if self.spaces_count:
            first, empty = pa.scalar(_FIRST, pa.large_string()), pa.scalar("", pa.large_string())
            plain = pc.binary_join_element_wise(first, pc.replace_substring(plain, "\n", f" \n {_FIRST}"), empty)
        else:
            plain = pc.replace_substring(plain, "\n", " ")
        split = pc.split_pattern(plain, " ")
        word_at = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        del plain, split
        found = pa.array(self._ids_of(coded.dictionary.to_pylist()), pa.large_binary())
        _, ends, joined = found.take(coded.indices).buffers()
        ends = np.frombuffer(ends, "i8")[: len(coded) + 1] // 4
        ids, starts = np.frombuffer(joined or b"", "<u4")[: ends[-1]], ends[word_at]
        if not len(apart):
            return ids, starts
        whole = self.plain.encode_batch_fast(texts.take(pa.array(apart)).to_pylist(), add_special_tokens=False)
        parts, counts, last = [], np.diff(starts), 0
        for i, e in zip(apart, whole):
            parts += [ids[last : starts[i]], np.array(e.ids, "<u4")]
            last, counts[i] = starts[i + 1], len(e.ids)
        ids = np.concatenate([*parts, ids[last:]])
        return ids, np.concatenate([[0], np.cumsum(counts)])[: n + 1]


def releasing(each: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``each``, but the memory it has freed goes back to the system: Arrow's after each batch, the rest at the end.

    Spark keeps Python workers for later stages, and a worker would hold on to its peak.
    """

    def run(batches: Iterator) -> Iterator:
        for batch in each(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000, max_rows: int = 1000) -> Sequence[pa.RecordBatch]:
    """Cut a batch into runs of at most ``max_rows`` rows whose ``column`` holds about ``max_bytes``, one row at least."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype("i8")
    full = np.maximum(size, -(-max_bytes // max_rows))
    part = (np.cumsum(full) - full) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    return [batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]
