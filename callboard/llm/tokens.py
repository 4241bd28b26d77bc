"""Token ids of whole texts, by the ``tokenizers`` library.

A byte-level BPE never merges across the space before a word, a line break, or from a letter to a full stop or
comma that ends the word. Texts are therefore cut there, and each distinct piece is encoded once and then looked
up, which gives the ids of the whole text several times faster. Texts with
runs of white space, where the rule has exceptions, are encoded whole."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Two white-space characters in a row, or the character that marks cuts.
CUT = "\x01"
IRREGULAR = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|\x01"
#: What a Python worker remembers at most, pieces and their characters, and text bytes encoded at once.
PIECES_KEPT = 800_000
CHARS_KEPT = 16_000_000
SLICE_BYTES = 4_000_000


def pieces(texts: pa.Array) -> pa.Array:
    """The pieces of each text that can be encoded apart. Together they are the text."""
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{CUT} "), "\n", f"{CUT}\n{CUT}")
    return pc.split_pattern(pc.replace_substring_regex(marked, r"(\pL)([.,])(\x01|$)", rf"\1{CUT}\2\3"), CUT)


class TextEncoder:
    """Encodes Arrow string arrays and remembers the pieces it has seen."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.ids, self.ends = array("I"), array("q", [0])

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _entries(self, found: list[str]) -> np.ndarray:
        """The numbers of the pieces, encoding those not yet known."""
        new = [p for p in found if p not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        for ids in self._whole(new):
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        self.chars += sum(map(len, new))
        return np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, each text followed by ``end_id``, and
        the number of ids of each text."""
        if len(self.known) > PIECES_KEPT or self.chars > CHARS_KEPT:
            self._forget()
        texts = pc.fill_null(texts, "")
        irregular = pc.match_substring_regex(texts, IRREGULAR)
        odd = np.flatnonzero(irregular.to_numpy(zero_copy_only=False))
        split = pieces(pc.if_else(irregular, "", texts) if len(odd) else texts)
        coded = split.flatten().dictionary_encode()
        first = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        entry = self._entries(coded.dictionary.to_pylist())[coded.indices.to_numpy()]

        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        size = ends[entry + 1] - ends[entry]
        total = np.concatenate(([0], np.cumsum(size)))
        flat = ids[np.arange(total[-1]) + np.repeat(ends[entry] - total[:-1], size)] if len(ids) else np.zeros(0, np.uint32)
        cuts = total[first]
        if not len(odd):
            return np.insert(flat, cuts[1:], end_id), np.diff(cuts) + 1
        parts = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for i, whole in zip(odd, self._whole(texts.take(pa.array(odd)).to_pylist())):
            parts[i] = np.array(whole, np.uint32)
        return np.concatenate([x for p in parts for x in (p, [end_id])]).astype(np.uint32), np.array([len(p) + 1 for p in parts])


@lru_cache(1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text, or one longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        base = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, base + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def encoded(docs: DataFrame, tokenizer: str, end_id: int, packed: bool = False) -> DataFrame:
    """``docs`` with ``text`` replaced by its ids.

    New columns: ``part``, the task that encoded the row; ``part_start``, the ids before
    it there, which together identify the row; ``n_tokens``; and ``ids``, a list, or with
    ``packed`` the little-endian bytes of 16-bit ids (32-bit for large vocabularies)."""
    kept = [c for c in docs.columns if c != "text"]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + ["part int, part_start bigint, n_tokens bigint, ids " + ("binary" if packed else "array<int>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, ahead = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, n = enc.encode(rows["text"], end_id)
                ends = np.concatenate(([0], np.cumsum(n)))
                if packed:
                    raw = ids.astype("<u4" if enc.wide else "<u2")
                    column = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(n), [None, pa.py_buffer(ends * raw.itemsize), pa.py_buffer(raw)]).cast(pa.binary())
                else:
                    column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in kept), pa.array(np.full(len(n), part, np.int32)),
                     pa.array(ahead + ends[:-1]), pa.array(n.astype(np.int64)), column],
                    names=[*kept, "part", "part_start", "n_tokens", "ids"])
                ahead += int(ends[-1])

    return docs.mapInArrow(run, schema)
