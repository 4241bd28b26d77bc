"""Finding benchmark items inside corpus documents.

A window as long as the item slides over each document. Window and item are
reduced to SimHash fingerprints of their five-word shingles. The item
fingerprints are indexed by four blocks of 16 bits, each with all values
within three bits: two fingerprints within ``MAX_BITS`` = 15 bits differ in
at most three bits of some block, so none of them is missed. Candidates are then verified by the
exact weighted Jaccard similarity of their shingles, a shingle's weight being how
often it occurs.

Only windows that share enough shingles with the items to reach the similarity
are fingerprinted, which loses nothing. Words are compared in lower case without punctuation.

Items are handed to the tasks in slices of bounded size, one pass over the
documents for each slice. Items of fewer than five words are too short to tell and match nothing;
NULL and empty texts match nothing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.tokens import slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_FLIPS = 4, 16, 3
MAX_BITS = BLOCKS * (BLOCK_FLIPS + 1) - 1
#: Items per pass over the documents, and bytes of their text.
SLICE_ITEMS = 2000
SLICE_BYTES = 4 << 20

#: Every byte, with ASCII characters other than letters, digits and _ as a space.
SEPARATED = np.array([b if b > 127 or chr(b).isalnum() or b == 95 else 32 for b in range(256)], np.uint8)
FLIPS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_FLIPS + 1)
                  for bits in combinations(range(BLOCK_BITS), n)], np.uint16)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five word numbers."""
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        out = mixed(out + words[k:k + n].astype(np.uint64) + np.uint64(2))
    return out


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint of some shingles, as four 16-bit blocks."""
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The lower-case words of each text: what ASCII white space and
    punctuation leave."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    _, offsets, data = lower.buffers()
    spaced = SEPARATED[np.frombuffer(data or b"", np.uint8)]
    plain = pa.Array.from_buffers(lower.type, len(lower), [None, offsets, pa.py_buffer(spaced)])
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))


class ItemIndex:
    """One slice of the items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = split_words(pa.array([text for _, text in items], pa.string()))
        self.words = pc.unique(texts.flatten())
        numbers = [pc.index_in(t.values, value_set=self.words).to_numpy() for t in texts]
        found = [(item, len(n), shingles(n)) for (item, _), n in zip(items, numbers)]
        self.items = [x for x in found if len(x[2])]
        self.sizes = sorted({len(x[2]) for x in self.items})
        pairs = [(h, self.sizes.index(len(x[2]))) for x in self.items for h in x[2].tolist()]
        self.known = np.unique(np.array([h for h, _ in pairs], np.uint64))
        #: Which item sizes each known shingle belongs to.
        self.of_size = np.zeros((len(self.known), len(self.sizes)), bool)
        self.of_size[np.searchsorted(self.known, np.array([h for h, _ in pairs], np.uint64)), [k for _, k in pairs]] = True
        self.prints = np.array([fingerprint(x[2]) for x in self.items], np.uint16).reshape(-1, BLOCKS)
        self.blocks = []
        for b in range(BLOCKS):
            values = (self.prints[:, b, None] ^ FLIPS).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((values[order], order // len(FLIPS)))

    def _near(self, window: np.ndarray) -> np.ndarray:
        """The items whose fingerprint is within ``MAX_BITS`` of the window's."""
        hits = []
        for block, (values, items) in zip(window, self.blocks):
            hits.append(items[np.searchsorted(values, block):np.searchsorted(values, block, "right")])
        near = np.unique(np.concatenate(hits))
        return near[np.bitwise_count(self.prints[near] ^ window).sum(axis=1) <= MAX_BITS]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """``row, item, first word, words, similarity`` of the best window of
        every item in every text."""
        split = split_words(texts)
        numbers = pc.fill_null(pc.index_in(split.flatten(), value_set=self.words), -1).to_numpy().astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        if not self.items or len(numbers) < SHINGLE_WORDS:
            return
        # Runs of five words that all occur in some item, inside one text.
        strange = np.concatenate(([0], np.cumsum(numbers < 0)))
        at = np.flatnonzero(strange[SHINGLE_WORDS:] == strange[:-SHINGLE_WORDS])
        row = np.searchsorted(ends, at, "right") - 1
        inside = at + SHINGLE_WORDS <= ends[row + 1]
        at, row = at[inside], row[inside]
        hashes = np.zeros(len(at), np.uint64)
        for k in range(SHINGLE_WORDS):
            hashes = mixed(hashes + numbers[at + k].astype(np.uint64) + np.uint64(2))
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[place] == hashes
        at, row, place = at[hit], row[hit], place[hit]
        for r in np.unique(row).tolist():
            own = slice(*np.searchsorted(row, [r, r + 1]))
            if own.stop - own.start >= MIN_SIMILARITY * self.sizes[0]:
                yield from ((r, *m) for m in self._in_text(numbers[ends[r]:ends[r + 1]], at[own] - ends[r], place[own]))

    def _in_text(self, words: np.ndarray, at: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        all_shingles = shingles(words)
        best: dict[int, tuple[float, int]] = {}
        for k, size in enumerate(self.sizes):
            shared = np.zeros(len(all_shingles) + 1, np.int64)
            shared[at[self.of_size[place, k]] + 1] = 1
            ahead, width = np.cumsum(shared), min(size, len(all_shingles))
            for start in np.flatnonzero(ahead[width:] - ahead[:len(ahead) - width] >= MIN_SIMILARITY * size).tolist():
                window = all_shingles[start:start + width]
                for i in self._near(fingerprint(window)).tolist():
                    if len(self.items[i][2]) == size:
                        alike = similarity(window, self.items[i][2])
                        if alike >= MIN_SIMILARITY and alike > best.get(i, (0.0, 0))[0]:
                            best[i] = (alike, start)
        for i, (alike, start) in sorted(best.items()):
            yield self.items[i][0], start, self.items[i][1], alike


def item_slices(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in slices small enough for every task."""
    items = items.select("item_id", "text").filter("text is not null").distinct()
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    slices = max(1, -(-n // SLICE_ITEMS), -(-size // SLICE_BYTES))
    for k in range(slices):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        yield [tuple(r) for r in own.collect()]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` of every item found in a document."""
    found = None
    for part in item_slices(items):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in (part for whole in batches for part in slices(whole, "text")):
                rows = [(batch["doc_id"][r].as_py(), *m) for r, *m in index.matches(batch["text"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 4 + [pa.float64()])],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        rows = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double")
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item. Rows that share a ``doc_id`` share its fate."""
    found = contaminated(docs, items).select(F.col("doc_id").alias("_doc")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]), "left_anti")
