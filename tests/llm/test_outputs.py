"""Token files, packing, sharding and WARC archives: exact round trips."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from callboard.llm import packing, sharding, token_files, warc
from callboard.session import fresh_folder

TEXTS = [None, "", " ", "a", "It's 1, 2.\nNew  line\t\ttabs \n", " lead", "trail ", "x.\n\ny", "é  ü, ñ. 漢字", "a" * 30_000,
         "word, word. Word.\nword " * 400, "it's. we'll, 3. _.", "<|endof", "a\u0085\u0085b", "same text", "same text"]


def ids_of(tokenizer: str, text: str | None, end: int) -> np.ndarray:
    whole = Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, end], "<u4")


def test_token_files_hold_the_ids_of_whole_texts(spark, make_docs, tokenizer):
    folder = fresh_folder(spark, "test")
    token_files.write_tokens(make_docs(*TEXTS).repartition(3), folder, tokenizer, 2)
    rows = sorted(map(tuple, token_files.read_digests(spark, folder).collect()))
    start, want = 0, []
    for i, text in enumerate(TEXTS):
        ids = ids_of(tokenizer, text, 2)
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows == want


def test_packing_is_gapless_and_keeps_the_mixture(spark, make_docs, tokenizer):
    docs = [(t, f"s{i % 3}") for i, t in enumerate(TEXTS)] + [("one two three four " * 20, "hot" if i % 3 else None) for i in range(90)]
    rows = packing.packed_pieces(make_docs(*docs), tokenizer, 1, sequence_tokens=256).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:
        assert (r.sequence_id, r.offset) == divmod(at, 256) and zlib.crc32(r.ids) == r.ids_crc32
        at += r.length
    joined: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(joined.get(r.doc_id, b"")) // 4
        joined[r.doc_id] = joined.get(r.doc_id, b"") + r.ids
    assert joined == {i: ids_of(tokenizer, t, 1).tobytes() for i, (t, _) in enumerate(docs)}
    size, served, total = {i: len(x) // 4 for i, x in joined.items()}, Counter(), Counter()
    for i, (_, s) in enumerate(docs):
        total[s] += size[i]
    share = {s: n / total.total() for s, n in total.items()}
    for r in rows:  # at each point a source is at most a document and a round from its share
        served[docs[r.doc_id][1]] += r.length
        assert all(served[s] - share[s] * served.total() <= max(size.values()) + 256 for s in share)


def test_the_pipeline_returns_the_training_sequences(spark, make_docs, tokenizer):
    texts = ["The first text.", "And a second one, a little longer."]
    rows = corpus_pipeline.sequence_packing(spark, make_docs(*texts), "").orderBy("sequence_id", "offset").collect()
    assert b"".join(r.ids for r in rows) == b"".join(ids_of(tokenizer, t, 1).tobytes() for t in texts)


def test_shards_are_even_and_places_gapless(spark, make_docs):
    docs = make_docs(*[None, "", "x" * 3000], *["text " * (i % 40) for i in range(900)])
    rows = sharding.balanced_shards(docs, 7, fresh_folder(spark, "test")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 100 and len(rows) == 903
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_rebalancing_moves_only_what_it_must():
    even = [s % 4 for s in range(64)]
    assert sharding.rebalance(even, [10] * 64, 4) == even
    grown = sharding.rebalance(even, [10] * 64, 5)
    assert all(new in (old, 4) for old, new in zip(even, grown)) and grown.count(4) == 12


def test_archives_return_every_payload_and_find_urls(spark):
    pages = [(1, "http://www.b.example/x?q=1", "<p>é</p>\r\n\r\nWARC/1.1"), (2, "http://a.example/", None), (3, None, ""),
             (4, "HTTP://b.example/x?q=1", "<p>é</p>\r\n\r\nWARC/1.1"), (5, "junk with spaces", "z" * 200_000), (6, "http://[bad", "y")]
    folder = fresh_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    rows = {r.page_id: tuple(r)[1:] for r in warc.read_archive(spark, folder).collect()}
    for page, _, html in pages:
        payload, refers = (html or "").encode(), {3: 2, 4: 1}.get(page)
        assert rows[page] == (len(payload), warc.payload_digest(payload), "revisit" if refers else "response", refers)
    found = warc.find(spark, folder, "http://b.example/x?q=1")
    assert sorted(w["WARC-Type"] for w, _, _ in found) == ["response", "revisit"] and not warc.find(spark, folder, "http://c.example/")
