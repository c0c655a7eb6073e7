from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillon.llm.packing import BestFit, pack_documents
from tests.llm.corpus import odd_rows, table


def test_pieces_round_trip_and_fill_sequences(spark):
    rows = odd_rows() + [(40, "it's  <|endoftext|> 12<|endoftext|>  　 x\r\n\n  ý \U0001f600 don'T"), (None, "no id")]
    got = pack_documents(table(spark, rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == {i for i, _ in rows}
    for doc_id, text in dict(rows).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(set((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[doc_id]))
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
        assert len(pieces) == -(-len(ids) // 2048) and all(p[2] == 2048 for p in pieces[1:])
        assert all(crc == zlib.crc32(ids[s : s + n].tobytes()) for _, s, n, crc in pieces)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) == -(-sum(r.length for r in got) // 2048)
    assert pack_documents(table(spark, rows).filter(F.lit(False))).count() == 0


def test_the_tightest_bin_takes_an_item_and_the_fullest_closes():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 6, 7, 2, 3)] == [(2, 0), (3, 0), (4, 0), (4, 7), (3, 6)]
