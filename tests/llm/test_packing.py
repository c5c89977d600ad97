from __future__ import annotations

import os
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from cardpulse.llm import packing


def test_pieces_rebuild_every_document_and_sequences_have_no_gaps(odd_documents):
    rows = packing.pack_documents(odd_documents).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc in odd_documents.filter("doc_id IS NOT NULL AND doc_id != 3").collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == doc.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids)
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.length.sum() <= packing.CAPACITY
        assert (own.offset == own.length.cumsum() - own.length).all()


def test_fullest_combination_matches_trying_all():
    lengths = [3, 3, 5, 7, 11, 13, 13]
    counts = {n: lengths.count(n) for n in lengths}
    for space in range(1, 50):
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= space)
        chosen = packing.fullest(counts, space)
        assert sum(chosen) == best and all(chosen.count(n) <= counts[n] for n in chosen)
