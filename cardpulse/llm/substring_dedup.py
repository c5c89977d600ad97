"""Removing word passages that an earlier document already has.

Seed and extend: documents meet on winnowed anchors, short runs of words
picked by their hash. A shared anchor is extended both ways, first to the whole
zone of passages around it and, where documents part within that zone, passage
by passage. Overlapping passages add up to maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardpulse.llm import repeats
from cardpulse.llm.text_arrays import column_bytes, word_hashes, words

# Words in a passage, and in an anchor.
PASSAGE_WORDS, ANCHOR_WORDS = 13, 4
RESULT = "doc_id long, kept binary, n_words long, removed array<struct<start: long, end: long>>"


def join_on_anchors(questions: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Whether another batch has each zone in an earlier document, and whether its anchor has other zones too."""
    anchor, zone, rank = (np.concatenate(x) for x in zip(*questions))
    order = np.lexsort((rank, zone, anchor))
    a, z, r = anchor[order], zone[order], rank[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_zone = new_anchor | np.append(True, z[1:] != z[:-1])
    head = np.maximum.accumulate(np.where(new_zone, np.arange(len(a)), 0))
    group = np.cumsum(new_anchor) - 1
    varied = np.bincount(group, new_zone)[group] > 1
    answers = np.empty(len(a), np.uint8)
    answers[order] = np.where(r > r[head], repeats.ELSEWHERE, np.where(varied, repeats.LOOK_CLOSER, 0))
    return np.split(answers, np.cumsum([len(q[0]) for q in questions])[:-1])


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Each document without the words of passages that start in a document with a smaller ``doc_id``.

    Words are what stands between ASCII white space. Returns ``doc_id, kept``
    (the other words in UTF-8, joined by single spaces), ``n_words`` and the
    ``removed`` word ranges. Repeats are judged on the texts as given. Null
    texts have no words; a document without an id comes after all others;
    repeated rows do not count as earlier documents. Other columns are left
    out, an empty table gives no rows.
    """

    def read(texts: pa.ChunkedArray) -> repeats.Units:
        data, offsets = column_bytes(texts)
        starts, ends = words(data, offsets)
        return repeats.Units(word_hashes(data, starts, ends), np.searchsorted(starts, offsets), passage, anchor)

    def finish(table: pa.Table, units: repeats.Units, covered: np.ndarray) -> pa.Table:
        kept, removed = [], []
        for text, first, last in zip(table["text"].to_pylist(), units.bounds[:-1], units.bounds[1:]):
            gone = covered[first:last]
            own = (text or b"").split()
            kept.append(b" ".join([word for word, out in zip(own, gone.tolist()) if not out] if gone.any() else own))
            removed.append([{"start": a, "end": b} for a, b in repeats.spans_of(gone).tolist()])
        return pa.table({
            "doc_id": table["_key"],
            "kept": pa.array(kept, pa.binary()),
            "n_words": pa.array(np.diff(units.bounds), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
        })

    finder = repeats.RepeatFinder(read, join_on_anchors, ordered=True)
    return repeats.mark_repeats(repeats.id_and_bytes(docs), "doc_id", finder, finish, RESULT)
