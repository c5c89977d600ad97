"""Packing tokenised documents into fixed-length training sequences.

Minimum bin slack: each sequence starts with the longest piece left, and a
bitset subset-sum over the lengths still available finds the combination that
fills it best. A sequence pattern depends only on how many pieces of each
length there are, so the search works on the length histogram - at most
``capacity`` rows, whatever the size of the corpus - and a pattern is used as
often as the histogram allows. Spark then deals the pieces out to the
patterns: pieces are numbered within their length, and each number falls into
one stretch of one pattern.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.frames import id_and_text, stored, with_null_ids

# The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0
CAPACITY = 2048

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces of one length are numbered in buckets of the document id, so that a
# frequent length is not sorted in one task.
ROWS_PER_BUCKET = 200_000


@functools.lru_cache(maxsize=1)
def encoding(ranks_file: bytes):
    """The byte-level vocabulary, loaded once by each Python worker."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, crc32) of the pieces of one document; a shorter piece comes first."""
    total = len(ids)
    start, end = 0, total % capacity or min(total, capacity)
    while start < total:
        yield start, end - start, zlib.crc32(ids[start:end].tobytes())
        start, end = end, end + capacity


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids followed by a separator, cut into pieces of at most ``capacity``.

    A null text counts as empty: one piece with the separator alone.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary_ = encoding(vocabulary.value)

        def ids(text: str) -> np.ndarray:
            special = {END_OF_TEXT} if END_OF_TEXT in text else set()
            found = vocabulary_.encode(text, allowed_special=special, disallowed_special=())
            return np.array([*found, SEPARATOR], "<u4")

        for batch in batches:
            rows = [
                (doc_id, piece, *part)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for piece, part in enumerate(cut(ids(text), capacity))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return with_null_ids(id_and_text(docs).mapInPandas(pieces, PIECES))


def fullest(counts: dict[int, int], space: int) -> list[int]:
    """Lengths, none used more often than ``counts`` says, with the greatest sum up to ``space``.

    Bit ``s`` of a reach set says that the sum ``s`` can be made. Lengths come
    in falling order, and copies of a length are added in powers of two.
    """
    mask = (1 << (space + 1)) - 1
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= space), reverse=True):
        left, copies = min(counts[length], space // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & mask
            left, copies = left - copies, copies * 2
        if reach >> space & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


def patterns(histogram: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) until every piece is placed."""
    left = dict(histogram)
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest({k: n for k, n in left.items() if n}, capacity - longest)]
        left[longest] += 1
        uses = {length: chosen.count(length) for length in set(chosen)}
        times = min(left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        yield chosen, times


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` (gapless from 0).

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    n_buckets = pieces.count() // ROWS_PER_BUCKET + 1
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_buckets)))
    sizes = keyed.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(sizes.withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = {row["length"]: row["n"] for row in firsts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # One row per place in a pattern: pieces number `low` to `high` of a length
    # go to that place of the pattern's sequences.
    places, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for lengths, times in patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    schema = "length long, low long, high long, first_sequence long, offset long"
    spots = spark.createDataFrame(places, schema).groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("low", "high", "first_sequence", "offset"))).alias("_spots")
    )

    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = keyed.join(firsts.drop("count"), ["length", "_bucket"]).withColumn(
        "_number", F.col("_first") + F.row_number().over(in_bucket) - 1
    )
    spot = F.filter("_spots", lambda s: (s["low"] <= F.col("_number")) & (F.col("_number") < s["high"]))[0]
    # At most `capacity` rows, one per length.
    return (
        numbered.join(F.broadcast(spots), "length")
        .withColumn("_spot", spot)
        .withColumn("sequence_id", F.col("_spot.first_sequence") + F.col("_number") - F.col("_spot.low"))
        .withColumn("offset", F.col("_spot.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into as few sequences as the method finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Other columns are ignored, repeated rows are packed
    as often as they occur, and an empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_dir, capacity), capacity)
