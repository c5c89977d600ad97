"""Finding benchmark items in documents, up to a budget of edits.

If an item occurs with at most k edits and is split into k + 1 pieces, one
piece is untouched. All pieces are looked up in a text in a single pass, and
around each hit the whole item is compared with Myers' bit-parallel edit
distance. Case, punctuation and spacing do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import NO_ID, id_and_text, with_null_ids

WORD = re.compile(r"\w+")
# Edits allowed, as a share of the item's characters.
ERROR_RATE = 0.06
# Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARACTERS = 20_000_000

MATCHES = "doc_id long, item_id long, distance int, start int, end int"


def normal(text: str) -> str:
    """The words in lower case, joined by single spaces."""
    return " ".join(WORD.findall(text.lower()))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of near-equal length with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


class Item:
    """A benchmark item ready for bit-parallel comparison."""

    def __init__(self, text: str, budget: int):
        self.text, self.budget = text, budget
        self.masks: dict[str, int] = {}
        for i, character in enumerate(text):
            self.masks[character] = self.masks.get(character, 0) | 1 << i

    def best(self, stretch: str, anchored: bool = False) -> tuple[int, int]:
        """Smallest edit distance of the item to any part of ``stretch``, and where that part ends.

        With ``anchored`` the part begins where ``stretch`` does.
        """
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        up, down, distance = full, 0, size
        least, end = size, 0
        for position, character in enumerate(stretch, 1):
            equal = self.masks.get(character, 0)
            vertical = equal | down
            diagonal = (((equal & up) + up) ^ up) | equal
            rise, fall = down | ~(diagonal | up) & full, up & diagonal
            distance += bool(rise & top) - bool(fall & top)
            rise, fall = (rise << 1 | anchored) & full, fall << 1 & full
            up, down = fall | ~(vertical | rise) & full, rise & vertical
            if distance < least:
                least, end = distance, position
        return least, end

    def place(self, text: str, low: int, end: int) -> tuple[int, int]:
        """Start and end of the match that ends at ``end``, found by comparing backwards; no spaces at its ends."""
        backwards = Item(self.text[::-1], self.budget)
        start = end - backwards.best(text[low:end][::-1], anchored=True)[1]
        matched = text[start:end]
        return end - len(matched.lstrip()), start + len(matched.rstrip())


class Matcher:
    """Looks for item texts; each different text is searched for once, for all ids that have it."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        ids: dict[str, list[int]] = {}
        for item_id, text in items:
            ids.setdefault(text, []).append(item_id)
        self.ids = list(ids.values())
        self.items = [Item(text, int(len(text) * error_rate)) for text in ids]
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            for offset, piece in pieces(item.text, item.budget):
                owners.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, distance, start, end) of each item found, at its best place; offsets in words."""
        text = normal(text)
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int, int]] = {}
        for last, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                item = self.items[number]
                start = last + 1 - size - offset
                if (number, start) in tried or (number in found and not found[number][0]):
                    continue
                tried.add((number, start))
                low = max(0, start - item.budget)
                distance, end = item.best(text[low : start + len(item.text) + item.budget])
                if distance <= item.budget and (number not in found or distance < found[number][0]):
                    found[number] = (distance, *item.place(text, max(0, low - item.budget), low + end))
        for number, (distance, start, end) in found.items():
            words = text.count(" ", 0, start), text.count(" ", 0, end) + 1
            for item_id in self.ids[number]:
                yield item_id, distance, *words


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Items of ``benchmark`` (``item_id, text``) that occur in ``docs``.

    Returns ``doc_id, item_id, distance, start, end``: one row per document
    and item at its best place, with the range of words it covers. Clean
    documents have no row. Null texts and items without words match nothing, a
    repeated item is found once, a repeated document each time it occurs.
    Different texts with one ``item_id``, or without any, are items of their own.
    """

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.rename(columns={"doc_id": "item_id"}).assign(text=batch["text"].map(normal))

    named = id_and_text(benchmark.withColumnRenamed("item_id", "doc_id"))
    items = named.mapInPandas(normalise, "item_id long, text string").filter("text != ''").distinct()
    # Each block of items has a bounded size; all of them are looked for.
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = total // BLOCK_CHARACTERS + 1
    texts = id_and_text(docs)
    found = None
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        wanted = sorted((item_id, text) for item_id, text in rows)
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matcher = Matcher(shared.value, error_rate) if shared.value else None
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for match in (matcher.matches(text) if matcher else ())
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "end"])

        part = texts.mapInPandas(search, MATCHES)
        found = part if found is None else found.unionByName(part)
    return with_null_ids(found).withColumn("item_id", F.nullif(F.col("item_id"), F.lit(NO_ID))).select(*found.columns)
