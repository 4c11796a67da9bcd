"""Pack tokenized documents into sequences of fixed length, in their order.

Where a sequence ends is chosen by dynamic programming over the possible cuts: ends of
documents, ends of sentences and, within longer stretches, every few tokens. A
sequence costs its padding, and a cut inside a document costs a penalty,
higher inside a sentence. The best start of a sequence that ends at a cut is
the least of a sliding window, which a monotone queue gives in constant time.

Each task packs its own documents, a block of them at a time, so memory is
bounded by a block or the longest document. A sequence never spans two blocks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import tokens

LENGTH = 2048
END_ID = 1
BLOCK_TOKENS = 1_000_000
# Costs in tokens of padding.
SENTENCE_CUT = 4.0
INNER_CUT = 12.0
PER_SEQUENCE = 8.0
# Stretches without a sentence end may be cut every so many tokens.
STRIDE = 32
_PART_BITS = 33


def possible_cuts(doc_ends: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cuts, from 0 to the end of the last document, and what each costs."""
    grid = np.arange(0, doc_ends[-1], STRIDE)
    known = np.unique(np.r_[0, doc_ends, stops])
    at = np.searchsorted(known, grid, "right")
    wide = known[np.minimum(at, len(known) - 1)] - known[at - 1] > 2 * STRIDE
    cuts = np.union1d(known, grid[wide])
    cost = np.full(len(cuts), INNER_CUT)
    cost[np.searchsorted(cuts, stops)] = SENTENCE_CUT
    cost[np.searchsorted(cuts, np.r_[0, doc_ends])] = 0.0
    return cuts, cost


def choose_cuts(cuts: np.ndarray, cost: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest choice of ``cuts`` with no more than ``length`` between neighbours.

    A sequence is padded to ``length`` unless it has a power of two tokens.
    """
    even: dict[int, list[int]] = {}
    size = length // 2
    while size >= length // 8 and size:
        before = np.searchsorted(cuts, cuts - size)
        for i in np.flatnonzero(cuts[before] == cuts - size).tolist():
            even.setdefault(i, []).append(int(before[i]))
        size //= 2
    place, price = cuts.tolist(), cost.tolist()
    best, start = [0.0], [0]
    window = deque([(place[0] + 0.0, 0)])  # rising (cost + place) of the starts in reach
    for i in range(1, len(place)):
        here = place[i]
        while here - place[window[0][1]] > length:
            window.popleft()
        least, j = window[0]
        least += length - here
        for k in even.get(i, ()):
            if best[k] < least:
                least, j = best[k], k
        least += price[i] + PER_SEQUENCE
        best.append(least)
        start.append(j)
        value = least + here
        while window and window[-1][0] >= value:
            window.pop()
        window.append((value, i))
    chosen = [len(place) - 1]
    while chosen[-1]:
        chosen.append(start[chosen[-1]])
    return cuts[chosen[::-1]]


def _pack(doc_ids: list, parts: list[np.ndarray], stops: np.ndarray, length: int, first: int):
    """Pieces of one block, and how many sequences they fill."""
    ids = np.concatenate(parts)
    ends = np.cumsum([len(p) for p in parts])
    begins = np.r_[0, ends[:-1]]
    inner = np.flatnonzero(stops[np.minimum(ids, len(stops) - 1)]) + 1
    cuts = choose_cuts(*possible_cuts(ends, inner), length)
    edges = np.union1d(cuts, ends)
    at, to = edges[:-1], edges[1:]
    doc = np.searchsorted(ends, at, "right")
    sequence = np.searchsorted(cuts, at, "right") - 1
    pieces = pd.DataFrame(
        {
            "doc_id": pd.array([doc_ids[i] for i in doc], "Int64"),
            "start": at - begins[doc],
            "length": to - at,
            "ids": [ids[a:b].tobytes() for a, b in zip(at, to)],
            "doc_tokens": (ends - begins)[doc],
            "sequence_id": first + sequence,
            "offset": at - cuts[sequence],
        }
    )
    return pieces, len(cuts) - 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    Returns, for each piece, doc_id, start, length, ids (little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset. A document is its text's ids, then
    ``end_id``; null and empty texts have that id alone. Each id is in one piece. Repeated rows
    are packed as often as they occur. The file is read on the executors, from the same path.
    ``docs`` needs doc_id and text; other columns are ignored. An empty table gives none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokens.load(tokenizer_path)
        task = TaskContext.get()
        first = (task.partitionId() if task else 0) << _PART_BITS
        names: list = []
        parts: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokenizer.encode(text or "")
                parts.append(np.r_[ids, end_id].astype("<u4"))
                names.append(name)
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    pieces, used = _pack(names, parts, tokenizer.stops, length, first)
                    yield pieces
                    first, names, parts, held = first + used, [], [], 0
        if parts:
            yield _pack(names, parts, tokenizer.stops, length, first)[0]

    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)
