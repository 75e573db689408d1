"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised where they are read; only lengths and keys are shuffled.  Pieces
are dealt at random into groups that grow in number with the corpus, and every group is
packed by best-fit decreasing: the longest piece first, each into the open sequence with
the least room that still takes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.llm.bpe import encoder
from crawlens.session import checkpointed

#: The id that ends each document.
END = 1
PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Documents whose pieces are sent on together, and chunks of text whose ids a task remembers.
TOGETHER, REMEMBERED = 1000, 300_000


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Every document's ids and an end id (1), as pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start (ids before the piece), length and ids.  A null
    or empty text gives one piece with the end id alone.  Repeated rows each give theirs.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(tokenizer_path, remembered=REMEMBERED)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.iloc[at : at + TOGETHER]
                ids, counts = tokenizer.encode(t or "" for t in part["text"])
                ends = np.cumsum(counts)
                ids, ends = np.insert(ids, ends, END).astype("<u4").tobytes(), (4 * (ends + np.arange(1, len(ends) + 1))).tolist()
                rows = []
                for doc_id, first, end in zip(part["doc_id"].array, [0, *ends], ends):
                    for n, start in enumerate(range(first, end, 4 * capacity)):
                        cut = ids[start : min(end, start + 4 * capacity)]
                        rows.append((doc_id, n, (start - first) // 4, len(cut) // 4, cut))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": part["doc_id"].dtype})
        tokenizer.forget()

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


class OpenSequences:
    """Open sequences by room left, under a segment tree that counts them.

    ``take`` finds the least room of at least ``length`` in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up to a right sibling that holds any
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int, owners: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``capacity``.

    Pieces of one owner never share a sequence; a new one is opened if need be, which later pieces fill.
    """
    opened, n = OpenSequences(capacity), 0
    held: set[tuple] = set()
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        passed, found = [], opened.take(length)
        while found and owners is not None and (found[1], owners[i]) in held:
            passed.append(found)
            found = opened.take(length)
        room, number = found or (capacity, n)
        for other in passed:
            opened.put(*other)
        if owners is not None:
            held.add((number, owners[i]))
        n += number == n
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            opened.put(room - length, number)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, sequences_per_group: int = 512) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length.

    ``pieces`` should be cheap to read twice (stored or checkpointed): its lengths are
    summed first, to choose how many groups there are.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * sequences_per_group)))
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ")

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        sequence, rows["offset"] = best_fit_decreasing(rows["length"].to_numpy(), capacity, rows["doc_id"].to_numpy())
        rows["sequence_id"] = rows.pop("deal").astype("int64") * 2**32 + sequence
        return rows

    # The row's own number parts copies of a document, which would else always meet in one group.
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "length", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("deal").applyInPandas(packed, schema + ", offset long, sequence_id long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, digest: Column | None = None) -> DataFrame:
    """Tokenise and pack whole documents; ``digest`` replaces the ids in the result.

    Without a digest the rows carry their ids, ready to be written as sequences.
    """
    pieces = tokenized_pieces(docs, tokenizer_path, capacity)
    if digest is not None:
        pieces = pieces.withColumn("digest", digest).drop("ids")
    return pack(checkpointed(pieces), capacity)
