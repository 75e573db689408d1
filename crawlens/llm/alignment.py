"""Aligning the tokens of two tokenizers over the same texts.

Side A is a byte-level vocabulary, side B a sentencepiece model.  Both cut the same bytes,
so tokens are compared by byte offsets.  An as-of join finds for the start of each A
token the B token that covers it, and the other way round; both directions together are
all overlapping pairs.  Offsets where tokens of both sides end cut a text into groups.
Pairs that end together are links, and how often two ids are linked in the whole corpus
says how well they correspond.

Of two linked tokens the shorter one ends the longer one.  There are therefore never
more linked id pairs than the two vocabularies have bytes, whatever the corpus, and the
table of their counts may be sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.llm.bpe import encoder, letters_of_bytes
from crawlens.session import checkpointed

#: Characters of text that are aligned together.
TOGETHER = 1_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


class Side:
    """One tokenizer: its ids' bytes, their lengths, and the ids as decimal text before each separator."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], "int64")
        self.spelt = {end: np.array([f"{n}{end}" for n in range(len(tokens))], object) for end in ",|;"}


@lru_cache(1)
def _sides(path_a: str, path_b: str):
    """Both sides and the sentencepiece model, once in every Python worker."""
    from sentencepiece import SentencePieceProcessor

    byte = {letter: n for n, letter in enumerate(letters_of_bytes())}
    model = SentencePieceProcessor(model_file=path_b)
    a = [bytes(byte.get(c, 0) for c in token) for token in encoder(path_a, True).vocabulary.strings]
    pieces = [(model.id_to_piece(n), model.is_byte(n)) for n in range(model.get_piece_size())]
    b = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
    return Side(a), Side(b), model


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All overlapping pairs of tokens, as their row numbers in a and b.

    Both sides hold doc and start; starts ascend over all rows, and each document's tokens
    of either side cover the same bytes without gaps.
    """
    a, b = a.assign(a=np.arange(len(a))), b.assign(b=np.arange(len(b)))
    under = pd.merge_asof(a, b, on="start", by="doc")[["a", "b"]]
    over = pd.merge_asof(b, a, on="start", by="doc")[["a", "b"]]
    same = a["start"].to_numpy()[over["a"]] == b["start"].to_numpy()[over["b"]]  # both directions find these
    return pd.concat([under, over[~same]], ignore_index=True)


def _aligned(doc_ids: pd.Series, texts: list[str], path_a: str, path_b: str) -> pd.DataFrame:
    side_a, side_b, model = _sides(path_a, path_b)
    spaced = [" " + text if text else "" for text in texts]
    ids_a, n_a = encoder(path_a, True).encode(spaced)
    found_b = model.encode(texts, num_threads=1)
    for n, (ids, text) in enumerate(zip(found_b, spaced)):
        if not text or b"".join(map(side_b.tokens.__getitem__, ids)) != text.encode():
            found_b[n] = []
    n_b = np.array([len(ids) for ids in found_b], "int64")
    ids_b = np.array([i for ids in found_b for i in ids], "int64")
    ids_a, n_a = ids_a[np.repeat(n_b > 0, n_a)].astype("int64"), np.where(n_b > 0, n_a, 0)

    docs = np.arange(len(texts))
    doc_a, doc_b = np.repeat(docs, n_a), np.repeat(docs, n_b)
    end_a, end_b = np.cumsum(side_a.lengths[ids_a]), np.cumsum(side_b.lengths[ids_b])
    pairs = overlaps(pd.DataFrame({"doc": doc_a, "start": end_a - side_a.lengths[ids_a]}), pd.DataFrame({"doc": doc_b, "start": end_b - side_b.lengths[ids_b]}))
    linked = pairs[end_a[pairs["a"]] == end_b[pairs["b"]]].sort_values("a")
    last_a, last_b = linked["a"].to_numpy(), linked["b"].to_numpy()  # a group's last token on either side
    n_groups = np.bincount(doc_a[last_a], minlength=len(texts))

    # A group's ids of side A, then those of side B, each with what follows it.
    parts = np.empty(len(ids_a) + len(ids_b), object)
    closes_a, closes_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    closes_a[last_a], closes_b[last_b] = True, True
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    before = np.concatenate([[0], last_b + 1])
    parts[np.arange(len(ids_a)) + before[group_a]] = np.where(closes_a, side_a.spelt["|"][ids_a], side_a.spelt[","][ids_a])
    parts[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = np.where(closes_b, side_b.spelt[";"][ids_b], side_b.spelt[","][ids_b])
    ends = np.cumsum(n_a + n_b).tolist()
    digests = [hashlib.sha256("".join(parts[x:y].tolist())[:-1].encode()).hexdigest() if y > x else "" for x, y in zip([0, *ends], ends)]
    links = (ids_a[last_a] * len(side_b.tokens) + ids_b[last_b]).astype("<u8" if len(side_a.tokens) * len(side_b.tokens) > 2**32 else "<u4")
    ends = np.cumsum(n_groups)
    packed = [links[x:y].tobytes() for x, y in zip(ends - n_groups, ends)]
    return pd.DataFrame({"doc_id": doc_ids.array, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_groups, "groups_sha256": digests, "links": packed})


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each text's tokens on both sides, aligned.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and links: the linked id
    pairs in text order, packed as ``a * size of B + b``.  Side A reads a space and the
    text, side B adds that space itself.  Null and empty texts, and texts that side B
    changes before it cuts them, have no tokens.  Repeated rows give a result each.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            part = np.cumsum([len(text) for text in texts]) // TOGETHER
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for x, y in zip(borders, borders[1:]):
                if y > x:
                    yield _aligned(batch["doc_id"].iloc[x:y], texts[x:y], path_a, path_b)

    return docs.select("doc_id", "text").mapInPandas(align, ALIGNED)


def link_counts(aligned: DataFrame, dtype: str) -> pd.DataFrame:
    """How often each id pair is linked in the corpus; every task sums its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["links"]), dtype), return_counts=True)
            total = total.add(pd.Series(n, pairs.astype("int64")), fill_value=0)
        yield pd.DataFrame({"pair": total.index.astype("int64"), "n": total.to_numpy("int64")})

    return aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")


def alignment(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``aligned_tokens`` without the packed links, and what the corpus says about them.

    ``n_best`` counts the links whose id pair is the most frequent of its B id, ties
    included; ``count_sum`` sums the pairs' corpus-wide counts over the text's links.
    """
    side_a, side_b, _ = _sides(path_a, path_b)
    size_b = len(side_b.tokens)
    dtype = "<u8" if len(side_a.tokens) * size_b > 2**32 else "<u4"
    aligned = checkpointed(aligned_tokens(docs, path_a, path_b))
    counts = link_counts(aligned, dtype)
    pairs, n = counts["pair"].to_numpy("int64"), counts["n"].to_numpy("int64")
    best = n == counts.groupby(counts["pair"] % size_b)["n"].transform("max").to_numpy("int64")

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(pairs, np.frombuffer(b"".join(batch["links"]), dtype).astype("int64"))
            ends = np.cumsum(batch["n_links"].to_numpy("int64"))
            starts = ends - batch["n_links"].to_numpy("int64")
            sums = [np.concatenate([[0], np.cumsum(x[at])]) if len(x) else np.zeros(1, "int64") for x in (best.astype("int64"), n)]
            yield batch.drop(columns="links").assign(n_best=sums[0][ends] - sums[0][starts], count_sum=sums[1][ends] - sums[1][starts])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.mapInPandas(judge, schema)
