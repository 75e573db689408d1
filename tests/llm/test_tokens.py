"""Byte-pair encoding against the tokenizers library, and token alignment against a plain loop.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlens.llm.alignment import alignment
from crawlens.llm.bpe import BpeEncoder, bpe_ids, bpe_text, letters_of_bytes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

ODD = [
    "", " ", "a", "a" * 3000, "aaaa aaa aa a", "Don't stop: it's 1234!", "ΣΑΣ ΑΣ İstanbul", "é é ﬁ", "<|endoftext|>x <|startoftext|>", "x<|endoftext|>",
    "日本語のテキスト 中文", "two  spaces\n\n  and\tmore \r\n", "trail ", "\x1cx\x1fy", "﷐ ﷑", "Ա՘բ unassigned", "👩‍👩‍👧🏽", "a▁b <s> <0x41>", "!!!???...", "\x00 \x01",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    parts = ["ab ", "the", "aeinorst", "'s", "\n", "  ", "é", "ß漢", "²9", "😀", "x.", "-!"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_the_library(name, plain):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = plain
    texts = ODD + random_texts(3000)
    coder = BpeEncoder(path, plain)
    for _ in range(2):  # the second time from memory
        ids, counts = coder.encode(texts)
        ends = np.cumsum(counts)
        for text, a, b in zip(texts, ends - counts, ends):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_columns_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, *ODD]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", bpe_ids(F.col("text"), path).alias("ids"))
    for r in rows.select("n", "ids", bpe_text(F.col("ids"), path).alias("decoded")).collect():
        ids = library.encode(texts[r.n] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def by_hand(text: str | None, a, b) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Ids of both sides and the groups between common ends."""
    if not text:
        return [], [], []
    byte = {c: n for n, c in enumerate(letters_of_bytes())}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], []
    groups, group, at_a, at_b, j = [], ([], []), 0, 0, 0
    for i, token in zip(ids_a, bytes_a):
        group[0].append(i)
        at_a += len(token)
        while j < len(ids_b) and at_b + len(bytes_b[j]) <= at_a:
            at_b += len(bytes_b[j])
            group[1].append(ids_b[j])
            j += 1
        if at_a == at_b:
            groups.append(group)
            group = ([], [])
    return ids_a, ids_b, groups


def test_alignment_matches_a_plain_loop(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    path_a, path_b = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    texts = dict(enumerate([None, *ODD, *random_texts(300), "same text", "same text"]))
    known = {n: by_hand(text, a, b) for n, text in texts.items()}
    linked = Counter((x[-1], y[-1]) for _, _, groups in known.values() for x, y in groups)
    most: dict[int, int] = {}
    for (_, y), n in linked.items():
        most[y] = max(most.get(y, 0), n)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("links", F.lit("a clashing name"))
    rows = alignment(docs.repartition(3), path_a, path_b).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids_a, ids_b, groups = known[r.doc_id]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        counts = [(linked[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), len(groups), len(groups))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(n == top for n, top in counts), sum(n for n, _ in counts))
    assert alignment(docs.limit(0), path_a, path_b).count() == 0
