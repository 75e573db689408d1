"""Byte-pair encoding by speculation: propose tokens greedily, verify them, merge only where that fails.

Greedy longest match cuts a word into tokens in one pass.  The cut is the true encoding
exactly when no merge rule would ever have joined two neighbours across their border,
which each adjacent pair answers for itself: both tokens are taken apart again, latest
merge first, and at every step the two parts at the border are looked up among the
rules.  All pairs of many words are checked together in arrays.  Words with a failing
pair are merged rule by rule, again many words at a time.

Files are those of the ``tokenizers`` library: byte-level vocabularies with or without
a word-end suffix, whose merge rules stand in the order in which their tokens were made.
Words come from the file's own pattern.  Python's character tables decide what is a
letter; texts with characters that these tables don't know yet are cut by the library.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of byte-level vocabularies whose file names no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.int64(2**62)
#: Chunks whose ids a worker remembers, and characters of text whose new words are encoded together.
REMEMBERED, TOGETHER = 500_000, 1_000_000
#: Marks in flattened texts: a chunk without a space before it, a space that is part of a chunk, a special
#: token, a text that the library cuts.  Unicode keeps these code points free, so texts that hold them count as odd.
START, SPACE, SPECIAL, ODD = "\ufdd0", "\ufdd1", "\ufdd2", "\ufdd3"
PUNCTUATION = frozenset(".,;:!?")
WIDE_SPACE, BESIDE_SPACE = re.compile(r"\s\s"), re.compile(r"(?<=\s) | (?=\s)")


@lru_cache(1)
def _unassigned() -> np.ndarray:
    """For each code point, whether Python's character tables don't know it; the last planes, hardly ever used, count as unknown."""
    unknown = np.ones(0x110000, bool)
    unknown[:0x33480] = [unicodedata.category(chr(c)) == "Cn" for c in range(0x33480)]
    return unknown


@lru_cache(1)
def letters_of_bytes() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the rest in order."""
    from tokenizers.pre_tokenizers import ByteLevel

    alphabet = sorted(ByteLevel.alphabet())
    own = {ord(c): c for c in alphabet if ord(c) < 256}
    rest = (c for c in alphabet if ord(c) >= 256)
    return [own[b] if b in own else next(rest) for b in range(256)]


class BpeVocabulary:
    """Tokens and merge rules of one file, with array lookups.

    ``plain_specials`` reads the strings of special tokens inside texts as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.odd: list[str] = []
        model, ids = spec["model"], spec["model"]["vocab"]
        self.path = path
        self.specials = {} if plain_specials else {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._read_text_rules(spec)
        self.size = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        self.strings = np.full(self.size, "", object)
        for token, number in [*ids.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.strings[number] = token
        suffix = model["end_of_word_suffix"] or ""
        letters = letters_of_bytes()
        self.inner = np.array([ids[c] for c in letters], "int64")
        self.final = np.array([ids[c + suffix] for c in letters], "int64")

        rules = [tuple(m) if not isinstance(m, str) else tuple(m.split(" ")) for m in model["merges"]]
        left, right = (np.array([ids[m[side]] for m in rules], "int64") for side in (0, 1))
        made = np.array([ids[a + b] for a, b in rules], "int64")
        order = np.argsort(left * self.size + right)
        self.keys, self.ranks, self.made = (left * self.size + right)[order], order.astype("int64"), made
        # How each token was made: its parts and the rank of their rule, -1 for single bytes.
        self.left, self.right, self.rank = (np.full(self.size, -1, "int64") for _ in range(3))
        self.left[made], self.right[made], self.rank[made] = left, right, np.arange(len(rules))
        self._hash_rules()
        self.automaton = self._automaton(left, right, made)

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _read_text_rules(self, spec: dict) -> None:
        normalizer = spec["normalizer"] or {"normalizers": []}
        steps = {n["type"] for n in normalizer.get("normalizers", [normalizer])}
        parts = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        split = next((p["pattern"]["Regex"] for p in parts if p["type"] == "Split"), BYTE_LEVEL_WORDS)
        # Replaced white space changes no word where the pattern leaves all of it out.
        if steps - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unsupported normalizer steps {sorted(steps)}")
        self.compose, self.lower, self.words = "NFC" in steps, "Lowercase" in steps, regex.compile(split)
        self.spaced = bool(self.words.fullmatch(" a"))  # words may begin with a space
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def _hash_rules(self) -> None:
        """Merge rules in an open table: a pair is found in one or a few probes."""
        self.mask = (1 << (4 * len(self.keys)).bit_length()) - 1
        self.table, self.table_rank = np.full(self.mask + 1, -1, "int64"), np.full(self.mask + 1, NEVER)
        keys, ranks, at, self.probes = self.keys, self.ranks, self._slot(self.keys), 0
        while len(keys):
            free = self.table[at] < 0
            slots, first = np.unique(at[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.table[slots], self.table_rank[slots] = keys[placed], ranks[placed]
            keys, ranks, at = np.delete(keys, placed), np.delete(ranks, placed), (np.delete(at, placed) + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * 0x9E3779B97F4A7C1 >> 29) ^ keys) & self.mask

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the rule that joins a and b, ``NEVER`` without one."""
        keys = a * self.size + b
        at = self._slot(keys)
        found = self.table[at]
        out = np.where(found == keys, self.table_rank[at], NEVER)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
            found = self.table[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.table_rank[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def _automaton(self, left: np.ndarray, right: np.ndarray, made: np.ndarray):
        """Every token that encodes to itself, spelt in single-byte tokens."""
        import ahocorasick

        base = np.unique(np.concatenate([self.inner, self.final]))
        self.code = np.zeros(self.size, "uint32")
        self.code[base] = np.arange(1, len(base) + 1)
        spelt = {int(t): chr(self.code[t]) for t in base}
        for a, b, token in zip(left.tolist(), right.tolist(), made.tolist()):
            spelt[token] = spelt[a] + spelt[b]
        # A token is only ever produced if its two halves would meet unmerged.
        sound = np.ones(self.size, bool)
        sound[made] = self._reachable(left, right, made)
        found = ahocorasick.Automaton()
        self.length = np.zeros(self.size, "int64")
        for token, letters in spelt.items():
            self.length[token] = len(letters)
            if sound[token]:
                found.add_word(letters, token)
        found.add_word("\0", -1)
        found.make_automaton()
        return found

    def _reachable(self, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Whether the halves stay apart until the token's own rule comes."""
        return self.compatible(left, right, self.rank[made])

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbours, whether no rule before ``until`` joins parts of both."""
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_joined = np.full(len(a), NEVER) if until is None else until.copy()
        b_joined = np.full(len(a), NEVER) if until is None else until - 1
        while len(at):
            rank = self.pair_rank(a, b)
            # Rules apply from left to right, so on a tie the left token's own merge comes first.
            crossed = (rank < a_joined) & (rank <= b_joined)
            good[at[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            going = ~crossed & ((ra >= 0) | (rb >= 0))
            at, a, b, a_joined, b_joined, ra, rb = (x[going] for x in (at, a, b, a_joined, b_joined, ra, rb))
            undo_a = ra > rb
            a_joined, b_joined = np.where(undo_a, ra, a_joined), np.where(undo_a, b_joined, rb)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def flat(self, text: str) -> str:
        """The text with single spaces only where no word reaches over: between its chunks.

        A text's chunks recur, so what they encode to is worth remembering.  In byte-level
        vocabularies a chunk begins with the space before it, unless marked with ``START``.
        """
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            return " ".join(SPECIAL + part if part in self.specials else self._flat(part) for part in self.special_pattern.split(text) if part)
        return self._flat(text)

    def _flat(self, text: str) -> str:
        if not text.isascii():
            if _unassigned()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
                self.odd.append(text)
                return f"{ODD}{len(self.odd) - 1}"
            if self.compose:
                text = unicodedata.normalize("NFC", text)
            text = text.replace("Σ", "σ") if self.lower else text
        text = text.lower() if self.lower else text
        if not self.spaced:
            return text.replace("\n", " ")
        if WIDE_SPACE.search(text):
            text = BESIDE_SPACE.sub(SPACE, text)
        return text[1:] if text.startswith(" ") else START + text

    def words_of(self, chunk: str) -> list[str]:
        before = " " if self.spaced else ""
        if chunk.isalpha():
            return [before + chunk]
        if chunk[-1:] in PUNCTUATION and chunk[:-1].isalpha():
            return [before + chunk[:-1], chunk[-1]]
        if chunk.startswith(SPECIAL):
            return [chunk]
        if chunk.startswith(ODD):
            text = self.odd[int(chunk[1:])]
            text = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
            raw = {letter: n for n, letter in enumerate(letters_of_bytes())}
            return [bytes(map(raw.__getitem__, word)).decode() for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        chunk = chunk.replace(SPACE, " ")
        return self.words.findall(chunk[1:] if chunk.startswith(START) else before + chunk)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and how many each has."""
        text = "".join(words)
        spelt = words if text.isascii() else [w.encode() for w in words]
        lengths = np.fromiter(map(len, spelt), "int64", len(spelt))
        raw = np.frombuffer(text.encode(), "uint8")
        letters, last = self.inner[raw], np.cumsum(lengths) - 1
        letters[last] = self.final[raw[last]]
        owner = np.repeat(np.arange(len(words)), lengths)

        # Speculate: a gap after each word keeps matches inside it.
        spaced = np.zeros(len(letters) + len(words), "uint32")
        spaced[np.arange(len(letters)) + owner] = self.code[letters]
        matches = self.automaton.iter_long(spaced.tobytes().decode("utf-32-le"))
        tokens = np.fromiter(map(itemgetter(1), matches), "int64")
        gap = tokens < 0
        of, tokens = np.cumsum(gap)[~gap], tokens[~gap]

        # Verify: tokens must cover their word, and every two neighbours must be compatible.
        failed = np.bincount(of, self.length[tokens], len(words)) != lengths
        border = np.flatnonzero(of[1:] == of[:-1])
        pairs, which = np.unique(tokens[border] * self.size + tokens[border + 1], return_inverse=True)
        apart = self.compatible(pairs // self.size, pairs % self.size)
        failed[of[border[~apart[which]]]] = True

        kept, redo = ~failed[of], failed[owner]
        merged, merged_of = self.merge(letters[redo], owner[redo])
        tokens, of = np.concatenate([tokens[kept], merged]), np.concatenate([of[kept], merged_of])
        return tokens[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def merge(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging: in every word the rule of lowest rank is applied, until none is left.

        A rule's token can only take part in later rules, so all its places in a word are joined at once.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(tokens), NEVER)  # of each token with the next one
        if len(tokens) > 1:
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.pair_rank(tokens[:-1], tokens[1:]), NEVER)
        while len(tokens):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            finished = best == NEVER
            if finished.any():
                done.append((tokens[finished], owner[finished]))
                tokens, owner, rank, best = (x[~finished] for x in (tokens, owner, rank, best))
                continue
            join = rank == best
            at = np.arange(len(join))
            fresh = join & ~np.concatenate([[False], join[:-1]])
            join &= (at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0  # of overlapping places every second one
            tokens = np.where(join, self.made[np.where(join, rank, 0)], tokens)
            keep = ~np.concatenate([[False], join[:-1]])
            changed = (join | np.concatenate([join[1:], [False]]) | np.concatenate([join[2:], [False, False]]))[keep]
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            changed = np.flatnonzero(changed)
            inside = changed[changed + 1 < len(tokens)]
            rank[changed] = NEVER
            rank[inside] = np.where(owner[inside] == owner[inside + 1], self.pair_rank(tokens[inside], tokens[inside + 1]), NEVER)
        if not done:
            return tokens, owner
        return np.concatenate([t for t, _ in done]), np.concatenate([o for _, o in done])


class _Numbers(dict):
    """Numbers its keys from 0 as they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class _Runs:
    """Runs of ids, by number.  The arrays have room to grow, so that adding a few runs is cheap."""

    def __init__(self):
        self.ids, self.starts, self.counts = np.zeros(1 << 16, "uint32"), np.zeros(1 << 16, "int64"), np.zeros(1 << 16, "int32")
        self.n_ids = self.n_runs = 0

    def append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        n_ids, n_runs = self.n_ids + len(ids), self.n_runs + len(counts)
        if n_ids > len(self.ids):
            self.ids = np.resize(self.ids, n_ids + n_ids // 2)
        if n_runs > len(self.starts):
            self.starts, self.counts = (np.resize(x, n_runs + n_runs // 2) for x in (self.starts, self.counts))
        self.ids[self.n_ids : n_ids] = ids
        self.starts[self.n_runs : n_runs] = self.n_ids + np.cumsum(counts) - counts
        self.counts[self.n_runs : n_runs] = counts
        self.n_ids, self.n_runs = n_ids, n_runs

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs' ids one after another, and how many each has."""
        counts = self.counts[numbers].astype("int64")
        shift = self.starts[numbers] - np.cumsum(counts) + counts
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups, empty ones included."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class BpeEncoder:
    """Encodes and decodes texts, remembering what chunks and words seen before encode to."""

    def __init__(self, path: str, plain_specials: bool = False, remembered: int = REMEMBERED):
        self.vocabulary, self.remembered = BpeVocabulary(path, plain_specials), remembered
        self.forget()

    def forget(self) -> None:
        """Drop what is remembered and give its memory back, so that a worker's next task can have it."""
        self.chunks, self.words, self.chunk_ids, self.word_ids = _Numbers(), _Numbers(), _Runs(), _Runs()
        self.vocabulary.odd.clear()
        for token, number in self.vocabulary.specials.items():
            self.words[SPECIAL + token]
            self.word_ids.append(np.array([number]), np.array([1]))
        self.words.take_new()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (unsigned 32 bits) of all texts one after another, and how many each has; none for a null text."""
        found, waiting, length = [], [], 0
        for text in texts:
            waiting.append(self.vocabulary.flat(text) if text else None)
            length += len(text or "")
            if length > TOGETHER:
                found.append(self._look_up(waiting))
                waiting, length = [], 0
        found.append(self._look_up(waiting))
        return np.concatenate([ids for ids, _ in found]), np.concatenate([counts for _, counts in found])

    def _look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number the texts' distinct chunks, learn the new ones, then put the texts together."""
        if len(self.chunks) > self.remembered:
            self.forget()
        split = pc.split_pattern(pa.array(texts, "string"), " ")
        chunks = split.values.dictionary_encode()
        numbers = np.fromiter(map(self.chunks.__getitem__, chunks.dictionary.to_pylist()), "int64")
        new = [self.vocabulary.words_of(chunk) for chunk in self.chunks.take_new()]
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(new)), "int64")
        if unknown := self.words.take_new():
            self.word_ids.append(*self.vocabulary.encode_words(unknown))
        ids, counts = self.word_ids.take(words)
        self.chunk_ids.append(ids, _sums(counts, np.fromiter(map(len, new), "int64", len(new))))
        ids, counts = self.chunk_ids.take(numbers[chunks.indices.to_numpy()])
        return ids, _sums(counts, np.diff(split.offsets.to_numpy()))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary spells them, with a space between two."""
        return " ".join(self.vocabulary.strings[ids].tolist())


@lru_cache(4)
def encoder(path: str, plain_specials: bool = False, remembered: int = REMEMBERED) -> BpeEncoder:
    """One encoder for each file in every Python worker."""
    return BpeEncoder(path, plain_specials, remembered)


def bpe_ids(text: Column, path: str) -> Column:
    """Token ids of each text as an array; empty for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = encoder(path).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype("int32"), ids.view("int32"))

    return encode(text)


def bpe_text(ids: Column, path: str) -> Column:
    """The text that ids decode to; tokens are joined by a space where the file names no decoder."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        values, offsets = rows.values.to_numpy(), rows.offsets.to_numpy()
        return pa.array([encoder(path).decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], "string")

    return decode(ids)
