"""Byte-level BPE encoding and decoding that shares work between words.

BPE has a useful property: the encoding of a prefix is fully described by its
last token and the encoding of what comes before that token. So a word's
encoding follows from the last tokens of its prefixes, found from left to
right. A new last token must be *compatible* with the token before it: no merge
may cross their boundary earlier than the merges that built them.

Distinct words are put in a trie and visited depth first; the last-token states
on the path to a node are computed once for all words below it.

The vocabulary is read from a ``tokenizers`` JSON file. Encodings equal those
of that library with ``add_special_tokens=False``, without truncation and
padding.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
#: Distinct words whose encodings a worker remembers between batches.
REMEMBERED_WORDS = 300_000
#: Pairs of tokens whose compatibility a worker remembers.
REMEMBERED_PAIRS = 1_000_000

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The byte-level split: contractions, letters, digits, other signs, spaces.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
        rf"| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Characters that recent Unicode versions classify differently, and the planes
#: where they are many. Texts with them are split by the library itself.
UNSETTLED = (r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4"
             r"\ua7dd\ua7e2\ua7f1\uab6c\uab6d\U00010000-\U0001efff\U0001fb00-\U0010ffff]")
#: Characters of text split before their distinct words go into one trie.
TRIE_TEXT = 1 << 20


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself
    where it is one, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes words by depth-first traversal of their trie."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        to_byte = _byte_of_char()
        self.bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocab.items()}
        #: Of each token: the rank of its merge and the two tokens merged.
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        # Tokens that the merges can build, which are all that encodings use.
        self.ids = {b: i for i, b in self.bytes.items() if len(b) == 1}
        for rank, (a, b) in enumerate(merges):
            left, right, made = vocab[a], vocab[b], vocab[a + b]
            if made in self.born:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.born[made], self.parts[made], self.rank[left, right] = rank, (left, right), rank
        for made, (left, right) in self.parts.items():
            if (self.bytes[left] in self.ids and self.bytes[right] in self.ids
                    and self._stay_apart(left, right, self.born[made])):
                self.ids[self.bytes[made]] = made
        self.longest = max(map(len, self.ids))

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge crosses the boundary of two tokens before ``until``.

        Undoes the merges that built the two tokens, latest first. Whenever
        both sides of the boundary exist at once, a merge across it must not
        come before the next merge of either side. Of merges of equal rank the
        leftmost happens first.
        """
        left_next = right_next = until
        while True:
            across = self.rank.get((left, right), until)
            if across < left_next and across <= right_next and across < until:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left, left_next = self.parts[left][1], left_born
            else:
                right, right_next = self.parts[right][0], right_born

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        known = self.known_pairs.get((left, right))
        if known is None:
            if len(self.known_pairs) >= REMEMBERED_PAIRS:
                self.known_pairs.clear()
            known = self.known_pairs[left, right] = self._stay_apart(left, right, len(self.rank))
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """``(word, token ids)`` for distinct non-empty ``words``.

        Sorted words visit their trie depth first: ``path`` holds the last
        token of every prefix of the current word, and what the next word
        shares with it is kept.
        """
        ids, apart, longest = self.ids, self.known_pairs, self.longest
        path: list[int] = []
        before = b""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del path[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    last = ids.get(word[start:end])
                    if last is None:
                        continue
                    if not start:
                        break
                    known = apart.get((path[start - 1], last))
                    if known or known is None and self.compatible(path[start - 1], last):
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the byte {word[end - 1]}")
                path.append(last)
            before = word
            found, end = [], len(word)
            while end:
                found.append(path[end - 1])
                end -= len(self.bytes[path[end - 1]])
            yield word, found[::-1]


class Tokenizer:
    """Splits, encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        import regex
        import tokenizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.encoder = TrieEncoder(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = sorted(self.special, key=len, reverse=True)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.find_words = regex.compile(WORD).findall
        self.unsettled = regex.compile(UNSETTLED).search
        self.library_split = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True).pre_tokenize_str
        #: Of each known word: token count, decimal ids joined by commas, decoded bytes.
        self.special_words = {s: (1, str(i), s.encode()) for s, i in self.special.items()}
        self.known: dict[str, tuple[int, str, bytes]] = self.special_words.copy()
        self.older = self.known

    def split(self, text: str) -> list[str]:
        """The words of ``text``; special tokens are words of their own."""
        if self.find_special and any(s in text for s in self.special):
            return [w for part in self.find_special.split(text) if part
                    for w in ([part] if part in self.special else self._split_plain(part))]
        return self._split_plain(text)

    def _split_plain(self, text: str) -> list[str]:
        if not text.isascii() and self.unsettled(text):
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        return self.find_words(text)

    def learn(self, words: set[str]) -> None:
        """Make ``known`` hold all ``words``; those not remembered are encoded
        and decoded in one trie. A full memory keeps what was used since it was
        last full."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.older, self.known = self.known, self.special_words.copy()
        new = {}
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new[word.encode()] = word
        token = self.encoder.bytes
        for word, ids in self.encoder.encode_words(new):
            self.known[new[word]] = (len(ids), ",".join(map(str, ids)), b"".join([token[i] for i in ids]))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The worker's tokenizer for ``path``, kept between tasks."""
    return Tokenizer(path)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """``texts`` in runs of about ``TRIE_TEXT`` characters; null becomes empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= TRIE_TEXT:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_texts(docs: DataFrame, vocabulary: str | None = None, *, with_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``doc_id, n_tokens, ids`` (array of token ids; left out unless
    ``with_ids``), ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).

    ``vocabulary`` is the path of a byte-level BPE file, present on every
    machine; by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. A null text counts as empty and
    has no tokens. Every row, repeated or not, gets its row.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_tokens long, " + "ids array<int>, " * with_ids + "ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            rows = []
            for texts in _slices(batch.column(1)):
                split = [tokenizer.split(t) for t in texts]
                tokenizer.learn(set().union(*split))
                for words in split:
                    found = [tokenizer.known[w] for w in words]
                    ids = ",".join([f[1] for f in found])
                    row = [sum([f[0] for f in found]), hashlib.sha256(ids.encode()).hexdigest(),
                           hashlib.sha256(b"".join([f[2] for f in found])).hexdigest()]
                    if with_ids:
                        row.insert(1, list(map(int, ids.split(","))) if ids else [])
                    rows.append(row)
            columns = list(zip(*rows)) or [()] * (3 + with_ids)
            kinds = [pa.int64(), *[pa.list_(pa.int32())] * with_ids, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
