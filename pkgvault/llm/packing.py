"""Best-fit packing of documents into training sequences of fixed length.

Documents are placed longest first, each into the open sequence that it fills
tightest. A sequence takes at most one document of each source and one of each
group of duplicates, so that what a model sees at once stays varied. Where one
source has so many documents that sequences would stay half empty, theirs are
placed once more without regard to sources, but never with duplicates. Open
sequences are ordered by the room they have left and carry bitmaps of the
sources and groups they hold; the search starts at the smallest sufficient room
and moves on to the next larger one until a compatible sequence is found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pkgvault.session import ship_package

#: Words in a training sequence.
SEQUENCE_WORDS = 1024
#: Pieces packed together on average. Each pack is one task's work, so memory
#: and time per task don't depend on the size of the table.
PACK_PIECES = 20_000
#: Sequences less full than this share are packed again without regard to sources.
LEAST_FULL = 0.9


def best_fit(lengths: np.ndarray, marks: list[int], capacity: int) -> np.ndarray:
    """Bin of each piece. ``marks`` are bitmaps; pieces in one bin share no bit.

    Ties in length keep their order, and of equally tight bins the one that
    reached its state last is taken. Bins of equal room and bitmap are stacked,
    so a large group of conflicting pieces is skipped in one step.
    """
    bins = np.zeros(len(lengths), np.int64)
    rooms: dict[int, dict[int, list[int]]] = defaultdict(dict)
    open_rooms = 0  # bit r is set while some bin has room r
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, mark = int(lengths[i]), marks[i]
        ahead = open_rooms >> need << need
        chosen = None
        while ahead:
            room = (ahead & -ahead).bit_length() - 1
            chosen = next((m for m in rooms[room] if not m & mark), None)
            if chosen is not None:
                break
            ahead &= ahead - 1
        if chosen is None:
            at, left, held = n_bins, capacity - need, mark
            n_bins += 1
        else:
            stack = rooms[room][chosen]
            at, left, held = stack.pop(), room - need, mark | chosen
            if not stack:
                del rooms[room][chosen]
                if not rooms[room]:
                    open_rooms ^= 1 << room
        bins[i] = at
        if left:
            rooms[left].setdefault(held, []).append(at)
            open_rooms |= 1 << left
    return bins


def linked(groups: list[np.ndarray]) -> list[int | None]:
    """One number per item of ``groups``, equal for items that share a group,
    directly or through others; None for those that share none."""
    parent = list(range(len(groups)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict[int, int] = {}
    for i, held in enumerate(groups):
        for group in held.tolist():
            a, b = root(first.setdefault(group, i)), root(i)
            parent[max(a, b)] = min(a, b)
    roots = [root(i) for i in range(len(groups))]
    sizes = Counter(roots)
    return [r if sizes[r] > 1 else None for r in roots]


def piece_texts(docs: DataFrame, *, sequence_words: int = SEQUENCE_WORDS) -> DataFrame:
    """The text of every piece that :func:`pack_documents` cuts documents into:
    ``doc_id``, ``first_word`` and ``text``, with all white space but that at the end."""
    piece = rf"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){{1,{sequence_words}}}+"
    return docs.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(piece), 0)).alias("at", "text")).select(
        "doc_id", (F.col("at").cast("long") * sequence_words).alias("first_word"), "text")


def pack_documents(docs: DataFrame, *, sequence_words: int = SEQUENCE_WORDS,
                   pack_pieces: int = PACK_PIECES, least_full: float = LEAST_FULL) -> DataFrame:
    """Place all words of ``docs`` in sequences of up to ``sequence_words``.

    ``docs`` has ``doc_id``, ``n_words``, ``source`` and ``duplicate_group``.
    Returns one row per placed piece: ``sequence_id``, ``position`` in it,
    ``doc_id``, ``first_word`` (from 0) and ``n_words``.

    Longer documents are cut into full sequences and a rest. Documents without
    words (null, zero or less) are not placed. ``duplicate_group`` may also be an
    array of groups; documents linked by shared ones then count as one group. A
    null source or group conflicts with nothing. Sequences that different sources leave
    less than ``least_full`` full may hold several documents of one; 0 forbids it. Repeated rows are placed like different documents, null ids
    too. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    groups = F.col("duplicate_group")
    if not isinstance(docs.schema["duplicate_group"].dataType, ArrayType):
        groups = F.array(groups)
    groups = F.transform(F.filter(F.coalesce(groups, F.array()), lambda g: g.isNotNull()), lambda g: F.xxhash64(g))
    pieces = (docs.where("n_words > 0")
              .select("doc_id", F.col("n_words").cast("long").alias("total"),
                      F.xxhash64("source").alias("source"), groups.alias("groups"),
                      F.col("source").isNull().alias("no_source"))
              .withColumn("first_word", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("total") - 1, F.lit(sequence_words).cast("long"))))
              .withColumn("n_words", F.least(F.lit(sequence_words), F.col("total") - F.col("first_word"))))
    n_packs = max(1, -(-pieces.count() // pack_pieces))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "first_word", "n_words"], ignore_index=True)
        bit = {}
        groups = [0 if g is None else 1 << bit.setdefault(("group", g), len(bit)) for g in linked(frame["groups"].tolist())]
        marks = [g | (0 if unknown else 1 << bit.setdefault(("source", s), len(bit)))
                 for g, s, unknown in zip(groups, frame["source"], frame["no_source"])]
        lengths = frame["n_words"].to_numpy()
        bins = best_fit(lengths, marks, sequence_words)
        again = np.flatnonzero(np.bincount(bins, lengths)[bins] < least_full * sequence_words)
        bins[again] = len(bins) + best_fit(lengths[again], [groups[i] for i in again], sequence_words)
        out = frame[["doc_id", "first_word", "n_words"]].assign(
            sequence_id=frame["pack"].iloc[0] * (1 << 32) + bins if len(frame) else bins)
        out = out.sort_values("sequence_id", kind="stable", ignore_index=True)
        return out.assign(position=out.groupby("sequence_id").cumcount())[
            ["sequence_id", "position", "doc_id", "first_word", "n_words"]]

    return (pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "first_word"), F.lit(n_packs)))
            .groupBy("pack").applyInPandas(
                pack, "sequence_id long, position long, doc_id long, first_word long, n_words long"))
