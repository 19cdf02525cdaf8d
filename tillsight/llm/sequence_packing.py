"""Best-fit packing of documents into training sequences, without conflicts.

Documents are dealt over shards by hash; each shard is packed on its own, its
largest pieces first.  Open sequences are ordered by the room they have left.
A piece takes the fullest sequence it fits into whose bitmaps show neither its
group of copies nor its source; where one conflicts, the search goes on to the
next larger room, and a new sequence opens only when none is left.

A source with more pieces than there are sequences cannot have one piece in
each.  It gets as many bits as it needs pieces per sequence, and no more.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import WORD, fold_ascii, word_count

SEQUENCE_WORDS = 2048
SHARD_ROWS = 20_000
PACKED = ("sequence_id bigint, position int, offset bigint, doc_id bigint, start_word bigint, "
          "n_words bigint, source string")
PIECES = "doc_id bigint, text_key bigint, start_word bigint, text string"


class Rooms:
    """Open sequences by room left, with a bitmap of the rooms in use."""

    def __init__(self) -> None:
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.used = 0

    def add(self, room: int, sequence: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            self.used |= 1 << room

    def take(self, size: int, fits) -> tuple[int, int] | None:
        """The tightest room of at least ``size`` with a sequence that ``fits``."""
        rest = self.used >> size
        room = size
        while rest:
            step = (rest & -rest).bit_length() - 1
            room += step
            here = self.by_room[room]
            for k, sequence in enumerate(here):
                if fits(sequence):
                    del here[k]
                    if not here:
                        self.used &= ~(1 << room)
                    return room, sequence
            rest >>= step + 1
            room += 1
        return None


def pack(pieces: list[tuple[int, str | None, str]], length: int) -> list[tuple[int, int]]:
    """Sequence and offset of each (size, source, copies) piece, in the order
    given; sizes lie between 1 and ``length``."""
    least = max(1, -(-sum(p[0] for p in pieces) // length))
    per_source: dict[str | None, int] = defaultdict(int)
    per_group: dict[str, int] = defaultdict(int)
    for _, source, group in pieces:
        per_source[source] += 1
        per_group[group] += 1
    source_bits, next_bit = {}, 0
    for source, n in per_source.items():
        bits = -(-n // least)
        source_bits[source] = ((1 << bits) - 1) << next_bit
        next_bit += bits
    group_bit = {g: 1 << k for k, g in enumerate(g for g, n in per_group.items() if n > 1)}
    rooms, sources, groups, out = Rooms(), [], [], []
    for size, source, group in pieces:
        mask, copy = source_bits[source], group_bit.get(group, 0)
        found = rooms.take(size, lambda s: sources[s] & mask != mask and not groups[s] & copy)
        if found is None:
            room, sequence = length, len(sources)
            sources.append(0)
            groups.append(0)
        else:
            room, sequence = found
        free = mask & ~sources[sequence]
        sources[sequence] |= free & -free
        groups[sequence] |= copy
        rooms.add(room - size, sequence)
        out.append((sequence, length - room))
    return out


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", length: int = SEQUENCE_WORDS,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Where every word of every document goes: rows of ``sequence_id``,
    ``position`` in it, ``offset`` in words, ``doc_id``, ``start_word``,
    ``n_words`` and ``source``.

    Documents longer than a sequence fill whole ones; what remains is packed.
    A document without words (null or empty text) has one row with a null
    sequence, so that none is lost.  Copies of one text, repeated rows among
    them, never share a sequence.  A null source counts as a source.  An empty
    table gives an empty result."""
    return _packed(docs, id_col, text_col, source_col, length, shard_rows).drop("text_key")


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", length: int = SEQUENCE_WORDS,
               shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The rows of ``pack_documents``, each with the ``text`` of its words.

    A piece reaches to the first word of the next one, so the pieces of a
    document, in order, are its text.  The packing itself moves sizes only; the
    texts are joined to its result."""
    packed = _packed(docs, id_col, text_col, source_col, length, shard_rows)
    # Repeated rows have equal pieces, of which each packed row needs one.
    pieces = (cut_pieces(docs, id_col, text_col, length).groupBy("doc_id", "text_key", "start_word")
              .agg(F.first("text").alias("text"))
              .select(*[F.col(c).alias(f"piece_{c}") for c in ("doc_id", "text_key", "start_word")], "text"))
    same = [F.col(c).eqNullSafe(F.col(f"piece_{c}")) for c in ("doc_id", "text_key", "start_word")]
    return packed.join(pieces, same, "left").select(*[c.split()[0] for c in PACKED.split(", ")], "text")


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every text in pieces of ``length`` words, the last one shorter."""
    word = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, parts = [], [], []
            for k, value in enumerate(batch.column("text")):
                text = value.as_py()
                cuts = [0]
                if text and len(text) > 2 * length:  # else it has no more than ``length`` words
                    cuts += [m.start() for m in word.finditer(text)][length::length]
                for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], None])):
                    row.append(k)
                    start.append(i * length)
                    parts.append(text and text[a:b])
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at),
                 pa.array(start, pa.int64()), pa.array(parts, pa.string())],
                [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(run, PIECES)


def _packed(docs: DataFrame, id_col: str, text_col: str, source_col: str, length: int,
            shard_rows: int) -> DataFrame:
    """The rows of ``pack_documents`` with a hash of the document's text."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), word_count(F.col(text_col)).alias("n_words"),
        F.col(source_col).cast("string").alias("source"),
        F.sha2(fold_ascii(F.col(text_col)), 256).alias("copies"), F.xxhash64(text_col).alias("text_key"))
    shards = max(1, -(-docs.count() // shard_rows))
    schema = f"{PACKED}, text_key bigint"

    def pack_shard(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        out, rest, base = [], [], int(key[0]) << 32
        ids = [None if pd.isna(i) else int(i) for i in group["doc_id"]]
        names = [None if pd.isna(s) else s for s in group["source"]]
        whole = 0
        for doc, n, source, copies, text in zip(ids, group["n_words"].tolist(), names, group["copies"],
                                                group["text_key"].tolist()):
            for start in range(0, n - length + 1, length):
                out.append((base + whole, 0, 0, doc, start, length, source, text))
                whole += 1
            if n % length:
                rest.append((n % length, source, copies, doc, n - n % length, text))
            elif not n:
                out.append((None, None, None, doc, 0, 0, source, text))
        rest.sort(key=lambda p: (-p[0], p[2]))
        filled: dict[int, int] = defaultdict(int)
        for (sequence, offset), (size, source, _, doc, start, text) in zip(
                pack([p[:3] for p in rest], length), rest):
            out.append((base + whole + sequence, filled[sequence], offset, doc, start, size, source, text))
            filled[sequence] += 1
        columns = [c.split()[0] for c in schema.split(", ")]
        return pd.DataFrame(out, columns=columns, dtype=object)

    return (rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "copies"), F.lit(shards)))
            .groupBy("shard").applyInPandas(pack_shard, schema))
