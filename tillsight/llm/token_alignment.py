"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so the offset at which a token ends can be
compared.  Ends of the one are joined with ends of the other: an offset where both
end closes a group, and every offset where any token ends belongs to one pair of
overlapping tokens, the next ones to end in either.

The work inside a task is done on Arrow columns.  Tokens are counted per task and
merged by Spark.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import written

SLICE_BYTES = 4_000_000  # text that a task aligns at once
COMMON_PAIRS = 2**21  # most pairs that are sent to every task, 13 bytes each
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


# How the byte-level vocabulary cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONG_SPACE = re.compile(r"\s{1000}")


def byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible
    Latin-1 letters for themselves, the other bytes in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE tokenizer from a JSON file whose ids are in order of merging.

    tiktoken encodes with its vocabulary, four times as fast as the tokenizer
    itself, which is kept for long runs of white space: they exhaust tiktoken's stack."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.patient = Tokenizer.from_file(path)
        self.patient.encode_special_tokens = True  # their names in a text are text
        letters = byte_alphabet()
        ranks = {bytes(map(letters.__getitem__, token)): k
                 for token, k in self.patient.get_vocab(with_added_tokens=False).items()
                 if k not in self.patient.get_added_tokens_decoder()}
        self.fast = Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        entries = {k: token for token, k in ranks.items()}
        self.bytes = pa.array([entries.get(k, b"") for k in range(max(entries) + 1)], pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.patient.encode(" " + t, add_special_tokens=False).ids if LONG_SPACE.search(t)
                else self.fast.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece tokenizer with byte fallback, which sets the space itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = pa.array([
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))], pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> ByteLevel | Pieces:
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the number of tokens in either tokenizer, of
    groups and of links (pairs of overlapping tokens), and how its links fare in
    the whole table.

    The count of a pair of ids is the number of documents that link it.  ``count_sum``
    adds the counts of a document's links, ``n_best`` says how many have the highest
    count of their first id.  ``groups_sha256`` is the digest of the groups' ids.

    ``a_path`` and ``b_path`` name tokenizer files that every executor can read.
    Texts that are null or empty, or that a tokenizer does not keep byte for byte,
    have no tokens.  Repeated rows and keys count as rows of their own; other
    columns are not read; an empty table gives an empty result."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer(a_path), tokenizer(b_path)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), *aligned(part.column(1), a, b)],
                                                 names=[key, *[c.split()[0] for c in ALIGNED.split(", ")]])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {ALIGNED}"
    table = written(docs.select(key, text).mapInArrow(align, schema), "aligned")
    table = table.withColumn("row", F.monotonically_increasing_id())
    counts = written(pair_counts(table), "pair_counts")
    links = counts.agg(F.sum("docs")).first()[0] or 0
    # Counts add up to the number of links, so no more than COMMON_PAIRS pairs can have this many.
    common = F.col("docs") * COMMON_PAIRS >= links
    field = common_counts(counts.where(common))
    summed = table.select("row", key, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times").mapInArrow(
        lambda batches: add_common(batches, field),
        f"row long, `{key}` {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
        "n_links long, groups_sha256 string, n_best long, count_sum long")
    rare = (table.select("row", "pairs", "times")
            .mapInArrow(lambda batches: rare_links(batches, field), "row long, pair long, times int")
            .join(counts.where(~common), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("times") * F.col("docs")).alias("rare_sum")))
    return summed.join(rare, "row", "left").select(
        key, "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about SLICE_BYTES of text, a longer text alone."""
    size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def tokens(texts: pa.Array, vocabulary: ByteLevel | Pieces) -> tuple[pa.Array, np.ndarray]:
    """Token ids per text, and which texts their bytes give back."""
    ids = pa.array(vocabulary.encode(texts.to_pylist()), pa.large_list(pa.int32()))
    content = pc.take(vocabulary.bytes, ids.flatten())
    starts = np.frombuffer(content.buffers()[1], np.int64, len(content) + 1)[np.asarray(ids.offsets)]
    joined = memoryview(content.buffers()[2] or b"")
    whole = [bytes(joined[s:e]) == b" " + t.encode() for s, e, t in zip(starts, starts[1:], texts.to_pylist())]
    return ids, np.array(whole, bool)


def ends(ids: pa.Array, vocabulary: ByteLevel | Pieces, name: str) -> pa.Table:
    """All tokens with the offset at which each ends, counted through all texts.

    Both tokenizers cover the same bytes of every text, so an offset names the text
    and the place in it."""
    flat = ids.flatten()
    length = pc.take(pc.binary_length(vocabulary.bytes), flat)
    return pa.table({"end": pc.cumulative_sum(length), name: flat})


def lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def aligned(texts: pa.Array, a: ByteLevel | Pieces, b: ByteLevel | Pieces) -> list[pa.Array]:
    """The columns of ALIGNED for some texts."""
    n = len(texts)
    at = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False))
    texts = texts.take(pa.array(at))
    (ids_a, whole_a), (ids_b, whole_b) = tokens(texts, a), tokens(texts, b)
    keep = pa.array(whole_a & whole_b)
    at, ids_a, ids_b = at[whole_a & whole_b], ids_a.filter(keep), ids_b.filter(keep)
    tokens_a, tokens_b = ends(ids_a, a, "a"), ends(ids_b, b, "b")
    links = tokens_a.join(tokens_b, "end", join_type="full outer", use_threads=False).sort_by("end")
    in_a, in_b = (np.asarray(links[c].is_valid()) for c in "ab")
    both = in_a & in_b
    # Texts end where both tokenizers do: after as many links as there are offsets before.
    text_ends = tokens_a["end"].to_numpy()[np.asarray(ids_a.offsets)[1:] - 1] if len(at) else np.zeros(0, np.int64)
    last = np.searchsorted(links["end"].to_numpy(), text_ends, side="right")
    link_offsets = np.concatenate([[0], last])
    group_offsets = np.concatenate([[0], np.cumsum(both)])[link_offsets]

    groups = [pc.binary_join(lists(pc.cast(t[c].combine_chunks(), pa.string()),
                                   np.concatenate([[0], np.cumsum(there)[both]])), ",")
              for t, c, there in ((tokens_a, "a", in_a), (tokens_b, "b", in_b))]
    spelled = pc.binary_join(lists(pc.binary_join_element_wise(*groups, "|"), group_offsets), ";")

    pair = pc.add(pc.shift_left(pc.cast(pc.fill_null_backward(links["a"]), pa.int64()), pa.scalar(32, pa.int64())),
                  pc.cast(pc.fill_null_backward(links["b"]), pa.int64()))
    doc = pa.array(np.repeat(np.arange(len(at)), np.diff(link_offsets)))
    times = (pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False)
             .aggregate([([], "count_all")]).sort_by([("doc", "ascending"), ("pair", "ascending")]))
    pair_offsets = np.searchsorted(times["doc"].to_numpy(), np.arange(len(at) + 1))

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[at] = values
        return out

    digests = np.full(n, "", object)
    digests[at] = [hashlib.sha256(s.encode()).hexdigest() for s in spelled.to_pylist()]
    # Texts without tokens have no pairs: an offset is repeated for each of them.
    every = np.concatenate([[0], pair_offsets[np.searchsorted(at, np.arange(n), side="right")]]).astype(np.int32)
    as_lists = [pa.ListArray.from_arrays(pa.array(every, pa.int32()), times[c].combine_chunks().cast(t))
                for c, t in (("pair", pa.int64()), ("count_all", pa.int32()))]
    return [pa.array(spread(np.diff(np.asarray(ids_a.offsets)))), pa.array(spread(np.diff(np.asarray(ids_b.offsets)))),
            pa.array(spread(np.diff(group_offsets))), pa.array(spread(np.diff(link_offsets))),
            pa.array(digests, pa.string()), *as_lists]


def pair_counts(table: DataFrame) -> DataFrame:
    """How many documents link each pair, and whether that is the most of its first id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = None
        for batch in batches:
            new = (pa.table({"pair": batch.column(0).flatten()}).group_by("pair", use_threads=False)
                   .aggregate([([], "count_all")]).rename_columns(["pair", "docs"]))
            counted = new if counted is None else pa.concat_tables([counted, new])
            if counted.num_rows > COMMON_PAIRS:
                yield from counted.to_batches()
                counted = None
        if counted is not None:
            yield from (counted.group_by("pair", use_threads=False).aggregate([("docs", "sum")])
                        .rename_columns(["pair", "docs"]).to_batches())

    merged = (table.select("pairs").mapInArrow(count, "pair long, docs long")
              .groupBy("pair").agg(F.sum("docs").alias("docs")))
    first = Window.partitionBy(F.shiftright("pair", 32))
    return merged.withColumn("best", F.col("docs") == F.max("docs").over(first))


def common_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order with their counts and marks; COMMON_PAIRS at most."""
    found = counts.select("pair", "docs", "best").toArrow().sort_by("pair")
    return tuple(found[c].to_numpy() for c in ("pair", "docs", "best"))


def look_up(batch: pa.RecordBatch, field: tuple) -> tuple[np.ndarray, ...]:
    """For every pair of the batch: its row, how often, place among the common ones, whether it is one."""
    pairs, docs, _ = field
    column = batch.column(batch.schema.get_field_index("pairs"))
    mine = column.flatten().to_numpy()
    times = batch.column(batch.schema.get_field_index("times")).flatten().to_numpy()
    place = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
    known = pairs[place] == mine if len(pairs) else np.zeros(len(mine), bool)
    return pc.list_parent_indices(column).to_numpy(), times, place, known


def add_common(batches: Iterator[pa.RecordBatch], field: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, times, place, known = look_up(batch, field)
        row, times, place = row[known], times[known].astype(np.int64), place[known]
        sums = []
        for values in (field[2][place] * times, field[1][place] * times):
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, row, values)
            sums.append(pa.array(total))
        kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
        yield pa.RecordBatch.from_arrays([*[batch.column(batch.schema.get_field_index(c)) for c in kept], *sums],
                                         names=[*kept, "n_best", "count_sum"])


def rare_links(batches: Iterator[pa.RecordBatch], field: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, times, _, known = look_up(batch, field)
        pair = batch.column(1).flatten().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row[~known])), pa.array(pair[~known]), pa.array(times[~known])],
            names=["row", "pair", "times"])
