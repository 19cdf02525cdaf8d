"""Line-first cleaning: lines are judged one by one, documents by what is left.

A line is dropped when it

* is short and does not end a sentence (headings, menu entries, buttons),
* is a row of links: entries between separators, however many, with fewer than
  ten words each on average,
* is mostly marks: more than one mark other than ordinary punctuation for
  every two words,
* carries a boilerplate phrase and little else, or
* repeats an earlier line of the document.

A document is rejected when fewer than ``min_kept_share`` of its words are left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.text import ROW

SENTENCE_ENDS = tuple(".!?:;…\"'”’»)]。！？")
NAVIGATION = re.compile(r"\s[|›»·•>]\s|\s/\s")
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|accept cookies|enable javascript|privacy policy|"
    r"terms of (?:use|service)|log ?in|sign up|subscribe to|click here|read more|"
    r"lorem ipsum|powered by|back to top", re.IGNORECASE)
MARKS = "#*$%&|<>!{}=~^_\\"
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("words_left", pa.int64()), ("clean_text", pa.string())])


def line_passes(line: str, n_words: int) -> bool:
    """Whether one line (with at least one word) reads as running text."""
    if n_words < 8 and not line.rstrip(SPACES).endswith(SENTENCE_ENDS):
        return False
    separators = len(NAVIGATION.findall(line))
    if separators >= 2 and n_words < 10 * (separators + 1):
        return False
    if 2 * sum(map(line.count, MARKS)) > n_words + 2:
        return False
    return not (n_words < 15 and BOILERPLATE.search(line))


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    hit = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(hit)] |= hit
    return int(covered.sum())


def measure(text: str | None, min_words: int, max_repeat_share: float, min_kept_share: float) -> tuple:
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    seen: set[str] = set()
    repeats, left, lines = 0, 0, []
    for line in text.split("\n"):
        k = len(line.encode("utf-8", "replace").split())
        if not k:
            lines.append(line)
            continue
        again = line in seen
        seen.add(line)
        repeats += again
        if not again and line_passes(line, k):
            left += k
            lines.append(line)
    repeated = repeated_words(words)
    failed = n < min_words or repeated > max_repeat_share * n
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated, failed, not failed and left >= min_kept_share * n, left, "\n".join(lines))


def _measured(docs: DataFrame, keep: list[str], text_col: str, min_words: int,
              max_repeat_share: float, min_kept_share: float) -> DataFrame:
    """The kept columns as one struct, beside the measures of each text."""
    carried = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias(ROW),
                          F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py(), min_words, max_repeat_share, min_kept_share)
                    for t in batch.column("text")]
            columns = list(zip(*rows)) or [()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW), *[pa.array(c, f.type) for c, f in zip(columns, MEASURES)]],
                [ROW, *MEASURES.names])

    return carried.mapInArrow(run, T.StructType([carried.schema[ROW], *from_arrow_schema(MEASURES).fields]))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 50, max_repeat_share: float = 0.5,
                    min_kept_share: float = 0.5) -> DataFrame:
    """One row per document: the id, its text measures, ``base_failed`` (too
    short, or mostly repeated 3-word windows), ``kept``, ``words_left`` after
    the line rules and ``clean_text``.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike, each on its own; an empty table gives an empty result."""
    return (_measured(docs, [id_col], text_col, min_words, max_repeat_share, min_kept_share)
            .select(F.col(f"{ROW}.`{id_col}`").alias(id_col), *MEASURES.names))


def clean_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars",
                    min_words: int = 50, max_repeat_share: float = 0.5,
                    min_kept_share: float = 0.5) -> DataFrame:
    """The documents that pass, with the columns of the input: ``text_col``
    without the lines that failed, and ``length_col``, where the table has it,
    with the new number of characters."""
    fields = []
    for c in docs.columns:
        if c == text_col:
            fields.append(F.col("clean_text").alias(c))
        elif c == length_col:
            fields.append(F.length("clean_text").cast(docs.schema[c].dataType).alias(c))
        else:
            fields.append(F.col(f"{ROW}.`{c}`").alias(c))
    rest = [c for c in docs.columns if c not in (text_col, length_col)]
    return (_measured(docs, rest, text_col, min_words, max_repeat_share, min_kept_share)
            .where("kept").select(*fields))
