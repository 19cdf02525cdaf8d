"""Hard negatives, token alignment and shards against brute force."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillsight.llm import hard_negatives, hash_ring, token_alignment

NAN, INF = float("nan"), float("inf")


def vectors() -> list[tuple]:
    """Made up: groups of close vectors, copies, and rows that are no vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = []
    for k in range(900):
        v = centres[k % 12] + 0.15 * rng.normal(size=6)
        rows.append((k, [float(np.float32(x)) for x in v], k % 5))
    rows[100] = (100, rows[107][1], 2)
    rows += [(1000 + k, rows[200][1], k % 2) for k in range(60)]
    rows += [(2000, None, 1), (2100, [1.0, None, 0.0], 1), (2200, [NAN] * 6, 1), (2300, [INF] * 6, 1),
             (2400, [0.5] * 6, None), (2500, [], 1), (2600, [0.9, 0.9], 3), (None, [1.0] * 6, 1), rows[300]]
    return rows


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    sound = {}
    for key, v, label in rows:
        if key is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            sound[key] = ([math.floor(256 * x) for x in v], label)
    out = set()
    for anchor in (k for k in sound if k % 100 == 0):
        v, label = sound[anchor]
        score = {k: sum(x * y for x, y in zip(v, w)) for k, (w, _) in sound.items() if k != anchor}
        best = lambda keys: sorted(keys, key=lambda k: (-score[k], k))[:5]
        for p in best(k for k in score if sound[k][1] == label):
            able = [k for k in score if sound[k][1] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out |= {(anchor, p, rank, k, score[p], score[k]) for rank, k in enumerate(best(able), 1)}
    return out


@pytest.mark.parametrize("blocks", [(1_024, 16_384), (3, 200)])
def test_hard_negatives(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rows = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "vec_id long, embedding array<float>, label int, rank string, score int").repartition(4)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table).collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == expected_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_bounds_spare_most_scores():
    """Rows far from a group of close anchors are scored with few of them."""
    import pyarrow as pa

    rng = np.random.default_rng(1)
    close = rng.normal(size=8) + 0.01 * rng.normal(size=(50, 8))
    near = lambda n: rng.normal(size=(n, 8))
    table = lambda v, kind: pa.table({"id": np.arange(len(v)), "kind": np.full(len(v), kind),
                                      "vector": pa.array(v.tolist(), pa.list_(pa.float32()))})
    anchors, rows = table(close, 0), table(near(2000), 1)
    picked = []
    pick = lambda k, low, high: picked.append(np.flatnonzero(high >= 1.5 * 256**2)) or picked[-1]
    *_, visits = hard_negatives.scores_by_tree(anchors, rows, pick)
    exact = hard_negatives.matrix(anchors, 8) @ hard_negatives.matrix(rows, 8).T
    for k, able, score in visits:
        assert set(np.flatnonzero(exact[k] >= 1.5 * 256**2)) <= set(able) and (exact[k][able] == score).all()
    assert sum(map(len, picked)) < 0.6 * exact.size


TEXTS = [None, "", "one", " ", "Hello there, how are you?", "naïve \U0001f600 café\nsecond line\t\tof text  end ",
         "<|endoftext|> </s> <0x41> are plain text here", "a▁b", "\x00 nul", "token " * 300, "x" * 5000, " " * 3000 + "y",
         "Hello there, how are you?", "Hello you, how are there", "数据 и данные"]


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def reference_tokens(models):
    """Ids and bytes of a text's tokens, by the tokenizers themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_alphabet()

    def both(text: str):
        first = [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
        second = [(k, bytes([b.id_to_piece(k)[1:-1] and int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k)
                   else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
        want = (" " + text).encode()
        return (first, second) if b"".join(t for _, t in first) == b"".join(t for _, t in second) == want else ([], [])
    return both


def expected_alignment(texts, both):
    found, counts = [], Counter()
    for text in texts:
        first, second = both(text) if text else ([], [])
        spans = []
        for side in (first, second):
            end = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(k, e - len(t), e) for (k, t), e in zip(side, end)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
                  for start, end in zip([0, *cuts], cuts)]
        found.append((len(first), len(second), links, groups))
        counts.update(set(links))
    top = defaultdict(int)
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[l] == top[l[0]] for l in links), sum(counts[l] for l in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, links, groups in found]


@pytest.mark.parametrize("common", [2**21, 8])
def test_token_alignment(spark, models, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 4_000)
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs int, row string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *models).collect()}
    want = expected_alignment(TEXTS, reference_tokens(models))
    assert sum(w[0] > 0 for w in want) >= 8
    assert got == dict(enumerate(want))
    assert token_alignment.align_tokens(docs.limit(0), *models).count() == 0


def documents(spark, n: int):
    rows = [(k * 7919 + k % 3, "copy" if k % 3 else f"text {k} é", "x", 1) for k in range(n)]
    return spark.createDataFrame([*rows, (None, None, None, None), (-5, "", "x", 1), (-5, "", "x", 1)],
                                 "doc_id long, text string, shard string, size int").repartition(6)


def test_shards(spark):
    docs = documents(spark, 5000)
    got = hash_ring.assign_shards(docs, 8).toPandas()
    assert sorted(got.columns) == ["doc_id", "shard", "size", "slot", "text_crc32"] and len(got) == 5003
    sizes = got.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    content = {k: (t or "").encode() for k, t, *_ in docs.collect()}
    for r in got.dropna().itertuples():
        text = content[int(r.doc_id)]
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    again = hash_ring.assign_shards(docs.orderBy("text"), 8).toPandas()
    columns = ["doc_id", "shard", "slot"]
    assert set(map(tuple, again.fillna(-1)[columns].values)) == set(map(tuple, got.fillna(-1)[columns].values))
    assert hash_ring.assign_shards(docs.limit(0)).count() == 0


def test_most_rows_stay_when_a_shard_is_added(spark):
    docs = documents(spark, 5000).where("doc_id >= 0")
    before, after = (hash_ring.assign_shards(docs, n).toPandas().set_index("doc_id").shard for n in (8, 9))
    moved = (before != after[before.index]).mean()
    assert 1 / 9 - 0.01 <= moved < 0.3


def test_full_shards_pass_rows_on_clockwise():
    """The first keys of each shard's own cells stay; the others go to the next shard with room."""
    counts = np.zeros(hash_ring.CELLS, np.int64)
    clockwise = hash_ring.ring(3, 4)
    cell = int(np.flatnonzero(clockwise[:, 0] == 1)[0])
    counts[cell] = 10
    shares = hash_ring.settle(counts, clockwise, 3)
    assert [tuple(r) for r in shares[["shard", "first", "after"]].values] == [
        (1, 0, 3), *((int(s), a, b) for s, a, b in zip(clockwise[cell, 1:], *(
            ((3, 7), (7, 10)) if clockwise[cell, 1] == 0 else ((3, 6), (6, 10)))))]
