import hashlib
import os
import random
import tracemalloc
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from newsprism.llm import pieces, token_alignment
from newsprism.llm.bpe import byte_letters
from tests.llm.texts import ODD, documents


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces.MODEL))


def plain_groups(libraries, text):
    """Groups of token ids, walking both rows of tokens byte by byte."""
    if not text:
        return []
    letters = {v: k for k, v in byte_letters().items()}
    a = libraries[0].encode(" " + text, add_special_tokens=False)
    b = libraries[1].encode(text)
    a_bytes = [bytes(map(letters.__getitem__, t)) for t in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if libraries[1].is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(libraries[1].id_to_piece, b), strict=True)]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = (np.cumsum(list(map(len, x))).tolist() for x in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a.ids[i:k], b[j:m]))
        i, j = k, m
    return groups


def expected(libraries, texts):
    """What every text should get, from all links of all texts."""
    groups = [plain_groups(libraries, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for found in groups:
        links = [counts[a[-1], b[-1]] for a, b in found]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        yield (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
               sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in found), sum(links),
               hashlib.sha256(text.encode()).hexdigest() if text else "", text)


def test_groups_and_corpus_counts_equal_a_plain_walk(spark, libraries, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2_000)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabeinrst'sthé ñ\n\t12.,!?<|>   漢🙂", k=rng.randrange(80))) for _ in range(400)]
    texts += ["<|endoftext|>", "<s>", "a ▁ b", "x" * 3000, "7" * 500, "no no no", *[t for _, t in ODD if t != ODD[9][1]]]
    rows = list(enumerate(texts))
    got = token_alignment.align_documents(documents(spark, rows, n_a=1, block="x", pairs=2), keep_groups=True).collect()
    found = {r.doc_id: tuple(r)[1:] for r in got}
    assert len(got) == len(rows)
    for i, row in enumerate(expected(libraries, texts)):
        assert found[i] == row, repr(texts[i])


def test_odd_rows_and_a_long_text(spark):
    got = token_alignment.align_documents(documents(spark, ODD)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in ODD)
    for row in got:
        if row.doc_id in (1, 2):
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
        else:
            assert 0 < row.n_groups <= min(row.n_a, row.n_b) and row.count_sum >= row.n_links >= row.n_best
    assert token_alignment.align_documents(documents(spark, [])).count() == 0


def test_byte_level_ids_equal_the_library_on_assigned_code_points(libraries):
    points = [c for c in range(1, 0x11000) if (c < 0x3400 or c % 97 == 0) and unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    own = token_alignment.Aligner(libraries[0].to_str(), pieces.load()).left
    texts = [f" ab{chr(c)}Cd1{chr(c)}" for c in points]
    for text, ids in zip(texts, libraries[0].encode_batch(texts, add_special_tokens=False), strict=True):
        assert own.encode_ordinary(text) == ids.ids, repr(text)


def test_every_end_is_looked_up_once():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 400):
        left, right = (np.unique(np.r_[rng.integers(0, 900, n), 900]) for _ in range(2))
        got = token_alignment.shared_ends(left, right, np.array([len(left) - 1]))
        assert left[got].tolist() == np.intersect1d(left, right).tolist()


def test_a_block_of_texts_takes_little_memory(libraries):
    aligner = token_alignment.Aligner(libraries[0].to_str(), pieces.load())
    rng = random.Random(3)
    texts = ["".join(rng.choices("aeinrst  ", k=3000)) for _ in range(700)]
    block = pa.RecordBatch.from_pydict({"text": texts})
    aligner.align(texts[:1])
    tracemalloc.start()
    try:
        counts, links, digests, _ = token_alignment.align_block(aligner, block)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(digests) == len(texts) and len(links) == counts[2].sum()
    assert peak < 20 * sum(map(len, texts))
