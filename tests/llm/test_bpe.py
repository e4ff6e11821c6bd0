import hashlib
import os
import random
import sys
import tracemalloc
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsprism.llm import bpe
from tests.llm.texts import ODD, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def same(library, model, texts):
    for text, (ids, decoded) in zip(texts, model.encode([t.encode() for t in texts]), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text[:80])
        assert decoded.decode() == library.decode(expected, skip_special_tokens=False)


def test_ids_equal_the_library_on_random_text(library):
    rng = random.Random(4)
    letters = "aaabeinrst'sthé ñ\n\t12.,!?<|>"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["aaaaaaaaaaaaaaaaaaaaaaa" * 50, "it's we're I'LL", "a<|endoftext|>b<|startoftext|>", "<|endoftext", "x" * 20_000]
    same(library, bpe.WordBpe(bpe.load()), texts)


def test_ids_equal_the_library_on_assigned_code_points(library):
    """Unassigned ones depend on the Unicode version that each library was built with."""
    points = [c for c in range(1, sys.maxunicode) if c < 0x3400 or c % 97 == 0]
    points = [c for c in points if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    same(library, bpe.WordBpe(bpe.load()), [f"ab{chr(c)}Cd1{chr(c)}" for c in points])


def test_a_merge_that_enables_an_earlier_rule_gives_way(library):
    import json
    spec = json.loads(library.to_str())
    vocab = {t: i for i, t in enumerate(["a", "b", "c", "c</w>", "b</w>", "a</w>", "ab", "abc", "abab"])}
    spec["model"] |= {"vocab": vocab, "merges": [["ab", "c"], ["a", "b"], ["ab", "ab"]]}
    spec["added_tokens"] = [{**t, "id": 20 + i} for i, t in enumerate(spec["added_tokens"])]
    small = Tokenizer.from_str(json.dumps(spec))
    rng = random.Random(1)
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 14))) for _ in range(500)]
    same(small, bpe.WordBpe(json.dumps(spec)), words)


def test_documents_with_odd_rows(spark, library):
    got = bpe.encode_documents(documents(spark, ODD, n_tokens="x", ids=2), keep_ids=True).collect()
    assert [r.doc_id for r in got] == [i for i, _ in ODD]
    for row, (_, text) in zip(got, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_documents(documents(spark, [])).count() == 0


def test_merging_many_words_stays_small_in_memory():
    model, rng = bpe.WordBpe(bpe.load()), random.Random(2)
    words = ["".join(rng.choices("aeinrstlhdo", k=8)).encode() for _ in range(100_000)]
    tracemalloc.start()
    model.merge(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * sum(map(len, words))


def test_remembered_words_take_little_memory():
    model = bpe.WordBpe(bpe.load())
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("aeinrst", k=9)) for _ in range(60_000)).encode() for _ in range(4)]
    tracemalloc.start()
    try:
        for text in texts:
            assert sum(1 for _ in model.encode([text])) == 1
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 25e6
