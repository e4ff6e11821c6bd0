import hashlib
import os
import random

import pytest
import sentencepiece

from newsprism.llm import pieces
from tests.llm.texts import ODD, documents


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(pieces.load())


def random_texts(seed: int, letters: str, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(n)]


def test_ids_decoding_and_spans_equal_the_library(library, model):
    texts = random_texts(4, "aaabeinrst'sthé ñ\n\t12.,!?<|>   漢🙂▁\x00", 3000)
    texts += ["", " ", "   ", "a" * 5000, " " * 300, "<s> </s> <unk> <0x41>", "the " * 50, "▁▁x"]
    for text in texts:
        ids, decimal, widths, decoded = model.encode(text)
        expected = library.encode(text, return_type="proto")
        assert decimal.decode() == " ".join(str(p.id) for p in expected.pieces), repr(text)
        assert decoded.decode() == library.decode([p.id for p in expected.pieces] + [library.eos_id()]), repr(text)
        starts, ends = model.spans(text, widths)
        assert starts.tolist() == [p.begin for p in expected.pieces], repr(text)
        assert ends.tolist() == [p.end for p in expected.pieces]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_character_maps_normalise_as_the_library(rule, squeeze):
    """Published maps with many thousand entries, compared with the library's normaliser."""
    other = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True,
                                                  remove_extra_whitespaces=squeeze)
    own = pieces.Normaliser(other.serialized_normalizer_spec())
    for text in random_texts(5, "Aaé̊ﬁ①½ 　 ｶﾞ㍿\t\nß漢🙂İ", 2000):
        expected, offsets = other.normalize(text, with_offsets=True)
        got, origin = own(text)
        to_byte = [len(text[:i].encode()) for i in range(len(text) + 1)]
        assert got == expected, repr(text)
        assert origin.tolist() == [to_byte[i] for i in offsets] or not got, repr(text)


def test_documents_with_odd_rows(spark, library):
    got = pieces.encode_pieces(documents(spark, ODD, n_tokens="x", ids=2), keep_spans=True).collect()
    assert [r.doc_id for r in got] == [i for i, _ in ODD]
    for row, text in zip(got, [text or "" for _, text in ODD], strict=True):
        ids = library.encode(text, add_eos=True)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        # The spans lie side by side and cover the whole source.
        assert row.ends == sorted(row.ends) and set(row.starts) == {0, *row.ends[:-1]} - {len(text.encode())}
        assert row.ends[-1:] == [len(text.encode())] * bool(text)
    assert pieces.encode_pieces(documents(spark, [])).count() == 0


def test_models_of_other_kinds_are_refused():
    with pytest.raises(ValueError, match="byte-pair"):
        pieces.PieceModel(b"")
