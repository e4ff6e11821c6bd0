import zlib

from newsprism.llm.languages import identify_languages, keep_identified
from tests.llm.texts import ODD

WORDS = {"en": "the of and that with this from which have there", "fi": "ja on ei että hän oli mutta kuin niin tämä",
         "ru": "и в не на что он как это по но"}
KIND = "doc_id long, text string, lang string"


def labelled():
    rows = []
    for i in range(300):
        lang = list(WORDS)[i % 3]
        words = WORDS[lang].split()
        rows.append((100 + i, " ".join(words[(i * 7 + j * j) % 10] for j in range(30)), lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = labelled() + [(i, t, None) for i, t in ODD] + [(900, "12 !? ...", "en"), (901, "𝒜", "en")]
    got = identify_languages(spark.createDataFrame(rows, KIND)).collect()
    assert [r.doc_id for r in got] == [i for i, _, _ in rows]
    for row, (i, text, lang) in zip(got, rows, strict=True):
        assert row.held_out == (zlib.crc32(b"" if i is None else str(i).encode()) % 4 == 2) and 0 <= row.score <= 1
        if not any(map(str.isalpha, text or "")):
            assert row.lang_pred == "und"
        else:
            assert row.lang_pred in WORDS
        if 100 <= (i or 0) < 400 and row.held_out:
            assert row.lang_pred == lang


def test_mixed_texts_name_both_languages(spark):
    mixed = (950, f"{WORDS['ru']} {WORDS['fi']} " * 8, None)
    row = identify_languages(spark.createDataFrame([*labelled(), mixed], KIND)).where("doc_id = 950").first()
    assert sorted(row.languages) == ["fi", "ru"] and 0.4 < row.score < 0.7


def test_no_labels_and_no_rows(spark):
    assert identify_languages(spark.createDataFrame([(1, "some text", None)], KIND)).first().lang_pred == "und"
    assert identify_languages(spark.createDataFrame([], KIND)).count() == 0


def test_unlabelled_documents_are_kept(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in ODD], KIND)
    want = [(i, t, None) for i, t in ODD if any(map(str.isalpha, t or ""))]
    assert [tuple(r) for r in keep_identified(docs).collect()] == want
