import re
from collections import Counter

from newsprism.llm.repetition import NGRAM_LIMITS, repetition_rules
from tests.llm.texts import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered_words(words, n):
    windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
    counts, seen, found = Counter(windows), set(), set()
    for i, window in enumerate(windows):
        if window in seen or n == 3 and counts[window] > 1:
            found |= set(range(i, i + n))
        seen.add(window)
    return found


def plain(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    repeat = len(covered_words(words, 3))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeat, len(words) < 50 or 100 * repeat > 50 * len(words),
            [sum(len(words[i]) for i in covered_words(words, n)) for n in NGRAM_LIMITS])


def test_measures_equal_a_plain_count(spark):
    copied = prose(3, 40)
    rows = [*ODD, (20, prose(1, 300)), (21, f"{copied} {prose(2, 90)} {copied}"), (22, "x y " * 100)]
    got = repetition_rules(documents(spark, rows, kept="other", n_words=1)).collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.dup_ngram_chars) for r in got]
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    assert found == [plain(text) for _, text in rows]


def test_padded_texts_go_and_clean_ones_stay(spark):
    part = prose(5, 30)
    rows = [(1, prose(1, 400)), (2, f"{part} {prose(6, 60)} {part}"), (3, "\n".join([prose(7, 20)] * 2 + [prose(8, 20), prose(9, 20)]))]
    assert [r.kept for r in repetition_rules(documents(spark, rows)).collect()] == [True, False, False]


def test_empty_table(spark):
    assert repetition_rules(documents(spark, [])).count() == 0
