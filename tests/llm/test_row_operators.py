"""Operators that judge or rewrite single documents. All texts, numbers and credentials here are made up for the tests."""

import re
from itertools import combinations

import pyarrow as pa

from ebbflow.llm import decontamination, packing, pseudonyms, quality_rules, secret_scan
from ebbflow.llm.arrays import texts_of

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_measurements_match_plain_counts(spark):
    texts = [None, "", "a b c d e f g h\n" * 3, "é #x |\n\n é #x |\nlast", "x " * 50, " ".join(f"w{i}" for i in range(40))]
    got = {r.doc_id: r for r in quality_rules.rule_ledger(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        held = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(held))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_pseudonyms_are_linked_and_valid(spark):
    texts = ["card 4111 1111 1111 1111.", "4111-1111-1111-1111", "born 1984-02-29, ip 10.1.2.3", "no data", "", None]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    first, second = (re.sub(r"\D", "", x) for x in out[:2])
    assert first == second != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(first))) % 10 == 0
    assert "1984-02-29" not in out[2] and "10.1.2.3" not in out[2]
    assert out[3:] == ["no data", "", None]


def test_any_area_code_and_short_cards_are_replaced(spark):
    phones = ["+1 (017) 555-7713", "(132) 555-1352", "171-155-2028", "+1 (212) 555-0100", "212.055.0100"]
    cards = ["378282246310005", "3714 496353 98431"]
    wrong = "378282246310006"
    texts = [*phones, *cards, wrong, *(f"call {p}, now" for p in phones)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    for old, new in zip(phones + cards, out, strict=False):
        assert new != old and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        before, after = (re.sub(r"\D", "", x)[-10:] for x in (old, new))
        assert old in cards or all((before[i] < "2") == (after[i] < "2") for i in (0, 3))
    for new in out[5:7]:
        digits = re.sub(r"\D", "", new)
        assert digits[:2] in ("34", "37") and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    assert out[7] == wrong
    assert out[8:] == [f"call {p}, now" for p in out[:5]]


def test_secrets_are_found_at_their_places():
    text = "é Password = 'abc123' pwd: x9$Kq!2pLm#z pwd: password2019 " + "ab" * 12
    kinds = [(kind, text[a:b]) for a, b, kind in secret_scan.find_secrets(text)]
    assert kinds == [("assign", "Password = 'abc123"), ("guess", "x9$Kq!2pLm#z"), ("hex", "ab" * 12)]


def test_changed_passages_are_found(spark):
    passage = [f"w{i}" for i in range(30)]
    changed = ["zz" if i in (4, 15, 26) else w for i, w in enumerate(passage)]
    docs = spark.createDataFrame([(1, "x y " + " ".join(changed), ""), (2, "q " * 40, ""), (3, None, ""), (4, " ".join(passage[:9]), "")], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3, 4}


def test_short_passages_are_found_however_they_are_changed(spark):
    docs, items = [], []
    for length in range(1, 15):
        passage = [f"p{length}w{i}" for i in range(length)]
        items.append((length, " ".join(passage)))
        for count in range(min(length, decontamination.SPAN) // 5 + 1):
            for wrong in combinations(range(length), count):
                changed = ["zz" if i in wrong else w for i, w in enumerate(passage)]
                docs.append((len(docs), f"a b {' '.join(changed)} c", str(length)))
    found = decontamination.find_passages(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, int(length)) for i, _, length in docs}


def test_near_copies_share_a_packing_key():
    texts = []
    for i in range(3000):  # 80 of 100 shingles are in both texts of a pair
        words = [f"{i}w{k}" for k in range(104)]
        texts += [" ".join(words[:94]), " ".join(words[10:])]
    keys = []
    for part in texts_of(pa.array(texts)):
        keys += packing._clusters(part, part.words()).T.tolist()
    assert len(keys) == len(texts)
    assert sum(not set(a) & set(b) for a, b in zip(keys[::2], keys[1::2], strict=True)) == 0


def test_packing_keeps_all_words_and_parts_copies(spark):
    texts = [None, "", *[" ".join(f"a{i}" for i in range(20))] * 5, *[" ".join(f"{k}b{i}" for i in range(9 * k)) for k in range(1, 20)]]
    rows = packing.pack(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), capacity=60).collect()
    packs = {}
    for r in rows:
        packs.setdefault((r.pack_group, r.pack_id), []).append(r)
    assert all(sum(r.n_words for r in p) <= 60 and sum(2 <= r.doc_id < 7 for r in p) <= 1 for p in packs.values())
    for i, text in enumerate(texts):
        parts = sorted((r.piece, r.text) for r in rows if r.doc_id == i)
        assert " ".join(t for _, t in parts) == (text or "")
