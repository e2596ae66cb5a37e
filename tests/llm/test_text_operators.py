"""Text operators against brute force, round trips and held-out rows; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewright.llm import language, mixing, near_copies, packing, personal_data, quality_model, quality_rules, token_store
from tablewright.llm.tokens import WordEncoder
from tablewright.session import run_folder

ODD = [None, "", " ", "a", "it's  two\n\nspaces ", "tab\there <|endoftext|>", "Ünïcödé ß, 漢字 12.5%", "same text", "same text", "long " * 30_000]


def table(spark, texts, **columns):
    """Documents with the given texts, a clashing extra column and two sources, one of them null."""
    rows = [(i, t, None if i % 3 == 0 else "s", "en", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, spans long")


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_same_ids_as_whole_texts(name):
    texts = [*ODD, " x", "x ", "a \n b", "é́ x", "a\x01b c", "\x01it is", " wide", "one.two, three.", "İki Aİ. $5.\nÉté!? it's,", "b<|endoftext|>c", "<|ENDOFTEXT|> <|startoftext|>"]
    encoder = WordEncoder(tokenizer(name))
    plain = Tokenizer.from_str(tokenizer(name))
    for _ in range(2):
        ids, at = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[at[i] : at[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_each_run_of_letters_is_merged_once(monkeypatch):
    merged = []
    monkeypatch.setattr(WordEncoder, "_merged", lambda self, word, plain=WordEncoder._merged: merged.append(word) or plain(self, word))
    encoder, text = WordEncoder(tokenizer("byte_bpe_50k.json")), "So it is, it is; is...\nSo (it) is it's is!?\nSo, it"
    for _ in range(2):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.plain.encode(text, add_special_tokens=False).ids
    assert sorted(merged) == ["\x01So", "is", "it"]


def test_packing_fills_sequences_without_gaps(spark):
    pieces, places = packing.pack_documents(table(spark, ODD), tokenizer("byte_bpe_50k.json"), capacity=64)
    rows = pieces.join(places, "row").orderBy("sequence_id", "offset").collect()
    ends = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) == 64 and len(ends) == -(-sum(ends.values()) // 64)
    assert {r.doc_id for r in rows} == set(range(len(ODD)))
    empty = packing.pack_documents(table(spark, ODD).limit(0), tokenizer("byte_bpe_50k.json"))
    assert [t.count() for t in empty] == [0, 0]


def test_variable_length_code_round_trip():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], "<u4")
    for count in range(len(numbers) + 1):
        assert token_store.decode(*token_store.encode(numbers[:count]), count).tolist() == numbers[:count].tolist()


def test_token_store_gives_back_every_document_in_order(spark):
    docs, path = table(spark, ODD).repartition(4), run_folder(spark, "test")
    token_store.write_tokens(docs, tokenizer("word_bpe_49k.json"), path)
    plain, start = Tokenizer.from_str(tokenizer("word_bpe_49k.json")), 0
    for row, text in zip(token_store.read_tokens(spark, path).orderBy("doc_id").collect(), ODD, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_near_copies_match_all_pairs(spark):
    made = random.Random(1)
    words = ["w%d" % made.randrange(300) for _ in range(400)]
    texts = [*ODD]
    for _ in range(150):  # near copies of one text, more than are compared pair by pair
        own = list(words)
        own[made.randrange(400)] = "other"
        texts.append(" ".join(own))
    found = {r.doc_id: r for r in near_copies.near_copies(table(spark, texts)).collect()}
    prints = np.array([near_copies.fingerprint(t, 3) for t in texts], "i8").view("u8")
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if np.bitwise_count(prints[i] ^ prints[j]) <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = near_copies.drop_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and len(kept.columns) == 5


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (None, "other words"), (None, "other words"), (None, "one text"), (3, "a third")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "one text"), (3, "a third"), (None, "other words")]


def test_crowded_halves_give_the_same_groups(spark):
    made = random.Random(2)
    prints = spark.createDataFrame([((5 << 32) + made.randrange(4096),) for _ in range(300)], "fingerprint long").distinct()
    groups = lambda crowd, bits: sorted(
        map(tuple, near_copies.connected_components(near_copies.links(prints, bits, crowd), "fingerprint", "meeting").where("fingerprint != component").collect())
    )
    assert groups(10, 2) == groups(10_000, 2)
    assert groups(10, 1) == groups(10_000, 1)


def test_personal_data_base_spans_match_the_patterns():
    made = random.Random(3)
    for _ in range(5_000):
        text = "".join(made.choice("a1 23.@-+(4_5%b.6@0") for _ in range(made.randint(1, 60)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"\d+\.\d+\.\d+\.\d+", text) if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            expected += [("card", *m.span())] if 13 <= len(digits) <= 19 and personal_data.luhn(digits) else []
        for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
            expected += [("phone", *m.span())] if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
        assert personal_data.base_spans(text) == expected


def test_personal_data_is_redacted_and_other_text_stays(spark):
    # Invented addresses, numbers and keys.
    texts = [*ODD, "mail ann@example.com now", "é +1 (555) 010-9999.", 'token = "0f3c9a7be2d14856ab90cd31ef7724680f3c9a7b"', "order 20230801 on page 12345678"]
    clean = [r.text for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean == [*ODD, "mail [EMAIL] now", "é [PHONE].", 'token = "[SECRET]"', texts[-1]]


def test_long_keys_are_found_and_encoded_images_stay():
    # Invented keys and image data.
    made, chars = random.Random(8), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    for length in (150, 201, 400, 1600):
        key = "".join(made.choices(chars, k=length))
        texts = [f'session token = "{key}" ends', f"see data:image/png;base64,{key} here"]
        (_, secret), (_, image) = personal_data.find_spans(texts, personal_data.span_judge())
        assert secret == [("secret", 17, 17 + length)] and image == []


def test_each_kind_is_found_and_its_lookalikes_stay():
    # All invented: keys in the formats of well-known services, addresses and numbers written by people, and harmless lookalikes.
    made = random.Random(12)
    chars = lambda n, of="ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789": "".join(made.choices(of, k=n))
    upper, numbers, hexes = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789", "0123456789abcdef"
    card = lambda: next(n for n in iter(lambda: "4" + chars(15, numbers), None) if personal_data.luhn(n))
    there = {
        "secret": [
            lambda: f"export GITHUB_TOKEN=ghp_{chars(36)} before you run it", lambda: f"aws_access_key_id = AKIA{chars(16, upper)}\nregion = x",
            lambda: f"DB_PASSWORD: {chars(28)}", lambda: f'curl -H "Authorization: Bearer {chars(40)}" host',
        ],
        "email": [lambda: f"write to {chars(5)} [at] example [dot] org please", lambda: f"Contact: {chars(70)} (at) example.com today"],
        "phone": [lambda: f"Phone: (555) {chars(3, numbers)}-{chars(4, numbers)}.", lambda: f"call 555-{chars(3, numbers)}-{chars(4, numbers)} now"],
        "card": [lambda: "pay by card {}.{}.{}.{} today".format(*(n[i : i + 4] for n in [card()] for i in range(0, 16, 4)))],
    }
    not_there = [
        lambda: f"fixed in commit {chars(40, hexes)} last week", lambda: f"md5 {chars(32, hexes)} of the file", lambda: "we met at noon dot after lunch",
        lambda: f"invoice no {chars(8, numbers)} of 2021-03-04", lambda: "see blog/2021/04/how-to-rotate_keys for more", lambda: f"item {chars(12, numbers)} is sold out",
    ]
    judge = personal_data.span_judge()
    added = lambda text: [span for _, found in personal_data.find_spans([text], judge) for span in found]
    wrong = [span for make in not_there for _ in range(50) for span in added(make())]
    for kind, makers in there.items():
        found = [[k for k, _, _ in added(make())] for make in makers for _ in range(50)]
        right = sum(own == [kind] for own in found)
        recall, precision = right / len(found), right / max(1, sum(map(len, found)) + sum(k == kind for k, _, _ in wrong))
        print(f"{kind}: recall {recall:.2f}, precision {precision:.2f}")
        assert recall >= 0.9 and precision >= 0.9, kind
    assert len(set(judge[1][[0, 2, 3, 4]])) == 4
    text = f"Contact: {'x' * 300} (at) example.com today"
    assert added(text) == [("email", 9, 326)]


def test_boosted_candidates_on_held_out_examples():
    trees, limits = personal_data.span_judge()
    x, y = personal_data.training_examples(2_000, seed=99)
    picked = trees.probability(x) >= limits[x[:, 0].astype(int)]
    assert y[picked].mean() > 0.95 and picked[y == 1].mean() > 0.8


def test_quality_rules_count_like_brute_force(spark):
    texts = [*ODD, "x y " * 40, "\n".join(["one line of text here"] * 3 + ["and | other & things"]), "the cat and the dog went to the old house on the hill for tea"]
    for r in quality_rules.apply_quality_rules(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert r.kept <= (not r.base_failed) and (r.kept or r.doc_id != len(texts) - 1)


def test_targets_share_all_words_up_to_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 200)], "source string, source_size long")
    due = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b and c are full at three times their size; a and the null source share the rest 1 to 1.
    assert due == pytest.approx({"b": 30, "c": 300, "a": 490, None: 490})


def test_mix_reaches_its_targets_and_keeps_columns(spark):
    made = random.Random(4)
    docs = table(spark, [None, *(" ".join("w" * made.randint(1, 60)) for _ in range(600))])
    sized = mixing.sized_documents(docs)
    taken = mixing.copies_of(sized, mixing.plan_mix(sized)).collect()
    for source in ("s", None):
        own = [r for r in taken if r.source == source]
        assert sum(r["size"] * r.n_copies for r in own) == pytest.approx(own[0].target, abs=30)
        assert max(r.n_copies for r in own) <= 3
    out = mixing.mix_sources(docs)
    assert out.columns == docs.columns and out.count() == sum(r.n_copies for r in taken)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_goes_on_after_a_document_that_is_too_long(spark):
    sizes = [2_000] * 3 + [10] * 400
    rows = [(i, source, n) for source in ("a", "b") for i, n in enumerate(sizes)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.copies_of(sized, mixing.plan_mix(sized)).collect()
    assert len(taken) == len(rows)
    for source in ("a", "b"):
        own = [r for r in taken if r.source == source]
        assert sum(r["size"] * r.n_copies for r in own) == pytest.approx(own[0].target, abs=5)


def test_documents_are_taken_as_often_as_expected(spark):
    # Many sources with documents of the same sizes are as many draws.
    sizes = [20] * 300 + [60] * 200 + [150] * 100
    rows = [(i * 1000 + j, f"s{i:03}", n) for i in range(45) for j, n in enumerate(sizes)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    shares = {r.source: r for r in mixing.document_shares(sized).collect()}
    taken, due, total = Counter(), Counter(), Counter()
    for r in mixing.copies_of(sized, mixing.plan_mix(sized)).collect():
        share = shares[r.source].shares[r["size"].bit_length()]
        turn = (int(r.source[1:]) % 3, r["size"])
        taken[turn] += r.n_copies
        due[turn] += share.copies + share.chance
        total[r.source] += r.n_copies * r["size"]
    for turn in range(3):
        own = [due[turn, n] / sizes.count(n) for n in (20, 60, 150)]
        assert own[0] < own[1] < own[2]
    assert {k: n / due[k] for k, n in taken.items()} == pytest.approx(dict.fromkeys(taken, 1), abs=0.06)
    assert all(abs(total[s] - r.target) <= 10 for s, r in shares.items())


def sentences(made, letters, count):
    return [" ".join("".join(made.choices(letters, k=made.randint(2, 7))) for _ in range(30)) for _ in range(count)]


def test_language_of_held_out_texts(spark):
    made, alphabets = random.Random(5), {"xa": "aeiklmn", "xb": "bdfgoru", "xc": "éèçntsa"}
    rows = [(lang, t) for lang, letters in alphabets.items() for t in sentences(made, letters, 60)]
    train = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.train_languages(train)
    fresh = [(lang, t) for lang, letters in alphabets.items() for t in sentences(made, letters, 20)] + [("und", t) for t in (None, "", "12 + 3")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(fresh)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [found[i] for i in range(len(fresh))] == [lang for lang, _ in fresh]
    assert language.keep_identified(docs, model).count() == 60
    assert {r.lang_pred for r in language.identify(docs, language.train_languages(train.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    made = random.Random(7)
    rows = [("xa", t) for t in sentences(made, "aeiklmn", 2_000)] + [("xb", t) for t in sentences(made, "bdfgoru", 2)]
    train = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.train_languages(train, most=100)
    assert model.languages == ["xa", "xb"]


def test_quality_of_held_out_texts(spark):
    made = random.Random(6)
    texts = sentences(made, "aeiklmn", 200) + [" ".join([t.split()[0]] * 30) for t in sentences(made, "aeiklmn", 200)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}
    held_out = range(0, 400, 4)
    assert np.mean([(score[i] > 0.5) == (i < 200) for i in held_out]) > 0.95
    assert score[400] == score[401] and len(score) == 402
