"""Every corpus operator against a brute-force version on small, odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from podsift.llm import (
    byte_pairs,
    fingerprints,
    language,
    near_duplicates,
    packing,
    personal_data,
    quality,
    queries,
    repeats,
    token_counts,
    toxicity,
)
from podsift.llm.common import DOCUMENTS, read_documents

PIECES = [
    "the", "THE", "in", "ing", " ", "  ", "\n", "\t", "'s", "'r", "e", "'", "!", "!!", "==", "1", "23", "é", "é",
    "漢字", "、", "🙂", "▁", " ", "<|endoftext|>", "<s>", "\x00", "²", "İ", "\x1c", "\x1f",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def odd_texts(n: int) -> list[str]:
    chosen = random.Random(7)
    return [
        "".join(chosen.choices(chosen.sample(PIECES, chosen.randint(1, 8)), k=chosen.randint(0, 40))) for _ in range(n)
    ]


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(n))


def documents(spark, texts):
    """``n_words`` clashes with a result's name."""
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)


def corpus(spark, rows):
    """Pairs of an id and a text as the pipeline reads them."""
    return spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], DOCUMENTS)


def test_tree_codec_matches_the_library_and_round_trips():
    codec = byte_pairs.TreeCodec(byte_pairs.default_ranks(), leaf_chars=5)
    for text in [*odd_texts(1500), "=" * 5000, "漢字" * 2000]:
        ids = codec.encode(text)
        assert ids == codec.library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


def test_transducer_counts_as_the_library_does_wherever_texts_are_cut():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    transducer = token_counts.Transducer(token_counts.default_model())
    for n, text in enumerate(odd_texts(1500)):
        assert transducer.count(text, 1 + n % 9) == len(model.encode(text)), text


def test_word_tokenizer_matches_the_library():
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    texts = odd_texts(1500)
    expected = tokenizer.library.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [e.ids for e in expected]


def test_hilbert_neighbours_are_neighbours():
    side = np.arange(8)
    points = np.array([(a, b, c) for a in side for b in side for c in side])
    keys = packing.hilbert_key(points, bits=3)
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert sorted(keys) == list(range(512)) and (steps == 1).all()


def test_packing_places_every_token_once(spark):
    texts = [None, "", words(1, 3000), words(1, 3000), "a b", words(2, 50)]
    rows = packing.pack_documents(documents(spark, texts), packing.default_tokenizer(), 512).collect()
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    pieces = {}
    for row in sorted(rows, key=lambda r: r.start):
        assert row.length == len(row.ids) // 2 and row.offset + row.length <= 512
        pieces.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, dtype=np.uint16).tolist())
    expected = [ids.tolist() + [packing.END_TOKEN] for ids in tokenizer.encode([t or "" for t in texts])]
    assert [pieces[i] for i in range(len(texts))] == expected


def kept_by_every_window(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = {}
    for n, text in enumerate(data):
        covered = {
            j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)
        }
        kept[n] = bytes(b for i, b in enumerate(text) if i not in covered)
    return kept


def test_repeated_passages_against_every_window(spark):
    shared, length = words(3, 30), 60
    texts = [
        None, "", "short", shared, words(4, 20) + shared + words(5, 20), shared[40:] + "é" + words(6, 30),
        "ab" * 100, words(7, 40), words(7, 40), words(8, 9) + shared[:70] + words(9, 9),
    ]
    found = repeats.without_repeats(documents(spark, texts), ["doc_id"], length).collect()
    assert {r.doc_id: r.kept_bytes for r in found} == kept_by_every_window(texts, length)
    assert len(found) == len(texts)


def test_a_passage_that_many_quote_is_never_sorted_at_once(spark, monkeypatch):
    shared, length, most = words(24, 30), 60, 4
    texts = [words(100 + i, 12) + shared[i % 3 :] + words(200 + i % 25, 12) for i in range(40)]
    sizes = []

    def sorted_edges(pieces, length, sort=repeats._sorted_edges):
        sizes.extend(r["count"] for r in pieces.groupBy("anchor_hash").count().collect())
        return sort(pieces, length)

    monkeypatch.setattr(repeats, "SORTED_ROWS", most)
    monkeypatch.setattr(repeats, "_sorted_edges", sorted_edges)
    found = repeats.without_repeats(documents(spark, texts), ["doc_id"], length).collect()
    assert {r.doc_id: r.kept_bytes for r in found} == kept_by_every_window(texts, length)
    assert sizes and max(sizes) <= most


def test_a_cut_inside_a_character_drops_only_that_character(spark):
    shared = words(20, 100)  # é and è begin with the same byte, à and á too
    texts = ["one à" + shared + "é first", "two á" + shared + "è second"]
    cut = corpus_pipeline.cut_repeated_passages(spark, corpus(spark, enumerate(texts)), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "one à first", 1: "two á second"}


def test_a_repeated_passage_of_51_words_is_cut(spark):
    shared = words(25, 51)
    texts = [f"first{n}, {shared}, {n}last" for n in "ab"]
    cut = corpus_pipeline.cut_repeated_passages(spark, corpus(spark, enumerate(texts)), "")
    assert len(shared) < 400 and {r.text for r in cut.collect()} == {"firstaalast", "firstbblast"}


def test_near_duplicate_groups_against_all_pairs(spark):
    base = words(10, 300)
    texts = [None, "", " \n", base, base.upper(), base + " end", words(11, 300), words(11, 300), "one two", "one two"]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {r.doc_id: r.simhash & (1 << 64) - 1 for r in rows}
    labels = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    labels[a] = labels[b] = min(labels[a], labels[b])
    assert {r.doc_id: r.component_id for r in rows} == labels
    kept = near_duplicates.first_of_each_group(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(labels.values()))


def test_a_repeated_row_survives_once(spark):
    rows = corpus(spark, [(1, words(21, 200)), (1, words(21, 200)), (2, words(22, 200)), (1, words(23, 200))])
    rows = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    rows = corpus_pipeline.cut_repeated_passages(spark, rows, "")
    assert sorted((r.doc_id, r.text) for r in rows.collect()) == sorted([(1, words(21, 200)), (2, words(22, 200)), (1, words(23, 200))])


def test_fingerprints_estimate_shared_shingles(spark):
    base = words(12, 400).split()
    texts = [" ".join(base), " ".join(base[:300] + words(13, 100).split()), " ".join(base), None, "", "one"]
    rows = fingerprints.with_fingerprint(documents(spark, texts)).select("doc_id", "low_bits").collect()
    bits = {r.doc_id: r.low_bits for r in rows}
    assert bits[0] == bits[2] and bits[3] == bits[4] and all(len(b) == fingerprints.BINS for b in bits.values())
    equal = np.mean([a == b for a, b in zip(bits[0], bits[1])])
    assert abs(equal - 296 / 496) < 0.15


def test_every_document_gets_its_successor(spark):
    rows = fingerprints.with_next_text(documents(spark, [str(i) for i in range(1500)])).collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: str((i + 1) % 1500) for i in range(1500)} and len(rows) == 1500


def test_limits_of_id_ranges_are_worked_out_once(spark):
    """Otherwise each document costs as much as there are ranges."""
    plan = fingerprints.with_next_text(documents(spark, [str(i) for i in range(1500)]))._jdf.queryExecution()
    assert "split(" in plan.analyzed().toString() and "split(" not in plan.optimizedPlan().toString()


def test_successors_of_repeated_and_missing_ids(spark):
    texts = [(None, "b"), (None, "a"), (5, "y"), (5, "x"), (-7, None)]
    rows = fingerprints.with_next_text(corpus(spark, texts)).collect()
    assert {(r.doc_id, r.text): (r.next_id, r.next_text) for r in rows} == {
        (None, "a"): (None, "b"), (None, "b"): (-7, ""), (-7, ""): (5, "x"), (5, "x"): (5, "y"), (5, "y"): (None, "a"),
    }


def test_certain_personal_data_against_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    # Addresses and numbers are invented.
    texts = [
        None, "", "a@b.c_d@e.f x@y", "é 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "q" * 20_000, "1 " * 20_000,
        "🙂 4111 1111 1111 1111, +1 (456) 555-2186.", "4111 1111 1111 1112 +12",
    ]
    rows = personal_data.find_personal_data(documents(spark, texts)).select(
        "doc_id", personal_data.written(personal_data.F.col("certain")).alias("certain")
    )
    found = {r.doc_id: r.certain for r in rows.collect()}
    for i, text in enumerate(texts[:4]):
        spans = sorted(
            (m.start(), list(plain).index(kind), m.end())
            for kind, pattern in plain.items()
            for m in re.finditer(pattern, text or "")
            if kind == "email" or all(int(p) < 256 for p in m.group().split("."))
        )
        assert found[i] == ",".join(f"{list(plain)[k]}:{a}:{b}" for a, k, b in spans)
    assert found[4] == found[5] == found[7] == ""
    assert found[6] == "card:2:21,phone:23:40"


def test_redaction_replaces_spans(spark):
    row = personal_data.redact(documents(spark, ["write to some.one@mail.example now", None]))
    assert [r.text for r in row.orderBy("doc_id").collect()] == ["write to [email] now", None]


def test_a_single_credential_is_redacted(spark):
    rows = corpus(spark, [(1, "set password=hunter2hunter2 now"), (2, "nothing here")])  # the password is made up
    assert {r.text for r in personal_data.redact(rows).collect()} == {"set [other] now", "nothing here"}


def test_rows_with_one_id_or_none_keep_their_own_cuts(spark):
    shared = words(30, 100)
    texts = [(1, shared + words(31, 50)), (1, words(32, 200)), (None, shared + words(33, 50)), (None, words(34, 200)), (3, None)]
    found = repeats.without_repeats(corpus(spark, texts), ["doc_id"]).collect()
    assert sorted(len(r.kept_bytes) for r in found) == sorted(len(t or "") - len(shared) * (i in (0, 2)) for i, (_, t) in enumerate(texts))


def test_rare_credentials_are_found_among_ordinary_numbers(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "SAMPLE_PROPOSALS", 100)
    # Secrets and addresses are invented.
    secrets = [f"secret={words(i, 2).replace(' ', '+')}{i}" for i in range(60)]
    joined = "secret=AB+CD/12@host.example.com"
    texts = [" ".join(f"in {1000 + (i * j) % 900} we" for j in range(40)) for i in range(300)]
    texts += [f"set {secret} now" for secret in secrets] + [f"set {joined} now", "(write to me@host.example.com)."]
    rows = personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:300]] == texts[:300]
    assert {r.text for r in rows[300:361]} == {"set [other] now"}
    assert rows[361].text == "(write to [email])."


def test_numbers_in_groups_are_proposed_whole(spark):
    found = documents(spark, ["call (020) 7946 0958 or 12 now"]).select(personal_data.proposals(personal_data.F.col("text")))
    assert {p.value for p in found.first()[0]} == {"(020)", "7946", "0958", "12", "(020) 7946 0958"}


def test_documents_without_an_id_are_redacted(spark):
    rows = corpus(spark, [(None, "write to some.one@mail.example now"), (None, "nothing"), (1, None)])
    assert {r.text for r in personal_data.redact(rows).collect()} == {"write to [email] now", "nothing", None}


def test_languages_of_held_out_texts(spark):
    def text(letters, seed):
        chosen = random.Random(seed)
        syllables = ["".join(p) for p in zip(letters, letters[1:], letters[2:])]
        return " ".join("".join(chosen.choices(syllables, k=2)) for _ in range(60))

    rows = [(i, text(letters, i), lang, None, "x") for lang, letters in (("aa", "kalimoneru"), ("bb", "schtzwupfrg"))
            for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    dictionaries = language.learn_dictionaries(docs.where("doc_id < 20"))
    held = language.identify_languages(docs.where("doc_id >= 20"), dictionaries, ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held)
    nothing = language.identify_languages(documents(spark, [None, "", "12 !"]), dictionaries).collect()
    assert {r.lang_pred for r in nothing} == {"und"}
    assert language.learn_dictionaries(docs.limit(0)) == {}


def test_severity_of_held_out_texts(spark):
    # Nonsense words stand for insults.
    insults = ["blarg", "snork", "fnord", "grunk", "splud"]
    chosen = random.Random(1)
    rows = []
    for i in range(600):
        text = words(i, 30).split()
        if i % 4 == 0:
            text[3:3] = chosen.sample(insults, 1 + i // 4 % 5)
        rows.append((i, " ".join(text), None, None, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)], "doc_id bigint, toxic int")
    judged = toxicity.severity(docs.where("doc_id >= 500"), toxicity.learn(docs, labels)).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0) for r in judged)
    mild = [r.expected_severity for r in judged if r.doc_id % 20 == 0]
    severe = [r.expected_severity for r in judged if r.doc_id % 20 == 16]
    assert np.mean(severe) > np.mean(mild)
    nothing = toxicity.severity(docs.limit(1), toxicity.learn(docs, labels.limit(0))).first()
    assert nothing.expected_severity == 0 and not nothing.toxic


def test_base_quality_measures():
    assert quality.repeated_words("a b c d a b c".split()) == 6
    assert quality.repeated_words("a a a a".split()) == 4
    assert quality.repeated_words(["a", "b"]) == 0
    assert quality.repeated_lines("x\n\n \nx\ny\nx") == 2


def test_quality_keeps_prose_and_rejects_debris(spark):
    prose = [words(i, 200) for i in range(60)]
    debris = [" ".join(f"{w}%%%" for w in words(i, 200).split()) for i in range(5)]
    rows = quality.judge_documents(documents(spark, [*prose, *debris, None, ""]), quality.default_model()).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == set(range(60)) and len(rows) == 67


def test_a_small_language_is_not_judged_by_a_large_one(spark):
    common = "the house and of time people with water over there year great little school world again because".split()
    rows = [(i, " ".join(random.Random(i).choices(common, k=150)), "en", None, "x") for i in range(60)]
    rows += [(i, words(i, 200), "xx", None, "x") for i in range(60, 65)]
    judged = quality.judge_documents(spark.createDataFrame(rows, SCHEMA), quality.default_model()).collect()
    assert all(r.kept for r in judged if r.doc_id >= 60)


def test_documents_without_an_id_are_judged_and_merged_like_others(spark):
    prose = [(None, words(i, 200)) for i in range(3)]
    rows = corpus(spark, [*prose, prose[0], (7, prose[1][1]), (None, "too short"), (None, None)])
    good = corpus_pipeline.keep_good_text(spark, rows, "")
    assert sorted(r.text for r in good.collect()) == sorted([*(t for _, t in prose), prose[0][1], prose[1][1]])
    single = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert {(r.doc_id, r.text) for r in single.collect()} == {prose[0], (7, prose[1][1]), prose[2]}
    assert single.count() == 3


def test_each_kind_of_personal_data_has_its_own_count(spark, tmp_path):
    """Addresses and numbers are made up for the test."""
    texts = [(1, "a@b.example c@d.example 10.0.0.1"), (2, "call +1 (202) 555-0143"), (3, "4111 1111 1111 1111"), (4, None)]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).collect()
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows}
    assert counts == {1: (2, 1, 0, 0), 2: (0, 0, 0, 1), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: byte_pairs.encode_documents(docs, byte_pairs.default_ranks()),
        lambda docs: token_counts.count_tokens(docs, token_counts.default_model()),
        lambda docs: packing.pack_documents(docs, packing.default_tokenizer()),
        lambda docs: quality.judge_documents(docs, quality.default_model()),
        lambda docs: repeats.without_repeats(docs, ["doc_id"]),
        near_duplicates.near_duplicate_groups,
        personal_data.find_personal_data,
        fingerprints.with_next_text,
    ],
)
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


def test_verdicts_do_not_depend_on_how_medians_travel(spark, sf0001, monkeypatch):
    docs = read_documents(spark, sf0001)

    def verdicts():
        return sorted((r.doc_id, r.base_failed, r.kept) for r in quality.judge_documents(docs, quality.default_model()).collect())

    sent = verdicts()
    monkeypatch.setattr(quality, "FEW_BANDS", 0)
    assert len(sent) == docs.count() and verdicts() == sent
