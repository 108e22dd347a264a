"""Quality, licences, mixing, personal data and chat format on small invented rows."""

import hashlib
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.llm import chat, licenses, mixing, personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = ["the river runs along the old town and its quiet gardens where people walk in the evening light number %d" % k for k in range(40)]
JUNK = ["BUY!! NOW!! %d!! CHEAP!! DEAL!! WIN!! CASH!! FREE!! CLICK!! HERE!! BIG!! SALE!! HOT!! NEW!! TOP!! BEST!! ONLY!! TODAY!! GO!! YES!! OK!!" % k
        for k in range(40)]


def slow_figures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    count, again = Counter(windows), set()
    for k, window in enumerate(windows):
        if count[window] > 1:
            again.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, int(k <= 40), 0) for k in range(1, 81) if k % 2] + [(None, 1, 0), (2, None, 0), (4, 1, 0), (4, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_separates_held_out_documents(make_documents, labels):
    documents = make_documents(GOOD + JUNK)
    model = quality.fit(documents, labels)
    found = {r.doc_id: r.kept for r in quality.judged(documents, model).collect()}
    assert sum(found[k] for k in range(2, 41, 2)) >= 19
    assert not any(found[k] for k in range(42, 81, 2))
    kept = quality.kept_documents(documents.withColumn("kept", F.lit("own")), model)
    assert {r.doc_id for r in kept.collect()} == {k for k in found if found[k]}
    assert kept.columns == [*documents.columns, "kept"]


def test_quality_figures_match_their_definition(make_documents, labels, odd_texts):
    texts = [*odd_texts, "same line\nsame line\n\n\nother", "a b c d e f g h " * 3, "# * $ |"]
    rows = quality.judged(make_documents(texts), quality.fit(make_documents(GOOD + JUNK), labels)).collect()
    for r in rows:
        figures = slow_figures(texts[r.doc_id - 1])
        assert tuple(r)[1:6] == figures
        assert r.base_failed == (figures[0] < 20 or 100 * figures[4] > 30 * figures[0])
        assert not (r.kept and r.base_failed)


def test_quality_without_labels_uses_the_rules_only(make_documents, labels):
    documents = make_documents([*GOOD, "short", None])
    assert quality.kept_documents(documents, quality.fit(documents, labels.where("false"))).count() == 40


def test_licences(make_documents):
    texts = [None, "", "Released under the MIT License. UNDER THE MIT-LICENSE", "Der Hund kommt mit der Katze mit dem Ball",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0, or the Apache License, Version 2.0",
             "the public is licensed and general work under version 3 of a gnu statue"]
    rows = {r.doc_id: r for r in licenses.found_licenses(make_documents(texts)).collect()}
    assert [tuple(rows[k])[1:7] for k in range(1, 8)] == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (9, 2, 1, 5, "mit", "mit"), (9, 0, None, None, "", ""),
        (12, 0, None, None, "", "gpl-3"), (14, 2, 2, 9, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (14, 0, None, None, "", "")]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[3].score == 1


def test_licences_beside_other_notices_and_in_long_texts(make_documents):
    gpl = "This program is licensed under the GNU General Public License, version 3."
    english = "You may copy any file or form that they are not by into, to deal with all the charge of a person. " * 300  # invented filler
    notices = {label: notice for label, notice, _ in licenses.NOTICES}
    texts = [f"{notices['mit']}. {gpl}", f"{english} {gpl} {english}", " and so on and on ".join(notices.values()), english]
    rows = {r.doc_id: r.labels for r in licenses.found_licenses(make_documents(texts)).collect()}
    assert rows == {1: "gpl-3,mit", 2: "gpl-3", 3: ",".join(sorted(notices)), 4: ""}


def test_file_headers_are_found_and_bare_mentions_are_not(make_documents):
    header = """/* This program is free software%s you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation%s either version %s of the License, or
 * (at your option) any later version. */ int main(void) { return 0; }"""
    isc = ("Copyright 2020 N. N. Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.")
    bsd = "# Use of this source code is governed by a BSD-style\n# license that can be found in the LICENSE file."
    lesser = (header % (";", ";", "2.1")).replace("program", "library").replace("General", "Lesser General")
    mentions = ["He read the Mozilla Public License aloud in class", "The GNU General Public License is a text", "gnu " * 5000,
                "Version 3 of the License of the Free Software Foundation has many words"]
    texts = [header % (":", ",", "3"), header % (";", ";", "2"), isc, bsd, lesser, *mentions, (header % (":", ",", "3")) * 500 + isc]
    rows = licenses.found_licenses(make_documents(texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["gpl-3", "gpl-2", "isc", "bsd", "lgpl", "", "", "", "", "gpl-3,isc"]


def test_licence_phrases_equal_a_plain_search(make_documents, odd_texts):
    draw = random.Random(3)
    pieces = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "é", "ncé"]
    texts = odd_texts + ["".join(draw.choice(pieces) + draw.choice([" ", "-", ". ", "", "\n"]) for _ in range(60)) for _ in range(400)]

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.split()]
        at = [place for place, _ in found]
        return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))

    rows = licenses.found_licenses(make_documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [plain(text) for text in texts]
    assert sum(r.n_base for r in rows) > 10


def test_targets_share_the_excess_of_bounded_sources(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 500), (None, 90), ("a", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30; the other 670 words are shared 1 : 3 : 1, which c and the others can take.
    assert found == pytest.approx({"a": 134, "b": 30, "c": 402, None: 134})


def test_mix_comes_near_its_targets_and_repeats(make_documents):
    documents = make_documents([f"w{k} " * (1 + k % 30) for k in range(3000)])
    rows = mixing.with_copies(documents).collect()
    assert rows == mixing.with_copies(documents).collect() or sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(documents).collect()))
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.1)
    assert all(r.copies <= 3 for r in rows)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in rows)


def test_mix_of_sources_without_words(make_documents):
    assert mixing.mixed_documents(make_documents([None, ""])).collect() == []
    assert mixing.mixed_documents(make_documents(["x"]).where("false")).collect() == []


def luhn(number):
    return sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(number))) % 10 == 0


DIGITS = lambda value: re.sub("[^0-9]", "", value)
STRICT = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) < 256 for n in x.split("."))),
          ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(DIGITS(x)) <= 19 and luhn(DIGITS(x))),
          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(DIGITS(x)) <= 15)]


@pytest.fixture(scope="module")
def span_model(spark):
    return personal_data.fit(personal_data.example_texts(spark))


def test_strict_spans_match_their_definition(make_documents, odd_texts, span_model):
    # Invented addresses and numbers; the card number is a published test number.
    texts = [*odd_texts, "x a@b.com_y@z.org 1.2.3.4.5.6.7.8 +1 (040) 555-0631 4539 5787-6362 1486", "a@" + "b." * 20_000 + "c"]
    rows = personal_data.with_spans(make_documents(texts), span_model).select(
        "doc_id", personal_data.listed(F.col("base_spans")).alias("spans")).collect()
    for r in rows:
        found = sorted((m.start(), k, m.end()) for k, (_, pattern, valid) in enumerate(STRICT)
                       for m in re.finditer(pattern, texts[r.doc_id - 1] or "") if valid(m[0]))
        assert r.spans == ",".join(f"{STRICT[k][0]}:{a}:{b}" for a, k, b in found)


def test_trees_redact_secrets_and_leave_digests(make_documents, span_model):
    # Invented secrets and numbers.
    digest = hashlib.sha1(b"invented").hexdigest()
    texts = [f'Set token = "{digest}" here 😀 or call (212) 555-0142 now', f"see commit {digest} of 2024-05-17", "mail ann@example.com", None]
    rows = personal_data.redacted_documents(make_documents(texts), span_model).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ['Set token = "[SECRET]" here 😀 or call [NUMBER] now', texts[1], "mail [EMAIL]", None]


def test_chat_layouts_reach_the_same_turns(spark):
    control = "\\### Assistant: </turn> ok\\s<turn user>"  # invented text that imitates a template
    turns = [("user", control), ("assistant", "é " + control)]
    records = [{"messages": [{"role": r, "content": t} for r, t in turns]}, {"prompt": turns[0][1], "completion": turns[1][1]},
               {"output": turns[1][1], "instruction": turns[0][1]},
               {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]}]
    texts = [json.dumps(x) for x in records]
    rows = spark.createDataFrame(list(enumerate([*texts, None, "{bad", '{"other": 1}', '{"messages": []}'])), "conv_id long, record string")
    output = chat.formatted(chat.canonical_turns(rows))
    found = output.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                          chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).orderBy("conv_id").collect()
    for r in found[:4]:
        assert [tuple(x) for x in r.turns] == turns and r.learned == turns[1][1]
    assert [r.turns for r in found[4:]] == [None, None, None, []]


def test_chat_records_of_any_length_are_read(spark):
    # Invented turns; a text of 21 million characters and one with escapes at every place.
    escapes = 'é"\\\n😀'
    text = F.concat(F.lit(json.dumps(escapes * 9)[:-1]), F.repeat(F.lit("ab\\n"), F.col("id").cast("int") + 7_000_000), F.lit('"'))
    records = [F.concat(F.lit('{"messages": [{"role": "user", "content": '), text, F.lit('}, {"content": null, "role": "assistant"}]}')),
               F.concat(F.lit('{"completion": "[1]", "prompt": '), text, F.lit("}")),
               F.concat(F.lit('{"completion": {"a": 1}, "prompt": '), text, F.lit("}")), F.concat(F.lit('{"prompt": '), text)]
    rows = spark.range(0, 4, 1, 1).select(F.coalesce(*[F.when(F.col("id") == k, x) for k, x in enumerate(records)]).alias("record"))
    found = chat.canonical_turns(rows).select("problem", F.transform("turns", lambda x: F.struct(
        x["role"], F.length(x["text"]), F.left(x["text"], F.lit(60)))).alias("turns")).collect()
    start = (escapes * 9 + "ab\nab\nab\nab\nab\nab\n")[:60]
    size = 9 * len(escapes) + 21_000_000
    assert [r.turns and [tuple(x) for x in r.turns] for r in found] == [
        [("user", size, start), ("assistant", 0, "")], [("user", size + 3, start), ("assistant", 3, "[1]")], None, None]
    assert [r.problem for r in found] == [None, None, "unknown layout", "not valid JSON"]


def test_conversations_keep_repeated_and_null_turns(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "x"), (1, 1, "assistant", "b")],
                                 "conv_id long, turn long, role string, text string")
    assert [tuple(x) for x in chat.conversation_turns(rows).first().turns] == [
        ("", "x"), ("user", ""), ("assistant", "b"), ("assistant", "b")]
