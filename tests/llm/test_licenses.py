import random
import re

from cardsentry.llm.license_texts import PHRASES, TEXTS
from cardsentry.llm.licenses import Index, known_notices, phrase, scan_licenses, text_words
from tests.llm.helpers import ODD, documents, with_clashing_columns


def plain(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))


def test_base_places_equal_a_plain_search(spark):
    draw = random.Random(4)
    pool = ["CC", "by", "-", "All", "rights", "reserved.", "general", "public", "License", "é", "cc-by", "\n", "x", "mit", "4.0"]
    texts = [" ".join(draw.choices(pool, k=draw.randrange(40))) for _ in range(400)] + ODD
    rows = scan_licenses(with_clashing_columns(documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_notices_need_their_key_phrase(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "the license is under review",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "apache mit"]
    rows = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert rows == {0: "apache-2.0", 1: "mit", 2: "", 3: "gpl,gpl-3.0", 4: "cc-by,cc-by-nc", 5: ""}


def test_repeated_null_ids_and_an_empty_table(spark):
    docs = documents(spark, ["cc by", None], ids=[None, None])
    assert sorted(r.n_base for r in scan_licenses(docs).collect()) == [0, 1]
    assert scan_licenses(docs.limit(0)).count() == 0


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""


def test_usual_texts_headers_and_identifiers(spark):
    texts = {wording: label for label, wording, _ in TEXTS}
    filler = "some code of a made-up program " * 50
    cases = {GPL_HEADER: "gpl,gpl-3.0", "The MIT License (MIT)": "mit", "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
             "SPDX-License-Identifier: (MIT OR Apache-2.0)": "mit", "permission to use a copy of this software is granted": "",
             GPL_HEADER.replace("version 3", "version 4"): "gpl"}
    docs = documents(spark, [f"{filler}{t}\n{filler}" for t in [*texts, *cases]])
    labels = [r.labels for r in scan_licenses(docs).sort("doc_id").collect()]
    assert all(label in found.split(",") for label, found in zip(texts.values(), labels))
    assert labels[len(texts):] == list(cases.values())


def test_phrases_equal_a_plain_search():
    draw = random.Random(6)
    notices = [n for n in known_notices() if not n.slack]
    pool = sorted({w for n in notices for w in n.words})
    index = Index(notices, {w: draw.random() for w in pool})
    for _ in range(300):
        words = [w for _ in range(12) for w in (draw.choice(notices).words if draw.random() < 0.5 else draw.choices(pool, k=2))]
        plain = {(n, i) for n in notices for i in range(len(words)) if tuple(words[i:i + len(n.words)]) == n.words}
        assert {(n, at) for n, at, _ in index.places(words)} == plain


def test_texts_with_changed_names_and_dropped_words():
    index = Index(known_notices(), {w: 1.0 + len(w) for n in known_notices() for w in n.words})
    mit = next(t for label, t, _ in TEXTS if label == "mit")
    changed = mit.replace('(the "Software")', "(Example Tool, made by several people)").replace("publish, ", "")
    found = [(n.label, share) for n, _, share in index.places(text_words(changed.encode()) * 2)]
    assert [label for label, _ in found] == ["mit", "mit"] and all(share > 0.9 for _, share in found)
    assert phrase("x", "a b").slack == 0
