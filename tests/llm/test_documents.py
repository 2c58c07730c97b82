import random
from collections import defaultdict

import pytest

from barrelhouse.llm import licenses, mixture, quality
from barrelhouse.llm.storage import read_table
from tests.llm.brute import words


def test_targets_share_what_small_sources_cannot_give():
    assert mixture.balanced_targets([10, 1, 100], [3, 1, 2], 1.5, 2) == [20, 2, 144.5]
    assert mixture.balanced_targets([0, 0], [3, 1], 1.5, 2) == [0, 0]
    assert mixture.balanced_targets([], [], 1.5, 2) == []


@pytest.fixture
def corpus(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 5, 40, 900])), rng.choice(["a", "b", "b", "b", "é", None]), "clash")
            for i in range(300)]
    rows += [(7, "same row", "b", "clash")] * 3 + [(None, "no id", "a", "clash"), (400, None, "a", "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")


@pytest.mark.parametrize("block", [1, 50])
def test_sources_meet_their_targets(corpus, block):
    taken = mixture.words_taken(mixture.mix_sources(corpus, block_words=block)).collect()
    assert len(taken) == corpus.count()
    sources = defaultdict(list)
    for row in taken:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sources[row["source_size"], row["target"]].append(row)
    assert len(sources) == 4
    for (size, target), rows in sources.items():
        assert sum(r["size"] for r in rows) == size and abs(sum(r["taken"] for r in rows) - target) <= 3 * block
    again = mixture.words_taken(mixture.mix_sources(corpus, block_words=block)).collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))


def test_slots_are_not_sent_to_every_executor(corpus, capsys):
    """The schedule grows with the corpus, so joining it must not pass it whole through one machine."""
    mixture.mix_sources(corpus).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [source_no" in line and "rank" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_another_schedule_gives_another_mix(corpus):
    mixes = [mixture.words_taken(mixture.mix_sources(corpus, block_words=50, step=step)).collect() for step in (mixture.GOLDEN, 0.4142135623730950)]
    assert sorted(map(str, mixes[0])) != sorted(map(str, mixes[1]))
    for mix in mixes:
        assert abs(sum(r["taken"] for r in mix) - 1.5 * sum(r["size"] for r in mix)) <= 200


def test_slots_are_spread_evenly(corpus):
    mix = mixture.mix_sources(corpus, block_words=50).where("slot is not null")
    slots = sorted({(r["slot"], r["source_no"]) for r in mix.collect()})
    assert len({slot for slot, _ in slots}) == len(slots)
    whole, half = (sum(source == 1 for _, source in part) / len(part) for part in (slots, slots[:len(slots) // 2]))
    assert abs(whole - half) < 0.03


def test_mixed_documents_are_whole_and_near_their_targets(corpus):
    mixed = mixture.mixed_documents(corpus)
    assert mixed.schema == corpus.schema
    rows, given = mixed.collect(), {tuple(r) for r in corpus.collect()}
    assert {tuple(r) for r in rows} <= given
    got, names = defaultdict(int), sorted({r[2] for r in given}, key=lambda s: (s is None, s))
    for row in rows:
        got[row["source"]] += len(words(row["text"]))
    targets = {r["source_no"]: r["target"] for r in mixture.mix_sources(corpus).select("source_no", "target").distinct().collect()}
    assert all(abs(got[name] - targets[i]) <= 451 for i, name in enumerate(names))
    assert mixture.mixed_documents(corpus.limit(0)).collect() == []


def test_mixed_documents_follow_the_schedule(spark):
    docs = spark.createDataFrame([(i, "word " * 16_384, "ab"[i % 2]) for i in range(40)], "doc_id bigint, text string, source string")
    mix = mixture.mix_sources(docs, block_words=16_384).where("slot is not null").orderBy("slot").collect()
    assert [r["doc_id"] for r in mixture.mixed_documents(docs, 16_384).collect()] == [r["doc_id"] for r in mix]


def test_template_groups_and_variables():
    automaton = licenses.compile_template("a [b [c]] d {2} e")
    for text, end in (("a d e", 3), ("a b d x e", 5), ("a b c d x y e z", 7), ("a c d e", -1), ("a d x y z e", -1), ("a", -1)):
        assert automaton.longest(text.encode().split(), 0) == end
    with pytest.raises(ValueError):
        licenses.compile_template("a [b")


#: Notices as they are usually written, one or more for each template in order.
NOTICES = {
    "mit-notice": [["This project is licensed under the MIT License.", "Released under the terms of the MIT license"],
                   ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    'associated documentation files (the "Software"), to deal in the Software without restriction']],
    "apache-2.0": [['Licensed under the Apache License, Version 2.0 (the "License");']],
    "gpl-2.0": [["Licensed under the GNU General Public License, version 2"],
                ["This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
                 "General Public License as published by\n * the Free Software Foundation; either version 2 of the License",
                 "redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                 "Free Software Foundation; version 2 of the License."]],
    "gpl-3.0": [["Licensed under the terms of the GNU General Public License version 3"],
                ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                 "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]],
    "bsd": [["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met:"]],
    "cc-by": [["This text is licensed under CC BY 4.0."],
              ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
               "licensed under the Creative Commons Attribution 3.0 Unported License",
               "licensed under a Creative Commons Attribution License"]],
    "cc-by-nc": [["Licensed under CC BY-NC 4.0"],
                 ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]],
    "cc-by-sa": [["Text is available under CC BY-SA 4.0", "licensed under CC BY-SA"],
                 ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]],
    "lgpl": [["Licensed under the terms of the GNU Lesser General Public License"],
             ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
              "by the Free Software Foundation"]],
    "agpl": [["Licensed under the GNU Affero General Public License v3"],
             ["redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
              "Free Software Foundation"]],
    "mpl-2.0": [["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
                ["Licensed under the Mozilla Public License 2.0", "licensed under the Mozilla Public License, version 2.0"]],
    "all-rights-reserved": [["All rights reserved.", "Copyright (c) 2020 A Company Ltd. All rights reserved.",
                             "© 2020 A Company. All Rights Reserved"]],
}


def test_every_template_matches_its_usual_notice():
    assert NOTICES.keys() == licenses.TEMPLATES.keys()
    for label, templates in licenses.TEMPLATES.items():
        for template, notices in zip(templates, NOTICES[label], strict=True):
            scanner = licenses.LicenseScanner({}, {label: [template]})
            assert [scanner.scan(notice)[5] for notice in notices] == [label] * len(notices)
    every = licenses.LicenseScanner({}, licenses.TEMPLATES)
    for label, groups in NOTICES.items():
        assert {every.scan(notice)[5] for notices in groups for notice in notices} == {label}


def test_licenses_of_a_table(spark):
    rows = [(1, "With the MIT-License; mit\nlicense. Apache License!"), (2, None), (None, "permit license"),
            (3, "This work is licensed under the GNU General Public License, version 3."),
            (4, "word " * 70_000 + "MIT License"), (5, "Émit license mit  license")]
    found = {r["doc_id"]: tuple(r)[1:] for r in licenses.find_licenses(
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, labels int")).collect()}
    assert found[1] == (8, 3, 2, 6, "apache,mit", "apache,mit", 0.75)
    assert found[2] == (0, 0, None, None, "", "", 0.0) and found[None] == (2, 0, None, None, "", "", 0.0)
    assert found[3][:6] == (12, 1, 7, 7, "gpl", "gpl,gpl-3.0")
    assert found[4][:5] == (70_002, 1, 70_000, 70_000, "mit")
    assert found[5][:4] == (4, 1, 2, 2)
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_held_out_documents_are_classified(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id") \
        .where("held_out and quality is not null").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.93
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_scores_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, "text", 2), (None, None, 2), (2, "", 2)], "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, None), (5, 0)], "doc_id bigint, quality int")
    assert quality.fit_quality_model(docs, labels.limit(0)) == 0.5
    assert quality.fit_quality_model(docs, labels) == 1.0
    assert [r["score"] for r in quality.score_quality(docs, 0.5).collect()] == [0.5] * 3
    many = spark.createDataFrame([(i, "good plain words " * 9 if i % 2 else "$$$ !!! ### " * 9) for i in range(200)],
                                 "doc_id bigint, text string")
    model = quality.fit_quality_model(many, many.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    assert isinstance(model, quality.QualityModel)
    assert {r["doc_id"] % 2 for r in quality.good_documents(many, model).collect()} == {1}
    assert len(quality.score_quality(docs, model).collect()) == 3
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_places_in_a_text_full_of_phrases():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    n_words, n_base, first, last, base, _, score = scanner.scan("so MIT License. " * 200_000)
    assert (n_words, n_base, first, last, base, round(score, 3)) == (600_000, 200_000, 1, 599_998, "mit", 0.667)
