"""Corpus operators against brute force, round trips and the tokenizer library, on rows made up here."""

import hashlib
import io
import random
import tempfile
import zlib

import numpy as np
import pytest
import regex
from commodex.llm import (bpe, decontamination, language_model, legacy_archives, licences, near_duplicates, neighbours,
                          quality, toxicity)
from commodex.llm.shared_files import write_file
from commodex.llm.token_files import WaveletMatrix, read_token_files, write_token_files
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, score string"  # ``score`` clashes with a column that operators add
ODD = ["", None, " \n ", "a", "É" * 3000, "x <|endoftext|> y", "a \n\n b  c", "日本語 I'll 12!!"]


def words(seed, count, vocabulary=4_000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    texts = [*ODD, "a"]
    for group in range(6):
        base = words(group, 120)
        texts += [" ".join(base)] * 2
        for copy in range(12):
            changed = list(base)
            for place in random.Random(copy).sample(range(120), copy % 6):
                changed[place] = f"new{copy}"
            texts.append(" ".join(changed))
    sets = [set(near_duplicates.shingles_of((t or "").encode())[0].tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] | sets[b])
            if (texts[a] or "") == (texts[b] or "") or both and len(sets[a] & sets[b]) / both >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    repeated = frame(spark, texts).union(frame(spark, texts))
    kept = near_duplicates.deduplicate(repeated).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_near_copies_among_pages_of_one_template_are_found(spark):
    # Pages are alike to 0.79, each and its copy to 0.82.
    template, texts = words(1, 1_000), []
    for page in range(40):
        own = [f"p{page}x{i}" for i in range(132)]
        texts += [" ".join(template + own), " ".join(template + own[:24] + [f"c{page}x{i}" for i in range(108)])]
    found = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(80)}


def test_deduplicate_keeps_different_texts_with_null_or_equal_ids(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "another text"), (7, "a third text"), (7, "a fourth text"), (8, "a third text")]
    kept = near_duplicates.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "another text"), (0, "one text"), (7, "a fourth text"), (7, "a third text")]


def test_signature_agreement_estimates_weighted_similarity():
    values = near_duplicates.scramble(np.arange(1, 301, dtype=np.uint64))
    a = near_duplicates.signature(values[:200], np.ones(200), 4_000)
    b = near_duplicates.signature(values[100:], np.ones(200), 4_000)
    assert abs((a == b).mean() - 1 / 3) < 0.04
    # One element that holds half of the weight is in half of the registers.
    heavy = near_duplicates.signature(values[:101], np.array([100.0] + [1.0] * 100), 4_000)
    assert abs((heavy == values[0]).mean() - 0.5) < 0.04


def test_copies_that_repeat_a_line_differently_share_a_band():
    for seed in range(20):
        text, line = " ".join(words(seed, 200)), " " + " ".join(words(seed + 100, 10))
        once, often = (set(near_duplicates.band_keys((text + line * n).encode())) for n in (2, 50))
        assert once & often


def test_benchmark_hits_equal_brute_force(spark):
    draw = random.Random(1)
    items = [(i, " ".join(f"W{draw.randrange(4)}" for _ in range(draw.choice([0, 3, 9, 10, 14])))) for i in range(12)]
    texts = ODD + [" ".join(f"w{draw.randrange(4)}" for _ in range(300)) for _ in range(15)]
    expected = {}
    for doc_id, text in enumerate(texts):
        document, hit, owners = decontamination.words_of((text or "").encode()), set(), set()
        for item_id, item in items:
            own = decontamination.words_of(item.encode())
            size = min(10, len(own))
            windows = [own[k:k + size] for k in range(len(own) - size + 1)] if own else []
            for k in range(len(document)):
                if document[k:k + size] in windows:
                    hit |= set(range(k, k + size))
                    owners.add(str(item_id))
        expected[doc_id] = (len(document), sorted(hit), sorted(owners))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(frame(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in found} == expected
    none = decontamination.benchmark_hits(frame(spark, texts), table.limit(0))
    assert none.where(F.size("hit_words") > 0).count() == 0


def test_decontamination_cuts_passages_and_keeps_clean_texts(spark):
    passage = " ".join(words(9, 12))
    texts = ["Before, " + passage + ". After this there are more than enough other words to keep it here.", passage, "clean  text", None]
    items = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontamination.decontaminate(frame(spark, texts), items).collect()}
    assert kept == {0: "Before, . After this there are more than enough other words to keep it here.", 2: "clean  text", 3: None}


def test_bpe_and_token_files_equal_the_library(spark):
    content = bpe.read_tokenizer()
    library, texts = Tokenizer.from_str(content), ODD + [" ".join(words(s, 50)) for s in range(5)]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = frame(spark, texts)
    decoded = bpe.decode_ids(bpe.encode_texts(docs, content), content).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in decoded} == {
        i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(expected)}
    read = read_token_files(write_token_files(docs, content, tempfile.mkdtemp(prefix="run-", dir="/tmp"))).orderBy("doc_id").collect()
    assert [r.n_tokens for r in read] == [len(ids) + 1 for ids in expected]
    assert [r.start for r in read] == [sum(len(ids) + 1 for ids in expected[:i]) for i in range(len(texts))]
    assert [r.ids_crc32 for r in read] == [zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for ids in expected]


def test_bpe_words_follow_the_split_pattern():
    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    draw, special = random.Random(2), "<|end|>"
    encoder = bpe.Encoder(lambda encoded: [b"(%s)" % word for word in encoded], {special: 7})
    signs = [*"    \n\t", *"'" * 3, *"strevlmdSé日1٣!😀\u3000\x85", special]
    for _ in range(500):
        texts = ["".join(draw.choices(signs, k=draw.choice([0, 1, 2, 3, 30]))) for _ in range(draw.randrange(8))]
        expected = [np.int32(7).tobytes().join("".join(f"({word})" for word in pattern.findall(part)).encode()
                                               for part in text.split(special)) for text in texts]
        assert encoder.encode(texts) == expected


def test_bpe_looks_at_a_repeated_word_once():
    asked = []
    encoder = bpe.Encoder(lambda encoded: asked.extend(encoded) or encoded, {})
    # Blanks at the end of a line, and different marks after a word, make no new words of it.
    assert encoder.encode(["one two \none two, two.", "two! one"]) == [b"one two \none two, two.", b"two! one"]
    encoder.encode(["one two"])
    assert sorted(asked) == sorted({b"one", b" two", b" ", b"\n", b",", b".", b"two", b"!", b" one"})


@pytest.mark.parametrize("size", [0, 1, 700])
def test_wavelet_matrix_access_count_and_find(size):
    ids = np.random.default_rng(size).choice([0, 1, 7, 50_000], size).astype(np.int32)
    matrix = WaveletMatrix.read(io.BytesIO(WaveletMatrix.of(ids).to_bytes()))
    assert matrix.ids().tolist() == ids.tolist() == [matrix[i] for i in range(size)]
    for value in (0, 7, 50_000, 3, 1 << 20):
        places = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(places)
        assert [matrix.find(value, n) for n in range(len(places) + 1)] == places + [-1]


def test_archives_convert_with_revisits(spark):
    folder, page, other = tempfile.mkdtemp(prefix="run-", dir="/tmp"), b"p" * 1_000, b"q" * 999
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://t 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about + b"\n"
    for number, payload in enumerate([page, page, other, other, b""]):
        body = b"HTTP/1.1 200 OK\r\nN: %d\r\n\r\n" % number + payload
        arc += b"http://a/b c 192.0.2.1 20200102030405 text/html %d\n" % len(body) + body + b"\n"
    paths = spark.createDataFrame([(write_file(folder, "a.arc", arc),)], "path string")
    warcs = legacy_archives.convert(paths, folder, F.regexp_extract("http_headers", r"N: (\d+)", 1).cast("int"))
    records = legacy_archives.with_originals(legacy_archives.read_warc(warcs)).collect()
    found = sorted((r.http_headers[-1], r.record_type, r.payload_bytes, r.payload_digest) for r in records)
    assert found == [(str(n), "revisit" if n == 0 else "response", len(p), hashlib.sha1(p).hexdigest())
                     for n, p in enumerate([page, page, other, other, b""])]
    assert {r.url for r in records} == {"http://a/b c"}


def test_nearest_vectors_reach_the_brute_force_recall(spark):
    x = np.random.default_rng(3).standard_normal((600, 16))
    x[10:20] = x[0]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit, hits = neighbours.unit(x), 0
    for query in range(0, 600, 50):
        cosines = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort((np.arange(600), -cosines)) if i != query][:5]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        hits += len(set(best) & set(own))
        assert len(own) == 5 and (query or own == [10, 11, 12, 13, 14])
    assert hits >= 0.9 * 60
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_across_many_cells(spark):
    """Clusters over many small cells and leaves, a crowd in one of them, and more queries than a block takes."""
    draw = np.random.default_rng(5)
    x = draw.standard_normal((60, 24))[draw.integers(0, 60, 3_000)] + 0.3 * draw.standard_normal((3_000, 24))
    x[:1_000] = x[0] + 0.05 * draw.standard_normal((1_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, cell_vectors=150, leaf_vectors=20, query_block=30).toPandas()
    unit = neighbours.unit(x)
    cosines = unit[::10] @ unit.T
    cosines[np.arange(300), np.arange(0, 3_000, 10)] = -2
    fifth = np.sort(cosines, axis=1)[:, -5]
    assert len(found) == 1_500 and not found.duplicated(["query_id", "vec_id"]).any()
    assert np.allclose(found["score"], cosines[found["query_id"] // 10, found["vec_id"]], atol=1e-12)
    assert (found["score"] >= fifth[found["query_id"] // 10] - 1e-12).mean() >= 0.9


def test_language_model_counts_and_learns(spark):
    texts = ODD + [" ".join(words(s, 80, 60)) for s in range(60)]
    rows = language_model.score_documents(frame(spark, texts), F.col("doc_id") % 5 != 1).collect()
    training = [w for i, t in enumerate(texts) if i % 5 != 1 for w in language_model.tokens_of((t or "").encode())]
    for r in rows:
        own = language_model.tokens_of((texts[r.doc_id] or "").encode())
        base = sum(np.log10((training.count(w) + 0.5) / (len(training) + 0.5 * (len(set(training)) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in training for w in own), len(training))
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_learns_from_every_document(spark):
    texts = [" ".join(f"d{i}x{k}" for k in range(5)) for i in range(30)]
    counts = {w.encode(): 1 for t in texts for w in t.split()}
    weights = language_model.train_classes(frame(spark, texts), {}, counts, 14)
    for text in texts:
        after_words = language_model.Reader({}, counts, 14).read([text.encode()])[4][1:, 0]
        assert weights[after_words].any(axis=1).all()


def test_language_model_tells_words_of_one_class_apart_by_their_history(spark):
    # Both last words end alike and are equally frequent; only the word before tells which follows.
    pairs = ["sun shining", "moon glowing"]
    texts = [" ".join(random.Random(i).choices(pairs, k=2_000)) for i in range(60)] + [pairs[0], "sun glowing", pairs[1], "moon shining"]
    rows = language_model.score_documents(frame(spark, texts), F.col("doc_id") < 60).where("doc_id >= 60")
    right, wrong, other_right, other_wrong = (r.score for r in rows.orderBy("doc_id").collect())
    assert right > wrong + 0.3 and other_right > other_wrong + 0.3


def test_language_model_bins_hold_the_smoothed_counts_of_their_words(spark):
    counts = {w.encode(): n + 1 for n, w in enumerate(["sing", "ring", "sad", "mad", "x", "odd"])} | {language_model.END: 9}
    reader = language_model.Reader({b"ng": 2, b"ad": 3}, dict(list(counts.items())[:3]), 10)
    _, _, _, classes, _, _, bins, _ = reader.read([b" ".join(list(counts)[:-1])])
    expected = np.full((language_model.CLASSES, language_model.CLASSES), 0.5)
    np.add.at(expected, (classes, bins), np.array(list(counts.values())) + 0.5)
    vocabulary = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    assert (language_model.bin_masses(vocabulary, reader) == expected).all()
    assert classes.tolist() == [2, 2, 3, 3, 1, 1, 0] and bins[0] != bins[1]


def test_language_model_grows_with_the_vocabulary():
    sizes = [language_model.bucket_bits(n) for n in (0, 10 ** 4, 10 ** 6, 10 ** 8)]
    assert sizes == [10, 10, 13, 17]


def test_classifiers_separate_held_out_documents(spark):
    # Made up for the test: toxic texts hold words that begin with "zorg", poor ones are in capitals.
    texts, labels = [], []
    for i in range(400):
        own = words(i, 60)
        if i % 5 == 0:
            own[::9] = [f"zorg{i % 7}{k}" for k in range(len(own[::9]))]
        text = " ".join(own)
        texts.append(text.upper() if i % 7 == 0 else text)
        labels.append((i, int(i % 7 != 0), int(i % 5 == 0)))
    docs, known = frame(spark, texts + ODD), spark.createDataFrame(labels + [(None, None, None)], "doc_id long, quality int, toxic int")
    learnable = F.col("doc_id") % 4 != 2
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known, learnable)).collect()
    good = quality.score_quality(docs, quality.train_quality(docs, known, learnable)).collect()
    held_out = [r for r in range(400) if r % 4 == 2]
    by_id = [{r.doc_id: r.score >= 0.3 for r in rows} for rows in (toxic, good)]
    assert np.mean([by_id[0][i] == (i % 5 == 0) for i in held_out]) > 0.95
    assert np.mean([by_id[1][i] == (i % 7 != 0) for i in held_out]) > 0.95
    assert not by_id[0][400] and not by_id[0][401]  # empty and null texts


def test_toxicity_does_not_fall_with_length():
    # Made up for the test: every tenth word of both texts is an insult, out of two that exist.
    def values(length):
        running, features, occurrences = toxicity.document_features(
            " ".join(f"zorg{i // 10 % 2}" if i % 10 == 0 else f"w{i}" for i in range(length)).encode())
        found = dict(zip(features, occurrences))
        return [toxicity.strength(found[f], running) for f in toxicity.features_of(b"zorg1")]

    assert values(1_000) == pytest.approx(values(50_000))


def test_licences_follow_ordered_rules(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, and so on.\n\nThe above "
           "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
           "Software.\n\nThe software is provided \"as is\", without warranty of any kind, express or implied.")
    texts = [mit, "Text.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.", "a licence to print", *ODD]
    found = {r.doc_id: r.licences for r in licences.scan_licences(frame(spark, texts)).collect()}
    assert found == {i: [] for i in range(2, len(texts))} | {0: ["MIT"], 1: ["Apache-2.0", "proprietary"]}


LICENCE_SENTENCES = {
    "all-rights-reserved": "All rights reserved",
    "copyright": "Copyright (c) 2020 Someone",
    "isc-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    "isc-named": "Available under the ISC license",
    "epl-{v}": "This program is made available under the terms of the Eclipse Public License v. 2.0",
    "boost-{v}": "Distributed under the Boost Software License, Version 1.0",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                   "and accompanying documentation covered by this license (the \"Software\") to use it",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                  "to alter it and redistribute it freely, subject to the following restrictions",
    "zlib-named": "Released under the zlib license",
    "cc0": "To the extent possible under law this is dedicated under CC0 1.0",
    "gpl-{v}-named": "Covered by version 2 of the GNU General Public License",
    "lgpl-{v}-named": "Covered by version 2.1 of the GNU Lesser General Public License",
    "agpl-{v}-named": "Covered by version 3 of the GNU Affero General Public License",
    "lgpl-or-later-{v}": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                         "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
                         "later version",
    "agpl-or-later-{v}": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                         "either version 3 of the License, or (at your option) any later version",
    "mit-named": "Released under the MIT licence",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, and so on",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "software-as-is": "The software is provided \"as is\", without warranty of any kind, express or implied",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                          "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorsement": "Neither the name of the holder may be used to endorse or promote products derived from this software at all",
    "bsd-as-is": "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties are disclaimed",
    "bsd-named-{v}": "Distributed under the BSD 3-Clause License",
    "apache-named-{v}": "Licensed under the Apache License, Version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-named-{v}": "Available under the GNU General Public License v3",
    "lgpl-named-{v}": "Available under the GNU Lesser General Public License version 2.1",
    "agpl-named-{v}": "Available under the GNU Affero General Public License v3",
    "gpl-or-later-{v}": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-{v}": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-{v}": "This dataset is released under CC BY 4.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
}


@pytest.mark.parametrize("name", licences.SENTENCES)
def test_every_licence_sentence_is_recognised(name):
    for text in (LICENCE_SENTENCES[name], LICENCE_SENTENCES[name].replace(" ", "\n")):
        assert licences.ANCHOR.search(text.encode())
        assert name in [found for found, _ in licences.sentence_ids(text.encode())]


NOTICES_AS_WRITTEN = {
    "// SPDX-License-Identifier: MIT\npackage main": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0) */ int x;": ["GPL-2.0-or-later", "Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
    "distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
    "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
    "as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.":
        ["GPL-2.0-or-later"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "Text under Creative Commons Attribution-NonCommercial-ShareAlike 3.0.": ["CC-BY-NC-SA-3.0"],
    "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
    "provided that the above\ncopyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED "
    "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH\nREGARD TO THIS SOFTWARE.": ["ISC"],
    "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the "
    "License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0": ["Apache-2.0"],
    "                                 Apache License\n                           Version 2.0, January 2004": ["Apache-2.0"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": ["GPL-3.0-only"],
    "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999": ["LGPL-2.1-only"],
    "Mozilla Public License Version 2.0\n==================================": ["MPL-2.0"],
    "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
    "Eclipse Public License - v 2.0": ["EPL-2.0"],
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for "
    "any damages\narising from the use of this software.\n\nPermission is granted to anyone to use this software for any "
    "purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following "
    "restrictions:": ["Zlib"],
    "The licence of a pub is under the mayor's control. Version 2.0 is permitted.": [],
}


@pytest.mark.parametrize("text", NOTICES_AS_WRITTEN)
def test_notices_as_people_write_them(text):
    assert licences.licences_of(licences.sentence_ids(text.encode())) == NOTICES_AS_WRITTEN[text]


def test_creative_commons_notices_are_found():
    texts = ["This dataset is released under CC BY 4.0.", "Made available under Creative Commons BY-SA 4.0."]
    assert [licences.licences_of(licences.sentence_ids(t.encode())) for t in texts] == [["CC-BY-4.0"], ["CC-BY-SA-4.0"]]
