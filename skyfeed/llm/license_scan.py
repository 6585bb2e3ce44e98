"""Licences in documents, found by their likeness to known texts and notices.

Passages of a document are compared with whole licence texts, file headers and
short notices by the Dice coefficient of their sets of word pairs.  Line breaks
and punctuation do not count.  A passage runs from where one word pair puts the
beginning of a known text to where another puts its end, so it may stand
anywhere and have words added or missing.  Everything is Spark SQL over one row.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Headers and notices by SPDX identifier, as they stand in files and at the end of works.
NOTICES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
]

#: Whole licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).parent / "licenses"
#: Word pairs of a known text that are looked up to place it, at most about twice as many.
ANCHORS = 100
_COMMON = set("a all an and any are as at be by for from has have if in is it may no not of on or other "
              "such that the their this to under was which will with work works you your".split())
_KNOWN = ("array<struct<license:string,pairs:array<string>,size:int,length:int,need:int,"
          "anchors:array<string>,places:array<int>>>")


def known_texts() -> list[tuple[str, str]]:
    """All whole texts and notices with their identifiers."""
    return NOTICES + [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def word_pairs(text: str) -> list[str]:
    """Pairs of neighbouring words of a normalised text, in its order."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def fewest_common(n: int, least: float) -> int:
    """Pairs that a match shares with a text of ``n`` different pairs at least."""
    return math.ceil(n * least / (2 - least) - 1e-9)


def telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which any matching text has one: they stand in more pairs than
    a match may miss.  Everyday and short words are taken last."""
    left, words = set(pairs), set()
    may_miss = len(left) - fewest_common(len(left), least)
    while len(set(pairs)) - len(left) <= may_miss:
        counts = Counter(w for p in left for w in set(p.split()))
        word = max(counts, key=lambda w: (w not in _COMMON, len(w) > 5, counts[w], w))
        words.add(word)
        left = {p for p in left if word not in p.split()}
    return words


def _known(texts: list[tuple[str, str]], least: float) -> str:
    """The texts as JSON of the type ``_KNOWN``.  Anchors are pairs that stand
    once in a text, spread evenly over it, with their places."""
    rows = []
    for name, text in texts:
        pairs = word_pairs(text)
        counts = Counter(pairs)
        once = [k for k, p in enumerate(pairs) if counts[p] == 1]
        places = sorted({*once[::max(1, len(once) // ANCHORS)], once[-1]})
        rows.append({"license": name, "pairs": sorted(counts), "size": len(counts),
                     "length": len(pairs), "need": fewest_common(len(counts), least),
                     "anchors": [pairs[k] for k in places], "places": places})
    return json.dumps(rows)


def _best_dice(pairs: Column, known: Column) -> Column:
    """The best coefficient of a known text with any passage of ``pairs``."""
    def place(pair: Column, at: Column) -> Column:
        anchor = F.array_position(known["anchors"], pair).cast("int")
        return F.when(anchor > 0, at - F.get(known["places"], anchor - 1))

    def dice(start: Column, end: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        passage = F.slice(pairs, first + 1, F.greatest(end - first, F.lit(0)))
        return F.transform(F.array(F.array_distinct(passage)), lambda own: (
            2 * F.size(F.array_intersect(own, known["pairs"])) / (F.size(own) + known["size"])))[0]

    starts = F.array_distinct(F.array_compact(F.transform(pairs, place)))
    return F.transform(F.array(starts), lambda all_starts: F.array_max(F.flatten(F.transform(
        all_starts, lambda a: F.transform(
            F.filter(all_starts, lambda b: (b - a).between(-known["length"] / 2, known["length"] / 2)),
            lambda b: dice(a, b + known["length"]))))))[0]


def scan_licenses(docs: DataFrame, least: float = 0.8, text_col: str = "text",
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``licenses`` to documents: for each licence found the struct (license,
    dice) with its best coefficient, if ``least`` or more, in order of name.
    ``texts`` are the known texts, ``known_texts()`` if not given.  A null, empty
    or clean text has an empty array.  Own columns stay, except one with this
    name, which is replaced."""
    texts = known_texts() if texts is None else texts
    telling = sorted({w for _, text in texts for w in telling_words(word_pairs(text), least)})
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(
        F.col(text_col).cast("string"), F.lit(""))), r"[^a-z0-9]+", " ")), " ")
    likely = F.filter(F.array(words), lambda w: F.arrays_overlap(w, F.split(F.lit(" ".join(telling)), " ")))
    pairs = F.transform(likely, lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1),
        lambda a, b: F.concat_ws(" ", a, b)))
    known = F.from_json(F.lit(_known(texts, least)), _KNOWN)

    def matches(own: Column) -> Column:
        near = F.filter(known, lambda k: (F.size(own) >= k["need"]) & (
            F.size(F.array_intersect(own, k["pairs"])) >= k["need"]))
        return F.filter(F.transform(near, lambda k: F.struct(
            k["license"].alias("license"), _best_dice(own, k).alias("dice"))),
            lambda m: m["dice"] >= least)

    every = F.flatten(F.transform(pairs, matches))
    best = F.transform(F.array(every), lambda all_found: F.transform(
        F.array_sort(F.array_distinct(F.transform(all_found, lambda m: m["license"]))),
        lambda name: F.struct(name.alias("license"), F.array_max(F.transform(
            F.filter(all_found, lambda m: m["license"] == name), lambda m: m["dice"])).alias("dice"))))[0]
    own = [F.col(c) for c in docs.columns if c != "licenses"]
    return docs.select(*own, best.alias("licenses"))
