"""Find the licence of each file: from its own notice, else from the nearest licence file above it.

Every line of a text, and every run of words as long as a template, across
line breaks, is compared with notice templates by the cosine of sparse TF-IDF
vectors. A file without a notice inherits the licence of the
nearest directory, its own or one above, that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasserie.sources.sinks import cut_lineage

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Usual notices, and how the licences' own texts begin, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-3.0", _GNU.format("General", "3")),
    ("GPL-2.0", _GNU.format("General", "2")),
    ("LGPL-3.0", _GNU.format("Lesser General", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General", "2.1")),
    ("AGPL-3.0", _GNU.format("Affero General", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)\b"
_TERM = re.compile(r"\w+")


class NoticeIndex:
    """Templates as unit TF-IDF vectors. A term that no template has weighs like one that no text has."""

    def __init__(self, templates: Sequence[tuple[str, str]], texts_with: dict[str, int], texts: int, least: float):
        self.least = least
        self.unseen = math.log(1 + texts) + 1
        words = [Counter(_TERM.findall(text.lower())) for _, text in templates]
        self.idf = {w: math.log((1 + texts) / (1 + texts_with.get(w, 0))) + 1 for own in words for w in own}
        self.templates = []
        for (name, _), own in zip(templates, words, strict=True):
            weights = {w: n * self.idf[w] for w, n in own.items()}
            norm = math.sqrt(sum(x * x for x in weights.values()))
            self.templates.append((name, {w: x / norm for w, x in weights.items()}, sum(own.values())))

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence whose template is most like a line or passage of the text, and the cosine; (None, 0) below the threshold."""
        lower, found = text.lower(), (0.0, "")
        words = _TERM.findall(lower)
        present = self.idf.keys() & set(words)
        # No part of a text is more like a template than the length of the template's vector over the text's words.
        near = [t for t in self.templates if sum(x * x for w, x in t[1].items() if w in present) >= self.least**2 - 1e-9]
        if not near:
            return None, 0.0
        for line in lower.splitlines():
            weights, norm = self._weighed(_TERM.findall(line))
            for name, unit, _ in near:
                found = max(found, (_cosine(unit, weights, norm), name))
        idf = np.array([self.idf.get(w, self.unseen) for w in words])
        squares = np.append(0.0, np.cumsum(idf * idf))
        for name, unit, length in near:
            length = min(length, len(words))
            shared = np.append(0.0, np.cumsum(idf * [unit.get(w, 0.0) for w in words]))
            # A word that repeats only makes a passage's vector longer, so no cosine is above this.
            most = (shared[length:] - shared[:-length]) / np.sqrt(squares[length:] - squares[:-length])
            for at in np.argsort(-most, kind="stable"):
                if most[at] < max(self.least, found[0]) - 1e-9:
                    break
                found = max(found, (_cosine(unit, *self._weighed(words[at : at + length])), name))
        return (found[1], min(found[0], 1.0)) if found[0] >= self.least else (None, 0.0)

    def _weighed(self, words: list[str]) -> tuple[dict[str, float], float]:
        weights = {w: n * self.idf.get(w, self.unseen) for w, n in Counter(words).items()}
        return weights, math.sqrt(sum(x * x for x in weights.values())) or 1.0


def _cosine(unit: dict[str, float], weights: dict[str, float], norm: float) -> float:
    return sum(x * weights.get(w, 0.0) for w, x in unit.items()) / norm


def _texts_with(files: DataFrame, terms: list[str]) -> dict[str, int]:
    """Number of texts that hold each of the templates' terms, over all files."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}_]+")
    known = F.array(*(F.lit(t) for t in terms))
    held = files.select(F.explode(F.array_intersect(known, words)).alias("term"))
    return {r.term: r.n for r in held.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}


def scan(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """(doc_id, path, license, similarity, found_in) for each row of ``files`` (doc_id, path, text).

    ``found_in`` is the path whose notice decides: the file's own, or a
    licence file's. All three are null where there is no notice. A null text
    has none. A null path lies in no directory and inherits nothing. Of
    several licence files in a directory the most similar one counts, then
    the first by licence and path.
    """
    terms = sorted({w for _, text in templates for w in _TERM.findall(text.lower())})
    index = NoticeIndex(templates, _texts_with(files, terms), files.count(), least)
    shared = files.sparkSession.sparkContext.broadcast(index)  # as large as the templates

    @F.pandas_udf("license string, similarity double")
    def noticed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.best(t or "") for t in texts], columns=["license", "similarity"])

    folder = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    own = cut_lineage(
        files.select("doc_id", "path", folder.alias("folder"), noticed.asNondeterministic()(F.col("text")).alias("own")).select(
            "doc_id", "path", "folder", "own.*"
        )
    )
    is_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    notice = F.struct("similarity", "license", F.col("path").alias("found_in"))
    first = F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path", notice.alias("notice")))
    granting = own.where(is_licence & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above")).agg(first["notice"].alias("notice"))

    # Directories, not files, look upwards: each asks every directory above it once.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    asking = own.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.explode(above).alias("x")).select("folder", "x.*")
    nearest = asking.join(granting, "above").groupBy("folder").agg(F.max_by("notice", "depth").alias("inherited"))
    has_own = F.col("license").isNotNull()
    pick = lambda name, mine: F.when(has_own, F.col(mine)).otherwise(F.col(f"inherited.{name}")).alias(name)
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", pick("license", "license"), pick("similarity", "similarity"), pick("found_in", "path")
    )
