"""Licences of files: notices compared with templates, and inheritance from directories.

A sentence that speaks of a licence or a permission becomes a vector of its words, each weighted
by how rare it is among the templates, and is compared with them by cosine.  A file without
a notice of its own has the licence of the nearest directory above it with a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.cluster import ship_code, small_side, stored

LEAST_COSINE = 0.6
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License, Apache License Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
]

_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_MENTION = re.compile(r"licen[cs]|permission|permitted|public domain", re.IGNORECASE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")


class Templates:
    """Licence templates as sparse vectors of length one."""

    def __init__(self, templates: list[tuple[str, str]]):
        words = [Counter(_WORD.findall(text.lower())) for _, text in templates]
        found_in = Counter(word for counts in words for word in counts)
        self.rarity = {word: 1 + math.log(len(templates) / n) for word, n in found_in.items()}
        self.unknown = 1 + math.log(len(templates) + 1)
        self.names = [name for name, _ in templates]
        self.vectors = [self.vector(counts) for counts in words]

    def vector(self, counts: Counter[str]) -> dict[str, float]:
        weights = {word: n * self.rarity.get(word, self.unknown) for word, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {word: w / length for word, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence of the best-fitting sentence and its cosine; the first template wins a tie."""
        found: tuple[str | None, float] = (None, 0.0)
        if not _MENTION.search(text):
            return found
        for sentence in _SENTENCE.split(text):
            if _MENTION.search(sentence):
                own = self.vector(Counter(_WORD.findall(sentence.lower())))
                for name, template in zip(self.names, self.vectors):
                    cosine = sum(weight * own.get(word, 0.0) for word, weight in template.items())
                    if cosine > found[1]:
                        found = (name, cosine)
        return found


def notice(text: Column, templates: list[tuple[str, str]] = TEMPLATES) -> Column:
    """A struct of the ``licence`` that a text names and its ``cosine``; both null without a notice."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Templates(templates)
        for texts in batches:
            found = [own.best(t.as_py() or "") for t in texts]
            clear = [(n, c) if c >= LEAST_COSINE else (None, None) for n, c in found]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in clear], pa.string()), pa.array([c for _, c in clear], pa.float64())], names=["licence", "cosine"]
            )

    return F.arrow_udf(search, "licence string, cosine double")(text)


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of each file in ``path`` and ``text``.

    Returns ``path``, ``licence``, ``cosine`` (null if inherited) and ``inherited_from``, the directory whose
    licence file decides.  If a directory has several, the best-fitting one counts.  A file that
    neither names nor inherits a licence, or has a null path and no notice, has nulls.
    """
    ship_code(files.sparkSession)
    own = stored(files.select("path", notice(F.col("text")).alias("found")).select("path", "found.*"))
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    licence_files = own.where(F.col("licence").isNotNull() & F.element_at(parts, -1).rlike(LICENCE_FILE))
    folders = licence_files.groupBy(folder.alias("folder")).agg(F.max(F.struct("cosine", "licence")).licence.alias("licence"))
    folders = small_side(stored(folders))
    above = own.where("licence is null and path is not null").select(
        "path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder")
    )
    nearest = (
        above.join(folders, "folder").groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "licence")).alias("near"))
    )
    return own.join(nearest, "path", "left").select(
        "path", F.coalesce("licence", "near.licence").alias("licence"), "cosine", F.when(F.col("licence").isNull(), F.col("near.folder")).alias("inherited_from")
    )
