"""Find license notices in texts with MinHash bands and exact containment."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import qcol
from quarry.llm.expressions import window_hashes

_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
} | {
    f"{short}-{version}": [
        *(f"GNU {full} {form}{number}" for form in ("version ", "v", "") for number in dict.fromkeys([version.removesuffix(".0"), version])),
        f"{short}v{version.removesuffix('.0')}",
        f"{short}-{version}",
        f"GNU {short} version {version.removesuffix('.0')}",
    ]
    for short, full, versions in (
        ("GPL", "General Public License", ("2.0", "3.0")),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",)),
    )
    for version in versions
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_NOTICE = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"

#: Usual wordings of license notices and the openings of full license texts, by SPDX identifier and form.
NOTICES = {
    f"{license} {form} {name}": f"{form} the {name}" for license, names in _NAMES.items() for name in names for form in ("under", "terms of")
} | {
    f"{license} licensed under {name}": f"licensed under {name}" for license, names in _NAMES.items() for name in names
} | {
    f"CC-{part}-{version} {form}": wording
    for part, full in _CREATIVE_COMMONS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    for form, wording in (
        ("short", f"under CC {part} {version}"),
        ("name", f"Creative Commons {full} {version}"),
        ("address", f"creativecommons.org/licenses/{part.lower()}/{version}"),
    )
} | {
    "CC0-1.0 short": "under CC0 1.0",
    "CC0-1.0 text": "CC0 1.0 Universal",
    "CC0-1.0 address": "creativecommons.org/publicdomain/zero/1.0",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "BSD permission": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "GPL notice": _GNU_NOTICE.format("General Public License"),
    "LGPL notice": _GNU_NOTICE.format("Lesser General Public License"),
    "AGPL notice": _GNU_NOTICE.format("Affero General Public License"),
    "Apache-2.0 text": "Apache License Version 2.0, January 2004",
    "GPL-2.0 text": "GNU General Public License Version 2, June 1991",
    "GPL-3.0 text": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1 text": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0 text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0 text": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0 text": "Mozilla Public License Version 2.0 1. Definitions",
}
SHINGLE = 3
CONTAINMENT = 0.8
#: Chance that all bands miss a window that holds enough of a template.
MISSED = 0.001


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _band_codes(shingles: Column, bands: int) -> Column:
    """The smallest hash of the shingles under each band's hash function."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))
    )


def bands_needed(shortest: int, window: int) -> int:
    """Bands of one row that miss a template in a text window at most ``MISSED`` of the time.

    The worst case is the shortest template of a window size, of whose shingles
    the window holds the share ``CONTAINMENT``.
    """
    held = math.ceil(CONTAINMENT * (shortest - SHINGLE + 1))
    similarity = held / (window - SHINGLE + 1 + shortest - SHINGLE + 1 - held)
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _telling(words: Mapping[str, list[str]]) -> dict[str, list[int]]:
    """Places of the shingles that tell a template from similar ones of other licenses, and of those with a number."""
    shingles = {name: [tuple(w[i : i + SHINGLE]) for i in range(len(w) - SHINGLE + 1)] for name, w in words.items()}
    telling = {}
    for name, own in shingles.items():
        needed = {s for s in own if any(c.isdigit() for word in s for c in word)}
        for other, theirs in shingles.items():
            lacking = set(own).difference(theirs)
            if other.split(" ")[0] != name.split(" ")[0] and 2 * len(lacking) <= len(set(own)):
                needed |= lacking
        telling[name] = [i for i, s in enumerate(own) if s in needed]
    return telling


def license_notices(
    docs: DataFrame, templates: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``license``, ``containment`` and ``first_word`` for every notice that a text holds.

    A template is found where one text window holds at least ``CONTAINMENT`` of
    its distinct three-word shingles, among them those that tell it from other
    licenses and versions.  A window is twice as long as its longest
    template and overlaps the next by half, so that each notice lies in one
    window whole.  Several hits of a template in a text are one row, with the
    best containment and the first window's position.  Templates need three
    words.  NULL and empty texts hold nothing.
    """
    spark = docs.sparkSession
    by_size: dict[int, list[tuple[str, str]]] = {}
    counted = spark.createDataFrame(list(templates.items()), "license string, notice string").select(
        "*", _words(F.col("notice")).alias("words"), F.size("words").alias("n")
    )
    rows = counted.collect()  # the templates came from the caller's memory
    telling = _telling({r.license: r.words for r in rows})
    for r in rows:
        if r.n < SHINGLE:
            raise ValueError(f"template {r.license!r} has under {SHINGLE} words")
        by_size.setdefault(2 << max(3, (r.n - 1).bit_length()), []).append(r)

    shingles = F.col("shingles")
    texts = docs.select(qcol(id_col).alias("id"), window_hashes(_words(qcol(text_col)), SHINGLE).alias("shingles"))
    found = None
    for window, rows in sorted(by_size.items()):
        bands = bands_needed(min(r.n for r in rows), window)
        known = spark.createDataFrame([(r.license, r.notice, telling[r.license]) for r in rows], "license string, notice string, places array<int>").select(
            "license", "places", window_hashes(_words(F.col("notice")), SHINGLE).alias("all")
        ).select("license", F.array_distinct("all").alias("template"), F.transform("places", lambda i: F.get("all", i)).alias("telling"))
        # A band of a template and a window can only agree if the window holds the template's smallest shingle.
        smallest = known.select(
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.lit(bands)),
                    lambda band: F.array_min(F.transform("template", lambda s: F.struct(F.xxhash64(s, band), s.alias("shingle"))))["shingle"],
                )
            ).alias("s")
        )
        keys = F.split(F.lit(",".join(str(r.s) for r in smallest.distinct().collect())), ",").cast("array<bigint>")
        step, length = window // 2, window - SHINGLE + 1
        windows = (
            texts.where(F.arrays_overlap(shingles, keys))
            .select("id", "shingles", F.explode(F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(step))).alias("first_word"))
            .select("id", "first_word", F.array_distinct(F.slice(shingles, F.col("first_word") + 1, length)).alias("window"))
            .where(F.arrays_overlap("window", keys))
        )
        banded = windows.select("*", F.posexplode(_band_codes(F.col("window"), bands)).alias("band", "code"))
        retrieved = banded.join(
            F.broadcast(known.select("license", "template", "telling", F.posexplode(_band_codes(F.col("template"), bands)).alias("band", "code"))),
            ["band", "code"],
        )
        matches = retrieved.where(F.size(F.array_except("telling", "window")) == 0).select(
            "id", "license", "first_word", (F.size(F.array_intersect("template", "window")) / F.size("template")).alias("containment")
        ).where(F.col("containment") >= CONTAINMENT)
        found = matches if found is None else found.union(matches)
    return found.groupBy("id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")).withColumnRenamed("id", id_col)
