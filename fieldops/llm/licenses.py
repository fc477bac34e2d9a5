"""Licence notices in documents, matched to templates by the Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
GNU = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU_NAMES = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
CC_NAMES = [
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
]
SHORT_NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    *((spdx, f"GNU {name}, version {version}") for spdx, name, version, _ in GNU_NAMES),
    *((spdx, f"GNU {name} v{version}") for spdx, name, version, _ in GNU_NAMES),
]
SPDX = sorted({spdx for spdx, *_ in [*SHORT_NAMES, *CC_NAMES]} | {"CC0-1.0", "Unlicense"})

# Notices by which works name their licence, file headers and the telling parts of licence texts, with SPDX identifiers.
TEMPLATES = [
    *((spdx, f"{verb} under the {name}.") for spdx, name in SHORT_NAMES for verb in ("Released", "Licensed", "Distributed")),
    *((spdx, f"This work is licensed under the {name}.") for spdx, name in SHORT_NAMES),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in SPDX),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", BSD + BSD_END),
    ("BSD-3-Clause", BSD + BSD_NAMES + BSD_END),
    ("BSD-3-Clause", BSD.partition(" 1. ")[0]),
    *((spdx, f"Licensed under {spdx.replace('-', ' ', 1).replace('-4.0', ' 4.0')}.") for spdx, _ in CC_NAMES),
    *((spdx, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for spdx, name in CC_NAMES),
    *((spdx, f"Creative Commons {name} 4.0 International Public License") for spdx, name in CC_NAMES),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((spdx, f"This program is free software: you can redistribute it and/or modify {GNU.format(name, version)}") for spdx, name, version, _ in GNU_NAMES),
    *((spdx, f"GNU {name} Version {version}, {date}") for spdx, name, version, date in GNU_NAMES),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
        "as published by the Free Software Foundation.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


# Signs and white space become spaces, A-Z become a-z.
SIGNS = string.punctuation + "\t\n\r\v\f"
NORMAL = (string.ascii_uppercase + SIGNS, string.ascii_lowercase + " " * len(SIGNS))
OPENS, WITHIN, ENDS = range(3)  # kinds of pairs: start and first word, two words, last word and end


def template_pairs(words: list[str]) -> Counter[tuple[str, str, int]]:
    """The neighbouring pairs of a template with their kind, and how often each comes; both ends count as words."""
    return Counter([("^", words[0], OPENS), (words[-1], "$", ENDS), *((a, b, WITHIN) for a, b in zip(words, words[1:]))])


def telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every match of a template holds at least one.

    A match has at least `ratio` of a template's pairs, so it can't do without words that are in more of
    them than it may miss. Long words are taken, as they are rare elsewhere.
    """
    telling: set[str] = set()
    for words in sorted(templates, key=len):
        pairs = template_pairs(words)
        may_miss = pairs.total() - math.ceil(ratio * pairs.total() - 1e-9)
        rest = sorted(set(words) - telling, key=lambda word: (len(word), word))
        while rest and sum(n for (a, b, _), n in pairs.items() if a in telling or b in telling) <= may_miss:
            telling.add(rest.pop())
    return sorted(telling)


def best_span(pairs: Column, at: Column, index: Column, size: Column, most: Column) -> Column:
    """The span of words from the pair `at` on that is closest to the template: `dice`, `common` pairs and `stop`."""
    start = at["start"]

    def extend(state: Column, pair: Column) -> Column:
        new = (pair["kind"] == WITHIN) & (pair["start"] >= start) & (pair["before"] < start)
        n = state["n"] + new.cast("int")
        common = n + (pair["kind"] == ENDS).cast("int")
        dice = 2 * common / (size + pair["stop"] - start + 2)
        return F.struct(n.alias("n"), F.greatest(state["best"], F.struct(dice.alias("dice"), common.alias("common"), pair["stop"].alias("stop"))).alias("best"))

    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("common"), start.alias("stop"))
    first = F.struct((at["kind"] == OPENS).cast("int").alias("n"), none.alias("best"))
    return F.aggregate(F.slice(pairs, index + 1, 3 * most), first, extend, lambda state: state["best"])


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_dice: float = 0.8,
    templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Per document: id, `n_notices` (places that are licence notices), `licenses` (sorted ids), `best_dice`.

    Any run of words can be a notice, within a line or over several. It matches a template if twice their
    common bigrams reach `min_dice` of their bigrams together, its ends counting as words. Of matches that
    overlap, the one with most bigrams in common counts (then the closest, then the first by id). Null and
    empty texts have no notices (0, an empty list, null). Repeated rows are reported each.
    """
    ratio = min_dice / (2 - min_dice)  # the least size of the smaller side, as a share of the larger
    split = [(license, notice.translate(str.maketrans(*NORMAL)).split()) for license, notice in templates]
    split = [(license, words) for license, words in split if words]
    known = [(i, license, len(words) + 1, *pair, n) for i, (license, words) in enumerate(split) for pair, n in template_pairs(words).items()]
    most_times = max((times for *_, times in known), default=1)
    known = docs.sparkSession.createDataFrame(known, "template int, license string, size int, a string, b string, kind int, times int")
    known = known.select("template", "license", "size", "kind", "times", F.xxhash64("a", "b").alias("pair"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.xxhash64(F.lit(1), F.col(id_column), text).alias("row")
    telling = telling_words([words for _, words in split], ratio)
    # As the one element of an array the lower-cased text is made once for all words.
    hopeful = F.exists(F.array(F.lower(text)), lambda lower: F.exists(F.array(*map(F.lit, telling)), lambda word: F.contains(lower, word)))
    words = docs.where(hopeful).select(row, F.filter(F.split(F.translate(text, *NORMAL), " +"), lambda word: word != "").alias("words"))
    words = words.select("row", F.posexplode(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))).alias("start", "w"))
    pairs = F.array(F.xxhash64(F.lit("^"), "w.a"), F.xxhash64("w.a", "w.b"), F.xxhash64("w.a", F.lit("$")))
    pairs = words.select("row", "start", F.explode(pairs).alias("pair")).join(F.broadcast(known), "pair")  # the templates are a fixed list

    # Pairs of each document and template, unless there are too few for a match.
    key = ["row", "template", "license", "size"]
    pairs = pairs.groupBy(key).agg(F.collect_set(F.struct("pair", "kind", "times", "start")).alias("pairs"))
    distinct = F.array_distinct(F.arrays_zip("pairs.pair", "pairs.times"))
    in_common = F.aggregate(distinct, F.lit(0), lambda total, pair: total + pair["times"])
    pairs = pairs.where(in_common >= ratio * F.col("size") - 1e-9).select(*key, F.inline("pairs"))
    # A pair counts as often as the template has it: only if the one that many places back is before the span.
    same = Window.partitionBy(*key, "pair").orderBy("start")
    before = F.coalesce(*[F.when(F.col("times") == n, F.lag("start", n, -1).over(same)) for n in range(1, most_times + 1)])
    stop = F.col("start") + (F.col("kind") == WITHIN).cast("int")
    pairs = pairs.select(*key, F.struct(stop.alias("stop"), "kind", "start", before.alias("before")).alias("p"))
    pairs = pairs.groupBy(key).agg(F.sort_array(F.collect_list("p")).alias("pairs"))

    # A match starts at a pair from which on there are enough others near.
    size, every = F.col("size"), F.col("pairs")
    least, most = F.ceil(ratio * size - 1e-9).cast("int"), F.ceil(size / ratio).cast("int")

    def from_pair(pair: Column, index: Column) -> Column:
        near = (pair["kind"] != ENDS) & (F.get(every, index + least - 1)["stop"] - pair["start"] <= most)
        return F.when(near, F.struct(pair["start"].alias("start"), best_span(every, pair, index, size, most).alias("best")))

    spans = pairs.select("row", "license", F.explode(F.transform(every, from_pair)).alias("span")).where(F.col("span.best.dice") >= min_dice)
    spans = spans.select("row", "license", "span.start", "span.best.*")

    # Spans that touch no others can be told apart by position; within a group the best ones stay.
    along = Window.partitionBy("row").orderBy("start", "stop", "license")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("group", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.struct((-F.col("common")).alias("few"), (-F.col("dice")).alias("far"), "license", "start", "stop")
    spans = spans.groupBy("row", "group").agg(F.array_sort(F.collect_set(rank)).alias("spans"))

    def keep(kept: Column, span: Column) -> Column:
        taken = F.exists(kept, lambda other: (other["start"] <= span["stop"]) & (span["start"] <= other["stop"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(span)))

    notices = spans.select("row", F.inline(F.aggregate("spans", F.slice("spans", 1, 1), keep)))
    found = notices.groupBy("row").agg(
        F.count("*").alias("n_notices"), F.sort_array(F.collect_set("license")).alias("licenses"), F.max(-F.col("far")).alias("best_dice")
    )
    ids = docs.select(F.col(id_column).alias("id"), row)
    joined = ids.join(found, "row", "left")
    return joined.select(
        F.col("id").alias(id_column),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        "best_dice",
    )
