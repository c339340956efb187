"""Find licence notices: known sentences become identifiers, and rules are sequences of identifiers.

A text is split into sentences and each is normalised, so that case, comment marks and line breaks don't
matter. The known wordings are split in the same way. The few sentences that are known keep their order in
the text, and a rule matches where its sentences follow one another among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: GNU licences by the start of their rules' names: licence, the name and version it has in a notice, what the notice calls the work,
#: and the mark before the version.
GNU = {
    "gpl2": ("GPL-2.0-or-later", "General", "2", "program", ";"),
    "gpl3": ("GPL-3.0-or-later", "General", "3", "program", ","),
    "lgpl2": ("LGPL-2.0-or-later", "Library General", "2", "library", ";"),
    "lgpl21": ("LGPL-2.1-or-later", "Lesser General", "2.1", "library", ";"),
    "lgpl3": ("LGPL-3.0-or-later", "Lesser General", "3", "library", ","),
    "agpl3": ("AGPL-3.0-or-later", "Affero General", "3", "program", ","),
}
#: What readers are told where a project names its licence in its description, by licence.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License 2.0",
    "GPL-3.0": "GNU General Public License v3.0",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License 2.0",
}
POINTERS = ("the LICENSE file", "the [LICENSE](LICENSE) file", "the [LICENSE.md](LICENSE.md) file")
#: Licences by their identifiers in source files.
SPDX = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
#: Full texts by their first two lines.
TITLES = {
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE", "Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License", "Version 2.0, January 2004"),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE", "Version 2, June 1991"),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE", "Version 3, 29 June 2007"),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE", "Version 2.1, February 1999"),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE", "Version 3, 29 June 2007"),
}
#: Wordings of licence notices as their publishers have them, by identifier; one may hold several sentences.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-notice-project": "This project is licensed under the terms of the MIT license.",
    "mit-notice-project-short": "This project is licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "free-program": "This program is free software:",
    "free-library": "This library is free software:",
    **{
        f"{gnu}-terms": (
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the "
            f"Free Software Foundation{mark} either version {version} of the License, or (at your option) any later version."
        )
        for gnu, (_, name, version, _, mark) in GNU.items()
    },
    "no-warranty-program": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "no-warranty-library": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-notice": "Licensed under the ISC License.",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    **{f"spdx-{licence}": f"SPDX-License-Identifier: {licence}" for licence in SPDX},
    **{
        f"pointer-{licence}-{i}": f"This project is licensed under the {name} - see {place} for details."
        for licence, name in NAMES.items()
        for i, place in enumerate(POINTERS)
    },
    **{f"{part}-{licence}": line for licence, lines in TITLES.items() for part, line in zip(("title", "version"), lines, strict=True)},
}

#: Rule name, licence, and the wordings that must follow one another.
RULES = (
    ("mit-notice", "MIT", ("mit-notice",)),
    ("mit-licensed", "MIT", ("mit-notice-licensed",)),
    ("mit-project", "MIT", ("mit-notice-project",)),
    ("mit-project-short", "MIT", ("mit-notice-project-short",)),
    ("mit-text", "MIT", ("mit-grant", "mit-condition")),
    ("apache-notice", "Apache-2.0", ("apache-notice",)),
    ("apache-header", "Apache-2.0", ("apache-notice-grant", "apache-compliance")),
    ("gpl3-notice", "GPL-3.0", ("gpl3-notice",)),
    *((f"{gnu}-header", licence, (f"free-{work}", f"{gnu}-terms", f"no-warranty-{work}")) for gnu, (licence, _, _, work, _) in GNU.items()),
    *((f"{gnu}-header-short", licence, (f"free-{work}", f"{gnu}-terms")) for gnu, (licence, _, _, work, _) in GNU.items()),
    # many works stand in the notice by their own name
    *((f"{gnu}-terms", licence, (f"{gnu}-terms",)) for gnu, (licence, *_) in GNU.items()),
    ("bsd2-text", "BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("bsd3-text", "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("cc-by-notice", "CC-BY-4.0", ("cc-by-notice",)),
    ("cc-by-sa-notice", "CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("cc-by-nc-notice", "CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("cc-by-long", "CC-BY-4.0", ("cc-by-long",)),
    ("cc-by-sa-long", "CC-BY-SA-4.0", ("cc-by-sa-long",)),
    ("cc-by-nc-long", "CC-BY-NC-4.0", ("cc-by-nc-long",)),
    ("cc0-notice", "CC0-1.0", ("cc0-notice",)),
    ("mpl2-notice", "MPL-2.0", ("mpl2-notice",)),
    ("isc-text", "ISC", ("isc-grant",)),
    ("isc-text-and", "ISC", ("isc-grant-and",)),
    ("isc-notice", "ISC", ("isc-notice",)),
    ("unlicense-text", "Unlicense", ("unlicense-text",)),
    *((f"spdx-{licence}", licence, (f"spdx-{licence}",)) for licence in SPDX),
    *((f"pointer-{licence}-{i}", licence, (f"pointer-{licence}-{i}",)) for licence in NAMES for i in range(len(POINTERS))),
    *((f"full-{licence}", licence, (f"title-{licence}", f"version-{licence}")) for licence in TITLES),
)

#: A sentence ends at a closing mark before white space, or at an empty line, but not before an identifier or within a holder's name.
SENTENCE_END = r"(?<=[.;:!?])(?<!SPDX-License-Identifier:)\s+(?!nor the names? of )|\n[^\p{L}\p{N}\n]*\n"
#: Who holds the rights is named in the sentence itself.
HOLDER = r"neither the names? of .{1,300}? nor the names? of "


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, one space between words; what else there is, marks and the holder's name included, goes."""
    return F.regexp_replace(F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), HOLDER, "neither the name of the holder nor the names of ")


def split_wordings(wordings: Column) -> Column:
    """The sentences of some wordings in order, each with the numbers of its wording and of its place in there."""
    sentences = lambda w, i: F.transform(F.split(w, SENTENCE_END), lambda s, k: F.struct(normalised(s).alias("sentence"), i.alias("wording"), k.alias("place")))
    return F.flatten(F.transform(wordings, sentences))


def find_licences(
    docs: DataFrame, key: str = "doc_id", text: str = "text", sentences: dict[str, str] = SENTENCES, rules: tuple = RULES
) -> DataFrame:
    """One row per licence notice: ``key``, ``licence``, ``rule``, and the first and last sentence by number.

    A sentence is looked up whole and, where it spans lines, line by line as well, since a notice often stands below a line
    without a full stop. Between the wordings of a rule other text may stand, but no other known sentence; the sentences of
    one wording stand together.
    A match inside a longer one isn't reported. Repeated notices are each reported; rows that share a key count as one text, equal ones once.
    NULL and empty texts have no notices.
    """
    spark = docs.sparkSession
    known = (
        spark.createDataFrame([(list(sentences.values()),)], "wordings array<string>")
        .select(F.explode(split_wordings(F.col("wordings"))["sentence"]).alias("sentence"))
        .distinct()
    )
    steps = (
        spark.createDataFrame([(rule, licence, [sentences[s] for s in ids]) for rule, licence, ids in rules], "rule string, licence string, wordings array<string>")
        .withColumn("_steps", split_wordings(F.col("wordings")))
        .select("rule", "licence", F.size("wordings").alias("wordings"), F.size("_steps").alias("length"), F.posexplode("_steps").alias("step", "_step"))
        .select("rule", "licence", "wordings", "length", "step", "_step.*")
    )
    parts = docs.select(F.col(key).alias("_key"), F.posexplode(F.split(F.col(text), SENTENCE_END)).alias("_at", "_part"))
    # lines of marks alone say nothing; a sentence that fills the only other line would count twice
    lines = F.filter(F.split("_part", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    lines = F.when(F.contains("_part", F.lit("\n")), F.when(F.size(lines) > 1, F.concat(F.array("_part"), lines)).otherwise(lines)).otherwise(F.array("_part"))
    pieces = parts.select("_key", "_at", F.posexplode(lines).alias("_line", "_piece"))
    # the known sentences and the rules are constants of this module, or as short a list of the caller's
    hits = pieces.select("_key", "_at", "_line", normalised(F.col("_piece")).alias("sentence")).join(F.broadcast(known), "sentence", "left_semi").distinct()
    in_text = Window.partitionBy("_key").orderBy("_at", "_line", "sentence")
    placed = hits.withColumn("_n", F.row_number().over(in_text))
    matches = (
        placed.join(F.broadcast(steps), "sentence")
        .groupBy("_key", "rule", "licence", "wordings", "length", (F.col("_n") - F.col("step")).alias("_first"))
        .agg(
            F.count(F.lit(1)).alias("_steps"),
            F.size(F.collect_set(F.struct("wording", F.col("_at") - F.col("place")))).alias("_places"),
            F.min("_at").alias("first_sentence"),
            F.max("_at").alias("last_sentence"),
        )
        .where("_steps = length and _places = wordings")
    )
    last = F.col("_first") + F.col("length")
    longer = Window.partitionBy("_key").orderBy("_first", F.desc("length"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    return (
        matches.withColumn("_covered", F.coalesce(F.max(last).over(longer), F.lit(0)))
        .where(last > F.col("_covered"))
        .select(F.col("_key").alias(key), "licence", "rule", "first_sentence", "last_sentence")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, to tell which texts may be trained on."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
