"""Find licence notices in texts with an ordered list of signature rules.

Every rule has a keyword, without which its pattern can't match, so most texts
never reach a pattern. Rules are in order of priority: tags before addresses,
those before grants, names last. A detection inside a longer one is dropped; of
two that overlap in part, the one of the earlier rule stays. So "licensed under
the GNU Lesser General Public License" gives one detection, not three.

A notice may run over several lines, each with a comment mark: a space in a rule
stands for any white space and comment marks between two words.

Everything runs as DataFrame expressions. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words that mark a comment at the start of a line.
MARK_WORD = r"(?m)^(?:dnl|rem)(?=[ \t])"
#: A character of white space other than a space, or of a comment mark at the start of a line or the end of a comment.
MARK = r"""(?m)(?:^|\G)[\s/*#;%!>|.:"'\\-]|[\t-\r]|\*(?=\*|/|\s)|(?<=\*)/"""

#: Phrases that are always reported, with every place where they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence: label, keyword of its name, pattern of its name, SPDX identifier, address of its text.
LICENSES = [
    ("agpl", "affero", r"(?:gnu )?affero general public license", r"agpl-[\d.]+(?:-only|-or-later)?\+?", r"gnu\.org/licenses/agpl"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license", r"lgpl-[\d.]+(?:-only|-or-later)?\+?", r"gnu\.org/licenses/lgpl"),
    ("lgpl", "library general", r"(?:gnu )?library general public license", r"lgpl-2\.0", r"gnu\.org/licenses/old-licenses/lgpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license", r"gfdl-[\d.]+(?:-only|-or-later)?", r"gnu\.org/licenses/fdl"),
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e", r"gpl-[\d.]+(?:-only|-or-later)?\+?", r"gnu\.org/licenses/(?:old-licenses/)?gpl"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", r"apache-[\d.]+", r"apache\.org/licenses"),
    ("mit", "mit licen", r"mit licen[cs]e", r"mit(?:-0)?", r"opensource\.org/licenses?/mit"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2[- ]clause) licen[cs]e", r"bsd-2-clause", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd|bsd 3[- ]clause) licen[cs]e", r"bsd-3-clause", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4[- ]clause) licen[cs]e", r"bsd-4-clause", r"spdx\.org/licenses/bsd-4-clause"),
    ("0bsd", "bsd", r"(?:zero[- ]clause bsd|0bsd) licen[cs]e", r"0bsd", r"opensource\.org/licenses?/0bsd"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[cs]e", r"bsd", r"opensource\.org/licenses?/bsd-license"),
    ("isc", "isc licen", r"isc licen[cs]e", r"isc", r"opensource\.org/licenses?/isc"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", r"mpl-[\d.]+", r"mozilla\.org/(?:en-us/)?mpl"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", r"epl-[\d.]+", r"eclipse\.org/legal/epl"),
    ("edl", "eclipse distribution", r"eclipse distribution licen[cs]e", r"edl-1\.0", r"eclipse\.org/org/documents/edl"),
    ("eupl", "european union public", r"european union public licen[cs]e", r"eupl-[\d.]+", r"eupl\.eu"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", r"cddl-[\d.]+", r"opensource\.org/licenses?/cddl"),
    ("cpl", "common public", r"common public licen[cs]e", r"cpl-1\.0", r"opensource\.org/licenses?/cpl1"),
    ("ipl", "ibm public", r"ibm public licen[cs]e", r"ipl-1\.0", r"opensource\.org/licenses?/ibmpl"),
    ("artistic", "artistic licen", r"(?:perl )?artistic licen[cs]e", r"artistic-[\d.]+", r"opensource\.org/licenses?/artistic"),
    ("boost", "boost software", r"boost software licen[cs]e", r"bsl-1\.0", r"boost\.org/license"),
    ("busl", "business source", r"business source licen[cs]e", r"busl-1\.1", r"mariadb\.com/bsl"),
    ("sspl", "server side public", r"server side public licen[cs]e", r"sspl-1\.0", r"mongodb\.com/licensing/server-side"),
    ("elastic", "elastic licen", r"elastic licen[cs]e", r"elastic-2\.0", r"elastic\.co/licensing"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", r"zlib", r"zlib\.net/zlib_license"),
    ("libpng", "libpng", r"libpng licen[cs]e", r"libpng(?:-2\.0)?", r"libpng\.org/pub/png/src/libpng-license"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense", r"unlicense\.org"),
    ("wtfpl", "public license", r"do what the \S+ you want to public license", r"wtfpl", r"wtfpl\.net"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e", r"postgresql", r"postgresql\.org/about/licence"),
    ("python", "python", r"python software foundation licen[cs]e", r"(?:psf|python)-2\.0", r"docs\.python\.org/3/license"),
    ("php", "php licen", r"php licen[cs]e", r"php-3\.0(?:1)?", r"php\.net/license"),
    ("ruby", "ruby licen", r"ruby licen[cs]e", r"ruby", r"ruby-lang\.org/en/about/license"),
    ("openssl", "openssl licen", r"openssl licen[cs]e", r"openssl", r"openssl\.org/source/license"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e", r"w3c", r"w3\.org/consortium/legal"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", r"ofl-1\.[01]", r"scripts\.sil\.org/ofl"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e", r"ncsa", r"opensource\.org/licenses?/ncsa"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", r"ms-pl", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", r"ms-rl", r"opensource\.org/licenses?/ms-rl"),
    ("cecill", "cecill", r"cecill(?:-[bc])? (?:free software )?licen[cs]e", r"cecill-[\w.]+", r"cecill\.info"),
    ("osl", "open software", r"open software licen[cs]e", r"osl-[\d.]+", r"opensource\.org/licenses?/osl"),
    ("afl", "academic free", r"academic free licen[cs]e", r"afl-[\d.]+", r"opensource\.org/licenses?/afl"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e", r"upl-1\.0", r"oss\.oracle\.com/licenses/upl"),
    ("mulan", "mulan", r"mulan permissive software licen[cs]e", r"mulanpsl-[\d.]+", r"license\.coscl\.org\.cn"),
    ("odbl", "open database", r"open (?:data commons open )?database licen[cs]e", r"odbl-1\.0", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e", r"odc-by-1\.0", r"opendatacommons\.org/licenses/by"),
    ("pddl", "public domain dedication", r"public domain dedication and licen[cs]e", r"pddl-1\.0", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", "cc0", r"(?:creative commons )?(?:cc0|zero)(?: 1\.0)? universal", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "nc-nd", r"cc[- ]by-nc-nd(?: \d\.\d)?", r"cc-by-nc-nd-\d\.\d", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "nc-sa", r"cc[- ]by-nc-sa(?: \d\.\d)?", r"cc-by-nc-sa-\d\.\d", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "by-nc", r"cc[- ]by-nc(?!-)(?: \d\.\d)?", r"cc-by-nc-\d\.\d", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nd", "by-nd", r"cc[- ]by-nd(?: \d\.\d)?", r"cc-by-nd-\d\.\d", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "by-sa", r"cc[- ]by-sa(?: \d\.\d)?", r"cc-by-sa-\d\.\d", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc", r"cc[- ]by(?!-)(?: \d\.\d)?", r"cc-by-\d\.\d", r"creativecommons\.org/licenses/by/"),
    ("cc-by", "creative commons", r"creative commons attribution(?: \d\.\d)?(?: international)?(?: licen[cs]e)?", r"cc-by", r"creativecommons\.org/licenses/by-4"),
]

# Sentences of licence texts: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby granted, free", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use, copy, modify, and/?(?:or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification"),
    ("gpl", "free software foundation", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "free software foundation", r"under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "free software foundation", r"under the terms of the gnu affero general public license as published by the free software foundation"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:placed|released|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "unauthorized copying", r"unauthorized copying of this (?:file|software|document)[^.]{0,80}prohibited"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]

#: Words of which every rule needs one; a text without them is skipped at once.
HINTS = r"licen[cs]|spdx|creativecommons|creative commons|cc0|cc[- ]by|public domain|rights reserved|permission |redistribution|eupl\.eu|cecill\.info|wtfpl\.net|mariadb\.com/bsl|mozilla\.org/|eclipse\.org/|w3\.org/consortium/legal|scripts\.sil\.org/ofl|unencumbered|altered source|unauthorized copying|confidential"

GRANT = r"(?:licensed|released|distributed|available|published|provided|covered|made available)[ ,]+(?:only )?(?:under|by)(?: the)?(?: terms of)?(?: the)? "
VERSION = r"(?:[ ,(]+(?:version|v)\.? ?\d+(?:\.\d+)*)?"


def rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, pattern, certainty."""
    tags = [(label, "spdx-license", rf"spdx-license-identifier:\s*{tag}(?![\w.-])", 1.0) for label, _, _, tag, _ in LICENSES]
    links = [(label, link.split(r"\.")[0].split("/")[0].split("(")[0], link, 0.9) for label, _, _, _, link in LICENSES]
    texts = [(*s, 0.9) for s in SENTENCES]
    grants = [(label, key, rf"{GRANT}{name}{VERSION}", 0.9) for label, key, name, _, _ in LICENSES]
    names = [(label, key, rf"(?<!\w){name}{VERSION}", 0.6) for label, key, name, _, _ in LICENSES]
    return [(label, key, _any_spaces(pattern), sure) for label, key, pattern, sure in tags + links + texts + grants + names]


def _any_spaces(pattern: str) -> str:
    """``pattern`` with any number of spaces where it has one."""

    def widen(m: re.Match) -> str:
        if m[0][0] == "[":
            return m[0] + "+" if " " in m[0] and m[0][-1] == "]" else m[0]
        return " *" if m[0] == " ?" else " +"

    return re.sub(r"\[[^]]*\][+*?{]?| \??", widen, pattern)


def spaced(low: Column) -> Column:
    """Lower-cased text with a space for every character of white space and comment marks, so places stay the same."""
    return F.regexp_replace(F.regexp_replace(low, MARK_WORD, "   "), MARK, " ")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array: each pass adds what lies twice as far back as the one before."""
    steps = F.array(*(F.lit(1 << i) for i in range(30)))

    def add(done: Column, step: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x))

    return let(values, lambda v: F.aggregate(F.filter(steps, lambda s: s < F.size(v)), v, add))


def _places(low: Column, pattern: Column) -> Column:
    """(start, end) of every match, from the lengths of the matches and of what lies before each."""
    found = F.regexp_extract_all(low, pattern, F.lit(0))
    steps = F.zip_with(
        F.slice(F.split(low, pattern), F.lit(1), F.size(found)),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")),
    )

    def placed(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: s["gap"] + s["size"]), lambda a, b: a + b)
        return F.zip_with(ends, steps, lambda end, s: F.struct((end - s["size"]).alias("start"), end.alias("end")))

    return let(steps, placed)


def detections(low: Column, short: Column) -> Column:
    """Detections in text from ``spaced``: array of (start, end, rank, label, certainty), none inside another.

    ``short`` is the same text with single spaces, in which keywords are looked up.
    """
    table = F.array(
        *(
            F.struct(F.lit(i).alias("rank"), *(F.lit(v).alias(n) for n, v in zip(("label", "keyword", "pattern", "certainty"), rule)))
            for i, rule in enumerate(rules())
        )
    )

    def apply(rule: Column) -> Column:
        def describe(p: Column) -> Column:
            return F.struct(
                p["start"].alias("start"), (-p["end"]).alias("longest"), rule["rank"].alias("rank"),
                p["end"].alias("end"), rule["label"].alias("label"), rule["certainty"].alias("certainty"),
            )

        return F.transform(_places(low, rule["pattern"]), describe)

    found = F.array_sort(F.flatten(F.transform(F.filter(table, lambda r: F.contains(short, r["keyword"])), apply)))
    kind = "array<struct<start:int,longest:int,rank:int,end:int,label:string,certainty:double>>"

    def settle(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = (F.size(kept) == 0) | (new["start"] >= last["end"])
        first = (new["end"] > last["end"]) & (new["rank"] < last["rank"])
        return (
            F.when(apart, F.concat(kept, F.array(new)))
            .when(first, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new)))
            .otherwise(kept)
        )

    def settled(found: Column) -> Column:
        """Settle each group of detections that overlap; between groups nothing does."""
        size = F.size(found)

        def firsts(reach: Column) -> Column:
            new = lambda i: (i == 0) | (i == size) | (F.get(found, i)["start"] >= F.get(reach, i - 1))
            return F.filter(F.sequence(F.lit(0), size), new)

        def groups(firsts: Column) -> Column:
            def group(first: Column, n: Column) -> Column:
                own = F.sequence(first, F.get(firsts, n + 1) - 1)
                return F.aggregate(own, F.array().cast(kind), lambda kept, i: settle(kept, F.get(found, i)))

            return F.flatten(F.transform(F.slice(firsts, F.lit(1), F.size(firsts) - 1), group))

        reach = running(F.transform(found, lambda d: d["end"]), F.greatest)
        return F.when(size > 0, let(let(reach, firsts), groups)).otherwise(found)

    return F.when(short.rlike(HINTS), let(found, settled)).otherwise(F.array().cast(kind))


def phrase_places(words: str) -> Column:
    """Places of ``PHRASES`` in a column of lower-cased words: array of (word, label), the word's number from 0."""

    def places(phrase: str, label: str) -> Column:
        first, *rest = phrase.split()

        def stands(i: Column) -> Column:
            found = F.get(words, i) == first
            for k, word in enumerate(rest, 1):
                found = found & (F.get(words, i + k) == word)
            return F.coalesce(found, F.lit(False))

        numbers = F.filter(F.sequence(F.lit(0), F.size(words)), stands)
        return F.transform(numbers, lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))

    return F.flatten(F.array(*(places(p, label) for p, label in PHRASES.items())))


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices of rows with ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``phrases`` (places of ``PHRASES``) and
    ``found`` (detections of the rules), both in order of position.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.lower(text).alias("low"))
    words = F.filter(F.split("low", GAP), lambda w: w != "")
    likely = F.col("low").contains("license")
    split = low.withColumn("words", F.when(likely, words).otherwise(F.array().cast("array<string>")))
    notices = split.withColumn("spaced", spaced(F.col("low"))).withColumn("short", F.regexp_replace("spaced", " {2,}", " "))
    found = detections(F.col("spaced"), F.col("short"))
    return notices.select("doc_id", "n_words", F.array_sort(phrase_places("words")).alias("phrases"), found.alias("found"))
