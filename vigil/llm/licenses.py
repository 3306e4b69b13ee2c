"""License detection by ordered signature rules.

A rule is a regular expression over the words of a text, with a label, a
priority and keywords. Rules know the ways to refer to a license by name, and the
wording of the common license texts. Texts that have neither are left after one
cheap scan; in the others a rule runs only if its keyword occurs. Detections
can overlap ("the GPL" inside "the GPL, version 3"): one that lies within
another of at least its priority is dropped.

Words are runs of letters, digits and non-ASCII characters, compared with A-Z
in lower case. Rules see them with their positions (``3:under 4:the``), so every
match tells where it stands.

Defined cases: a null text is empty and has no words, labels or places and
score 0; repeated rows give repeated results; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import let, read_table, texts

#: ASCII characters between words, and a word, before lower-casing.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{BETWEEN}]+"

#: Phrases that decide by themselves, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License families: label, and the names that texts use, as patterns over
#: words.
NAMES = {
    "mit": "mit|expat",
    "mit-0": "mit no attribution|mit 0",
    "apache-1.1": "apache( software)?( license)?( version)? 1 1",
    "apache-2": "apache( software)?( license)?( version)? v?2( 0)?|(apache2|apachev2)( 0)?",
    "apache": "apache( software)?",
    "bsd-2-clause": "(simplified|freebsd|2 clause) bsd|bsd 2 clause",
    "bsd-3-clause": "(new|modified|revised|3 clause) bsd|bsd 3 clause",
    "bsd-4-clause": "(original|4 clause) bsd|bsd 4 clause",
    "0bsd": "zero clause bsd|0bsd",
    "bsd": "bsd",
    "gpl-2": "(gnu )?(gpl|general public license)( version)? v?2( 0)?|(gplv2|gpl2)( 0)?",
    "gpl-3": "(gnu )?(gpl|general public license)( version)? v?3( 0)?|(gplv3|gpl3)( 0)?",
    "gpl": "gnu general public|(gnu )?gpl",
    "lgpl-2": "(gnu )?(lgpl|library general public license)( version)? v?2( 0)?|(lgplv2|lgpl2)( 0)?",
    "lgpl-2.1": "(gnu )?(lgpl|lesser general public license)( version)? v?2 1|(lgplv2|lgpl2) 1|lgplv21|lgpl21",
    "lgpl-3": "(gnu )?(lgpl|lesser general public license)( version)? v?3( 0)?|(lgplv3|lgpl3)( 0)?",
    "lgpl": "gnu (lesser|library) general public|(gnu )?lgpl",
    "agpl-3": "(gnu )?(agpl|affero general public license)( version)? v?3( 0)?|(agplv3|agpl3)( 0)?",
    "agpl": "gnu affero general public|(gnu )?agpl",
    "mpl-1.1": "(mozilla public license|mpl)( version)? 1 1",
    "mpl-2": "(mozilla public license|mpl)( version)?( v)? v?2( 0)?|(mplv2|mpl2)( 0)?",
    "mpl": "mozilla public|mpl",
    "epl-1": "(eclipse public license|epl)( version)? v?1( 0)?",
    "epl-2": "(eclipse public license|epl)( version)? v?2( 0)?",
    "epl": "eclipse public|epl",
    "cddl": "common development and distribution|cddl",
    "eupl": "european union public|eupl",
    "isc": "isc",
    "zlib": "zlib( libpng)?",
    "boost": "boost software|bsl 1 0",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl|do what the fuck you want to public",
    "artistic-2": "artistic license 2( 0)?",
    "artistic": "artistic",
    "python": "python software foundation|psf",
    "postgresql": "postgresql",
    "openssl": "openssl",
    "ms-pl": "microsoft public|ms pl",
    "sil-ofl": "sil open font|ofl( 1 1)?",
    "odbl": "open database|odbl",
    "elastic-2": "elastic license 2( 0)?|elastic license v2",
    "sspl": "server side public|sspl",
    "busl": "business source|busl( 1 1)?",
    "cc0": "cc0( 1 0)?|creative commons zero",
    "cc-by": "cc by( [1-4] [05])?|creative commons attribution( [1-4] [05])?",
    "cc-by-sa": "cc by sa( [1-4] [05])?|creative commons attribution share ?alike( [1-4] [05])?",
    "cc-by-nd": "cc by nd( [1-4] [05])?|creative commons attribution no ?deriv(ative)?s( [1-4] [05])?",
    "cc-by-nc": "cc by nc( [1-4] [05])?|creative commons attribution non ?commercial( [1-4] [05])?",
    "cc-by-nc-sa": "cc by nc sa( [1-4] [05])?|creative commons attribution non ?commercial share ?alike( [1-4] [05])?",
    "cc-by-nc-nd": "cc by nc nd( [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?",
}

#: Words of which each license name has at least one.
KEYWORDS = """0bsd affero agpl agpl3 agplv3 apache apache2 apachev2 artistic attribution boost bsd bsl busl business cc cc0 cddl common commons database
    eclipse elastic epl eupl european expat fuck general gpl gpl2 gpl3 gplv2 gplv3 isc lgpl lgpl2 lgpl21 lgpl3 lgplv2
    lgplv21 lgplv3 library microsoft mit mozilla mpl mpl2 mplv2 ms odbl ofl
    open openssl postgresql psf python server sspl unlicense wtfpl zlib
    hereby redistribution granted unencumbered verbatim reproduction package deed""".split()

#: How texts refer to a license: a pattern around the name, and its priority,
#: which is also the score in tenths.
REFERENCES = (
    (r"spdx license identifier (NAME)", 10),
    (r"(licensed|released|distributed|published|available|provided) under (a |an |the )?(terms of )?(the )?(NAME)( licen[cs]e)?", 9),
    (r"under (a |an |the )?(terms of )?(the )?(NAME) licen[cs]e", 8),
    (r"(licen[cs]e|licensed) (is |as )?(the )?(NAME)", 6),
    (r"(NAME) licen[cs]ed?", 5),
    (r"(see|read) (the )?(NAME) (for|in) (the )?licen[cs]e", 4),
)
MIT_TEXT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
BSD_TEXT = "redistribution and use in source and binary forms with or without modification"
ISC_TEXT = "permission to use copy modify( and)?( or)? distribute this software for any purpose with or without fee is hereby granted"
PUBLISHED = "general public license as published by the free software foundation( either)? version"


def later(words: str, most: int = 140) -> str:
    """A condition: these words follow, after ``most`` others at most."""
    return rf"(?=( \S++){{0,{most}}}? {words}\b)"


#: Wording of license texts and notices: label, priority and pattern. Texts that
#: begin alike are told apart by what follows, and the surest rule counts.
WORDINGS = (
    ("mit", 8, MIT_TEXT),
    ("mit-0", 9, MIT_TEXT + later("furnished to do so the software is provided")),
    ("bsd", 6, BSD_TEXT),
    ("bsd-2-clause", 7, BSD_TEXT + later("provided with the distribution this software is provided")),
    ("bsd-3-clause", 8, BSD_TEXT + later("to endorse or promote products")),
    ("bsd-4-clause", 9, BSD_TEXT + later("all advertising materials mentioning features")),
    ("apache-1.1", 10, BSD_TEXT + later("developed by the apache software foundation")),
    ("openssl", 10, BSD_TEXT + later("developed by the openssl project")),
    ("isc", 8, ISC_TEXT),
    ("0bsd", 9, ISC_TEXT + later("the software is provided", 0)),
    ("apache-2", 8, "terms and conditions for use reproduction and distribution"),
    ("gpl-2", 9, f"gnu general public license version 2 june 1991|gnu {PUBLISHED} 2"),
    ("gpl-3", 9, f"gnu general public license version 3 29 june 2007|gnu {PUBLISHED} 3"),
    ("lgpl-2", 9, f"gnu library general public license version 2 june 1991|gnu (library|lesser) {PUBLISHED} 2"),
    ("lgpl-2.1", 9, f"gnu lesser general public license version 2 1 february 1999|gnu lesser {PUBLISHED} 2 1"),
    ("lgpl-3", 9, f"gnu lesser general public license version 3 29 june 2007|gnu lesser {PUBLISHED} 3"),
    ("agpl-3", 9, f"gnu affero general public license version 3 19 november 2007|gnu affero {PUBLISHED} 3"),
    ("mpl-1.1", 9, "subject to the mozilla public license version 1 1"),
    ("mpl-2", 9, "subject to the terms of the mozilla public license v 2 0"),
    ("zlib", 8, "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("boost", 8, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", 8, "this is free and unencumbered software released into the public domain"),
    ("wtfpl", 8, "copy and distribute verbatim or modified copies of this license document"),
    ("artistic", 8, "state the conditions under which a package may be copied"),
    ("postgresql", 8, "this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("sil-ofl", 8, "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("cc0", 8, "associated a work with this deed has dedicated the work to the public domain"),
)
#: Words of the longest detection.
LONGEST = 24

#: A text without any of these has no match of any rule or phrase.
GATE = (rf"(?i)licen[cs]e|(released|distributed|published|available|provided)[{BETWEEN}]+under|cc[{BETWEEN}]+by"
        rf"|permission[{BETWEEN}]+(is|to)[{BETWEEN}]|redistribution[{BETWEEN}]+and|reproduction[{BETWEEN}]+and"
        rf"|unencumbered|state[{BETWEEN}]+the[{BETWEEN}]+conditions|this[{BETWEEN}]+deed")


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: list[str]
    pattern: str


def over_words(pattern: str) -> str:
    """A pattern over words, for text whose words carry their positions."""
    steps = pattern.replace(" ?", "( )?").replace(" ", r" \d+:")
    return rf"(?<= )\d+:(?:{steps})(?= )"


def rules() -> list[Rule]:
    """All rules, in order: each way to refer to each license, then wordings."""
    def keywords(pattern: str) -> list[str]:
        return [word for word in KEYWORDS if re.search(rf"\b{word}\b", pattern)]

    named = [Rule(label, priority, keywords(names), over_words(reference.replace("NAME", names)))
             for reference, priority in REFERENCES for label, names in NAMES.items()]
    return named + [Rule(label, priority, keywords(pattern), over_words(pattern)) for label, priority, pattern in WORDINGS]


def _numbered(words: Column) -> Column:
    """`` 0:first 1:second ``: words with their positions."""
    numbered = F.transform(words, lambda word, i: F.concat(i.cast("string"), F.lit(":"), word))
    return F.concat(F.lit(" "), F.array_join(numbered, " "), F.lit(" "))


def _places(numbered: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """The matches of a pattern: first and last word, priority and label."""
    return F.transform(F.regexp_extract_all(numbered, pattern, F.lit(0)), lambda match: F.struct(
        F.substring_index(match, ":", 1).cast("long").alias("first"),
        F.element_at(F.regexp_extract_all(match, F.lit(r"(\d+):"), F.lit(1)), -1).cast("long").alias("last"),
        priority.alias("priority"), label.alias("label")))


def _uncovered(places: Column, n_rules: int) -> Column:
    """Drop each place inside another that is longer or of higher priority, and
    of no lower one. Those that may cover it start at most LONGEST words away,
    so in the sorted array they are among its neighbours."""
    reach = LONGEST * n_rules

    def covered(place: Column, i: Column) -> Column:
        near = F.slice(places, F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach + 1))
        return F.exists(near, lambda other: (
            (other["first"] <= place["first"]) & (other["last"] >= place["last"])
            & ((other["priority"] > place["priority"]) | (other["priority"] == place["priority"])
               & (other["last"] - other["first"] > place["last"] - place["first"]))))

    return F.filter(places, lambda place, i: ~covered(place, i))


PLACES = "array<struct<first:long,last:long,priority:int,label:string>>"


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, detections``: the places of the deciding
    phrases, and those of the rules that no other detection covers."""
    known = rules()
    table = F.array(*[F.struct(F.lit(rule.label).alias("label"), F.lit(rule.priority).alias("priority"),
                               F.array(*map(F.lit, rule.keywords)).alias("keywords"), F.lit(rule.pattern).alias("pattern"))
                      for rule in known])

    def phrases(numbered: Column) -> Column:
        return F.sort_array(F.concat(*[
            _places(numbered, F.lit(over_words(phrase)), F.lit(label), F.lit(10)) for phrase, label in PHRASES.items()]))

    def detections(numbered: Column, words: Column) -> Column:
        return let(F.array_intersect(words, F.array(*map(F.lit, KEYWORDS))), lambda present: let(
            F.sort_array(F.flatten(F.transform(
                F.filter(table, lambda rule: F.arrays_overlap(rule["keywords"], present)),
                lambda rule: _places(numbered, rule["pattern"], rule["label"], rule["priority"])))),
            lambda places: _uncovered(places, len(known))))

    def found(words: Column) -> Column:
        return let(_numbered(words), lambda numbered: F.struct(
            phrases(numbered).cast(PLACES).alias("phrases"), detections(numbered, words).cast(PLACES).alias("detections")))

    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    none = F.struct(F.array().cast(PLACES).alias("phrases"), F.array().cast(PLACES).alias("detections"))
    return texts(docs).select(
        "doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.inline(F.array(F.when(F.col("text").rlike(GATE), let(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), found))
                         .otherwise(none))))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document of the corpus names."""
    def labels(*places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(name)["label"] for name in places]))), ",")

    best = F.array_max(F.concat(F.col("phrases")["priority"], F.col("detections")["priority"]))
    return detect(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["first"]).alias("first_word"), F.array_max(F.col("phrases")["first"]).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "detections").alias("labels"),
        (F.coalesce(best, F.lit(0)) / 10).cast("double").alias("score"))
