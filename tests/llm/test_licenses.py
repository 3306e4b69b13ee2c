"""License detection: places of phrases, and labels of the rules."""

import re

from corpus import ODD, documents
from vigil.llm import licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
BSD = "Redistribution and use in source and binary forms, with or without\n * modification,"
CONDITIONS = """are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
NO_ENDORSEMENT = "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products"
ISC = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
TEXTS = {
    100: ("Under the MIT-License, under  the mit license", "mit"),
    101: ("CC-BY-NC 4.0 and cc by nc. cc by", "cc-by-nc"),
    102: ("SPDX-License-Identifier: GPL-3.0", "gpl-3"),
    103: ("Licensed under the Apache License, Version 2.0.", "apache-2"),
    104: ("under the mİt license", ""),
    105: ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    106: ("the BSD license and a Creative Commons Attribution-ShareAlike 4.0 license", "bsd,cc-by-sa"),
    107: ("a license to kill, an apache helicopter", ""),
    108: ("under the mit license " * 400, "mit"),
    109: ("Licensed under GPLv2", "gpl-2"),
    110: ("Licensed under LGPLv2.1.", "lgpl-2.1"),
    111: ("released under LGPLv2+ or GPLv3", "lgpl-2"),
    112: (f"{MIT}, subject to the following conditions: The above", "mit"),
    113: (f'{MIT}.\n\nTHE SOFTWARE IS PROVIDED "AS IS"', "mit-0"),
    114: (f"{BSD} are permitted", "bsd"),
    115: (f'{BSD} {CONDITIONS}\n\nTHIS SOFTWARE IS PROVIDED BY', "bsd-2-clause"),
    116: (f"{BSD} {CONDITIONS}\n3. {NO_ENDORSEMENT}", "bsd-3-clause"),
    117: (f"{BSD} {CONDITIONS}\n3. All advertising materials mentioning features or use\n4. {NO_ENDORSEMENT}", "bsd-4-clause"),
    118: (f"{ISC}, provided that the above copyright notice", "isc"),
    119: (f'{ISC}.\n\nTHE SOFTWARE IS PROVIDED "AS IS"', "0bsd"),
    120: ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications", "zlib"),
    121: ("This is free and unencumbered software released into the public domain.", "unlicense"),
    122: ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", "lgpl-2.1"),
    123: ("with permission to use the hall; redistribution and use of chairs", ""),
}


def places(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [i for phrase in licenses.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_and_labels(spark):
    rows = ODD + [(doc_id, text) for doc_id, (text, _) in TEXTS.items()]
    got = licenses.detect(documents(spark, rows, ["phrases", "n_words"])).collect()
    assert sorted([(r.doc_id, r.n_words, [p.first for p in r.phrases]) for r in got], key=str) == sorted(
        [(doc_id, *places(text)) for doc_id, text in rows], key=str)
    for row in got:
        if row.doc_id in TEXTS:
            assert ",".join(sorted({p.label for p in row.detections + row.phrases})) == TEXTS[row.doc_id][1], row.doc_id


def test_every_rule_has_keywords():
    assert len(licenses.rules()) > 200
    assert all(rule.keywords for rule in licenses.rules())
