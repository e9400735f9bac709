"""Find licence statements in documents by conditional compression.

Lines that mention licensing, with the lines around them that continue a
known wording, form a block.  It is compressed alone and once with each
licence's wordings as a raw zstandard dictionary.  The wording that shrinks
it most is the likely licence.  As similar licences differ in a few telling
words only (a version, ``NC``), the words that differ then decide whether the
winner is confirmed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.session import ship_to_workers

# Texts that several licences share.
NO_WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
FREE_SOFTWARE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
CREATIVE_COMMONS = "Licensed under {short}.\n{short}\nThis work is licensed under a Creative Commons {name} International License."

# Usual headings, notices and full texts of each licence, one wording to a line.
WORDINGS = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.\nGNU Affero General Public License version 3\nLicensed under the AGPL v3.\n" + FREE_SOFTWARE.format(name="Affero General Public License", version=3),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.\nReleased under the Apache License 2.0.\nApache License 2.0\nyou may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-2-Clause": f"Licensed under the BSD 2-Clause License.\nReleased under the Simplified BSD License.\nBSD 2-Clause License\n{REDISTRIBUTION}",
    "BSD-3-Clause": f"Licensed under the BSD 3-Clause License.\nReleased under the New BSD License.\nBSD 3-Clause License\n{NO_ENDORSEMENT}\n{REDISTRIBUTION} 3. {NO_ENDORSEMENT}",
    "CC-BY-4.0": CREATIVE_COMMONS.format(short="CC BY 4.0", name="Attribution 4.0"),
    "CC-BY-NC-4.0": CREATIVE_COMMONS.format(short="CC BY-NC 4.0", name="Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": CREATIVE_COMMONS.format(short="CC BY-NC-SA 4.0", name="Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": CREATIVE_COMMONS.format(short="CC BY-ND 4.0", name="Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": CREATIVE_COMMONS.format(short="CC BY-SA 4.0", name="Attribution-ShareAlike 4.0"),
    "CC0-1.0": "Released under CC0 1.0.\nCC0 1.0 Universal\nThis work is dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.\nGNU General Public License version 2\nLicensed under the GPL v2.\n" + FREE_SOFTWARE.format(name="General Public License", version=2),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.\nGNU General Public License version 3\nLicensed under the GPL v3.\n" + FREE_SOFTWARE.format(name="General Public License", version=3),
    "ISC": "Licensed under the ISC License.\nISC License\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.\nGNU Lesser General Public License version 3\nLicensed under the LGPL v3.\n" + FREE_SOFTWARE.format(name="Lesser General Public License", version=3),
    "MIT": f'Released under the MIT License.\nLicensed under the MIT license.\nMIT License\nThe MIT License (MIT)\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {NO_WARRANTY}',
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.\nMozilla Public License 2.0\nThis Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
PLAIN_WORDS = "licensed released under the this work is a license licence"
# Words that name licences without a wording above; with one of them a statement means another licence.
OTHER_NAMES = "academic artistic boost cecill cddl eclipse educational epl eupl fdl free documentation library odbl open openssl ofl python unlicense wtfpl zlib 1.1 2.1 2.5 3.0 1 v1".split()
MENTION = r"(?i)licen[sc]|\bcc0\b|public domain|permission is hereby|is hereby granted|prior written permission|redistribution and use in source"
FOUND = "array<struct<line: int, statement: string, license: string, saved_bytes: int, confirmed: boolean, missing: array<string>, extra: array<string>>>"
# A line continues a block if this part of its word pairs occur in one wording.
CONTINUES = 0.6


def _words(text: str) -> list[str]:
    return [w.strip(".,;:-") for w in re.findall(r"[a-z0-9][a-z0-9.:/-]*", text.lower())]


def _pairs(text: str) -> set[tuple[str, str]]:
    words = _words(text)
    return set(zip(words, words[1:]))


LONG_WORDINGS = [_pairs(line) for text in WORDINGS.values() for line in text.split("\n") if len(_words(line)) > 20]


def statement_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Lines that mention licensing, each with the lines before and after it that continue the same long wording."""
    lines, done = text.split("\n"), 0
    mention = re.compile(MENTION)
    for at, line in enumerate(lines):
        if at < done or not mention.search(line):
            continue
        first, last, own = at, at + 1, _pairs(line)
        known = max(LONG_WORDINGS, key=lambda w: (len(w & own), len(w)))
        if own and len(known & own) >= CONTINUES * len(own):
            # A line is judged with the word that joins it to the block, so that a single word can continue one.
            continues = lambda line: (p := _pairs(line)) and len(p & known) >= CONTINUES * len(p)
            while first > done and lines[first - 1].strip() and continues(f"{lines[first - 1]} {lines[first].split()[0]}"):
                first -= 1
            while last < len(lines) and lines[last].strip() and continues(f"{lines[last - 1].split()[-1]} {lines[last]}"):
                last += 1
        done = last
        yield first, "\n".join(lines[first:last])


def license_judge() -> Callable[[str], tuple[str, int, bool, list[str], list[str]]]:
    """A function that judges a block of text, remembering the blocks it has seen last.

    It returns the likeliest licence, the bytes its wordings save, whether the
    telling words agree, and the missing and extra words against the winner's
    nearest wording.  Telling words are those of the short notices that not
    every notice has, and names of other licences.  Licences that save about as much as the best are all
    looked at, fewest differences first.
    """
    def raw(text: str) -> zstandard.ZstdCompressionDict:
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=19)
        return dictionary

    alone = zstandard.ZstdCompressor(level=19)
    given = {k: zstandard.ZstdCompressor(dict_data=raw(text)) for k, text in WORDINGS.items()}
    notices = [_words(line) for text in WORDINGS.values() for line in text.split("\n")]
    telling = {w for words in notices if len(words) < 16 for w in words} - set(PLAIN_WORDS.split()) | set(OTHER_NAMES)

    @lru_cache(20_000)
    def judged(block: str) -> tuple[str, int, bool, list[str], list[str]]:
        data = " ".join(block.split()).encode("utf-8", "replace")
        sizes = {k: len(c.compress(data)) for k, c in given.items()}
        own, found = set(_words(block)), []
        for name, size in sizes.items():
            if size > min(sizes.values()) + max(4, len(data) // 16):
                continue
            for line in WORDINGS[name].split("\n"):
                wording = set(_words(line))
                missing, extra = sorted(wording - own), sorted(own - wording)
                wrong = sum(w in telling for w in missing + extra)
                agrees = not wrong and len(missing) <= len(wording) // 3
                found.append((not agrees, wrong, len(missing) + len(extra), size, name, missing, extra))
        differs, _, _, size, name, missing, extra = min(found)
        return name, len(alone.compress(data)) - size, not differs, missing, extra

    return judged


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each statement about licensing in a text: a line that mentions it, or a longer wording's lines together.

    Returns ``doc_id``, ``line`` (the first, from 0), ``statement``, ``license`` (the
    likeliest), ``saved_bytes``, ``confirmed`` and the ``missing`` and
    ``extra`` words against the nearest wording.  Null and empty texts have no
    such line; repeated rows repeat theirs; other columns are left out.
    """
    ship_to_workers(sys.modules[__name__])

    @F.pandas_udf(FOUND)
    def statements(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judged = license_judge()
        names = ("line", "statement", "license", "saved_bytes", "confirmed", "missing", "extra")
        for batch in texts:
            yield pd.Series([[dict(zip(names, (line, block, *judged(block)))) for line, block in statement_blocks(t)] for t in batch])

    mentioning = docs.select("doc_id", "text").filter(F.col("text").rlike(MENTION))
    return mentioning.select("doc_id", F.inline(statements("text")))
