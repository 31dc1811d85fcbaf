"""Find license notices with ordered signature rules.

Every rule is a regular expression over the words of a text, gated by a keyword: only
stretches of text that have the keyword are searched for it. Some rules know a license by how
notices name it, others by a sentence of its text. Where detections overlap, one
that lies inside a longer one falls, and otherwise the one of lower priority.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import SENTENCES

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CHUNK_WORDS = 1000
LONGEST = 24  # words of the longest notice that a rule can match

# License, its keyword, and how its name is written in words without punctuation.
LICENSES = [
    ("mit", "mit", "mit licen[cs]e|expat licen[cs]e mit"),
    ("mit-0", "mit", "mit no attribution(?: licen[cs]e)?|mit 0"),
    ("apache-1.1", "apache", "apache (?:software )?licen[cs]e (?:version |v )?1 1"),
    ("apache-2", "apache", "apache (?:software )?licen[cs]e(?: version| v)? 2(?: 0)?|apache 2(?: 0)?(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl (?:version |v )?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl (?:version |v )?v?3(?: 0)?"),
    ("gpl-2", "gnu", "gnu general public licen[cs]e (?:version |v )?v?2(?: 0)?"),
    ("gpl-3", "gnu", "gnu general public licen[cs]e (?:version |v )?v?3(?: 0)?"),
    ("gpl", "gnu", "gnu general public licen[cs]e"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl (?:version |v )?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl (?:version |v )?v?3(?: 0)?"),
    ("lgpl", "lesser", "gnu lesser general public licen[cs]e(?: version \\d(?: \\d)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl (?:version |v )?v?3(?: 0)?"),
    ("agpl-3", "affero", "gnu affero general public licen[cs]e(?: version 3(?: 0)?)?"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e(?: version 1 \\d)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e (?:version |v )?1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e (?:version |v )?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e (?:version |v )?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e (?:version |v )?2(?: 0)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] \\d)?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] \\d)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] \\d)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] \\d)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] \\d)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] \\d)?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] \\d)?(?: international)?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] \\d)?(?: international)?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] \\d)?(?: international)?"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("artistic-2", "artistic", "artistic licen[cs]e (?:version )?2(?: 0)?"),
    ("boost-1", "boost", "boost software licen[cs]e(?: version 1 0)?"),
    ("ofl-1.1", "ofl", "sil (?:ofl|open font licen[cs]e ofl)(?: version)?(?: 1 1)?"),
    ("odbl-1", "odbl", "odbl(?: version)?(?: 1 0)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
]

# How a notice names its license, with the priority of such a detection, 0 to 100.
NOTICES = [
    ("spdx license identifier (?:{0})", 100),
    ("(?:is |are )?licensed (?:to you )?under (?:the )?(?:terms of (?:the )?)?(?:{0})", 95),
    ("(?:re)?distributed under (?:the )?(?:terms of (?:the )?)?(?:{0})", 90),
    ("(?:released|published|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:{0})", 90),
    ("(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?(?:{0})", 80),
    ("under (?:the )?(?:terms of (?:the )?)?(?:{0})", 75),
    ("(?:{0})", 50),
]

# Phrases that count wherever they stand, with the keyword they are looked up by.
PHRASES = [("mit", "mit", "under the mit license"), ("apache-2", "apache", "apache license version 2"), ("cc-by-nc", "cc", "cc by nc")]


SENTENCE_PRIORITY = 98  # says more than that a license is named, unless by its identifier


def longest_plain_part(expression: str) -> str:
    """The longest stretch of an expression that is in all it matches: plain words outside of groups."""
    return max((part.strip() for part in re.split(r"\(\?:[^()]*\)\??", expression)), key=len)


def signature_rules() -> list[tuple[str, str, str, int, bool]]:
    """(label, words that it needs, expression, priority, whether it is one of the plain phrases)."""
    rules = [(label, keyword, phrase, 60, True) for label, keyword, phrase in PHRASES]
    rules += [(label, keyword, notice.format(name), priority, False) for notice, priority in NOTICES for label, keyword, name in LICENSES]
    rules += [(label, longest_plain_part(words), words, SENTENCE_PRIORITY, False) for label, _, words in SENTENCES]
    return [(label, keyword, f"(?<= )(?:{words})(?= )", priority, plain) for label, keyword, words, priority, plain in rules]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Detections of rule r in a stretch of words, each as the number of its first word there and of the word behind it.
_PLACES = """
transform(
  aggregate(
    sequence(1, size(regexp_extract_all(chunk.words, r.words, 0))),
    named_struct('parts', split(chunk.words, r.words), 'found', regexp_extract_all(chunk.words, r.words, 0),
                 'at', 0, 'places', cast(array() AS array<struct<first: int, last: int>>)),
    (x, i) -> named_struct('parts', x.parts, 'found', x.found,
      'at', x.at + regexp_count(x.parts[i - 1], ' ') + regexp_count(x.found[i - 1], ' '),
      'places', array_append(x.places, named_struct(
        'first', x.at + regexp_count(x.parts[i - 1], ' ') - 1,
        'last', x.at + regexp_count(x.parts[i - 1], ' ') + regexp_count(x.found[i - 1], ' ')))),
    x -> x.places),
  p -> named_struct('first', p.first + chunk.first, 'last', p.last + chunk.first,
                    'label', r.label, 'priority', r.priority, 'plain', r.plain))
"""

# Whether detection o makes detection d fall.
_BEATS = """
o.first < d.last AND d.first < o.last AND (
  (o.first <= d.first AND d.last <= o.last AND o.last - o.first > d.last - d.first)
  OR (NOT (d.first <= o.first AND o.last <= d.last AND d.last - d.first > o.last - o.first)
      AND (o.priority > d.priority OR (o.priority = d.priority AND (o.first < d.first OR (o.first = d.first AND o.label < d.label))))))
"""


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words and the array notices: first and last word (from 0, last exclusive), label,
    priority, whether it is one of the plain phrases, and whether it stands after overlaps are resolved.

    Everything happens within a row, so nothing is shuffled. Null counts as an empty text,
    without words or notices; repeated rows get the same. Columns of these names are replaced.
    """
    rules = signature_rules()
    table = ", ".join(f"named_struct('label', {_quoted(a)}, 'keyword', ' {b} ', 'words', {_quoted(c)}, 'priority', {d}, 'plain', {str(e).lower()})"
                      for a, b, c, d, e in rules)
    keywords = "|".join(sorted({keyword for _, keyword, _ in LICENSES + PHRASES + SENTENCES}))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    new = {"n_words", "notices"}
    kept = [c for c in docs.columns if c.lower() not in new]
    # With one space before each word and one at the end, words are counted and keywords found without a list of all words.
    words, space = F.col("_words"), F.lit(" ")
    found = docs.select(*kept, F.regexp_replace(F.concat(space, F.coalesce(F.col(text), F.lit("")), space), BETWEEN_WORDS, " ").alias("_words"))
    found = found.select(*kept, (F.octet_length(words) - F.octet_length(F.replace(words, space, F.lit(""))) - 1).cast("long").alias("n_words"),
                         F.when(words.rlike(f"(?i) (?:{keywords}) "), F.split(F.trim(F.translate(words, upper, lower)), " ")).alias("_words"))
    # Each stretch reports the notices that begin in its own part. It starts one longest notice before that part and ends
    # two behind it, so that it has all of them whole, and whatever overlaps them.
    # Texts without any keyword have no words here, hence no stretches, whatever ANSI mode makes of the size of null.
    found = found.withColumn("_chunks", F.expr(f"""
        CASE WHEN size(_words) > 0 THEN filter(transform(sequence(0, size(_words) - 1, {CHUNK_WORDS}), s -> named_struct(
            'own', s, 'first', greatest(s - {LONGEST}, 0),
            'words', ' ' || array_join(slice(_words, greatest(s - {LONGEST}, 0) + 1, s - greatest(s - {LONGEST}, 0) + {CHUNK_WORDS + 2 * LONGEST}), ' ') || ' ')),
          c -> c.words RLIKE ' (?:{keywords}) ') END"""))
    found = found.withColumn("_found", F.expr(f"""
        transform(_chunks, chunk -> named_struct('own', chunk.own, 'all',
          flatten(transform(filter(array({table}), r -> contains(chunk.words, r.keyword) AND chunk.words RLIKE r.words), r -> {_PLACES}))))"""))
    notices = f"""
        flatten(transform(_found, c -> transform(
          filter(c.all, d -> d.first >= c.own AND d.first < c.own + {CHUNK_WORDS}),
          d -> named_struct('first', d.first, 'last', d.last, 'label', d.label, 'priority', d.priority, 'plain', d.plain,
                            'stands', NOT exists(c.all, o -> {_BEATS})))))"""
    empty = "cast(array() AS array<struct<first: int, last: int, label: string, priority: int, plain: boolean, stands: boolean>>)"
    return found.select(*kept, "n_words", F.expr(f"coalesce({notices}, {empty})").alias("notices"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: its plain license phrases, all its license labels, and how sure the best notice is."""
    def labels(which: str) -> str:
        return f"array_join(array_sort(array_distinct(transform(filter(notices, d -> {which}), d -> d.label))), ',')"

    plain = "filter(notices, d -> d.plain)"
    return find_licenses(docs.select("doc_id", "text")).selectExpr(
        "doc_id", "n_words", f"cast(size({plain}) AS long) AS n_base",
        f"cast(array_min(transform({plain}, d -> d.first)) AS long) AS first_word",
        f"cast(array_max(transform({plain}, d -> d.first)) AS long) AS last_word",
        f"{labels('d.plain')} AS base_labels", f"{labels('d.plain OR d.stands')} AS labels",
        "coalesce(array_max(transform(filter(notices, d -> d.stands), d -> d.priority)), 0) / 100.0D AS score",
    )
