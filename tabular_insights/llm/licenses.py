"""Find licence statements in texts by ordered signature rules.

Every licence of the table below is looked for in several kinds of statement ("under the ...
license", "spdx license identifier ...", and so on), which gives some hundred regular
expressions over normalised words.  A rule runs only on passages that hold its keyword.
Statements overlap: a detection that lies inside one of the same or a higher rank is dropped,
so "mit license" does not count again within "released under the mit license".

Texts are scanned in the scan's own tasks by built-in expressions; nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, keyword and names of each licence, as words in lower case without punctuation.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("x11", "x11", "x11"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? v?1 1"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2", "general", "gnu general public license(?: version)? v?2(?: 0)?"),
    ("gpl-3", "general", "gnu general public license(?: version)? v?3(?: 0)?"),
    ("gpl", "general", "gnu general public"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl", "lesser", "gnu lesser general public"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version)? ?v?3(?: 0)?"),
    ("agpl", "affero", "gnu affero general public"),
    ("gfdl", "documentation", "gnu free documentation"),
    ("bsd-2", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3", "bsd", "(?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd", "bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("mpl-1.1", "mpl", "mpl(?: version)? 1 1"),
    ("mpl-2", "mpl", "mpl(?: version)? 2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version)? v?1 1"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version)? v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public(?: license)?(?: version)? v?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)?(?: version)? v?2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution"),
    ("cddl-1", "cddl", "cddl(?: version)?(?: 1 [01])?"),
    ("cddl-1", "distribution", "common development and distribution"),
    ("cpl-1", "common", "common public"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic-1", "artistic", "artistic"),
    ("ofl-1.1", "sil", "sil open font(?: license)?(?: version)?(?: 1 1)?"),
    ("eupl", "eupl", "eupl(?: version)?(?: v?1 [0-2])?"),
    ("eupl", "european", "european union public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("psf-2", "python", "python(?: software foundation)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ruby", "ruby", "ruby"),
    ("php-3", "php", "php(?: license)?(?: version)?(?: 3 0[01])?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("afl-3", "academic", "academic free(?: license)?(?: version)?(?: 3 0)?"),
    ("osl-3", "osl", "osl(?: version)? 3(?: 0)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
]

# Kinds of statement: pattern around a licence's name, a text that every match holds, rank (1 first) and confidence.
STATEMENTS = [
    ("spdx license identifier {}", "spdx", 1, 0.99),
    ("(?:licensed|released|distributed|published|provided|covered) under(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?", "ed under ", 1, 0.95),
    ("(?:available|redistributable) under(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?", "able under ", 1, 0.95),
    ("under(?: the)?(?: terms of)?(?: the)? {} licen[cs]e", "licen", 1, 0.9),
    ("(?:opensource|spdx) org licenses {}", "licen", 2, 0.8),
    ("(?:licen[cs]e|licencia)(?: is)?(?: the)? {}", "licen", 2, 0.7),
    ("{}(?: international| unported)? licen[cs]e", "licen", 2, 0.6),
    ("{} lizenz", "lizenz", 2, 0.6),
]

# Phrases that name a licence wherever their words stand: phrase, label and keyword.
PHRASES = [
    ("under the mit license", "mit", "mit"),
    ("apache license version 2", "apache-2", "apache"),
    ("cc by nc", "cc-by-nc", "cc"),
]

BLOCK_WORDS = 300
LONGEST = 24  # words of the longest detection
_DETECTIONS = "array<struct<start:int,words:int,label:string,confidence:double,fixed:boolean>>"
_UPPER = "".join(map(chr, range(65, 91)))
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` matches whole words.

    It runs only where the word ``keyword`` stands and the text ``hint`` occurs, which every
    match must hold.  A lower ``rank`` (from 1) comes first; rules of one rank apply in their
    order.  Detections of a ``fixed`` rule are never dropped.
    """

    label: str
    keyword: str
    pattern: str
    hint: str
    rank: int
    confidence: float
    fixed: bool = False


def license_rules() -> list[Rule]:
    """The phrases, then every licence in every kind of statement."""
    rules = [Rule(label, keyword, phrase, phrase, 1, 0.9, True) for phrase, label, keyword in PHRASES]
    return rules + [
        Rule(label, keyword, statement.format(f"(?:{name})"), hint, rank, confidence)
        for statement, hint, rank, confidence in STATEMENTS
        for label, keyword, name in LICENSES
    ]


def _spaces(text: Column) -> Column:
    """Words in normalised text: each has a space before it."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _normal(text: Column) -> Column:
    """Lower-case words (A-Z), each with one space before it, and a space at the end."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), "  +", " ")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _places(window: Column, first: Column, rule: Column) -> Column:
    """Where a rule matches in a window that starts at word ``first``; places that start in the next block are left to it."""
    marked = F.regexp_replace(window, rule["pattern"], F.lit("\x01$0\x02"))

    def add(seen: Column, part: Column) -> Column:
        place = F.struct(seen["at"].alias("start"), _spaces(F.substring_index(part, "\x02", 1)).alias("words"))
        return F.struct((seen["at"] + _spaces(part)).alias("at"), F.concat(seen["found"], F.array(place)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,words:int>>").alias("found"))
    # What stands before the first match counts as a match too, and is left out again.
    found = _with(F.aggregate(F.split(marked, "\x01"), start, add, lambda seen: seen["found"]), lambda x: F.slice(x, 2, F.size(x)))
    return F.transform(F.filter(found, lambda x: x["start"] < BLOCK_WORDS), lambda x: F.struct(
        (first + x["start"]).alias("start"), (-x["words"]).alias("less_words"), rule["rank"].alias("rank"), rule["number"].alias("number"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence"), rule["fixed"].alias("fixed")))


def _resolved(places: Column, ranks: int) -> Column:
    """Detections in order of their start, without those inside an earlier one of the same or a higher rank."""
    def judge(seen: Column, x: Column) -> Column:
        end = x["start"] - x["less_words"]
        inside = F.element_at(seen["ends"], x["rank"]) >= end
        kept = F.struct(x["start"].alias("start"), (-x["less_words"]).alias("words"), x["label"].alias("label"), x["confidence"].alias("confidence"), x["fixed"].alias("fixed"))
        ends = F.transform(seen["ends"], lambda e, i: F.when(i + 1 >= x["rank"], F.greatest(e, end)).otherwise(e))
        return F.struct(ends.alias("ends"), F.when(inside & ~x["fixed"], seen["kept"]).otherwise(F.concat(seen["kept"], F.array(kept))).alias("kept"))

    start = F.struct(F.array_repeat(F.lit(-1), ranks).alias("ends"), F.array().cast(_DETECTIONS).alias("kept"))
    return F.aggregate(F.array_sort(places), start, judge, lambda seen: seen["kept"])


def scan_licenses(documents: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to a table of texts.

    ``licenses`` lists the detections by their first word: ``start`` (words from 0), ``words``,
    ``label``, ``confidence`` and ``fixed``.  Texts are lower-cased; words are runs of digits,
    letters and non-ASCII characters.  Null texts and texts without words have none.  Texts of
    any length are scanned whole, in passages that overlap by more than the longest detection.
    Every row is judged by itself, so repeated rows and null ids stay as they are; other columns
    pass through (columns named like the two new ones are replaced).
    """
    rules = license_rules() if rules is None else rules
    kind = "array<struct<keyword:string,pattern:string,hint:string,rank:int,number:int,label:string,confidence:double,fixed:boolean>>"
    table = F.from_json(F.lit(json.dumps([{**asdict(r), "pattern": f" {r.pattern}(?= )", "number": n} for n, r in enumerate(rules)])), kind)
    keywords = F.lit(sorted({r.keyword for r in rules}))
    hinted = lambda text: reduce(Column.__or__, [F.contains(text, F.lit(hint)) for hint in sorted({r.hint for r in rules})], F.lit(False))
    columns = [F.col(c) for c in documents.columns if c not in ("n_words", "licenses")]

    def window(block: Column, number: Column) -> Column:
        after = F.regexp_extract(F.coalesce(F.get("__blocks", number + 1), F.lit("")), rf"^(?: [^ ]+){{1,{LONGEST}}}", 0)
        return _with(F.concat(block, after, F.lit(" ")), lambda text: F.when(
            hinted(text), F.struct(text.alias("text"), (number * BLOCK_WORDS).alias("first"), F.array_intersect(F.split(text, " "), keywords).alias("keywords"))))

    def scan(w: Column) -> Column:
        chosen = F.filter(table, lambda r: F.array_contains(w["keywords"], r["keyword"]) & F.contains(w["text"], r["hint"]))
        return F.flatten(F.transform(chosen, lambda r: _places(w["text"], w["first"], r)))

    # Each step is a column of its own, so that it is computed once.
    normal = documents.select(*columns, _normal(F.col(text_col)).alias("__normal"))
    blocks = F.when(hinted(F.col("__normal")), F.regexp_extract_all("__normal", F.lit(rf"(?: [^ ]+){{1,{BLOCK_WORDS}}}"), F.lit(0)))
    cut = normal.select(*columns, (_spaces(F.col("__normal")) - 1).cast("long").alias("n_words"), blocks.alias("__blocks"))
    windows = cut.select(*columns, "n_words", F.array_compact(F.transform("__blocks", window)).alias("__windows"))
    places = windows.select(*columns, "n_words", F.flatten(F.transform("__windows", scan)).alias("__places"))
    found = F.when(F.size("__places") > 0, _resolved(F.col("__places"), max((r.rank for r in rules), default=1)))
    return places.select(*columns, "n_words", F.coalesce(found, F.array().cast(_DETECTIONS)).alias("licenses"))


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licences that every document of the ``documents`` table states, and where the fixed phrases stand."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    fixed = F.filter("licenses", lambda x: x["fixed"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.withColumn("places", fixed).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["start"])).cast("long").alias("last_word"),
        names(F.col("places")).alias("base_labels"), names(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )
