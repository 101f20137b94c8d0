"""Porter's suffix-stripping stemmer as Spark SQL expressions.

Implements M. F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980: steps 1a, 1b, 1c, 2, 3, 4, 5a and 5b with the measure ``m`` and the
conditions ``*S``, ``*v*``, ``*d`` and ``*o``.  Tokens of one or two
characters and tokens holding anything but the letters a-z (digits,
underscore) are their own stem.

Design: every word carries its consonant/vowel pattern, one character per
letter (``c`` or ``v``).  Whether a ``y`` is a vowel depends only on the
letters before it, so the pattern of a stem is a prefix of the word's
pattern, and a replacement suffix (which never contains ``y``) has a fixed
pattern.  The pattern is therefore computed once, after step 1a, and each
later step updates it by string slicing.  Conditions become substring
tests: ``m > 0`` is "the stem pattern contains vc", ``m > 1`` is "contains
vc twice".

Each step is one ``transform`` over the token array, and the steps are
nested as array arguments, so the whole stemmer is a single expression
whose size grows linearly with the number of rules.  It runs in the JVM on
batch and streaming DataFrames alike.

``stem`` applies the same rules to one word in Python.  Batch jobs use it on
the distinct words of many rows at a time, which is much faster than the
expression on every word.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step 2 of the 1980 paper, condition (m>0): suffix -> replacement.
STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)

# Step 3, condition (m>0): suffix -> replacement.
STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)

# Step 4, condition (m>1): suffixes removed; "ion" also needs *S or *T.
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)

_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"  # y is resolved from its context


_LONGEST_FIRST = [
    sorted(rules, key=lambda r: -len(r[0])) for rules in (STEP2, STEP3, [(s, "") for s in STEP4])
]
_SUFFIXES = [re.compile("(?:" + "|".join(s for s, _ in rules) + ")$") for rules in _LONGEST_FIRST]
_REPLACEMENTS = [dict(rules) for rules in _LONGEST_FIRST]
_STEMMED = re.compile("[a-z]{3,}")


def _pattern_of(w: str) -> str:
    """``c`` or ``v`` for each letter; a y is a vowel after a consonant."""
    out, vowel = "", True
    for ch in w:
        vowel = ch in _VOWELS or (ch == "y" and not vowel)
        out += "v" if vowel else "c"
    return out


def _ends_double(w: str, p: str) -> bool:
    return w[-2:-1] == w[-1:] != "" and p[-1] == "c"


def _ends_cvc(w: str, p: str) -> bool:
    return p.endswith("cvc") and w[-1] not in "wxy"


def stem(word: str) -> str:
    """The stem of one word."""
    if not _STEMMED.fullmatch(word):
        return word
    w = word
    if w.endswith(("sses", "ies")):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    p = _pattern_of(w)
    if w.endswith("eed"):
        if "vc" in p[:-3]:
            w, p = w[:-1], p[:-1]
    elif (k := 2 if w.endswith("ed") else 3 if w.endswith("ing") else 0) and "v" in p[:-k]:
        w, p = w[:-k], p[:-k]
        if w.endswith(("at", "bl", "iz")):
            w, p = w + "e", p + "v"
        elif _ends_double(w, p) and w[-1] not in "lsz":
            w, p = w[:-1], p[:-1]
        elif p.count("vc") == 1 and _ends_cvc(w, p):
            w, p = w + "e", p + "v"
    if w.endswith("y") and "v" in p[:-1]:
        w, p = w[:-1] + "i", p[:-1] + "v"
    for suffixes, replacements, least in zip(_SUFFIXES, _REPLACEMENTS, (1, 1, 2)):
        found = suffixes.search(w)
        if found and p.count("vc", 0, found.start()) >= least:
            at, suffix = found.start(), found[0]
            if suffix != "ion" or w[at - 1] in "st":
                w, p = w[:at] + replacements[suffix], p[:at] + _letters_pattern(replacements[suffix])
    if w.endswith("e"):
        m = p.count("vc", 0, len(p) - 1)
        if m > 1 or (m == 1 and not _ends_cvc(w[:-1], p[:-1])):
            w, p = w[:-1], p[:-1]
    if w.endswith("l") and p.count("vc") > 1 and _ends_double(w, p):
        w = w[:-1]
    return w


def _lit(s: str) -> str:
    return "'" + s + "'"


def _letters_pattern(s: str) -> str:
    """Pattern of a replacement suffix (no y in any of them)."""
    return "".join("v" if ch in _VOWELS else "c" for ch in s)


def pattern_sql(w: str) -> str:
    """Consonant/vowel pattern of a lower-case word of letters a-z.

    Vowels are a, e, i, o, u, and y when it follows a consonant.  Runs of y
    alternate, so pairs are resolved first with ``\\G`` continuing a run, then
    the single y left at the end of an odd run.
    """
    t = f"translate({w}, '{_VOWELS}{_CONSONANTS}', '{'v' * 5}{'c' * 20}')"
    after_c = f"regexp_replace({t}, '(?:(?<=c)|(?<=y)\\\\G)yy', 'vc')"
    after_v = f"regexp_replace({after_c}, '(?:(?<=v)|^|(?<=y)\\\\G)yy', 'cv')"
    single_after_c = f"regexp_replace({after_v}, '(?<=c)y', 'v')"
    return f"replace({single_after_c}, 'y', 'c')"


class _Word:
    """SQL snippets about a word ``w`` with pattern ``p`` and a suffix of length k."""

    def __init__(self, w: str, p: str):
        self.w, self.p = w, p

    def n(self, k: int) -> str:
        return f"(length({self.w}) - {k})" if k else f"length({self.w})"

    def stem(self, k: int) -> str:
        return f"left({self.w}, {self.n(k)})" if k else self.w

    def stem_p(self, k: int) -> str:
        return f"left({self.p}, {self.n(k)})" if k else self.p

    def m_gt0(self, k: int) -> str:
        return _D.contains(self.stem_p(k), "vc")

    def m_gt1(self, k: int) -> str:
        return _D.contains_twice(self.stem_p(k), "vc")

    def m_eq1(self, k: int) -> str:
        return f"({self.m_gt0(k)} AND NOT {self.m_gt1(k)})"

    def has_vowel(self, k: int) -> str:
        return _D.contains(self.stem_p(k), "v")

    def ends_double(self, k: int) -> str:
        # Two equal letters, the last a consonant (for "yy" the first may be a vowel).
        n = self.n(k)
        return (
            f"({n} >= 2 AND substr({self.w}, {n}, 1) = substr({self.w}, {n} - 1, 1)"
            f" AND substr({self.p}, {n}, 1) = 'c')"
        )

    def ends_cvc(self, k: int) -> str:
        n = self.n(k)
        return (
            f"({n} >= 3 AND substr({self.p}, {n} - 2, 3) = 'cvc'"
            f" AND substr({self.w}, {n}, 1) NOT IN ('w', 'x', 'y'))"
        )

    def last_of_stem(self, k: int) -> str:
        return f"substr({self.w}, {self.n(k)}, 1)"

    def ends(self, suffix: str) -> str:
        return _D.ends(self.w, suffix)

    def replaced(self, k: int, rep: str) -> tuple[str, str]:
        """(word, pattern) after replacing the last k letters by ``rep``."""
        if not rep:
            return self.stem(k), self.stem_p(k)
        return (
            f"concat({self.stem(k)}, {_lit(rep)})",
            f"concat({self.stem_p(k)}, {_lit(_letters_pattern(rep))})",
        )


class _Spark:
    """Spark SQL spelling of the few constructs that differ between engines.

    String tests use plain functions (no pattern matching) because lambda
    bodies are evaluated per token.
    """

    @staticmethod
    def ends(w: str, suffix: str) -> str:
        return f"endswith({w}, '{suffix}')"

    @staticmethod
    def contains(s: str, sub: str) -> str:
        return f"(instr({s}, '{sub}') > 0)"

    @staticmethod
    def contains_twice(s: str, sub: str) -> str:
        return f"(locate('{sub}', {s}, instr({s}, '{sub}') + {len(sub)}) > 0)"

    @staticmethod
    def struct(**fields) -> str:
        return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"

    @staticmethod
    def transform(arr: str, var: str, body: str) -> str:
        return f"transform({arr}, {var} -> {body})"

    @staticmethod
    def filter(arr: str, var: str, body: str) -> str:
        return f"filter({arr}, {var} -> {body})"

    @staticmethod
    def rlike(x: str, pattern: str) -> str:
        return f"{x} RLIKE '{pattern}'"

    empty_array = "array()"
    pattern = staticmethod(pattern_sql)

    @staticmethod
    def first(arr: str) -> str:
        return f"try_element_at({arr}, 1)"


class _DuckDB:
    """DuckDB spelling, used for reference SQL in tests (no lookbehind in its regexes)."""

    @staticmethod
    def ends(w: str, suffix: str) -> str:
        return f"({w} LIKE '%{suffix}')"

    @staticmethod
    def contains(s: str, sub: str) -> str:
        return f"({s} LIKE '%{sub}%')"

    @staticmethod
    def contains_twice(s: str, sub: str) -> str:
        return f"({s} LIKE '%{sub}%{sub}%')"

    @staticmethod
    def struct(**fields) -> str:
        return "struct_pack(" + ", ".join(f"{k} := {v}" for k, v in fields.items()) + ")"

    @staticmethod
    def transform(arr: str, var: str, body: str) -> str:
        return f"list_transform({arr}, lambda {var}: {body})"

    @staticmethod
    def filter(arr: str, var: str, body: str) -> str:
        return f"list_filter({arr}, lambda {var}: {body})"

    @staticmethod
    def rlike(x: str, pattern: str) -> str:
        return f"regexp_matches({x}, '{pattern}')"

    empty_array = "[]"

    @staticmethod
    def pattern(w: str) -> str:
        return (
            f"list_reduce(string_split({w}, ''), lambda acc, ch: acc || CASE "
            f"WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
            f"WHEN ch = 'y' AND right(acc, 1) = 'c' THEN 'v' ELSE 'c' END, '')"
        )

    @staticmethod
    def first(arr: str) -> str:
        return f"{arr}[1]"


_DIALECTS = {"spark": _Spark, "duckdb": _DuckDB}
_D = _Spark


def _struct(branches: list[tuple[str, tuple[str, str]]], w: _Word) -> str:
    """Struct (w, p) chosen by the first true condition, else unchanged."""
    if not branches:
        return _D.struct(w=w.w, p=w.p)
    ws = " ".join(f"WHEN {c} THEN {v[0]}" for c, v in branches)
    ps = " ".join(f"WHEN {c} THEN {v[1]}" for c, v in branches)
    return _D.struct(w=f"CASE {ws} ELSE {w.w} END", p=f"CASE {ps} ELSE {w.p} END")


def _step1a(x: str) -> str:
    return (
        f"CASE WHEN {_D.ends(x, 'sses')} THEN left({x}, length({x}) - 2) "
        f"WHEN {_D.ends(x, 'ies')} THEN left({x}, length({x}) - 2) "
        f"WHEN {_D.ends(x, 'ss')} THEN {x} "
        f"WHEN {_D.ends(x, 's')} THEN left({x}, length({x}) - 1) "
        f"ELSE {x} END"
    )


def _skip(x: str) -> str:
    return f"(length({x}) <= 2 OR {_D.rlike(x, '[^a-z]')})"


def _step1b(w: _Word) -> str:
    def fix(k: int) -> list[tuple[str, tuple[str, str]]]:
        # Second part of step 1b, applied to the stem left by -ed or -ing.
        stem = _Word(w.stem(k), w.stem_p(k))
        add_e = (f"concat({stem.w}, 'e')", f"concat({stem.p}, 'v')")
        return [
            (f"({stem.ends('at')} OR {stem.ends('bl')} OR {stem.ends('iz')})", add_e),
            (
                f"({stem.ends_double(0)} AND {stem.last_of_stem(0)} NOT IN ('l', 's', 'z'))",
                (stem.stem(1), stem.stem_p(1)),
            ),
            (f"({stem.m_eq1(0)} AND {stem.ends_cvc(0)})", add_e),
        ]

    def nested(k: int) -> str:
        stem = _Word(w.stem(k), w.stem_p(k))
        return _struct(fix(k), stem)

    unchanged = _D.struct(w=w.w, p=w.p)
    return (
        f"CASE WHEN {w.ends('eed')} THEN "
        f"(CASE WHEN {w.m_gt0(3)} THEN {_D.struct(w=w.stem(1), p=w.stem_p(1))} ELSE {unchanged} END) "
        f"WHEN {w.ends('ed')} AND {w.has_vowel(2)} THEN {nested(2)} "
        f"WHEN {w.ends('ing')} AND {w.has_vowel(3)} THEN {nested(3)} "
        f"ELSE {unchanged} END"
    )


def _step1c(w: _Word) -> str:
    return _struct([(f"({w.ends('y')} AND {w.has_vowel(1)})", w.replaced(1, "i"))], w)


def _rule_step(w: _Word, rules, cond) -> str:
    """Longest matching suffix decides; if its condition fails the word is unchanged."""
    ordered = sorted(rules, key=lambda r: -len(r[0]))
    unchanged = (w.w, w.p)
    branches = []
    for suffix, rep in ordered:
        k = len(suffix)
        ok = cond(w, suffix, k)
        branches.append((f"({w.ends(suffix)} AND {ok})", w.replaced(k, rep)))
        branches.append((w.ends(suffix), unchanged))
    return _struct(branches, w)


def _step2(w: _Word) -> str:
    return _rule_step(w, STEP2, lambda w_, s, k: w_.m_gt0(k))


def _step3(w: _Word) -> str:
    return _rule_step(w, STEP3, lambda w_, s, k: w_.m_gt0(k))


def _step4(w: _Word) -> str:
    def cond(w_, s, k):
        if s == "ion":
            return f"({w_.m_gt1(k)} AND {w_.last_of_stem(k)} IN ('s', 't'))"
        return w_.m_gt1(k)

    return _rule_step(w, [(s, "") for s in STEP4], cond)


def _step5a(w: _Word) -> str:
    cond = f"({w.ends('e')} AND ({w.m_gt1(1)} OR ({w.m_eq1(1)} AND NOT {w.ends_cvc(1)})))"
    return _struct([(cond, (w.stem(1), w.stem_p(1)))], w)


def _step5b(w: _Word) -> str:
    cond = f"({w.ends('l')} AND {w.m_gt1(0)} AND {w.ends_double(0)})"
    return f"CASE WHEN {cond} THEN {w.stem(1)} ELSE {w.w} END"


def stem_array_sql(arr: str, dialect: str = "spark") -> str:
    """SQL turning an array of tokens into the array of their stems.

    Order, length and repeats are kept; a null array gives an empty array
    and null tokens are dropped.  ``dialect`` is 'spark' or 'duckdb'.
    """
    global _D
    previous, _D = _D, _DIALECTS[dialect]
    try:
        w = _Word("s.w", "s.p")
        e = _D.filter(f"coalesce({arr}, {_D.empty_array})", "x", "x IS NOT NULL")
        e = _D.transform(e, "x", _D.struct(w=f"IF({_skip('x')}, x, {_step1a('x')})", k=_skip("x")))
        e = _D.transform(e, "s", _D.struct(w="s.w", p=f"IF(s.k, repeat('c', length(s.w)), {_D.pattern('s.w')})"))
        for step in (_step1b, _step1c, _step2, _step3, _step4, _step5a):
            e = _D.transform(e, "s", step(w))
        return _D.transform(e, "s", _step5b(w))
    finally:
        _D = previous


def stem_array(arr: Column | str) -> Column:
    """Column version of :func:`stem_array_sql` for a named array column."""
    if isinstance(arr, str):
        return F.expr(stem_array_sql(f"`{arr}`"))
    raise TypeError("pass the name of an array<string> column")


def stem_word_sql(ref: str, dialect: str = "spark") -> str:
    """SQL for the stem of one token."""
    d = _DIALECTS[dialect]
    wrapped = f"array({ref})" if dialect == "spark" else f"[{ref}]"
    return d.first(stem_array_sql(wrapped, dialect))


def stem_word(c: str) -> Column:
    return F.expr(stem_word_sql(f"`{c}`"))
