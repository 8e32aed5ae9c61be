"""Find secrets in texts by their form and by the names they are assigned to.

Three forms count wherever they stand: a value behind a word like "password", an access
key id, and a long hexadecimal number. They find no secret that reaches its name through
a constant, as in ``K = "tr0ub4dor"; db.password = K``. For those, assignments of source
code and configuration files are lexed into a name and the literals of its value. Names of
constants in a value are replaced by what they stand for, joined literals count as one,
and the result is scored by how sensitive the name is and how random the value looks.

Defined cases: null text counts as empty; each row is handled alone, so repeated rows have
equal findings; whole texts are read, in time that grows with their length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

_WORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that hold secrets, with how surely they do.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "accesskey": 1.0, "privatekey": 1.0, "encryptionkey": 1.0, "signingkey": 1.0, "credential": 0.9,
             "bearer": 0.8, "authkey": 0.9, "connectionstring": 0.7}
_SENSITIVE = re.compile("|".join(SENSITIVE))
#: Last parts of names that describe a secret and hold none.
_ABOUT = re.compile(r"(?:count|name|field|file|path|url|uri|length|size|limit|type|ttl|expiry|expires|hint|label|policy|s)$")
#: Values that stand for a secret to be filled in.
_PLACEHOLDER = re.compile(r"change.?me|example|placeholder|your|dummy|redacted|todo|none|null|true|false|undefined|"
                          r"(.)\1*|[<{$%].*|.*\*\*\*.*|x{4,}.*", re.I | re.S)
#: A literal counts as a secret from this score on.
SECRET = 0.5
#: A value joined from more literals than this is computed text, no constant.
MOST_PARTS = 16

_STRING = r'"(?:[^"\\\n]|\\.)*+"' + r"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\]|\\.)*+`"
_TERM = re.compile(rf"({_STRING})|([^\s\"'`,;(){{}}\[\]<>#&|+]++)")
_LEXED = re.compile(
    r"(?<![\w$.-])(?:([A-Za-z_$][\w$.-]*+)|\"([^\"\n=:]{1,80})\"|'([^'\n=:]{1,80})')"        # name, bare or quoted
    r"(?:\[['\"]([^'\"\n]{1,80})['\"]\])?"                                                  # entry of a dictionary
    r"(?:[\x20\t]*+:[\x20\t]*+[A-Za-z][\w.\[\]]*+(?=[\x20\t]*+=))?"                         # type of a variable
    r"[\x20\t]*+(?::=|=>|[:=](?![=~]))[\x20\t]*+"
    rf"((?:{_STRING}|[^\s\"'`,;(){{}}\[\]<>#&|+]++)(?:[\x20\t]*+\+[\x20\t]*+(?:{_STRING}|[^\s\"'`,;(){{}}\[\]<>#&|+]++)){{0,{MOST_PARTS}}}+)")


def name_score(name: str) -> float:
    """How surely a variable or setting of this name holds a secret: 0 to 1."""
    plain = re.sub(r"[^a-z0-9]", "", name.lower())
    found = [SENSITIVE[m] for m in _SENSITIVE.findall(plain)]
    if not found:
        return 0.0
    return max(found) * (0.4 if _ABOUT.search(plain) else 1.0)


def value_score(value: str) -> float:
    """How much a literal looks like a secret: 0 for placeholders and prose, 1 from 64 bits of entropy on."""
    if len(value) < 6 or _PLACEHOLDER.fullmatch(value) or len(value.split()) > 3:
        return 0.0
    n = len(value)
    bits = -sum(c * math.log2(c / n) for c in Counter(value).values())
    return 0.5 + 0.5 * min(1.0, bits / 64)


def _assignments(text: str) -> Iterator[tuple[str, int, int]]:
    """Name and place of the value of each assignment, in the order of the text."""
    at = 0
    while m := _LEXED.search(text, at):
        yield m[4] or m[1] or m[2] or m[3], m.start(5), m.end(5)
        # A bare value can be the name of the next assignment, as in a = b = "c".
        at = m.end() if text[m.start(5)] in "\"'`" else m.start(5)


def assigned_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Start, end, name and score of literals whose value reaches a sensitive name."""
    values: dict[str, tuple] = {}
    waiting = []

    def resolved(start: int, end: int) -> tuple | None:
        """Places of the literals that a value consists of; None if it is computed."""
        parts: dict[tuple[int, int], None] = {}
        terms = list(_TERM.finditer(text, start, end))
        for t in terms:
            constant = None if t[1] else values.get(t[2].lstrip("$"))
            if constant is not None:
                parts.update(dict.fromkeys(constant))
            elif t[1]:
                parts[(t.start() + 1, t.end() - 1)] = None
            elif len(terms) == 1:
                parts[(t.start(), t.end())] = None            # a bare value of a configuration file
            if len(parts) > MOST_PARTS:
                return None
        return tuple(parts)

    for name, start, end in _assignments(text):
        value = resolved(start, end)
        if value:
            values[name] = value
            if name_score(name):
                waiting.append((name, start, end, value))
    for name, start, end, value in waiting:
        if value == ((start, end),):
            value = resolved(start, end) or value             # a constant that is defined further down
        score = name_score(name) * value_score("".join(text[a:b] for a, b in value))
        if score >= SECRET:
            for a, b in value:
                yield a, b, name, score


def findings(text: str | None) -> list[dict]:
    """All findings of a text: kind, start, end (exclusive, in characters), name and score."""
    text = text or ""
    out = [("hex", m.start(), m.end(), None, None) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        out += [("access", m.start(), m.end(), None, None) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        out += [("assign", m.start(), m.end(), None, None) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if ("=" in text or ":" in text) and _SENSITIVE.search(re.sub("[_. -]", "", lower)):
        best: dict[tuple[int, int], tuple] = {}
        for start, end, name, score in assigned_literals(text):
            if start < end:
                best[start, end] = max(best.get((start, end), (0.0, "")), (score, name))
        out += [("literal", *place, name, score) for place, (score, name) in best.items()]
    out.sort(key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), f)) for f in out]


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and findings, an array of (kind, start, end, name, score), for every document."""
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, name: string, score: double>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(findings)

    return docs.select("doc_id", found("text").alias("findings"))


def count_of(found: Column, kind: str) -> Column:
    """Number of findings of a kind."""
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")


def listed(found: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
