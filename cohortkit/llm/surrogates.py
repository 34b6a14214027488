"""Replacing personal data by surrogates of the same kind that keep texts readable and joinable.

Equal entities get equal surrogates in all documents and different entities different ones. Surrogates
depend on a secret key and keep the entity's format: digits stay digits, letters letters, a valid card
number stays valid, a woman's name becomes a woman's name in the same script.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import saved, unused_name

MALE_TITLES = ("Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Dra", "Signora", "Госпожа")
OTHER_TITLES = ("Mx", "Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор")

_TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
_CAPITALISED = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+"
_WORD = re.compile(r"[^\W\d_]+")

#: What counts as an entity, in order of precedence. The group named after the kind is replaced.
ENTITIES = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w)"
    r"|(?<![\w.-])(?P<number>\d{3}-\d{2}-\d{4}|\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?![\w-])"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<!\w)(?P<hex>(?=[a-f]*\d)[0-9a-f]{32,128})(?!\w)"
    r"|(?i:token|secret|password|api[_-]?key)\s*[:=]\s*[\"']?(?P<secret>[A-Za-z0-9_+/-]{12,})"
    r"|(?i:born|date of birth|dob|geboren)(?: (?i:on|am))?\s*:?\s*(?P<born>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\w)"
    r"|(?i:passport|pass|ausweis)(?: (?i:no|nr|number))?\.?\s*:?\s*(?P<passport>[A-Z]{0,2}\d{6,9})(?!\w)"
    rf"|(?<!\w)(?P<title>{_TITLE})\.?\s+(?:(?:{_TITLE})\.?\s+)*(?!(?:{_TITLE})\b)(?P<name>{_CAPITALISED}(?: {_CAPITALISED}){{0,2}})"
)

_INITIALS = "".join(sorted({t[0] for t in MALE_TITLES + FEMALE_TITLES + OTHER_TITLES}))
_SECRET = r"(?i)(?:token|secret|password|api[_-]?key)\s*[:=]"

#: Two capitalised words, the second also being the first of the next two.
_FULL_NAME = re.compile(rf"(?<!\w)(?=({_CAPITALISED}) ({_CAPITALISED}))")

NAMES = ("family", "female", "male")


def may_hold_entities(text: Column) -> Column:
    """Whether ``text`` has what every entity needs; cheap enough to be asked in every pass over the texts."""
    titled = text.rlike(f"(?=[{_INITIALS}])(?:{_TITLE})")
    secret = (text.contains("=") | text.contains(":")) & text.rlike(_SECRET)
    return F.coalesce(text.rlike("[@0-9]") | titled | secret, F.lit(False))


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = "0123456789abcdef"


def _usual_case(name: str) -> str:
    return name.capitalize() if name.isupper() else name


def _given_kind(title: str, name: str) -> str:
    """Gender of a given name by its title, or by its ending where the title tells none."""
    if title in MALE_TITLES or title in FEMALE_TITLES:
        return "male" if title in MALE_TITLES else "female"
    return "female" if name[-1].lower() in "aeiая" else "male"


def entities(text: str | None, known: Callable[[str], str | None] | None = None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every entity; names are one entity a word, so that parts match wholes.

    A name is found by a title before it, and then wherever else the text has one of its words.
    ``known`` tells the kind of words that are names by other evidence.
    """
    out, names = [], {}
    for m in ENTITIES.finditer(text or ""):
        kind = next(k for k in ("email", "ip", "phone", "number", "iban", "hex", "secret", "born", "passport", "name") if m[k])
        if kind != "name":
            out.append((*m.span(kind), kind))
            continue
        words = list(re.finditer(r"\S+", m["name"]))
        for w in words:
            part = "family" if w is words[-1] else _given_kind(m["title"], w[0])
            names.setdefault(_usual_case(w[0]), part)
            out.append((m.start("name") + w.start(), m.start("name") + w.end(), part))
    if not names and not known:
        return out
    starts, again = [a for a, *_ in out], []
    for w in _WORD.finditer(text or ""):
        kind, after = names.get(_usual_case(w[0])), bisect(starts, w.start())
        if not kind and known and w[0][0].isupper():
            kind = known(w[0])
        if kind and (after == 0 or out[after - 1][1] <= w.start()):
            again.append((*w.span(), kind))
    return sorted(out + again)


def full_names(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[str, str, str]]:
    """``(given name, its kind, family name)`` of the people that a text names in full."""
    return [
        (text[a:b], kind, text[c:d])
        for (a, b, kind), (c, d, after) in zip(spans, spans[1:], strict=False)
        if kind in ("female", "male") and after == "family" and text[b:c] == " "
    ]


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256"))


def _same_format(text: str, key: bytes, tweak: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Letters and digits of ``text`` replaced by others of their alphabet, one to one in each format."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    half = len(places) // 2
    left, right = places[:half], places[half:]

    def read(part: list) -> tuple[int, int]:
        value, size = 0, 1
        for i, a in part:
            value, size = value * len(a) + a.index(text[i]), size * len(a)
        return value, size

    (x, m), (y, n) = read(left), read(right)
    for i in range(6):
        x = (x + _draw(key, tweak, i, "left", y)) % m
        y = (y + _draw(key, tweak, i, "right", x)) % n
    out = list(text)
    for value, part in ((x, left), (y, right)):
        for i, a in reversed(part):
            value, at = divmod(value, len(a))
            out[i] = a[at]
    return "".join(out)


def _luhn(digits: str) -> int:
    """Check digit that makes ``digits`` a valid card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(x - 9 * (x > 9) for x in doubled) % 10


def _name(word: str, kind: str, key: bytes, attempt: int) -> str:
    """A made-up name in the script of ``word``, with an ending that fits its gender."""
    cyrillic = "а" <= word[0].lower() <= "я"
    consonants, vowels = ("бвгдзклмнпрст", "аеио") if cyrillic else ("bdfgklmnprstvz", "aeio")
    endings = {"male": "н" if cyrillic else "n", "female": "а" if cyrillic else "a", "family": "ов" if cyrillic else "er"}
    draw, out = _draw(key, kind, _usual_case(word), attempt), ""
    for _ in range(3 + attempt):
        draw, c = divmod(draw, len(consonants))
        draw, v = divmod(draw, len(vowels))
        out += consonants[c] + vowels[v]
    out = (out[:-1] if kind != "male" else out) + endings[kind]
    return out.upper() if word.isupper() else out.capitalize()


def surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of an entity; further attempts give others."""
    tweak = f"{kind}{attempt}"
    if kind in ("male", "female", "family"):
        return _name(value, kind, key, attempt)
    if kind == "email":
        local, _, domain = value.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{_same_format(local, key, tweak + domain)}@{_same_format(host, key, 'host')}.{top}"
    if kind == "ip":
        packed = bytes(map(int, value.split("."))).hex()
        return ".".join(map(str, bytes.fromhex(_same_format(packed, key, tweak, (_HEX,)))))
    if kind == "number" and "-" not in value[:4]:
        digits = re.sub(r"\D", "", value)
        head = _same_format(digits[:-1], key, tweak)
        new = iter(head + str((int(digits[-1]) - _luhn(digits[:-1]) + _luhn(head)) % 10))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "phone" and value[0] == "+":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return code + _same_format(value[len(code) :], key, tweak)
    if kind == "hex":
        return _same_format(value, key, tweak, (_HEX,))
    if kind == "born":
        style = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
        try:
            # The same shift for all dates keeps them apart; a whole number of weeks and about a year or more.
            return (datetime.strptime(value, style) - timedelta(weeks=50 + _draw(key, tweak) % 100)).strftime(style)
        except (ValueError, OverflowError):
            return _same_format(value, key, tweak)
    if kind == "iban":
        return value[:2] + _same_format(value[2:], key, tweak)
    return _same_format(value, key, tweak)


def entity_id(value: str, kind: str, key: bytes) -> str:
    """A keyed hash by which an entity is known; spellings of a name that differ in case share it."""
    return hmac.digest(key, (value.lower() if kind in NAMES else value).encode(), "sha256").hex()[:32]


DRAWN = "kind: string, id: string, surrogate: string, surrogate_id: string"


def _drawn(value: str, kind: str, key: bytes, attempt: int = 0, own: str = "") -> tuple[str, str]:
    """A surrogate and its id; ``own`` makes the draws of entities with equal values differ."""
    new = surrogate(value.capitalize() if kind in NAMES else value, kind, key + own.encode(), attempt)
    return new, entity_id(new, kind, key)


def distinct_surrogates(drawn: DataFrame, key: bytes, rounds: int = 20) -> DataFrame:
    """``(kind, id, surrogate)`` for the distinct entities of ``drawn``, no surrogate twice.

    Where two entities draw the same surrogate, or one that is itself an entity of the corpus, all but
    the first draw again, from the surrogate they had. Names clash whatever their case. An error is
    raised if ``rounds`` do not settle all, so none is left in doubt.
    """

    @F.pandas_udf("surrogate string, surrogate_id string")
    def draw(value: pd.Series, kind: pd.Series, attempt: pd.Series, own: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_drawn(v, k, key, int(a), i) for v, k, a, i in zip(value, kind, attempt, own, strict=True)], columns=["surrogate", "surrogate_id"])

    columns = ["kind", "id", "attempt", "surrogate", "surrogate_id"]
    state = saved(drawn.select("kind", "id", F.lit(0).alias("attempt"), "surrogate", "surrogate_id").distinct())
    taken = state.select(F.col("id").alias("surrogate_id")).distinct().withColumn("real", F.lit(True))
    for _ in range(rounds):
        rank = F.struct("attempt", "kind", "id")
        first = state.groupBy("surrogate_id").agg(F.min(rank).alias("first"))
        checked = state.join(first, "surrogate_id").join(taken, "surrogate_id", "left")
        checked = saved(checked.select(*columns, (F.coalesce("real", F.lit(False)) | (rank != F.col("first"))).alias("again")))
        if checked.where("again").isEmpty():
            return checked.select("kind", "id", "surrogate")
        redrawn = checked.where("again").withColumn("attempt", F.col("attempt") + 1).withColumn("new", draw("surrogate", "kind", "attempt", "id"))
        state = saved(checked.where("not again").select(*columns).union(redrawn.select("kind", "id", "attempt", "new.surrogate", "new.surrogate_id")))
    raise RuntimeError(f"entities still share surrogates after {rounds} rounds")


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and ``n_replaced`` entities counted.

    ``docs`` needs ``doc_id`` and ``text``; a column ``n_replaced`` that it already has is replaced. A full
    name that has a title in one document is replaced in all others too. Only texts that may hold an
    entity go to Python and through the join. Null and empty texts, and texts without entities, are
    unchanged. Repeated rows get equal replacements.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    @F.pandas_udf(f"array<struct<{DRAWN}>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                spans = entities(text)
                rows = [(kind, entity_id(value, kind, key), *_drawn(value, kind, key)) for value, kind in sorted({(text[a:b], k) for a, b, k in spans})]
                # Of a person, the kind of the given name stands in place of a surrogate.
                rows += [("person", entity_id(f"{given} {family}", "family", key), kind, "") for given, kind, family in full_names(text or "", spans)]
                out.append([dict(zip(("kind", "id", "surrogate", "surrogate_id"), r, strict=True)) for r in rows])
            yield pd.Series(out, dtype="object")

    @F.pandas_udf("array<struct<person: string, given: string, family: string>>")
    def pairs_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pairs = [sorted({m.groups() for m in _FULL_NAME.finditer(text)}) for text in batch]
            yield pd.Series([[dict(person=entity_id(f"{a} {b}", "family", key), given=entity_id(a, "family", key), family=entity_id(b, "family", key)) for a, b in p] for p in pairs], dtype="object")

    @F.pandas_udf("struct<text: string, n_replaced: int>")
    def replace(text: pd.Series, pairs: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, pairs, strict=True):
            new = {(p["kind"], p["id"]): p["surrogate"] for p in found} if found is not None else {}
            named = {i: kind for kind, i in sorted(new, reverse=True) if kind in NAMES}
            known = (lambda word, named=named: named.get(entity_id(word, "family", key))) if named else None
            parts, at = [], 0
            spans = entities(t, known) if new else []
            for a, b, kind in spans:
                value = new[kind, entity_id(t[a:b], kind, key)]
                parts += [t[at:a], value.upper() if kind in NAMES and t[a:b].isupper() else value]
                at = b
            rows.append((t if not spans else "".join(parts) + t[at:], len(spans)))
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    docs = docs.drop("n_replaced")
    columns = docs.columns
    may = may_hold_entities(F.col("text"))
    found = saved(docs.where(may).select("doc_id", F.explode(find("text")).alias("e")).select("doc_id", "e.*").distinct())
    drawn, people = found.where("kind != 'person'"), found.where("kind = 'person'").select(F.col("id").alias("person"), F.col("surrogate").alias("sex")).distinct()
    places = drawn.select("doc_id", "kind", "id")
    if not people.isEmpty():
        two_capitals = F.coalesce(F.col("text").rlike(r"\p{Lu}\p{L}+ \p{Lu}\p{L}"), F.lit(False))
        named = docs.where(two_capitals).select("doc_id", F.explode(pairs_of("text")).alias("e")).select("doc_id", "e.*").join(people, "person")
        both = F.array(F.struct(F.col("sex").alias("kind"), F.col("given").alias("id")), F.struct(F.lit("family").alias("kind"), F.col("family").alias("id")))
        places = places.union(named.select("doc_id", F.inline(both))).distinct()
        may = may | two_capitals
    owner, pairs, new = (unused_name(docs, x) for x in ("entity_doc", "entity_pairs", "entity_new"))
    known = places.join(distinct_surrogates(drawn, key), ["kind", "id"])
    by_doc = known.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list(F.struct("kind", "id", "surrogate")).alias(pairs))
    changed = docs.where(may).join(by_doc, docs["doc_id"].eqNullSafe(F.col(owner)), "left").withColumn(new, replace("text", pairs))
    changed = changed.select(*[F.col(f"{new}.text").alias(c) if c == "text" else docs[c] for c in columns], F.col(f"{new}.n_replaced").alias("n_replaced"))
    return docs.where(~may).withColumn("n_replaced", F.lit(0)).select(*columns, "n_replaced").unionByName(changed)
