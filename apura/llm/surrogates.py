"""Replacement of personal data by keyed surrogates.

E-mail addresses, phone numbers, card numbers, IP addresses and names after a
form of address are detected and replaced by others of the same type and
format: separators stay where they were, a valid card number stays valid, and
a name keeps its gender, script and number of words.

Given and family names have surrogates of their own, so a person is the same with
and without given name. Once a document names somebody after a form of address,
each capitalised mention of these names in it is replaced, wherever it stands. What
follows the last space is the family name; a name that is somebody's family name
is one throughout the document. Initials become other initials. Words such as
"von" stay.

One name or number gets one surrogate everywhere in the corpus, also where it
is written differently. Entities of one format are numbered in a keyed order, and
each number stands for another value of that format, so different entities stay
different. A surrogate may equal what another entity was called before, which
is replaced as well.

Texts without any of this are left as they are and skip the join. A null text
stays null. Repeated rows are changed alike.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apura.llm.rows import join_decisions, row_key
from apura.operators.common import global_rank
from apura.session import materialize

#: Forms of address by gender and script.
TITLES = {
    ("m", "latin"): ("Mr", "Herr", "Monsieur", "Señor"),
    ("f", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"),
    ("m", "cyrillic"): ("господин", "Господин"),
    ("f", "cyrillic"): ("госпожа", "Госпожа"),
}
#: Given names by gender and script, and the parts that family names are built from.
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Marco", "Oscar", "Paul", "Simon", "Tomas", "Victor"),
    ("f", "latin"): ("Alba", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Irene", "Julia", "Laura", "Maria", "Nina", "Olga", "Rosa", "Sofia"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Максим", "Павел"),
    ("f", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
}
FAMILY = {
    "latin": (("Bar", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel", "Lan", "Mar", "Nor", "Pel", "Ros", "Sal", "Tor", "Ver", "Wil"), ("a", "e", "i", "o"), ("ber", "den", "lin", "man", "ner", "sen", "ton", "vik")),
    "cyrillic": (("Бар", "Вол", "Гор", "Кор", "Лан", "Мор", "Пет", "Сол"), ("а", "е", "и", "о"), ("бин", "дин", "лин", "мин", "нин", "син", "тин", "шин")),
}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_UPPER = f"[{''.join(c for c in map(chr, range(0x10000)) if c.isalpha() and c.isupper())}]"
#: A capitalised word, also one like O'Brien, but neither a form of address nor the start of an e-mail address.
_WORD = rf"(?!(?:{_TITLE})\b)(?:{_UPPER}[^\W\d_]*(?:['’]{_UPPER}[^\W\d_]+)+|{_UPPER}[^\W\d_]+)(?![^\W\d_]|@)"
_INITIAL = rf"(?:{_UPPER}\. ?|(?!I ){_UPPER} )"
_PARTICLE = r"(?:(?:v[ao]n(?: de[nr]?)?|de(?: la| las| los)?|del|della|di|da|dos|du) )"
_NAME = rf"{_INITIAL}*{_PARTICLE}?{_WORD}"
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.-])\d{4}(?P<s>[ -]?)\d{4}(?P=s)\d{4}(?P=s)\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\w)",
    "name": rf"(?<!\w)(?:{_TITLE})\.? (?:(?:Dr|Prof)\.? )*(?P<name>{_NAME}(?:[ -]{_NAME})*|{_UPPER}(?!\w))",
}
#: True of every text that any of the patterns finds something in.
MAYBE = rf"@|\d[ .()-]?\d[ .()-]?\d|\d\.\d|(?:{_TITLE})\.? "
_FIND = re.compile("|".join(f"(?P<{kind}_>{p})" for kind, p in PATTERNS.items()))


_PART = re.compile(rf"(?<!\w)(?:{_WORD}|{_UPPER}(?!\w))")

#: Type, canonical value and span: equal values are one entity however written.
Entity = tuple[str, str, int, int]


def _name_parts(m: re.Match) -> list[Entity]:
    """The given and family names after a form of address."""
    title = re.match(r"\w+", m[0])[0]
    gender, script = next(k for k, titles in TITLES.items() if title in titles)
    last = m.string.rfind(" ", *m.span("name"))
    return [
        ("family", f"{script}/{_plain(p[0])}", *p.span()) if p.start() > last else ("given", f"{gender}/{script}/{_plain(p[0])}", *p.span())
        for p in _PART.finditer(m.string, *m.span("name"))
    ]


def _plain(word: str) -> str:
    return word.lower().replace("’", "'")


def _known_names(text: str, start: int, end: int, known: dict[str, tuple[str, str]]) -> Iterator[list[Entity]]:
    """Mentions of known names between two places, also with an s at their end."""
    mention: list[Entity] = []
    for m in _PART.finditer(text, start, end):
        word = _plain(m[0])
        name = word if word in known else word.removesuffix("s")
        if name not in known:
            continue
        if mention and text[mention[-1][3] : m.start()] not in (" ", "-"):
            yield mention
            mention = []
        mention.append((*known[name], m.start(), m.start() + len(name)))
    if mention:
        yield mention


def mentions(text: str | None) -> list[list[Entity]]:
    """What to replace, in order. A name is one mention with an entity for each of its parts."""
    text, found = text or "", []
    for m in _FIND.finditer(text):
        kind = m.lastgroup.rstrip("_")
        if kind == "name":
            found.append(_name_parts(m))
        else:
            found.append([(kind, re.sub(r"\D", "", m[0]) if kind in ("card", "phone") else m[0].lower(), *m.span())])
    names = [e for parts in found for e in parts if e[0] in ("given", "family")]
    if not names:
        return found
    words = [(_plain(text[start:end]), (kind, value)) for kind, value, start, end in names if end - start > 1]
    families = {word: name for word, name in words if name[0] == "family"}
    known = dict(words) | families
    out, at = [], 0
    for parts in found:
        out += _known_names(text, at, parts[0][2], known)
        out.append([(*families.get(_plain(text[e[2] : e[3]]), e[:2]), *e[2:]) for e in parts])
        at = parts[-1][3]
    return [*out, *_known_names(text, at, len(text), known)]


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def form(kind: str, value: str) -> str:
    """What a surrogate keeps of a value. Entities of one kind and form share a range of surrogates."""
    if kind == "email":
        local = value.partition("@")[0]
        return f"{'digits' if local.isdigit() else 'letters'}/{max(len(local), 10)}"
    if kind in ("given", "family"):
        return value.rpartition("/")[0]
    # The first digit of a phone number is most often its country's; card numbers keep whether they start with zero.
    if kind == "phone":
        return f"{value[0]}/{len(value)}"
    return f"{'zero' if value[0] == '0' else 'other'}/{'valid' if _luhn(value) else 'invalid'}/{len(value)}" if kind == "card" else ""


def _scatter(n: int, size: int, key: str) -> int:
    """The keyed place of ``n`` among ``size`` numbers; different numbers have different places."""
    step, start = (int.from_bytes(hashlib.blake2b(part, key=hashlib.sha256(key.encode()).digest()).digest()) for part in (b"step", b"start"))
    step = step % size or 1
    while math.gcd(step, size) > 1:
        step += 1
    return (n * step + start) % size


def surrogate(kind: str, form: str, number: int, key: str) -> str:
    """The canonical value that the entity with this number among those of its form gets.

    Each range is at least as large as the number of different values of its form.
    """
    *kept, last = form.split("/")
    if kind == "email":
        letters = "0123456789" if kept == ["digits"] else "abcdefghijklmnopqrstuvwxyz"
        number = _scatter(number, 9 * len(letters) ** int(last), key)
        number, host = divmod(number, 9)
        body = ""
        for _ in range(int(last)):
            number, at = divmod(number, len(letters))
            body += letters[at]
        return f"{body}@{('mail', 'post', 'inbox')[host % 3]}.example.{('com', 'net', 'org')[host // 3]}"
    if kind == "ip":
        return ".".join(map(str, _scatter(number, 1 << 32, key).to_bytes(4)))
    # Names get longer when all short ones are taken, so there are enough for any number of people.
    if kind == "given":
        names, name = GIVEN[kept[0], last], ""
        number += 1
        while number:
            number, at = divmod(number - 1, len(names))
            name += names[at]
        return f"{form}/{name.lower()}"
    if kind == "family":
        starts, middles, ends = FAMILY[last]
        number, at = divmod(number, len(starts))
        name = starts[at]
        number += 1
        while number:
            number, at = divmod(number - 1, len(middles) * len(ends))
            name += middles[at % len(middles)] + ends[at // len(middles)]
        return f"{form}/{name.lower()}"
    if kind == "phone":
        return kept[0] + str(_scatter(number, 10 ** (int(last) - 1), key)).zfill(int(last) - 1) if int(last) > 1 else kept[0]
    # A card's last digit follows from the others, or is one of the nine that make it invalid.
    wrong = kept[1] == "invalid"
    first = 1 if kept[0] == "zero" else 9
    number = _scatter(number, first * 10 ** (int(last) - 2) * (9 if wrong else 1), key)
    number, off = divmod(number, 9) if wrong else (number, -1)
    digits = str(number + (first == 9) * 10 ** (int(last) - 2)).zfill(int(last) - 1)
    check = next(k for k in range(10) if _luhn(f"{digits}{k}"))
    return f"{digits}{(check + off + 1) % 10}"


def rewrite(kind: str, written: str, new: str) -> str:
    """``new`` in the form in which the original was written."""
    if kind in ("given", "family"):
        name = new.rpartition("/")[2]
        if len(written) == 1:
            return name[0].upper()
        return name.upper() if written.isupper() else name.capitalize()
    if kind in ("card", "phone"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), written)
    return new.upper() if written.isupper() else new


def _over_rows(function: Callable[..., str], *columns: str):
    @F.pandas_udf("string")
    def run(*series: pd.Series) -> pd.Series:
        return pd.Series([function(*row) for row in zip(*series, strict=True)], dtype=object)

    return run(*[F.col(c) for c in columns])


def assign(found: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``new`` for distinct entities, no ``new`` given twice within a kind.

    The entities of a form are numbered in a keyed order, and each number has a surrogate of its own.
    """
    drawn = F.sha2(F.concat(F.lit(f"{key}|"), "value"), 256)
    formed = found.select("kind", "value", _over_rows(form, "kind", "value").alias("form"), drawn.alias("drawn"))
    ranked = materialize(global_rank(formed, [F.asc("kind"), F.asc("form"), F.asc("drawn"), F.asc("value")], "place"))
    first = ranked.groupBy("kind", "form").agg(F.min("place").alias("first"))
    numbered = ranked.join(first, ["kind", "form"]).withColumn("number", (F.col("place") - F.col("first")).cast("long"))
    return numbered.select("kind", "value", _over_rows(lambda k, f, n: surrogate(k, f, n, key), "kind", "form", "number").alias("new"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``, and ``n_replaced``; other columns and all rows stay."""
    maybe = F.coalesce(F.col("text").rlike(MAYBE), F.lit(False))

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def detect(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": v} for k, v in dict.fromkeys(e[:2] for parts in mentions(t) for e in parts)])

    @F.pandas_udf("struct<text: string, n: long>")
    def replace(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        out = []
        for text, pairs in zip(texts, known, strict=True):
            new = {(p["kind"], p["value"]): p["new"] for p in pairs}
            parts, at, n = [], 0, 0
            for mention in mentions(text):
                for kind, value, start, end in mention:
                    parts += [text[at:start], rewrite(kind, text[start:end], new[kind, value])]
                    at = end
                n += 1
            out.append(("".join([*parts, text[at:]]), n))
        return pd.DataFrame(out, columns=["text", "n"])

    suspect = docs.where(maybe)
    found = materialize(suspect.select(row_key().alias("row"), F.explode(detect("text")).alias("e")).select("row", "e.kind", "e.value").distinct())
    assigned = assign(materialize(found.select("kind", "value").distinct()), key)
    by_row = found.join(assigned, ["kind", "value"]).groupBy("row").agg(F.collect_list(F.struct("kind", "value", "new")).alias("known"))
    joined = join_decisions(suspect, by_row).withColumn("known", F.coalesce("known", F.array().cast("array<struct<kind:string,value:string,new:string>>")))
    changed = joined.withColumn("r", replace("doc.text", "known")).select("doc.*", F.col("r").alias("_r"))
    changed = changed.withColumns({"text": F.col("_r.text"), "n_replaced": F.col("_r.n")}).drop("_r")
    return docs.where(~maybe).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(changed)
