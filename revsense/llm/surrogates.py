"""Replace personal data by keyed surrogates of the same kind and format.

The same person, number or address gets the same surrogate in every document,
and different ones get different surrogates: after each assignment, Spark looks
for surrogates that meet each other or a real value and draws those again.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import durable_path, fresh_path, path_exists, publish_text, read_text

#: Titles that tell a name's gender; a doctor's stays open.
MALE, FEMALE, OPEN = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"), ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"), ("Dr",)
#: Common given names that tell a person without a title, when another name follows.
GIVEN_MALE = tuple("James John Robert Michael William David Thomas Peter Paul Hans Klaus Jürgen Pierre Jean José Juan Carlos Иван Сергей Пётр Γιώργος Νίκος".split())
GIVEN_FEMALE = tuple("Mary Jennifer Linda Elizabeth Susan Sarah Emma Anna Maria Ursula Sabine Marie Sophie Carmen Ana Lucía Анна Мария Ольга Μαρία Ελένη".split())
#: Syllables for surrogate names by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "jo", "ka", "le", "mi", "no", "pe", "ra", "sa", "ti", "vo", "zu"),
    "greek": ("βα", "γε", "δι", "ζο", "θα", "κε", "λι", "μο", "να", "ξε", "πι", "ρο", "σα", "τε", "φι", "χο"),
    "cyrillic": ("ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"),
}
#: Last letters of given names: male, female.
_LAST = {"latin": "na", "greek": "ςα", "cyrillic": "на"}
_NAME = r"[^\W\d_a-zà-ÿа-яα-ω][\w'’-]+"
_PATTERNS = {
    "secret": re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b\s*[:=]\s*[\"']?([\w+/=-]{8,})"),
    "email": re.compile(r"(?<![\w.+%-])[\w+%-]+(?:\.[\w+%-]+)*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "card": re.compile(r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)"),
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}|\d{3}[.-]\d{3})[ .-]\d{3,4}(?!\d)|\+\d[\d .-]{6,16}\d(?!\d)"),
    "name": re.compile(rf"\b(?:({'|'.join(MALE + FEMALE + OPEN)})\b\.? +({_NAME}(?: {_NAME})?)|(({'|'.join(GIVEN_MALE + GIVEN_FEMALE)}) {_NAME}))"),
}
#: A text without any of these cannot hold the kind; secrets are looked for in lower case.
_NEEDS = {
    "secret": ("token", "secret", "passw", "key"),
    "email": ("@",),
    "name": ("Mr", "Ms", "Miss", "Mme", "Madame", "Monsieur", "Herr", "Frau", "Señor", "Sr", "Dr", "г-", *GIVEN_MALE, *GIVEN_FEMALE),
}
#: A capitalised word and the one after it.
_MENTION = re.compile(rf"\b({_NAME})(?= ({_NAME}))?")
_DIGITS = re.compile(r"\d")
_ROUNDS = 60


def _find_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """People named with a title or a common given name, and every later or earlier mention of them."""
    people: dict[str, str] = {}
    for title, titled, full, given in _PATTERNS["name"].findall(text):
        gender = "m" if title in MALE or given in GIVEN_MALE else "f" if title in FEMALE or given in GIVEN_FEMALE else "?"
        identity = people.setdefault(titled or full, f"{gender}:{titled or full}")
        for word in (titled or full).split(" "):
            # A single word stands for the first full name that it is part of.
            if " " not in people.get(word, ""):
                people[word] = identity
    end = 0
    for mention in _MENTION.finditer(text) if people else ():
        word, both = mention[1], f"{mention[1]} {mention[2]}"
        own = both if both in people else word
        if mention.start() >= end and own in people:
            end = mention.start() + len(own)
            yield mention.start(), end, "name", people[own]


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and identity of the personal data in a text, in order, without overlaps.

    The identity leaves out case and separators, so that one number in two formats is one entity.
    A surname or given name alone has the identity of the full name in the same text.
    """
    found: list[tuple[int, int, str, str]] = []
    digits, lower = _DIGITS.search(text), text.lower()
    for kind, pattern in _PATTERNS.items():
        if not (any(need in (lower if kind == "secret" else text) for need in _NEEDS[kind]) if kind in _NEEDS else digits):
            continue
        if kind == "name":
            found += _find_names(text)
            continue
        for match in pattern.finditer(text):
            start, end = match.span(1 if kind == "secret" else 0)
            own = text[start:end]
            if kind in ("card", "phone"):
                own = re.sub(r"\D", "", own)
            found.append((start, end, kind, own.lower() if kind == "email" else own))
    out: list[tuple[int, int, str, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def _checked(digits: str) -> bool:
    """True when a card number's last digit fits the others."""
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def surrogate(kind: str, identity: str, attempt: int, key: bytes) -> str:
    """The replacement of an entity, as an identity of the same kind.

    Names and addresses grow longer with the attempts, so that there are always
    enough of them, however many short ones a corpus has.
    """
    seed = f"{kind}\0{identity}\0{attempt}".encode()
    drawn = b"".join(hashlib.blake2b(seed + bytes([i % 256]), key=key).digest() for i in range(len(identity) // 64 + 1))
    if kind == "name":
        gender, name = identity.split(":", 1)
        script = "cyrillic" if re.search("[а-яА-Я]", name) else "greek" if re.search("[α-ωΑ-Ω]", name) else "latin"
        parts = []
        for k, part in enumerate(name.split(" ")):
            own = hashlib.blake2b(seed + f"/{k}".encode(), key=key).digest()
            word = "".join(SYLLABLES[script][b % 16] for b in own[: max(3, min(6, (len(part) + 1) // 2)) + attempt // 3])
            last = _LAST[script][{"m": 0, "f": 1}.get(gender, own[-1] % 2)]
            parts.append((word + last if k == 0 else word).capitalize())
        return f"{gender}:{' '.join(parts)}"
    if kind == "ip":
        span = {1: (1, 9), 2: (10, 90), 3: (100, 155)}
        sizes = [span[min(3, len(part) + attempt // 3)] for part in identity.split(".")]
        return ".".join(str(low + int.from_bytes(drawn[2 * i : 2 * i + 2], "big") % many) for i, (low, many) in enumerate(sizes))
    fixed = identity.rfind(".") if kind == "email" else len(identity)
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-fA-F]+", identity)
    out = []
    for i, (c, b) in enumerate(zip(identity, drawn)):
        if i >= fixed or not c.isalnum() or (i == 0 and kind in ("card", "phone")):
            out.append(c)
        elif hexadecimal:
            out.append("0123456789abcdef"[b % 16] if c.islower() or c.isdigit() else "0123456789ABCDEF"[b % 16])
        elif c.isdigit():
            out.append(str(b % 10))
        else:
            letter = chr(97 + b % 26)
            out.append(letter.upper() if c.isupper() else letter)
    if kind == "card" and _checked(identity):
        out[-1] = next(d for d in "0123456789" if _checked("".join(out[:-1]) + d))
    return "".join(out)


def _in_format(original: str, kind: str, identity: str, new: str) -> str:
    """Lay a surrogate into the original's separators and case; part of a name gets the same part of its surrogate."""
    if kind == "name":
        whole, name = new.split(":", 1)[1], identity.split(":", 1)[1]
        return whole if original == name else whole.split(" ")[name.split(" ").index(original)]
    if kind in ("card", "phone"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new)) if kind == "email" else new


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, *e[2:]) for i, text in zip(batch.column(0).to_pylist(), batch.column(1)) if text.is_valid for e in set(find_entities(text.as_py()))]
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))], ["id", "kind", "identity"])


def _drawn(key: bytes):
    def run(batches):
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            yield pa.record_batch([*batch.columns, pa.array([surrogate(*r, key) for r in rows], pa.string())], [*batch.schema.names, "surrogate"])

    return run


def _redraws(spark: SparkSession, entities: DataFrame, key: bytes) -> DataFrame:
    """How often each entity's surrogate had to be drawn again until all differ; others have no row."""
    again = spark.createDataFrame([], "kind string, identity string, attempt int")
    for _ in range(_ROUNDS):
        tried = entities.join(again, ["kind", "identity"], "left").select("kind", "identity", F.coalesce("attempt", F.lit(0)).alias("attempt"))
        path = fresh_path(spark, "surrogates")
        tried.mapInArrow(_drawn(key), "kind string, identity string, attempt int, surrogate string").write.parquet(path)
        drawn = spark.read.parquet(path)
        # The entity that has held a surrogate for longest keeps it.
        held = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity")).alias("holder"), F.count("*").alias("n")).where("n > 1")
        shared = drawn.join(held, ["kind", "surrogate"]).where(F.col("identity") != F.col("holder.identity")).select("kind", "identity")
        real = drawn.join(entities.withColumnRenamed("identity", "surrogate"), ["kind", "surrogate"], "left_semi").select("kind", "identity")
        clashes = shared.unionByName(real).distinct().withColumn("more", F.lit(1)).checkpoint()
        again = drawn.join(clashes, ["kind", "identity"], "left").select("kind", "identity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")).where("attempt > 0")
        if clashes.isEmpty():
            return again
    raise RuntimeError("too few distinct surrogates for this many entities")


_REPLACED = "id bigint, text string, entities array<struct<kind:string,start:int,end:int,surrogate:string>>"


def _replaced(key: bytes):
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())]))

    def run(batches):
        for batch in batches:
            texts, all_found = [], []
            for text, redraws in zip(batch.column(1), batch.column(2)):
                text, redraws = text.as_py(), dict(redraws.as_py() or ())
                parts, at, found = [], 0, []
                for start, end, kind, identity in find_entities(text or ""):
                    new = _in_format(text[start:end], kind, identity, surrogate(kind, identity, redraws.get(f"{kind}:{identity}", 0), key))
                    parts += [text[at:start], new]
                    found.append({"kind": kind, "start": start, "end": end, "surrogate": new})
                    at = end
                texts.append("".join([*parts, text[at:]]) if parts else text)
                all_found.append(found)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(all_found, kind_of)], ["id", "text", "entities"])

    return run


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone and card numbers, secrets and names.

    Names are found by a title or a common given name before them; from then on
    each of their words counts as a mention wherever it stands capitalised in
    the same text, even if it is also an ordinary word.

    ``secret`` keys the surrogates: with the same secret, equal data gets equal
    surrogates.  A surrogate has the original's length and separators (a name its
    script and gender), is unlike every real value found, and stands for one entity
    only.  Returns one row per input row: key, text and entities (kind, start and
    end in the original text, surrogate); a null text stays null.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    own = hashlib.blake2b(secret.encode(), digest_size=32).digest()
    path = fresh_path(spark, "personal-data")
    docs.mapInArrow(_found, "id bigint, kind string, identity string").write.parquet(path)
    found = spark.read.schema("id bigint, kind string, identity string").parquet(path)
    entities = found.select("kind", "identity").distinct()
    redraws = (
        found.join(_redraws(spark, entities, own), ["kind", "identity"])
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "identity"), "attempt"))).alias("redraws"))
    )
    joined = docs.join(redraws, "id", "left").select("id", "text", "redraws")
    return joined.mapInArrow(_replaced(own), _REPLACED).withColumnsRenamed({"id": key, "text": text})


def _own_secret(spark: SparkSession) -> str:
    """A random secret, drawn once and kept in the shared folder, so that later runs give equal surrogates."""
    folder = durable_path(spark, "surrogates")
    if not path_exists(spark, f"{folder}/secret"):
        publish_text(spark, folder, "secret", secrets.token_hex(32))
    return read_text(spark, f"{folder}/secret")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the personal data of all documents, keyed by ``revsense.surrogate.secret`` or else a random secret."""
    secret = spark.conf.get("revsense.surrogate.secret", None) or _own_secret(spark)
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), secret)
