"""Personal data and secrets replaced by surrogates of the same kind and format.

A surrogate is a keyed one-to-one mapping of the value within its own shape
(digits to digits, letters to letters of the same case, everything else kept), so
equal values get equal surrogates in every document, and different values get
different ones.  Card numbers keep a valid check digit valid.  Names of persons
become names of the same gender and script; since name lists are short, these
alone can meet, and a surrogate can also be someone's real value in the corpus.
Such clashes are looked for over all documents, and only the values involved are
mapped again until none is left.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import shared_dir
from tidepool.sources.tables import read_table

#: Titles before a name, by gender.
TITLES = {"m": "Mr Herr Monsieur Señor Don Sr г-н".split(), "f": "Mrs Ms Miss Frau Madame Mme Señora Doña Sra г-жа".split(), "": "Dr Prof".split()}
GIVEN = {("m", "latin"): "Adam Bruno Colin David Emil Felix Hugo Ivan Jonas Leo Marco Nils Oscar Paul Ralf Simon Theo Viktor".split(),
         ("f", "latin"): "Alba Bella Clara Diana Emma Flora Greta Helen Irene Julia Lena Maria Nora Olga Paula Rosa Sofia Vera".split(),
         ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим".split(),
         ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Инна Кира Лидия Мария".split()}
#: Syllables that family names are built from.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te".split(),
             "cyrillic": "ба бе бо да де до га го жа за зо ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те ти".split()}
_TITLE = "|".join(re.escape(t) for kind in TITLES.values() for t in kind)
_NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:[-'’][^\W\d_]+)*"
#: Phone numbers: an area code and two groups; any grouping after a country code; ten digits in pairs; four or five groups set apart alike, but no dates.
_PHONE = "|".join([
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d| \d{3}(?!\d))",
    r"(?:\+|00(?=[1-9]\d?\d?[ .-]))\d(?:[ .()/-]{0,3}\d){7,14}",
    r"0[1-9](?:[ .-]?\d\d){4}",
    *(rf"(?!(?:19|20)\d\d{s}\d\d{s}\d\d(?!\d)|\d\d{s}\d\d{s}(?:19|20)\d\d(?!\d))\d{{2,4}}{s}\d{{2,3}}(?:{s}\d{{2,4}}){{2,3}}" for s in (" ", r"\.", "-"))])
#: Kinds of values, in the order in which they are looked for at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "cloud_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": r"""(?i:\b(?:token|secret|password|passwd|api_?key)\b["']?\s*[:=]\s*["']?)(?P<value>[A-Za-z0-9+/_=-]{8,})""",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    # US, Spanish and French numbers of persons.
    "national_id": r"(?<![\w-])(?:(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}|(?:\d{8}|[XYZ]-?\d{7})-?[A-HJ-NP-TV-Z]|[12] \d\d (?:0[1-9]|1[0-2]) \d[\dAB] \d{3} \d{3}(?: \d\d)?)(?![\w-])",
    # Four groups of three digits, the first perhaps shorter, are a number with its thousands or a row of numbers; so is any later part of them.
    "phone": rf"(?<![\w+])(?!\d{{1,3}}(?: \d{{3}}){{3}}(?!\d)|(?<=\d )\d{{3}} \d{{3}})(?:{_PHONE})(?!\d)",
    "person": rf"\b(?P<title>{_TITLE})\.? (?P<name>{_NAME}(?: {_NAME}){{0,2}})",
}
#: A text without any of these holds nothing to replace.
_MAYBE = re.compile("[0-9@=:]")
_TITLES = [t for kind in TITLES.values() for t in kind]
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = ("0123456789", "abcdef")


def _number(key: bytes, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), key=key, digest_size=16).digest())


def permuted(x: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed one-to-one mapping of range(size): Feistel rounds over two halves, repeated until inside."""
    half = 1
    while half * half < size:
        half *= 2
    while True:
        a, b = divmod(x, half)
        for i in range(6):
            a, b = b, (a + _number(key, f"{tweak}/{i}/{b}")) % half
        x = a * half + b
        if x < size:
            return x


def reshaped(value: str, key: bytes, tweak: str = "", fixed: int = 0) -> str:
    """Letters and digits (of a hexadecimal value: hexadecimal ones) after the first ``fixed`` characters exchanged within their classes, one to one per shape."""
    kinds = _HEX if re.fullmatch("[0-9a-f]{16,}", value) else _CLASSES
    classes = [None if i < fixed else next((c for c in kinds if ch in c), None) for i, ch in enumerate(value)]
    x, size = 0, 1
    for ch, c in zip(value, classes):
        if c:
            x, size = x * len(c) + c.index(ch), size * len(c)
    shape = "".join("-" if c is None else c[0] for c in classes)
    x, out = permuted(x, size, key, f"{tweak}{shape}"), []
    for ch, c in zip(reversed(value), reversed(classes)):
        if c:
            x, i = divmod(x, len(c))
            ch = c[i]
        out.append(ch)
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The value's replacement; ``attempt`` counts how often it clashed. ``value`` of a person is 'title name'."""
    tweak = f"{kind}/{attempt}/"
    # Where a short format has no free values left, longer ones do.
    longer = "0" * max(0, attempt - 5)
    if kind == "email":
        name, domain = value.split("@")
        name += longer
        top = domain.rpartition(".")[2]
        return f"{reshaped(name, key, tweak)}@{reshaped(domain[:-len(top) - 1], key, tweak + 'domain')}.{top}"
    if kind == "cloud_key":
        return reshaped(value, key, tweak, fixed=4)
    if kind == "ip":
        x = 0
        for part in value.split("."):
            x = x * 256 + int(part)
        x = permuted(x, 2**32, key, tweak)
        return ".".join(str(x >> s & 255) for s in (24, 16, 8, 0))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        body = reshaped(digits[:-1], key, tweak, fixed=1)
        last = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10
        new = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "phone":
        return reshaped(value + longer, key, tweak, fixed=re.match(r"(?:\+\d{1,3}(?=[ .(-]))?", value).end())
    if kind == "iban":
        return reshaped(value, key, tweak, fixed=2)
    if kind == "person":
        title, _, name = value.partition(" ")
        script = "cyrillic" if re.search("[а-яА-Я]", name) else "latin"
        *first, last = name.casefold().split(" ")
        gender = next((g for g in "mf" if title in TITLES[g]), "mf"[_number(key, "".join(first)) % 2])
        given, x, syllables = GIVEN[gender, script], _number(key, f"family/{last}"), SYLLABLES[script]
        family = "".join(syllables[x // len(syllables)**i % len(syllables)] for i in range(4)).capitalize()
        # A family keeps its name in every mention. Each clash adds a given name, so room never runs out.
        more, taken = _number(key, f"more/{attempt}/{name}"), [given[_number(key, f"given/{f}") % len(given)] for f in first]
        return " ".join([*taken, *(given[more // len(given)**i % len(given)] for i in range(attempt)), family])
    return reshaped(value + longer, key, tweak)


def found(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of everything to replace; a person's value starts with the title."""
    if not _MAYBE.search(text) and not any(t in text for t in _TITLES):
        return
    for m in _FIND.finditer(text):
        kind = next(k for k in PATTERNS if m[k] is not None)
        group = {"secret": "value", "person": "name"}.get(kind, kind)
        yield m.start(group), m.end(group), kind, f"{m['title']} {m['name']}" if kind == "person" else m[group]


def identity(kind: str, value: str) -> str:
    """What makes two values the same one: a person's name without its title."""
    return value.partition(" ")[2] if kind == "person" else value


def values_of(docs: DataFrame) -> DataFrame:
    """(id, kind, value, same) of every value in ``docs`` (id, text), once for each batch of rows at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = {(i, k, v, identity(k, v)) for i, t in zip(batch["id"], batch["text"]) if t for _, _, k, v in found(t)}
            yield pd.DataFrame(list(values), columns=["id", "kind", "value", "same"])

    return docs.mapInPandas(run, "id string, kind string, value string, same string")


def clashes(docs: DataFrame, key: bytes, rounds: int = 100) -> DataFrame:
    """(kind, same, attempt) of the values whose first surrogate is another value's, or a real value.

    Raises an error if some still clash after ``rounds`` attempts, which takes a
    shape with hardly a free value left.
    """
    @F.pandas_udf("string")
    def made(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kind, value, attempt)])

    shared_dir(docs.sparkSession)
    # A person has a row for each title, as the title can decide the surrogate.
    values = values_of(docs).groupBy("kind", "value").agg(F.min("same").alias("same")).withColumn("attempt", F.lit(0))
    for _ in range(rounds):
        named = values.withColumn("new", made("kind", "value", "attempt")).checkpoint()
        # The first value with a surrogate keeps it, unless the surrogate is a real value: those sort before all.
        holders = named.select("kind", "new", "same").union(named.select("kind", F.col("same").alias("new"), F.lit("").alias("same")))
        first = holders.groupBy("kind", "new").agg(F.min("same").alias("first"), F.max("same").alias("last")).where("first < last")
        moved = named.join(first, ["kind", "new"]).where("same != first").select("kind", "same", F.lit(1).alias("moved")).distinct().checkpoint()
        if moved.isEmpty():
            return named.where("attempt > 0").select("kind", "same", "attempt").distinct()
        values = named.join(moved, ["kind", "same"], "left").select("kind", "value", "same", (F.col("attempt") + F.coalesce("moved", F.lit(0))).alias("attempt"))
    raise RuntimeError(f"{moved.count()} values still share a surrogate after {rounds} attempts")


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found value in its text replaced, and how many in ``n_replaced``.

    Other columns stay as they are.  Null texts stay null, repeated rows get equal
    texts.  ``key`` is secret: who has it can undo most surrogates.
    """
    secret = hashlib.sha256(key.encode()).digest()
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    moved = clashes(texts, secret)
    entry = F.struct(F.concat_ws("/", "kind", "same"), "attempt")
    if moved.isEmpty():
        looked_up = docs.withColumn("_attempts", F.lit(None).cast("map<string,int>"))
    else:
        mine = (values_of(texts).select("id", "kind", "same").distinct().join(moved, ["kind", "same"])
                .groupBy("id").agg(F.map_from_entries(F.collect_set(entry)).alias("_attempts")))
        looked_up = docs.join(mine, F.col(id_col).cast("string").eqNullSafe(mine["id"]), "left").select(docs["*"], "_attempts")

    @F.pandas_udf("text string, n long")
    def replaced(text: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        out = []
        for t, tried in zip(text, attempts):
            parts, at, n = [], 0, 0
            for start, end, kind, value in found(t) if t else ():
                parts += t[at:start], surrogate(kind, value, secret, (tried or {}).get(f"{kind}/{identity(kind, value)}", 0))
                at, n = end, n + 1
            out.append(("".join(parts) + t[at:] if n else t, n))
        return pd.DataFrame(out, columns=["text", "n"])

    new = looked_up.withColumn("_new", replaced(F.col(text_col), F.col("_attempts")))
    return new.select(*[F.col("_new.text").alias(c) if c == text_col else F.col(c) for c in docs.columns], F.col("_new.n").alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "local key") -> DataFrame:
    """Every row of ``documents`` with personal data and secrets in its text replaced."""
    return with_surrogates(read_table(spark, root, "documents"), key)
