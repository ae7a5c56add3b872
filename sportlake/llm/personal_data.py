"""Personal data: rules find the certain spans, boosted trees pick further ones from loose candidates.

High-recall patterns propose overlapping spans of number-like and address-like text.
Boosted trees see their format and context. They learn from the spans that the rules
confirm, each written in other ways that the rules miss, and from harmless text such as
dates and order numbers in the same places; for secrets, from values assigned to names
like token or password, against such values elsewhere. A threshold calibrated on all held-back
examples decides which candidates are redacted too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sportlake.llm.text import batches
from sportlake.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),  # starts only where digits start, so long runs are read once
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_CANDIDATES = {"number": (re.compile(r"\+?\(?[0-9][0-9().\x20/-]{5,}[0-9]"), re.compile(r"[0-9]{7,}")), "address": (re.compile(r"[^\s@]{1,64}@[^\s@]{1,255}"),), "secret": (re.compile(r"(?<![\w+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{16,}"),)}
_SECRET_NAME = r"token|secret|passw|credential|api.?key"
_ASSIGNED_SECRET = re.compile(rf"(?i)(?:{_SECRET_NAME})\w{{0,20}}[\"']? ?[=:] ?[\"']?([A-Za-z0-9_+/=-]{{16,}})")
#: Examples that the trees are fitted to at most, share of true ones that the threshold must reach, and tree sizes.
FITTED, PRECISION, TREES, DEPTH = 200_000, 0.95, 10, 4


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in found.split(".")))
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the rules confirm, by kind, then start: leftmost and not overlapping within a kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # an address is searched from its @, for it can only start in the run of characters before it
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for kind, pattern in _NUMBERS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 2]
    digits = re.sub("[^0-9]", "", span)
    parts = re.findall("[0-9]+", span)
    return [
        float(x)
        for x in (
            min(len(digits), 40), min(len(span), 80), span.count("."), span.count("-") + span.count(" "), "(" in span, "@" in span, span[:1] == "+",
            passes_luhn(digits) if digits else 0, max((min(len(p), 20) for p in parts), default=0), len(parts),
            before[-1:].isalnum(), after[:1].isalnum(), '"' in before or "=" in before, sum(c.isalpha() for c in before),
            min(sum(c.isalpha() for c in span), 80), re.search(_SECRET_NAME, before.lower()) is not None,
        )
    ]


def _other_forms(kind: str, span: str) -> tuple[list[str], list[str]]:
    """Other ways to write a confirmed span, and harmless text that looks like it."""
    if kind == "email":
        name, host = span.split("@")
        return [span, f"{name}@ü{host}", f"{name}@{host.replace('.', 'é.', 1)}"], [f"{name}@{host.split('.')[0]}", f"@{host.split('.')[0]}"]
    if kind == "ip":  # all valid ones are confirmed, so what else has this form is none
        return [], [f"{part}{span[span.index('.') :]}" for part in (999, 2024)]
    digits, draw = re.sub("[^0-9]", "", span), crc32(span.encode())
    year, month, day = 1950 + draw % 90, 1 + draw // 90 % 12, 1 + draw // 1080 % 28
    harmless = [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month:02}/{day:02}/{year}", f"{year}-{month:02}-{day:02} {draw % 24:02}", f"{year}-{year + 1}"]
    harmless += [digits[-n:] for n in (7, 8, 9, 10, 12)]
    if kind == "phone":
        local = re.sub(r"\A\+[0-9]{1,3}[\x20.-]*(?=[(0-9])", "", span) if re.search("[^0-9]", span[1:]) else span[1:]
        return [local, span[1:], *(sep.join(re.findall("[0-9]+", local)) for sep in (" ", "-", ".", "/", ""))], harmless
    wrong = digits[:-1] + str((int(digits[-1]) + 1 + draw % 9) % 10)
    grouped = lambda x, sep: sep.join(x[i : i + 4] for i in range(0, len(x), 4))
    return [span, f"{digits} {digits}", *(grouped(digits, sep) for sep in " -./")], [*harmless, wrong, f"{wrong} {wrong}", *(grouped(wrong, sep) for sep in " -./")]


def examples(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[float, list[float]]]:
    """Labels and features of personal and harmless text in the places of the confirmed spans."""
    found = []
    for kind, start, end in certain:
        before, after = text[max(0, start - 12) : start], text[end : end + 2]
        personal, harmless = _other_forms(kind, text[start:end])
        inside = [("e", re.sub("[^0-9]", "", x), "b") for x in personal if kind in ("card", "phone")]  # digits of a longer token
        for label, left, form, right in [*((1.0, "", x, "") for x in personal), *((0.0, "", x, "") for x in harmless), *((0.0, *x) for x in inside)]:
            at = len(before) + len(left)
            found.append((label, _features(before + left + form + right + after, at, at + len(form))))
    for m in _ASSIGNED_SECRET.finditer(text):
        value = m[1]
        found.append((1.0, _features(text, *m.span(1))))
        for left, form in (("see commit ", value), ('revision = "', value), (text[max(0, m.start(1) - 12) : m.start(1)], "x" * len(value)), ("in the file ", f"{value[:4]}-report-2024-03")):
            found.append((0.0, _features(f"{left}{form} ", len(left), len(left) + len(form))))
    return found


def candidates(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[float]]]:
    """Loose spans that the rules do not confirm, with their features."""
    known = {x[1:] for x in certain}
    spans = {m.span(): kind for kind, patterns in _CANDIDATES.items() for p in patterns for m in p.finditer(text)}
    return [(kind, a, b, _features(text, a, b)) for (a, b), kind in sorted(spans.items()) if (a, b) not in known]


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_LOOSE = "array<struct<kind:string,start:int,end:int,features:array<double>>>"
_EXAMPLES = "array<struct<label:double,features:array<double>>>"


def _scanned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    features = ("features", pa.list_(pa.float64()))
    for part in parts:
        texts = part.column(1).to_pylist()
        for a, b in batches(texts):
            certain = [certain_spans(t or "") for t in texts[a:b]]
            more, shown = ([f(t or "", c) for t, c in zip(texts[a:b], certain, strict=True)] for f in (candidates, examples))
            named = lambda rows, names: [[dict(zip(names, x, strict=True)) for x in row] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).slice(a, b - a),
                    pa.array(named(certain, ["kind", "start", "end"]), pa.list_(pa.struct(span))),
                    pa.array(named(more, ["kind", "start", "end", "features"]), pa.list_(pa.struct([*span, features]))),
                    pa.array(named(shown, ["label", "features"]), pa.list_(pa.struct([("label", pa.float64()), features]))),
                ],
                ["doc_id", "certain", "loose", "examples"],
            )


def _accepted(loose: DataFrame, shown: DataFrame) -> DataFrame | None:
    """Candidates that the trees accept, or None if there is nothing to learn from."""
    shown = shown.withColumn("vector", array_to_vector("features")).withColumn("fold", F.pmod(F.xxhash64("row"), F.lit(4)))  # all examples of a text are in one fold
    n, positive = shown.where("fold > 0").agg(F.count("*"), F.sum("label")).first()
    if not n or positive in (0.0, float(n)):
        return None
    draw = F.pmod(F.xxhash64("row", "features"), F.lit(1 << 30)) / (1 << 30)
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=4).fit(shown.where("fold > 0").where(draw < FITTED / n))
    scored = lambda df: model.transform(df).withColumn("chance", F.round(vector_to_array("probability")[1], 2))
    steps = scored(shown.where("fold = 0")).groupBy("chance").agg(F.count("*").alias("n"), F.sum("label").alias("true")).orderBy(F.desc("chance")).toPandas()
    precise = steps.chance[steps.true.cumsum() / steps.n.cumsum() >= PRECISION]
    return scored(loose.withColumn("vector", array_to_vector("features"))).where(F.col("chance") >= (precise.min() if len(precise) else 2.0))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: doc_id, certain and spans.

    Takes doc_id and text; other columns are ignored, and a null text is empty. A
    span is (kind, start, end) in characters, the end exclusive. `certain` holds what
    the rules confirm (kinds email, ip, card and phone); `spans` adds what the trees
    accept (number, address and secret) where it overlaps no other span.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scanned, f"doc_id long, certain {_SPANS}, loose {_LOOSE}, examples {_EXAMPLES}")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    accepted = _accepted(rows.select("row", F.inline("loose")), rows.select("row", F.inline("examples")))
    if accepted is None:
        return rows.select("doc_id", "certain", F.col("certain").alias("spans"))
    more = accepted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("more"))
    apart = lambda x, y: (x.start >= y.end) | (y.start >= x.end)

    def add(spans, x):
        return F.when(F.forall(spans, lambda y: apart(x, y)), F.concat(spans, F.array(F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"))))).otherwise(spans)

    joined = rows.join(more, "row", "left")
    return joined.select("doc_id", "certain", F.when(F.col("more").isNull(), F.col("certain")).otherwise(F.aggregate("more", F.col("certain"), add)).alias("spans"))


@F.pandas_udf(StringType())
def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with its spans replaced by their kind in brackets; overlapping spans become one."""

    def mask(text: str, found: list) -> str:
        out, done = [], 0
        for start, end, kind in sorted((x["start"], x["end"], x["kind"]) for x in found):
            if start >= done:
                out += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    return pd.Series([mask(t or "", s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda x: x.kind == kind)


def listed(spans: str) -> Column:
    """A column of spans as kind:start:end, joined by commas, by kind and then start."""
    ordered = F.concat(*(F.array_sort(of_kind(spans, k)) for k in (*KINDS, *_CANDIDATES)))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole `documents` table, as counts, a digest of the certain spans and a list of all."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.size(of_kind("certain", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("certain").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
