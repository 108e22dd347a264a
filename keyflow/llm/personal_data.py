"""Find and redact personal data with Spark SQL functions only.

Strict formats (email, ip, card, phone) always count.  For data without a
strict format, broad patterns propose overlapping candidate spans, and gradient
boosted trees score each from its format and the text before it.  A candidate
is taken when its score reaches the threshold calibrated for its pattern.  The
trees are written out as SQL expressions, so documents are searched in one
pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import table

#: Matches start where nothing before could belong to them, so each run of characters is tried once.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Broad patterns: long words with digits, and groups of digits as in national phone or identity numbers.
SECRET = r"(?<![\w/+=-])(?=[A-Za-z_/+=-]*+[0-9])[\w/+=-]{16,}+"
NUMBER = r"(?<![\w.,:/-])\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){0,2}(?![\w:/-]|[.,][0-9])"

#: Span kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
BROAD_KINDS = {"secret": SECRET, "number": NUMBER}
CONTEXT = 24
#: Words that announce a secret, or a phone or identity number.
SECRET_WORDS = "key|token|secret|passw|pwd|auth|credential|bearer"
NUMBER_WORDS = "phone|tel|call|mobile|fax|contact|ssn|social|passport|tax id"
OTHER_WORDS = "commit|sha|hash|digest|version|file|order|isbn|page|build|date|table|total|item"

TRAINING_ROWS = 4000
PRECISION = 0.95


class SpanModel(NamedTuple):
    """Trees as nested ``(feature, limit, below, above)`` or a value; the least score by kind."""

    trees: list
    thresholds: dict[str, float]


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as ``(start, end, rank, kind, value)``, positions in code points.

    Starts follow from the lengths of the text between the matches.
    """
    rank = [*BASE_KINDS, *BROAD_KINDS].index(kind)
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column, kind: str) -> Column:
    """Spans of one strict kind; matches that fail its check are dropped."""
    pattern = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}[kind]
    count = lambda span: F.length(digits(span["value"]))
    checks = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
        "card": lambda span: count(span).between(12, 19) & F.call_function("luhn_check", digits(span["value"])),
        "phone": lambda span: count(span).between(9, 15),
    }
    return F.filter(matches(text, pattern, kind), checks[kind])


def feature_values(value: Column, before: Column) -> list[Column]:
    """Format of a candidate and its context, all as doubles."""
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    said = lambda words: F.lower(before).rlike(words).cast("double")
    return [F.length(value).cast("double"), share("[^0-9]"), share("[^a-f]"), share("[^A-Z]"), share("[^ ().-]"),
            F.length(digits(value)).cast("double"), before.rlike("[\"'=:] ?$").cast("double"),
            said(SECRET_WORDS), said(NUMBER_WORDS), said(OTHER_WORDS), value.startswith("(").cast("double")]


def candidates(text: Column) -> Column:
    """Spans of all broad patterns with their ``features``; spans of different patterns may overlap."""
    spans = F.concat(*[matches(text, pattern, kind) for kind, pattern in BROAD_KINDS.items()])
    start = lambda span: F.greatest(F.lit(0), span["start"] - CONTEXT)
    return F.transform(spans, lambda span: F.struct(
        *[span[c].alias(c) for c in ("start", "end", "rank", "kind", "value")],
        F.array(*feature_values(span["value"], F.substring(text, start(span) + 1, span["start"] - start(span)))
                ).alias("features")))


def example_texts(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, private`` for training, where no labelled spans are at hand.

    Each text holds one invented value behind a phrase.  Whether it is private
    follows from both: secrets and personal numbers are introduced as such or,
    in a tenth of the rows, not at all; digests, dates and counts are not private.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda salt, options: F.element_at(F.array(*[F.lit(x) for x in options]), draw(salt, len(options)) + 1)
    digest = F.sha1(F.col("id").cast("string"))
    number = lambda salt, size: F.lpad(draw(salt, 10 ** size).cast("string"), size, "0")
    word = F.substring(F.base64(F.unhex(digest)), 1, 24)
    forms = [
        (True, F.concat(pick(1, ["token = \"", "api_key: ", "password=", "secret \"", "Bearer "]), F.when(draw(2, 2) == 0, digest).otherwise(word))),
        (True, F.concat(pick(3, ["call ", "phone: ", "Tel. ", "contact ", "mobile "]), F.lit("("), number(4, 3), F.lit(") "), number(5, 3), F.lit("-"), number(6, 4))),
        (True, F.concat(pick(7, ["SSN ", "social security ", "tax id "]), number(8, 3), F.lit("-"), number(9, 2), F.lit("-"), number(10, 4))),
        (False, F.concat(pick(11, ["commit ", "sha1 ", "file ", "build ", "the "]), digest)),
        (False, F.concat(pick(12, ["order ", "isbn ", "page ", "total ", "in "]), number(13, 3), F.lit("-"), number(14, 3), F.lit("-"), number(15, 3))),
        (False, F.concat(pick(16, ["date ", "on ", "version "]), F.lit("20"), number(17, 2), F.lit("-0"), draw(18, 9) + 1, F.lit("-"), draw(19, 18) + 10)),
        (False, F.concat(pick(20, ["table ", "| ", "counts "]), number(21, 3), F.lit(" "), number(22, 3), F.lit(" "), number(23, 2))),
    ]
    options = F.array(*[F.struct(F.lit(private).alias("private"), F.concat(F.lit("and then "), text, F.lit(" the rest")).alias("text"))
                        for private, text in forms])
    return spark.range(rows).select(F.element_at(options, draw(0, len(forms)) + 1).alias("e"), "id").select(
        "id", "e.text", "e.private")


def read_tree(lines: list[str]) -> tuple | float:
    """A tree from the lines of its printed form, taken from the front of the list."""
    line = lines.pop(0).strip()
    if value := re.match(r"Predict: (\S+)", line):
        return float(value[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = read_tree(lines)
    lines.pop(0)
    return int(feature), float(limit), below, read_tree(lines)


def fit(examples: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Boost trees on half of the examples and calibrate thresholds on the others.

    A kind's threshold is the lowest score from which on the wanted share of
    held-out candidates is private; a kind that never reaches it is not used.
    """
    spans = examples.select("id", "private", F.explode(candidates(F.col("text"))).alias("span"))
    rows = spans.select("id", F.col("private").cast("double").alias("label"), F.col("span.kind").alias("kind"),
                        *[F.element_at("span.features", k + 1).alias(f"f{k}") for k in range(11)])
    rows = VectorAssembler(inputCols=[f"f{k}" for k in range(11)], outputCol="features").transform(rows).cache()
    held_out = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(rows.where(~held_out))
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        trees.append((weight, read_tree(tree.toDebugString.splitlines()[1:])))
    scored = model.transform(rows.where(held_out)).select(
        "kind", "label", vector_to_array("rawPrediction")[1].alias("score")).toPandas()
    rows.unpersist()
    thresholds = {}
    for kind, group in scored.sort_values("score", ascending=False).groupby("kind"):
        share = group.groupby("score")["label"].agg(["sum", "count"]).sort_index(ascending=False).cumsum()
        good = share[share["sum"] >= precision * share["count"]]
        if len(good):
            thresholds[kind] = float(good.index.min())
    return SpanModel(trees, thresholds)


def tree_value(tree: tuple | float, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    feature, limit, below, above = tree
    return F.when(features[feature] <= limit, tree_value(below, features)).otherwise(tree_value(above, features))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def with_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans`` and ``all_spans``, arrays of ``(start, rank, end, kind)`` by start and kind."""
    text = F.coalesce("text", F.lit(""))
    plain = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(
        *[s[c].alias(c) for c in ("start", "rank", "end", "kind")])))

    def taken(span: Column) -> Column:
        score = sum((F.lit(weight) * tree_value(tree, span["features"]) for weight, tree in model.trees), F.lit(0.0))
        least = F.lit(None).cast("double")
        for kind, threshold in model.thresholds.items():
            least = F.when(span["kind"] == kind, threshold).otherwise(least)
        return score >= least - 1e-9

    strict = documents.withColumn("base_spans", plain(F.concat(*[strict_spans(text, kind) for kind in BASE_KINDS])))
    scored = strict.withColumn("all_spans", plain(F.filter(candidates(text), taken)))
    return scored.withColumn("all_spans", F.array_sort(F.concat("base_spans", F.filter(
        "all_spans", lambda s: ~F.exists("base_spans", lambda b: overlap(s, b))))))


def listed(spans: Sequence | Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans give one replacement."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        put = F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.when(span["start"] >= state["at"], put).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, rest)).otherwise(text)


def redacted_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced; a null text stays null."""
    found = with_spans(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text"), model)
    return found.select(F.col("row").withField("text", redacted(F.col("text"), F.col("all_spans"))).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document; a null text has none."""
    found = with_spans(table(spark, tables, "documents").select("doc_id", "text"), fit(example_texts(spark)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"), listed(F.col("all_spans")).alias("spans"))
