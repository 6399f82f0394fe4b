"""Secrets in texts: known forms by pattern, others by comparing two character Markov models.

One model has learned from secrets, the other from ordinary words, numbers,
dates and file names. A token is
reported where the secrets' model explains its characters far better, without
the ordinary words joined to it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, column


@dataclass(frozen=True)
class Form:
    """A kind of secret: its pattern, and the fewest characters of a group of it (0: the whole match)."""

    kind: str
    pattern: str
    least: int
    group: int = 0


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Form("access", r"AKIA[A-Z0-9]{16,}", 20),
    Form("hex", r"[0-9a-f]{24,}", 24),
)
#: Tokens that the Markov models judge.
TOKEN = Form("random", r"[A-Za-z0-9+/_-]{16,}", 16)
KINDS = (*(form.kind for form in FORMS), TOKEN.kind)

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Log-likelihood ratio, in nats, from which a token is a secret.
THRESHOLD = 12.0
#: The fewest characters of a secret within a token; dates in paths are shorter.
LEAST_PART = 12
#: How many occurrences of a character its general frequency weighs.
BACKOFF = 20
#: Labelled strings of each class that the models learn from.
EXAMPLES = 20_000

#: Matches whose places are worked out together, so that a text with very many takes no longer for each.
SLICE = 100
#: Random by nature, but an identifier and no secret.
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"

SPAN = "struct<start:bigint,rank:int,end:bigint,value:string>"


def _found(text: Column, form: Form) -> Column:
    """The matches of a form as spans in characters, from the lengths of matches and of the text between them."""
    rank = KINDS.index(form.kind)
    matches = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("value"), F.split(text, form.pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["value"].alias("value")).cast(SPAN)
        return F.struct(end.cast("bigint").alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def moved(part: Column) -> Column:
        return F.transform(part["spans"], lambda span: F.struct(
            (part["at"] + span["start"]).alias("start"), span["rank"].alias("rank"), (part["at"] + span["end"]).alias("end"), span["value"].alias("value")).cast(SPAN))

    def slices(pairs: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.size(pairs), F.lit(SLICE)), lambda at: F.aggregate(F.slice(pairs, at + 1, F.lit(SLICE)), start, add))
        placed = F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<struct<at:bigint,spans:array<{SPAN}>>>").alias("parts")), lambda state, part: F.struct(
            (state["at"] + part["at"]).alias("at"), F.array_append(state["parts"], F.struct(state["at"].alias("at"), part["spans"].alias("spans"))).alias("parts")), lambda state: state["parts"])
        return F.flatten(F.transform(placed, moved))

    # The text after the last match has no match beside it. As the element of an array, the pairs are found once and not for each slice.
    spans = F.get(F.transform(F.array(F.filter(pairs, lambda pair: pair["value"].isNotNull())), slices), F.lit(0))
    if form.group:
        spans = F.filter(spans, lambda span: F.length(F.regexp_extract(span["value"], form.pattern, form.group)) >= form.least)
    return F.when(text.rlike(form.pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def character_pairs(strings: DataFrame) -> DataFrame:
    """(label, a, b, n): how often character ``b`` follows ``a`` in the (label, value) strings."""
    at = strings.where(F.length("value") > 1).select("label", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))

    def place(shift: int) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring("value", F.col("at") + shift, F.lit(1)))

    return at.select("label", place(0).alias("a"), place(1).alias("b")).where("a > 0 and b > 0").groupBy("label", "a", "b").agg(F.count("*").alias("n"))


def learn_ratios(strings: DataFrame) -> list[float]:
    """log P(b | a, secret) - log P(b | a, ordinary) for all pairs of the alphabet.

    ``strings``: (label, value), label 1 for secrets. What rarely follows ``a``
    is judged by how common ``b`` is. There are at most two counts for each
    pair of characters.
    """
    size = len(ALPHABET)
    pairs = np.zeros((2, size, size))
    for row in character_pairs(strings).collect():
        pairs[row["label"], row["a"] - 1, row["b"] - 1] = row["n"]
    single = (pairs.sum(1) + 1) / (pairs.sum((1, 2))[:, None] + size)
    chance = (pairs + BACKOFF * single[:, None, :]) / (pairs.sum(2)[:, :, None] + BACKOFF)
    return np.log(chance[1] / chance[0]).round(4).ravel().tolist()


def _stretches(value: Column, ratios: list[float], threshold: float) -> Column:
    """(begin, end) of the stretches of a token that the secrets' model explains better by ``threshold`` or more.

    Stretches consist of whole parts between the signs / _ and -. One begins
    anew where its sum falls to zero, and ends at its highest sum once later
    parts take the threshold off again. So ordinary words joined to a secret
    don't outweigh it, and secrets far apart are found each.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    size, first_joint = len(ALPHABET), ALPHABET.index("/") + 1

    def places(part: Column) -> Column:
        return F.transform(F.split(part, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def pair(a: Column, b: Column) -> Column:
        joint = b >= first_joint
        return F.struct(joint.alias("joint"), F.when(joint | (a >= first_joint), 0.0).otherwise(F.get(table, (a - 1) * size + b - 1)).alias("ratio"))

    def state(at: Column, total: Column, begin: Column, best: Column, end: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), total.alias("sum"), begin.alias("begin"), best.alias("best"), end.alias("end"), found.alias("found"))

    def found(s: Column) -> Column:
        return F.when(s["best"] >= threshold, F.array_append(s["found"], F.struct(s["begin"].alias("begin"), s["end"].alias("end")))).otherwise(s["found"])

    def add(s: Column, pair: Column) -> Column:
        at, zero, higher = s["at"] + 1, F.lit(0.0), s["sum"] > s["best"]
        within = state(at, s["sum"] + pair["ratio"], s["begin"], s["best"], s["end"], s["found"])
        anew = state(at, zero, at + 1, zero, at + 1, found(s))
        on = state(at, s["sum"], s["begin"], F.when(higher, s["sum"]).otherwise(s["best"]), F.when(higher, at).otherwise(s["end"]), s["found"])
        return F.when(~pair["joint"], within).when(s["sum"] <= F.greatest(zero, s["best"] - threshold), anew).otherwise(on)

    start = state(F.lit(-1), F.lit(0.0), F.lit(0), F.lit(0.0), F.lit(0), F.array().cast("array<struct<begin:int,end:int>>"))
    return F.aggregate(F.zip_with(places(F.concat(F.lit("/"), value)), places(F.concat(value, F.lit("/"))), pair), start, add, found)


def random_strings(spark: SparkSession, count: int) -> DataFrame:
    """(value) from the digests of ``count`` numbers, each in hex, base64, its form for urls, and letters and digits alone."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    return spark.range(count).select(F.explode(F.array(digest, base64, F.translate(base64, "+/", "-_"), F.translate(base64, "+/", ""))).alias("value"))


def ordinary_numbers(spark: SparkSession, count: int) -> DataFrame:
    """(value) of ``count`` numbers and as many times, in the forms that identifiers, file names and paths have them."""
    number = F.pmod(F.xxhash64("id"), F.lit(10**16))
    time = F.timestamp_seconds(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2 * 10**9)))
    digits = F.lpad(number.cast("string"), 16, "0")
    dates = [F.date_format(time, form) for form in ("yyyyMMddHHmmssSSS", "'IMG_'yyyyMMdd_HHmmss", "yyyy-MM-dd'T'HH-mm-ss", "yyyy/MM/dd/'report'", "'v'yyyy-MM-dd")]
    return spark.range(count).select(F.explode(F.array(digits, F.concat(F.lit("978"), F.substring(digits, 1, 10)), F.concat(F.lit("order-"), digits), *dates)).alias("value"))


def labelled_strings(found: DataFrame, docs: DataFrame, text: str, limit: int) -> DataFrame:
    """About ``limit`` secrets found by form and twice as many random strings (label 1); numbers, times and the words of about ``limit`` / 20 documents (label 0).

    The forms find secrets of few alphabets, the random strings have all the usual ones.
    """
    size = found.agg(F.count("*").alias("docs"), F.sum(F.size("known")).alias("secrets")).first()

    def picked(key: Column, share: float) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))

    secrets = found.select(F.explode("known").alias("span")).select(F.when(
        F.col("span.rank") == 0, F.regexp_extract("span.value", FORMS[0].pattern, FORMS[0].group)).otherwise(F.col("span.value")).alias("value"))
    secrets = secrets.where(picked(F.col("value"), min(1, limit / max(1, size["secrets"] or 0))))
    some = docs.where(picked(F.substring(column(docs, text), 1, 200), min(1, limit / 20 / max(1, size["docs"]))))
    words = some.select(F.explode(F.regexp_extract_all(column(some, text), F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0))).alias("value"))
    secrets = secrets.union(random_strings(docs.sparkSession, limit // 2))
    words = words.union(ordinary_numbers(docs.sparkSession, limit // 4))
    return secrets.select(F.lit(1).alias("label"), "value").union(words.select(F.lit(0).alias("label"), "value"))


def find_secrets(docs: DataFrame, strings: DataFrame | None = None, *, doc_id: str = "doc_id", text: str = "text",
                 threshold: float = THRESHOLD, limit: int = EXAMPLES) -> DataFrame:
    """(doc_id, secrets) for every row: spans (start, end, kind, value) in characters, end exclusive, in order.

    Kinds are those of ``FORMS`` and "random" for parts of tokens that the Markov
    models single out; these never overlap the former. The models learn from
    ``strings`` (label, value), or else from up to ``limit`` secrets found by
    form, random strings, plain words, numbers and times. UUIDs are no secrets. A null or empty text has no secrets;
    repeated rows are searched each.
    """
    work = Workspace(docs.sparkSession, "secrets")
    body = F.coalesce(column(docs, text), F.lit(""))
    token = _found(body, TOKEN)
    known = F.concat(*[_found(body, form) for form in FORMS])
    found = work.save(docs.select(column(docs, doc_id).alias("doc_id"), known.alias("known"), token.alias("tokens")), "spans")
    ratios = learn_ratios(strings if strings is not None else labelled_strings(found, docs, text, limit))

    def apart(span: Column) -> Column:
        return ~F.exists("known", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    def secret_parts(token: Column) -> Column:
        judged = F.regexp_replace(token["value"], UUID, "-" * 36)
        return F.transform(_stretches(judged, ratios, threshold), lambda part: F.struct(
            (token["start"] + part["begin"]).alias("start"), token["rank"].alias("rank"), (token["start"] + part["end"]).alias("end"),
            F.substring(token["value"], part["begin"] + 1, part["end"] - part["begin"]).alias("value")).cast(SPAN))

    random = F.filter(F.flatten(F.transform("tokens", secret_parts)), lambda span: (F.length(span["value"]) >= LEAST_PART) & apart(span))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("known", random)), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.get(kinds, span["rank"]).alias("kind"), span["value"].alias("value")))
    return found.select("doc_id", spans.alias("secrets"))
