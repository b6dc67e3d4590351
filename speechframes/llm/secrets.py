"""Finding secrets in texts: known key formats, and strings too random to be words.

Known formats are matched by patterns. For the rest, a window slides over
each long string of one character class, keeping a count per character; where
the entropy within the window passes the class's threshold, the string is
reported. Parts that an allow-list pattern knows as harmless don't count.

Spans count code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechframes.llm.text import let

# The known formats: an assignment to a telling name, an access key id, a long hexadecimal string.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8

KINDS = ["assign", "access", "hex", "entropy"]

# Harmless strings that look random: identifiers in UUID form, runs of the alphabet or of digits, and placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
           r"|abcdefgh|12345678|example|placeholder|changeme|xxxxxx")


@dataclass(frozen=True)
class RandomClass:
    """A character class with the entropy (bits a character) from which a window of it counts as random."""

    pattern: str
    threshold: float


# A random window of 20 characters has about 3.3 bits a character in hexadecimal and 4.1 in the wider class;
# words stay near 3.3 there. A candidate needs a digit and a letter.
CLASSES = (RandomClass(r"(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]{20,}(?![0-9A-Za-z])", 3.0),
           RandomClass(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 3.8))
WINDOW = 20

# Character codes of the classes lie between '+' and 'z'.
FIRST_CODE, LAST_CODE = ord("+"), ord("z")

SPAN = "struct<kind:int,start:int,end:int>"


def matches(text: Column, pattern: str, value_group: int | None = None) -> Column:
    """Leftmost matches that don't overlap, as an array of (start, end, found, value).

    Each step of the scan takes the text up to the next match and the match
    itself; the lengths add up to positions. ``value_group`` is a group of
    the pattern whose text comes along as ``value``.
    """
    scan = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
    gaps = F.regexp_extract_all(text, scan, F.lit(1))
    found = F.regexp_extract_all(text, scan, F.lit(2))
    values = F.regexp_extract_all(text, scan, F.lit(2 + (value_group or 0)))
    none = F.array().cast("array<struct<start:int,end:int,found:string,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + F.length(x["gap"])
        end = at + F.length(x["found"])
        span = F.struct(at.alias("start"), end.alias("end"), x["found"].alias("found"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["found"]) > 0, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def random_part(candidate: Column, threshold: float, window: int = WINDOW) -> Column:
    """(first, last): starts of the first and the last window whose entropy reaches the threshold; null if none.

    The sum of c * log2(c) over the character counts c gives the entropy. It
    changes only for the character that enters the window and the one that
    leaves, so each step costs the same however wide the window is.
    """
    size = LAST_CODE - FIRST_CODE + 1

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    start = F.struct(F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("i"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def step(codes: Column, s: Column, code: Column) -> Column:
        leaves = F.when(s["i"] >= window, F.get(codes, s["i"] - window)).otherwise(F.lit(-1))
        same = leaves == code
        entering, leaving = F.get(s["counts"], code), F.get(s["counts"], leaves)
        total = F.when(same, s["total"]).otherwise(
            s["total"] + weight(entering + 1) - weight(entering)
            + F.when(leaves >= 0, weight(leaving - 1) - weight(leaving)).otherwise(F.lit(0.0)))
        counts = F.when(same, s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, k: n + (k == code).cast("int") - (k == leaves).cast("int")))
        entropy = F.log2(F.lit(float(window))) - total / float(window)
        at = s["i"] - (window - 1)
        hit = (at >= 0) & (entropy >= threshold)
        return F.struct(counts.alias("counts"), total.alias("total"), (s["i"] + 1).alias("i"),
                        F.when(hit, F.coalesce(s["first"], at)).otherwise(s["first"]).alias("first"),
                        F.when(hit, at).otherwise(s["last"]).alias("last"))

    return let(F.transform(F.split(candidate, ""), lambda c: F.ascii(c) - FIRST_CODE), lambda codes: F.aggregate(
        codes, start, lambda s, code: step(codes, s, code),
        lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end"))).cast(f"array<{SPAN}>")


def _without_harmless(candidate: Column, allowed: str) -> Column:
    """A string with each part on the allow list, up to the next ``/``, ``_`` or ``-``, overwritten by dashes."""
    return F.aggregate(matches(candidate, f"[^/_-]*(?:{allowed})[^/_-]*"), candidate, lambda s, m: F.overlay(
        s, F.repeat(F.lit("-"), m["end"] - m["start"]), m["start"] + 1))


def random_spans(text: Column, rule: RandomClass, allowed: str = ALLOWED, window: int = WINDOW) -> Column:
    """Spans of the random parts of one character class, those on the allow list left out."""
    scored = F.transform(matches(text, rule.pattern), lambda m: F.struct(m["start"].alias("at"), random_part(
        _without_harmless(m["found"], allowed), rule.threshold, window).alias("part")))
    hits = F.filter(scored, lambda x: x["part"]["first"].isNotNull())
    return F.transform(hits, lambda x: F.struct(
        F.lit(KINDS.index("entropy")).alias("kind"), (x["at"] + x["part"]["first"]).alias("start"),
        (x["at"] + x["part"]["last"] + window).alias("end"))).cast(f"array<{SPAN}>")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, by start and then kind, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Secrets of every document, one row per input row.

    Returns the id, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (hash of the list of the spans in known formats) and
    ``spans`` (the list of all spans, those found by entropy included). A
    null or empty text has none, and its lists are empty. Repeated rows are
    each reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, value_group=2), lambda m: F.length(m["value"]) >= MIN_ASSIGNED)
    found = docs.select(F.col(id_col).alias("id"), _spans(assigned, "assign").alias("assign"),
                        _spans(matches(text, ACCESS), "access").alias("access"),
                        _spans(matches(text, HEX), "hex").alias("hex"),
                        F.array_union(*[random_spans(text, rule, allowed) for rule in CLASSES]).alias("entropy"))
    base = F.concat("assign", "access", "hex")
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select(F.col("id").alias(id_col), *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.concat(base, "entropy")).alias("spans"))
