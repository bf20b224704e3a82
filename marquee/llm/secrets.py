"""Secrets in texts, found with Spark functions alone, and credentials whose parts lie near each other.

Some parts of a credential are too common to report by themselves: a random-looking run of 40 characters,
or the address of a service. Within one paragraph they are joined with the access identifiers there, and
reported only where their complements occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{16,}"
_BREAK = r"\n[\x20\t\r]*\n"
# A key may follow the '=' of a setting and end a sentence.
_KEY = r"(?<![A-Za-z0-9/+_.-])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+_-])"
_ENDPOINT = r"""https?://[^\s"'<>]+"""
# In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "key", "endpoint"]
_SPANS = "array<struct<start:int,rank:int,end:int,scope:int>>"
BLOCK = 256  # items of a list that are added up together


def _matches(text: Column, pattern: str, rank: Callable[[Column], Column]) -> Column:
    """All matches from left to right as (start, rank, end, scope); `rank` is null for those to leave out.

    The text between matches gives their positions; scope counts the paragraph breaks matched before. Positions
    are first counted from the start of a block of matches and then moved, as a list is copied for each item
    added to it: so the time grows with the number of matches and not with its square.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    sized = F.transform(pieces, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("size"),
        rank(p["match"]).cast("int").alias("rank"), F.coalesce(p["match"].rlike(rf"^{_BREAK}"), F.lit(False)).alias("ends")))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + p["gap"]
        span = F.struct(start.alias("start"), p["rank"].alias("rank"), (start + p["size"]).alias("end"),
                        state["scope"].alias("scope"))
        return F.struct((start + p["size"]).alias("at"), (state["scope"] + p["ends"].cast("int")).alias("scope"),
                        F.when(p["rank"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def move(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda p: F.struct(
            (p["start"] + state["at"]).alias("start"), p["rank"].alias("rank"), (p["end"] + state["at"]).alias("end"),
            (p["scope"] + state["scope"]).alias("scope")))
        return F.struct((state["at"] + block["at"]).alias("at"), (state["scope"] + block["scope"]).alias("scope"),
                        F.concat(state["spans"], F.array(moved)).alias("spans"))

    def start(spans: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.lit(0).alias("scope"), F.array().cast(spans).alias("spans"))

    blocks = F.transform(_blocks(sized), lambda block: F.aggregate(block, start(_SPANS), add))
    found = F.aggregate(blocks, start(f"array<{_SPANS}>"), move, lambda s: F.flatten(s["spans"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _blocks(items: Column) -> Column:
    """The items of a list in lists of up to BLOCK."""
    known = F.array(items)  # so that the items are worked out once and not for every block
    return F.flatten(F.transform(known, lambda a: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(a), F.lit(1)) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(a, i * BLOCK + 1, BLOCK))))


def _weak_parts(text: Column) -> Column:
    """Keys and endpoints whose complements stand in the same paragraph.

    Each kind is looked for by itself, as an address may hold an access identifier or a key.
    """
    def parts(pattern: str, rank: Callable[[Column], Column]) -> Column:
        return _matches(text, f"{_BREAK}|{pattern}", rank)

    def mixed(match: Column) -> Column:
        return match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")

    def scopes(spans: Column) -> Column:
        return F.array_distinct(F.transform(spans, lambda p: p["scope"]))

    def linked(found: Column) -> Column:
        return F.filter(found["weak"], lambda p: F.array_contains(found["both"], p["scope"]))

    def joined(found: Column) -> Column:
        return F.struct(F.concat(found["keys"], found["endpoints"]).alias("weak"),
                        F.array_intersect(scopes(found["ids"]), scopes(found["keys"])).alias("both"))

    # An array of one, so that the texts are searched once and not for every part.
    found = F.array(F.struct(
        parts(ACCESS_ID, lambda m: F.when(m.startswith("AKIA") & (F.length(m) >= 18), 1)).alias("ids"),
        parts(_KEY, lambda m: F.when(mixed(m), 3)).alias("keys"),
        parts(_ENDPOINT, lambda m: F.when(m.startswith("http"), 4)).alias("endpoints")))
    return F.when(text.rlike(r"AKIA[A-Z0-9]{14}"), F.flatten(F.transform(F.transform(found, joined), linked))) \
        .otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add `secrets`: (kind, start, end) of every secret, by start and then kind; positions count characters.

    * assign: a name such as `password` or `api_key`, then `:` or `=` and a value of 12 or more characters
    * access: an access identifier of 18 or more characters
    * hex: 16 or more lower-case hexadecimal digits
    * key: 40 mixed letters and digits, in a paragraph that also has an access identifier
    * endpoint: a web address in a paragraph with both of them

    Spans of different kinds may overlap. Null and empty texts have none. Everything happens within a row,
    so there is no shuffle, and all other columns and repeated rows stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2))
    spans = F.array_sort(F.concat(
        _matches(text, ASSIGNMENT, lambda m: F.when(value(m) >= 12, 0)),
        _matches(text, ACCESS_ID, lambda m: F.when(F.length(m) >= 18, 1)),
        _matches(text, HEX_RUN, lambda m: F.when(m.isNotNull(), 2)),
        _weak_parts(text)))
    kinds = F.array(*map(F.lit, KINDS))
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(
        kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def mask_secrets(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every stretch of text covered by `secrets` with `mask`; null texts stay null."""
    def step(state: Column, s: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), s["start"].alias("end"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] < state["at"], state["kept"])
                        .otherwise(F.concat(state["kept"], F.array(gap))).alias("kept"))

    def walk(state: Column, block: Column) -> Column:
        new = F.array(F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(gaps).alias("kept")), step))
        return F.get(F.transform(new, lambda n: F.struct(
            n["at"].alias("at"), F.concat(state["kept"], F.array(n["kept"])).alias("kept"))), F.lit(0))

    def cut(block: Column) -> Column:
        first = F.get(block, F.lit(0))["start"]
        stretch = F.substring(F.col("text"), first + 1, F.get(block, F.size(block) - 1)["end"] - first)
        return F.flatten(F.transform(F.array(stretch), lambda t: F.transform(
            block, lambda k: F.substring(t, k["start"] - first + 1, k["end"] - k["start"]))))

    gaps = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{gaps}>").alias("kept"))
    kept = F.aggregate(_blocks(F.col("secrets")), start, walk, lambda s: F.concat(s["kept"], F.array(F.array(
        F.struct(s["at"].alias("start"), F.length("text").alias("end"))))))
    masked = F.array_join(F.flatten(F.transform(kept, cut)), mask)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))
