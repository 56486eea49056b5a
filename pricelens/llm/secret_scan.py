"""Find secrets in texts: known patterns, and strings too random to be words.

Three patterns find assignments (``password = ...``), access keys (``AKIA...``)
and long hexadecimal strings.  The entropy scan looks at candidate strings
without spaces.  A window slides over each; its Shannon entropy is kept up to
date from the counts of the character that enters and the one that leaves.
Windows above the limit of the string's character class mark a secret unless an
allow-list pattern explains the string.

All positions are code points, end exclusive.  Everything is a column
expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import let, read_table, running_places

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}+"
#: Kinds of spans in the order in which ties are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that the entropy scan looks at: 20 or more of these.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}+"
WINDOW = 20
#: Entropy limits in bits by character class; the first class that fits counts.  Without digits,
#: strings of one case look like long words and pass; those of both cases need more than
#: joined words reach.
CLASSES = ((r"^[a-z+/=_-]+$|^[A-Z+/=_-]+$", 5.0), (r"^[^0-9]+$", 4.05), (r"^[0-9]+$", 3.3), (r"^[0-9a-fA-F]+$", 3.0),
           (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.7), (r"", 3.9))
#: Strings that look random but are no secrets: UUIDs, dates and numbers, placeholders.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9_=+/-]+$",
    r"(?i)example|sample|dummy|placeholder|changeme|xxxx",
)

_SPAN = "struct<start:bigint,kind:int,end:bigint>"
_MATCH = "struct<start:bigint,kind:int,end:bigint,string:string>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches from the left whose ``group`` has ``least`` characters, each
    with its text (``string``).

    The texts between matches give the positions."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
    )

    def place(at, match):
        start = at + match.gap
        end = start + F.length(match.whole)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.whole.alias("string"))
        # After the last match there is a gap only.
        return F.struct(F.coalesce(end, start).alias("at"), F.when(F.length(match.part) >= least, span.cast(_MATCH)).alias("found"))

    return F.when(text.rlike(pattern), running_places(found, F.lit(0), place, _MATCH)).otherwise(F.array().cast(f"array<{_MATCH}>"))


def _spans(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m.start.alias("start"), m.kind.alias("kind"), m.end.alias("end")))


def _random_part(string: Column) -> Column:
    """(from, to) of the windows of ``string`` above their class's limit, or null."""
    limit = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        limit = F.lit(bits) if not pattern else F.when(string.rlike(pattern), F.lit(bits)).otherwise(limit)
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])

    def scan(given):
        codes, most = given.codes, given.limit

        def step(acc, i):
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
            up, down = F.get(acc.counts, enters), F.coalesce(F.get(acc.counts, leaves), F.lit(0))
            moved = enters != leaves
            total = acc.total + F.when(
                moved,
                F.get(given.terms, up + 1) - F.get(given.terms, up)
                + F.when(leaves >= 0, F.get(given.terms, down - 1) - F.get(given.terms, down)).otherwise(0.0),
            ).otherwise(0.0)
            counts = F.transform(acc.counts, lambda c, j: c + (j == enters).cast("int") - (j == leaves).cast("int"))
            hit = (i >= WINDOW - 1) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= most)
            return F.struct(
                counts.alias("counts"), total.alias("total"),
                F.when(hit & (acc.start < 0), i - WINDOW + 1).otherwise(acc.start).alias("start"),
                F.when(hit, i + 1).otherwise(acc.end).alias("end"),
            )

        zero = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                        F.lit(-1).alias("start"), F.lit(-1).alias("end"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step,
                           lambda acc: F.when(acc.start >= 0, F.struct(acc.start.alias("start"), acc.end.alias("end"))))

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    codes = F.filter(codes, lambda c: c >= 0)
    return let(F.struct(codes.alias("codes"), limit.alias("limit"), terms.alias("terms")), scan)


def _entropy_spans(text: Column, allowed: tuple[str, ...]) -> Column:
    kind = KINDS.index("entropy")

    def judge(span):
        def of_string(string):
            known = F.lit(False)
            for pattern in allowed:
                known = known | string.rlike(pattern)
            return F.when(~known, let(_random_part(string), lambda part: F.when(part.isNotNull(), F.struct(
                (span.start + part.start).alias("start"), F.lit(kind).alias("kind"), (span.start + part.end).alias("end"),
            ).cast(_SPAN))))

        return of_string(span.string)

    return F.filter(F.transform(_matches(text, CANDIDATE, kind), judge), lambda s: s.isNotNull())


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text: an array of (``start``, ``kind``, ``end``), sorted;
    ``kind`` indexes ``KINDS``.  An entropy span marks the random part alone, so
    it may lie inside a pattern's span.  A null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        *[_spans(m) for m in (_matches(text, ASSIGN, 0, 2, 6), _matches(text, ACCESS, 1), _matches(text, HEX, 2))],
        _entropy_spans(text, allowed)))


#: Code points in each of the pieces that ``redact`` cuts a text into.
PIECE = 1024


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one.

    Text between spans is taken from short pieces, because finding a place in a
    long text means reading all before it."""

    def cut(pieces):
        def between(start, end):
            first = F.floor(start / PIECE)
            near = F.slice(pieces, (first + 1).cast("int"), (F.floor(end / PIECE) - first + 1).cast("int"))
            return F.substring(F.array_join(near, ""), (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))

        def step(at, s):
            begins = (s.start > at) | ((s.start == 0) & (at == 0))
            return F.struct(F.greatest(at, s.end).alias("at"),
                            F.when(begins, F.concat(between(at, s.start), F.lit(mark))).alias("found"))

        end = F.array_max(F.transform(spans, lambda s: s.end))
        rest = between(end, F.length(text).cast("long"))
        return F.concat(F.array_join(running_places(spans, F.lit(0), step, "string"), ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(pieces, cut)).otherwise(text)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by pattern, a digest of the
    patterns' spans and the list of all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans):
        name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s.kind)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s.start, s.end)), ",")

    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
