"""Personal data in texts: fixed formats, and identifiers found through the words around known ones.

E-mail addresses, IP addresses, payment cards and phone numbers are matched by format. They are the
seeds of a bootstrap: the two words before a seed form a lexical pattern, patterns are scored by the
share of known identifiers among all that follow them, and identifiers by the patterns they occur in, in
turns. Patterns that end up with a high score mark what else follows them as the same kind, if enough different
identifiers support them: seeds, or ones found behind patterns that were accepted before.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.text import passes, prepare_python, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s|\Z")
_EDGES = "\"'`.,;:!?()[]{}<>|*#$%&="

#: Turns of the bootstrap, different known identifiers a pattern needs, and the score that makes it count.
TURNS, LEAST_KNOWN, LEAST_SCORE = 3, 3, 0.8
#: Longest text of a word or identifier that takes part in the bootstrap.
LONGEST = 64


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    """Addresses: each one's local part is the longest run before its @ that no earlier match has taken."""
    free = 0
    for m in _DOMAIN.finditer(text):
        before = text[free : m.start()]
        size = len(before) - len(before.rstrip(LOCAL))
        free = m.start() + 1
        if size:
            free = m.end()
            yield m.start() - size, m.end(), True


def _ips(text: str):
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        yield *m.span(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _cards(text: str):
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            yield *m.span(), _luhn(digits)


def _phones(text: str):
    for m in _PHONE.finditer(text):
        yield *m.span(), 9 <= sum(map(str.isdigit, m[0])) <= 15


_FINDERS = (_emails, _ips, _cards, _phones)


def format_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (kind number, start, end) of the fixed formats, and those that fit a format but fail its check."""
    good, failed = [], []
    if _SIGN.search(text):
        for kind, find in enumerate(_FINDERS):
            for start, end, ok in find(text):
                if ok:
                    good.append((kind, start, end))
                else:
                    failed.append((start, end))
    return good, failed


def _pattern(text: str, start: int) -> str | None:
    """The two words before a place on the same line, in lower case; None if there are fewer."""
    words = text[max(0, start - 2 * LONGEST) : start].rpartition("\n")[2].lower().split()
    words = [w.strip(_EDGES) for w in words]
    words = [w for w in words if w][-2:]
    return " ".join(words) if len(words) == 2 else None


def candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Other words with a digit or an @ and at least six characters, outside the ``taken`` spans."""
    found, at, taken, k = [], 0, sorted(taken), 0
    while m := _SIGN.search(text, at):
        start = max(text.rfind(c, at, m.start()) for c in " \n\t") + 1 or at
        end = _SPACE.search(text, m.end()).start()
        at = end
        word = text[start:end]
        start += len(word) - len(word.lstrip(_EDGES))
        end = start + len(word.strip(_EDGES))
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if 6 <= end - start <= LONGEST and (k == len(taken) or taken[k][0] >= end):
            found.append((start, end))
    return found


_SPAN = "struct<rank:int,start:int,end:int,pattern:string,value:string>"
_ARROW_SPAN = pa.struct(
    [("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string())]
)


def _scan(batches):
    """Per document the spans of fixed formats and, with rank -1, candidates with the words before them."""
    for batch in batches:
        for row, column in passes(batch.column(2), 4 << 20):
            rows = []
            for text in column.to_pylist():
                text = text or ""
                good, failed = format_spans(text)
                spans = [(-1, a, b) for a, b in candidates(text, [s[1:] for s in good] + failed)] if _SIGN.search(text) else []
                rows.append(
                    [
                        {"rank": k, "start": a, "end": b, "pattern": _pattern(text, a), "value": text[a : min(b, a + LONGEST)].lower()}
                        for k, a, b in good + spans
                    ]
                )
            ids = [batch.column(k).slice(row, len(column)) for k in (0, 1)]
            yield pa.record_batch([*ids, pa.array(rows, pa.list_(_ARROW_SPAN))], names=["doc_id", "content", "spans"])


def score_patterns(edges: DataFrame) -> DataFrame:
    """Patterns (pattern, rank) that reliably come before one kind of identifier.

    ``edges(pattern, value, rank)`` has a row for every value that follows a pattern; rank is the kind of
    a seed and -1 otherwise. Each turn is a grouped average and a join over the graph's edges. Patterns are then
    accepted in turns, too, so no pattern counts identifiers that only it has found.
    """
    graph = edges.where("pattern is not null").groupBy("pattern", "value").agg(F.max("rank").alias("rank"))
    scores = [F.when(F.col("rank") == k, 1.0).otherwise(0.0).alias(kind) for k, kind in enumerate(KINDS)]
    values = graph = stored(graph.select("pattern", "value", "rank", *scores), "graph")
    for _ in range(TURNS):
        known = F.sum((F.greatest(*KINDS) > 0).cast("int")).alias("known")
        patterns = values.groupBy("pattern").agg(known, *[F.avg(k).alias(k) for k in KINDS]).where(F.col("known") >= LEAST_KNOWN)
        reached = graph.where("rank = -1").select("pattern", "value").join(patterns, "pattern")
        reached = reached.groupBy("value").agg(*[(1 - F.exp(F.sum(F.log(1.0001 - F.col(k))))).alias(k) for k in KINDS])
        fresh = graph.where("rank = -1").select("pattern", "value", "rank").join(reached, "value")
        rest = graph.where("rank = -1").join(reached, "value", "left_anti")
        values = stored(graph.where("rank >= 0").unionByName(fresh).unionByName(rest), "graph")
    best = F.greatest(*KINDS)
    scored = values.groupBy("pattern").agg(*[F.avg(k).alias(k) for k in KINDS]).where(best >= LEAST_SCORE)
    rank = F.coalesce(*[F.when(F.col(kind) == best, F.lit(k)) for k, kind in enumerate(KINDS)])
    scored = stored(scored.select("pattern", rank.alias("rank")), "patterns")
    edges = graph.select("pattern", "value", (F.col("rank") >= 0).alias("seed")).join(scored, "pattern")
    seeds, others = edges.where("seed").select("pattern", "rank"), edges.where("not seed").drop("seed")
    support = seeds
    for _ in range(TURNS):
        accepted = support.groupBy("pattern", "rank").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_KNOWN)
        accepted = stored(accepted.drop("n"), "patterns")
        found = others.join(accepted, ["pattern", "rank"]).select("value", "rank").distinct()
        support = seeds.unionByName(others.join(found, ["value", "rank"]).select("pattern", "rank"))
    return accepted


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scanned documents, and the spans that the bootstrap adds to them as (doc_id, content, added)."""
    id_type = dict(docs.dtypes)["doc_id"]
    scanned = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    scanned = stored(scanned.mapInArrow(_scan, f"doc_id {id_type}, content bigint, spans array<{_SPAN}>"), "spans")
    spans = scanned.select("doc_id", "content", F.inline("spans"))
    patterns = score_patterns(spans.select("pattern", "value", "rank"))
    added = spans.where("rank = -1").drop("rank").join(patterns, "pattern")
    added = added.groupBy(F.coalesce("doc_id", F.lit(None)).alias("doc_id"), "content").agg(
        F.collect_set(F.struct("rank", "start", "end")).alias("added")
    )
    return scanned, stored(added, "added")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row (doc_id, base, spans) for every row of ``docs(doc_id, text)``.

    Both are arrays of (rank, start, end): the kind's place in ``KINDS`` and the span in characters, end
    exclusive, in order. ``base`` has the fixed formats, ``spans`` also what the bootstrap found. Null and
    empty texts have none. Repeated rows each get the same spans. Other columns are ignored.
    """
    prepare_python(docs.sparkSession)
    scanned, added = _found(docs)
    base = F.transform(F.filter("spans", lambda s: s["rank"] >= 0), lambda s: F.struct(s["rank"], s["start"], s["end"]))
    same = F.col("s.doc_id").eqNullSafe(F.col("a.doc_id")) & (F.col("s.content") == F.col("a.content"))
    rows = scanned.alias("s").join(added.alias("a"), same, "left")
    rows = rows.select("s.doc_id", F.array_sort(base).alias("base"), "added")
    none = F.array().cast("array<struct<rank:int,start:int,end:int>>")
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans"))


def redact(text: str, added: list[tuple[int, int, int]] = ()) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((a, -b, k) for k, a, b in [*format_spans(text)[0], *added]):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, -end)
    return "".join(parts) + text[at:]


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[email]`` and the like; rows and columns stay.

    Only what the bootstrap added is joined to the documents; the fixed formats are found again in place.
    """
    prepare_python(docs.sparkSession)
    _, added = _found(docs)
    added = added.select(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"), "added")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_content"))

    @F.pandas_udf("string")
    def clean(texts, spans):
        return texts.combine(
            spans, lambda t, s: t if t is None else redact(t, [(x["rank"], x["start"], x["end"]) for x in s] if s is not None else [])
        )

    names = docs.columns
    rows = docs.join(added.withColumnRenamed("added", "_added"), same, "left")
    return rows.withColumn("text", clean("text", "_added")).select(*names)
