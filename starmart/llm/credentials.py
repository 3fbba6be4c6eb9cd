"""Credentials in texts: strong patterns, and weak ones that only count together.

A secret, the account it belongs to and the address it opens are often written
as separate parts. Each part alone may be harmless, so weak parts are reported
only when a complementary part lies in the same paragraph, however long it is. Parts are
joined as intervals: ordered by position, every part looks at the nearest
complementary part on either side, which takes one sort per document instead
of comparing all parts with each other.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strong patterns, in reporting order: kind, pattern, group holding the value, least length of the value.
STRONG = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),  # a run of such characters is one match whatever its length
)
#: Weak patterns, reported only beside a complementary part.
WEAK = (
    ("phrase", r"""((?i:password|passwd|passphrase|pwd|secret|credential|private_?key))["']?\x20*[:=]\x20*["']?([^\s"',;]+)""", 2, 4),
    ("account", r"""((?i:client_?id|key_?id|user_?name|user|login|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""", 2, 3),
    ("endpoint", r"(?:https?|ftp|ssh|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\s\"'<>]+", 0, 8),
)
#: What every assigned secret starts with, strong or weak; texts without it skip the patterns above.
_ASSIGNED_SECRET = r"""(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|(?:api|private)_?key)["']?\x20*[:=]"""
#: What part each kind plays: the secret, the identifier it belongs to, or the address it opens.
ROLES = {"assign": "secret", "hex": "secret", "phrase": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}
#: A blank line ends a scope.
SCOPE_BREAK = ("break", r"\n[ \t\r]*\n", 0, 0)
REDACTED = "[secret]"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern in order: the text before each since the last one, and the match's own length.

    Matches whose value is too short stay, marked, because later positions count from them.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )
    parts = F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), x["gap"].alias("gap"), x["size"].alias("size"), (x["value"] >= least).alias("valid")))
    return F.filter(parts, lambda x: x["size"].isNotNull())


def find_credentials(docs: DataFrame) -> DataFrame:
    """Credential spans of every text: ``doc_id``, ``text_hash`` and ``spans``.

    ``spans`` holds kind, start, end (code points, end exclusive), ``strong`` and
    ``covered`` (the furthest end so far) by start, then kind. Strong spans are
    the leftmost matches of each strong pattern. Null and empty texts have no
    spans. Rows that agree in id and text give one row; rows that share only
    their id are kept apart by ``text_hash``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,at:int,gap:int,size:int,valid:boolean>>")
    assigned = (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & text.rlike(_ASSIGNED_SECRET)
    strong = F.concat(
        F.when(F.col("assigned"), _matches(text, *STRONG[0])).otherwise(none),
        F.when(F.contains(text, F.lit("AKIA")), _matches(text, *STRONG[1])).otherwise(none),
        F.when(text.rlike(STRONG[2][1]), _matches(text, *STRONG[2])).otherwise(none),
    )
    # Weak parts matter only where a text holds some secret, weak or strong.
    weak = F.when((F.size("strong") > 0) | F.col("assigned"),
                  F.concat(*[_matches(text, *p) for p in (*WEAK, SCOPE_BREAK)])).otherwise(none)
    hashed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"), assigned.alias("assigned"))
    parts = hashed.withColumn("strong", strong).select("doc_id", "text_hash", F.concat("strong", weak).alias("parts"))
    rows = parts.repartition("doc_id").select("doc_id", "text_hash", F.explode_outer("parts").alias("part")).select(
        "doc_id", "text_hash", "part.*").distinct()

    same_kind = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(same_kind)).withColumn(
        "start", F.col("end") - F.col("size")).where("valid or kind is null")

    # The nearest part of each role before and after, and the nearest scope break.
    order = {kind: i for i, (kind, *_) in enumerate((*STRONG, *WEAK, SCOPE_BREAK))}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("kind")]
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    ranked = placed.withColumn("rank", rank).withColumn("role", role)
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start", "rank")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    after = by_start.rowsBetween(1, Window.unboundedFollowing)
    upto = by_start.rowsBetween(Window.unboundedPreceding, 0)
    broken = F.when(F.col("kind") == "break", F.col("start"))
    near = {}
    for other in ("secret", "identifier", "endpoint"):
        here = F.col("role") == other
        last_end = F.max(F.when(here, F.col("end"))).over(before)
        next_start = F.min(F.when(here, F.col("start"))).over(after)
        near[other] = F.coalesce(
            last_end > F.coalesce(F.max(broken).over(before), F.lit(-1)), F.lit(False)
        ) | F.coalesce(next_start <= F.coalesce(F.min(broken).over(after), F.lit(2**31 - 1)), F.lit(False))
    is_strong = F.col("kind").isin([kind for kind, *_ in STRONG])
    linked = F.when(F.col("role") == "secret", near["identifier"] | near["endpoint"]).otherwise(near["secret"])
    kept = ranked.withColumn("strong", is_strong).withColumn("linked", linked).withColumn("reported", F.col("strong") | F.coalesce(
        F.col("linked") & (F.col("kind") != "break"), F.lit(False)))
    span = F.when(F.col("reported"), F.struct(
        "start", "rank", "kind", "end", "strong",
        F.max(F.when(F.col("reported"), F.col("end"))).over(upto).alias("covered")))
    return kept.select("doc_id", "text_hash", span.alias("span")).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list("span")).alias("spans"))


def redact(docs: DataFrame, marker: str = REDACTED) -> DataFrame:
    """The documents with every reported credential span replaced by ``marker``; all rows and columns stay.

    Texts without spans, null ones included, stay as they are; ``n_chars``, if
    there, follows the new text.
    """
    found = find_credentials(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_hash"]), "left")
    text, spans = F.col("text"), F.col("_spans")
    starts = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.length(text)))
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["covered"].cast("int")))
    # A span inside an earlier one adds neither text nor marker.
    pieces = F.zip_with(starts, ends, lambda s, e: F.when(s > e, F.substr(text, e + 1, s - e)).otherwise(""))
    joined = joined.withColumn("text", F.when(spans.isNull(), text).otherwise(F.array_join(pieces, marker)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(spans.isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return joined.select(*docs.columns)
