"""Find credentials in texts, and link parts of one credential to each other.

Three strong kinds are always reported: assignments to a secret's name, cloud
access keys and long hexadecimal strings. Three weak kinds, account names,
other key assignments and endpoints, are far too common to report alone. They
are reported only where a complementary part stands within ``REACH``
characters: a secret beside an account name or endpoint, or the reverse.

Everything is DataFrame operations. Positions come from the lengths of the
matches and of the text between them. The interval join compares each weak
part with one summary row for each bin of ``REACH`` characters and role, so
no pairs of parts are formed however many a scope holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import save_table

REACH = 200

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern, role. The strong kinds come first, in the order of their rank.
#: Greedy runs of a minimum length find what the open runs find, less the short ones.
KINDS = (
    ("assign", ASSIGN, "secret"),
    ("access", r"AKIA[A-Z0-9]{12,}", "account"),
    ("hex", r"[0-9a-f]{32,}", "secret"),
    ("account", r"(?<![A-Za-z0-9])(?i:user(?:_?name)?|login|account|client_?id|access_?key_?id)" + _VALUE + r"[A-Za-z0-9@._+-]{3,}", "account"),
    ("key", r"(?<![A-Za-z0-9])(?i:pwd|pass|auth|credentials?|(?:secret|private|access)_?key)" + _VALUE + r"[A-Za-z0-9+/_.=-]{6,}", "secret"),
    ("endpoint", r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb)://[^\s"'<>]{4,}""", "endpoint"),
)
STRONG = 3
COMPLEMENTS = {"secret": ("account", "endpoint"), "account": ("secret",), "endpoint": ("secret",)}


def _found(text: str, kind: int, pattern: str) -> Column:
    """Array of (kind, number, characters since the last match, length, valid)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    valid = lambda m: (F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8) if kind == 0 else F.lit(True)
    # Splitting costs a second search, so only texts with a match are split.
    gaps = F.split(F.when(F.size(matches) > 0, F.col(text)), pattern, -1)
    return F.when(F.size(matches) > 0, F.transform(F.arrays_zip(
        matches.alias("m"), F.slice(gaps, F.lit(1), F.size(matches)).alias("g"), F.sequence(F.lit(1), F.size(matches)).alias("n")),
        lambda x: F.struct(F.lit(kind).alias("kind"), x["n"].alias("n"), F.length(x["g"]).alias("gap"),
                           F.length(x["m"]).alias("size"), valid(x["m"]).alias("valid"))))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(keys, spans)``: each document's id with its text's key, and for every
    text key the reported spans ``kind`` (a position in ``KINDS``), ``start``
    and ``end`` (code points, end exclusive)."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    none = F.array().cast("array<struct<kind:int,n:int,gap:int,size:int,valid:boolean>>")
    found = F.concat(*[F.coalesce(_found("text", i, pattern), none) for i, (_, pattern, _) in enumerate(KINDS)])
    keyed = save_table(source.select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("found")), "secret-parts")
    parts = (keyed.where(F.size("found") > 0).select("text_key", F.explode("found").alias("p")).select("text_key", "p.*")
                  .dropDuplicates(["text_key", "kind", "n"]))
    so_far = Window.partitionBy("text_key", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    parts = parts.select("text_key", "kind", "valid", "size", end.alias("end")).where("valid")
    parts = save_table(parts.select("text_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"), "secret-spans")

    role = F.get(F.array(*[F.lit(r) for _, _, r in KINDS]), F.col("kind"))
    bin_of = F.floor(F.col("start") / REACH)
    scopes = (parts.groupBy("text_key", role.alias("role"), bin_of.alias("bin"))
                   .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    partners = F.create_map(*[x for r, others in COMPLEMENTS.items() for x in (F.lit(r), F.array(*map(F.lit, others)))])
    weak = (parts.where(F.col("kind") >= STRONG).withColumn("role", F.explode(partners[role]))
                 .withColumn("bin", F.explode(F.array(bin_of - 1, bin_of, bin_of + 1))))
    linked = (weak.join(scopes, ["text_key", "role", "bin"])
                  .where((F.col("last") >= F.col("start") - REACH) & (F.col("first") <= F.col("start") + REACH))
                  .select("text_key", "kind", "start", "end").distinct())
    return keyed.select("doc_id", "text_key"), parts.where(F.col("kind") < STRONG).unionAll(linked)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the counts ``n_assign``, ``n_access``
    and ``n_hex``, ``base_sha256`` over the strong spans and ``spans``, all
    spans, each written ``kind:start:end``, by start and then kind.

    Null and empty texts have no spans: zero counts and an empty string.
    Repeated rows are each returned. Other columns are ignored.
    """
    keys, spans = secret_spans(docs, doc_id, text)
    name = F.get(F.array(*[F.lit(k) for k, _, _ in KINDS]), F.col("kind"))
    spans = spans.withColumn("span", F.struct("start", "kind", "end", F.concat_ws(":", name, "start", "end").alias("text")))
    joined = lambda wanted: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(wanted, F.col("span")))), lambda x: x["text"]), ",")
    counts = [F.count_if(F.col("kind") == i).alias(f"n_{KINDS[i][0]}") for i in range(STRONG)]
    found = spans.groupBy("text_key").agg(*counts, joined(F.col("kind") < STRONG).alias("base"), joined(F.lit(True)).alias("spans"))
    return keys.join(found, "text_key", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k, _, _ in KINDS[:STRONG]],
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
