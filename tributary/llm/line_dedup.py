"""Remove lines that repeat an earlier line, exactly or but for one word.

Near copies are found by a deletion-neighbourhood join on words. Every line
gives hashed keys of itself, of itself less each word, and of itself with each
word blanked; lines within one edit share a key. A key's lines are compared
with its earliest line only, which is all that "keep the earliest" asks, so a
key shared by very many lines costs no more than a count. Hashes may collide,
so each pair is verified on its words before a line goes.

Two lines within one edit also have their first or their last words in common.
That cheap test, made on hashes alone, comes first. Lines that pass are read
again and must agree with another outside some eighth of their length. Only
what is left expands into a neighbourhood. Neither test loses a pair.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import save_table

#: Shorter lines only match exactly: one word of five is a fifth of the line.
MIN_WORDS = 5
#: Most bits in the bitmap of a set of keys: 32 MB in each executor.
MAX_BITS = 1 << 28


def _with_half_keys(lines: DataFrame) -> DataFrame:
    """Adds ``halves``, hashes of the first and last h words of ``line``, h being
    the power of two between a quarter and half of its length. A line of
    exactly 2h words may have a partner one word shorter, so it also gives the
    keys of the next lower h."""
    cut = lambda h: F.call_function("substring_index", F.col("line"), F.lit(" "), h)
    ends = lambda h: [F.xxhash64(h, F.lit(0), cut(h)), F.xxhash64(h, F.lit(1), cut(-h))]
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    half = F.pow(F.lit(2.0), F.length(F.bin(F.col("words").cast("long"))) - 2).cast("int")
    lower = F.greatest(F.floor(F.col("half") / 2), F.lit(1)).cast("int")
    return (lines.withColumn("words", spaces + 1).withColumn("half", F.when(F.col("words") >= MIN_WORDS, half))
                 .withColumn("halves", F.when(F.col("half") * 2 == F.col("words"), F.array(*ends(F.col("half")), *ends(lower)))
                             .when(F.col("half").isNotNull(), F.array(*ends(F.col("half"))))))


def _low(h: Column) -> Column:
    return h.bitwiseAND(0xFFFFFFFF)


def _high(h: Column) -> Column:
    return F.shiftrightunsigned(h, 32)


def _with_neighbours(lines: DataFrame) -> DataFrame:
    """Adds ``itself``, a key of the line, and in ``changes`` for each of its
    ``words`` the keys of the line less that word and of the line with it blanked.

    A key hashes the number of words and two totals: the sums of the lower and
    upper halves of the hashes of all words with their places. These depend on
    the order of the words, so lines that share a key are equal in that form.
    Less a word, all later ones move up a place. Running sums of what a move
    changes, made by doubling steps, give every such total at once.
    """
    n, zero = F.size("words"), F.lit(0).cast("long")
    lines = lines.withColumn("here", F.transform("words", lambda w, i: F.xxhash64(w, i)))
    lines = lines.withColumn("moved", F.transform("words", lambda w, i: F.xxhash64(w, i - 1)))
    add = lambda hashes, half: F.aggregate(hashes, zero, lambda total, h: total + half(h))
    running = lambda half: F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(n.cast("long")))), F.zip_with("here", "moved", lambda a, b: half(a) - half(b)),
        lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), zero)))
    for name, half in (("low", _low), ("high", _high)):
        lines = lines.withColumn(name, add("here", half)).withColumn(f"{name}_moved", add("moved", half)).withColumn(f"{name}_running", running(half))

    def changed(h: Column, i: Column) -> Column:
        blank = F.xxhash64(F.lit(" "), i)
        less = [F.col(f"{name}_moved") + F.get(f"{name}_running", i) - half(h) for name, half in (("low", _low), ("high", _high))]
        blanked = [F.col(name) - half(h) + half(blank) for name, half in (("low", _low), ("high", _high))]
        return F.struct(F.xxhash64(n - 1, *less).alias("less"), F.xxhash64(-n, *blanked).alias("blanked"))

    return lines.withColumn("itself", F.xxhash64(n, "low", "high")).withColumn("changes", F.transform("here", changed)).drop(
        "here", "moved", "low", "high", "low_moved", "high_moved", "low_running", "high_running")


def _neighbourhood() -> Column:
    """(form, key) of the line itself (0), less each word (1) and with each word
    blanked (2)."""
    key = lambda form, key: F.struct(F.lit(form).alias("form"), key.alias("key"))
    return F.concat(F.array(key(0, F.col("itself"))), F.flatten(F.transform("changes", lambda x: F.array(key(1, x["less"]), key(2, x["blanked"])))))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word replaced, added or removed."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    n = F.size(short)
    same = F.array_position(F.zip_with(short, F.slice(long, F.lit(1), n), lambda x, y: x == y), False)
    at = F.when(same == 0, n + 1).otherwise(same).cast("int")
    tail = lambda x, start: F.slice(x, start, F.greatest(F.size(x) - start + 1, F.lit(0)))
    return F.when(F.size(long) == n, tail(short, at + 1) == tail(long, at + 1)).otherwise(
        (F.size(long) == n + 1) & (tail(short, at) == tail(long, at + 1)))


def _maybe_in(rows: DataFrame, keys: DataFrame, key: str, found: bool = True) -> DataFrame:
    """The rows whose ``key`` may be among ``keys``: all that are, and some others.
    With ``found`` false, the remaining rows.

    ``keys`` become a bitmap with 64 to 128 bits for each, up to ``MAX_BITS``, so
    that it stays sparse as they grow in number and is small enough to broadcast.
    They are counted for that, so they should come from a saved table.
    This only spares the shuffle after it rows that would find no partner there.
    """
    bits = min(max(1 << 12, 1 << (64 * keys.count()).bit_length()), MAX_BITS)
    at = F.pmod(F.col(key), F.lit(bits))
    block, word, bit = F.shiftright(at, 12), F.shiftright(at, 6).bitwiseAND(63).cast("int"), at.bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = keys.groupBy(block.alias("_block"), word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    bitmap = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    every = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("_words", i), F.lit(0).cast("long")))
    held = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    rows = rows.join(F.broadcast(bitmap.select("_block", every.alias("_words"))), block == F.col("_block"), "inner" if found else "left")
    return rows.where(held if found else ~held).drop("_block", "_words")


def _among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``keys``, which hold each key once.

    An inner join, since Spark moves a semi join below the one with the bitmap
    and would then shuffle all rows.
    """
    return _maybe_in(rows, keys, key).join(keys.select(key), key)


def _window_keys() -> Column:
    """Hashes of the line less one eighth of it, for every eighth.

    Lines within one edit agree outside the eighth that holds the edit. The
    longer of two lines may have a word more, so each line also gives the keys
    that it would share with one a word shorter.
    """
    def key(m: Column, i: int) -> Column:
        part = F.ceil(m / 8).cast("int")
        cut = lambda n: F.call_function("substring_index", F.col("line"), F.lit(" "), n)
        return F.xxhash64(m, F.lit(i), cut(F.least(i * part, m)), cut(-F.greatest(m - (i + 1) * part, F.lit(0))))

    return F.array(*[key(F.col("n") - less, i) for less in (0, 1) for i in range(8)])


def _shared(rows: DataFrame, keys: Column, once: bool = False) -> DataFrame:
    """``line_key`` of the rows that share one of their ``keys`` with another line.

    With ``once``, every line stands in one row and its keys differ, so that a
    count tells whether a key is shared; it takes less room than two lines' hashes.
    """
    several = F.count(F.lit(1)) > 1 if once else F.min("line_key") != F.max("line_key")
    each = rows.select("line_key", F.explode(keys).alias("part"))
    both = save_table(each.groupBy("part").agg(several.alias("several")).where("several").select("part"), "shared-keys")
    return _among(each, both, "part").select("line_key").distinct()


def _near_copies(lines: DataFrame, firsts: DataFrame, source: DataFrame) -> DataFrame:
    """``line_key`` of every line within one edit of an earlier one."""
    wanted = save_table(_shared(lines.where("halves is not null"), F.col("halves")), "lines-with-shared-halves")
    texts = source.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("line_key"), "line")
    texts = _maybe_in(texts, wanted, "line_key").groupBy("line_key").agg(F.any_value("line").alias("line"))
    texts = texts.join(wanted, "line_key").select("line_key", "line", F.size(F.split("line", " ")).alias("n"))
    texts = save_table(texts, "lines-to-compare")
    wanted = save_table(_shared(texts, _window_keys(), once=True), "lines-with-shared-windows")
    texts = _among(texts, wanted, "line_key").join(_among(firsts.select("line_key", "first"), wanted, "line_key"), "line_key")
    # Written first, so that what the neighbourhood refers to is read, not computed again for every word.
    texts = save_table(_with_neighbours(texts.withColumn("words", F.split("line", " "))).drop("words", "n"), "near-lines")
    forms = texts.select("line_key", F.explode(_neighbourhood()).alias("k")).select("line_key", "k.*")
    # A line with a doubled word gives a key twice. It then stays for the next step, where it finds no partner.
    shared = forms.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")
    shared = save_table(shared, "shared-neighbours")
    forms = _among(forms, shared, "key").distinct().join(texts.select("line_key", "first"), "line_key")
    forms = save_table(forms, "neighbours")
    who = F.struct("first", "line_key")
    earliest = forms.groupBy("key").agg(*[F.min(F.when(F.col("form") == i, who)).alias(f"e{i}") for i in range(3)])
    partner = F.when(F.col("form") == 0, F.col("e1")).when(F.col("form") == 1, F.col("e0")).otherwise(F.col("e2"))
    pairs = (forms.join(earliest, "key").withColumn("partner", partner).where("partner.first < first")
                  .select("line_key", F.col("partner.line_key").alias("earlier")).distinct())
    pairs = save_table(pairs, "pairs-to-verify")
    line = lambda key, name: _maybe_in(texts.select(F.col("line_key").alias(key), F.col("line").alias(name)), pairs, key)
    return (pairs.join(line("line_key", "x"), "line_key").join(line("earlier", "y"), "earlier")
                 .where(within_one_edit(F.split("x", " "), F.split("y", " "))).select("line_key").distinct())


def _repeated(firsts: DataFrame, near: DataFrame) -> DataFrame:
    """The lines that stand more than once or may be among ``near``."""
    return firsts.where("times > 1").unionAll(_maybe_in(firsts.where("times = 1"), near, "line_key"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and a column
    ``removed_lines`` with their number, replacing one of that name.

    A line goes if an equal line stands earlier, by document id (null last)
    and place, or if an earlier line differs from it by one word and both have
    five words or more. Lines are compared as they are, words being split at
    single spaces. Lines without words stay. Rows equal in id and text count
    as one document and get the same text. A null text stays null.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key")).where("text is not null")
    lines = source.select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = _with_half_keys(lines.where(F.ltrim("line", F.lit(" \t\r\x0b\x0c")) != ""))
    lines = save_table(lines.select(F.struct(F.col("id").isNull().alias("absent"), "id", "text_key", "place").alias("at"),
                                    F.xxhash64("line").alias("line_key"), "halves"), "lines")
    firsts = save_table(lines.groupBy("line_key").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")), "first-lines")
    near = save_table(_near_copies(lines, firsts, source).withColumn("near", F.lit(True)), "near-copies")
    repeated = _repeated(firsts, near).join(near, "line_key", "left").where("near or times > 1").select("line_key", "first", "near")
    repeated = save_table(repeated, "repeated-keys")
    gone = (_maybe_in(lines.select("at", "line_key"), repeated, "line_key").join(repeated, "line_key").where("near or at != first")
                 .groupBy(F.col("at.id").alias("_id"), F.col("at.text_key").alias("_key")).agg(F.collect_set("at.place").alias("_gone")))
    gone = save_table(gone, "repeated-lines")

    columns = [c for c in docs.columns if c != removed]
    rest = F.struct(F.lit(0).alias("_"), *[c for c in columns if c != text])
    row = docs.select(rest.alias("row"), F.col(text).alias("text"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"))
    # Only documents that may lose a line go through the join; the others pass by without a shuffle.
    keys = gone.select(F.col("_key").alias("text_key"))
    cut = _maybe_in(row, keys, "text_key").join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    lines = F.split("text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: F.get(lines, i))
    cut = cut.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    whole = _maybe_in(row, keys, "text_key", found=False)
    result = lambda rows, n: rows.select(*[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in columns], n.alias(removed))
    return result(cut, F.coalesce(F.size("_gone"), F.lit(0))).unionAll(result(whole, F.lit(0)))
