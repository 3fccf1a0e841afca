"""Find benchmark items inside documents, also with their numbers, units and names changed.

Texts are reduced to templates: numbers, units after them, and capitalised
words become typed placeholders; case and punctuation go. A capitalised word
that opens a sentence may be a name or not, so texts are read both ways.
Runs of eight template words are hashed and joined. Where they match, each
value in the item must stand for one and the same value in the document, or in
one copy of the item there: a worksheet repeats a question with other values.
All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import cut_lineage
from panecraft.sources.tables import read_table

WINDOW = 8
#: An item counts as found with this share of its windows, and this share of its values consistent.
MIN_SHARE, MIN_CONSISTENT = 0.25, 0.5
#: Where sentence openers count as names, windows need so many words of their own: headlines and capitals would all look alike.
MIN_LITERAL = 3
#: An item shorter than a window is one window of its own length, taken literally; with fewer words than this it says too little.
MIN_WORDS = 4
#: Item windows or ids of matching documents sent to every executor at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
UNITS = ("km|cm|mm|kg|mg|ml|km/h|mph|miles|mile|feet|ft|inches|inch|metres|meters|metre|meter|litres|liters|litre|liter|"
         "grams|gram|pounds|lbs|hours|hour|minutes|minute|seconds|second|days|day|weeks|week|months|month|years|year|"
         "dollars|dollar|euros|euro|cents|percent|m|g|l|s|h")
_SEPARATOR = r"[^\p{L}\p{N}]+"
_DIGITS = r"[0-9]"
PLACEHOLDERS = ["0name", "0number", "0unit"]
#: What must stand before a capital for its word to be a name: inside a sentence, and anywhere.
_INSIDE, _OPENERS = r"(?<=[\p{Ll}0-9][,;]? \p{Lu})", r"(?<![\p{L}\p{N}]\p{Lu})"


def _plain(text: Column) -> Column:
    """The text with numbers in one piece: no separators inside, a space before a unit."""
    whole = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "")
    spaced = F.regexp_replace(whole, rf"(?<=[0-9])(?=(?:{UNITS})\b)", " ")
    return F.when(text.rlike(_DIGITS), spaced).otherwise(text)


def _template(plain: Column, openers: bool = False) -> Column:
    """Placeholders in place of names, numbers and units; separators stay, so words keep their places.

    With ``openers``, capitalised words that open a sentence count as names too.
    """
    named = F.regexp_replace(plain, rf"\p{{Lu}}{_OPENERS if openers else _INSIDE}\p{{L}}*", "0name")
    numbers = F.regexp_replace(F.regexp_replace(named, r"\b[0-9]+\b", "0number"), rf"(?<=0number )(?:{UNITS})\b", "0unit")
    return F.lower(F.when(plain.rlike(_DIGITS), numbers).otherwise(named))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR), "")


def _windows(words: Column, size: int = WINDOW) -> Column:
    """Hash of every run of ``size`` words; none for shorter texts."""
    def hashes(w: Column) -> Column:
        places = F.when(F.size(w) >= size, F.sequence(F.lit(1), F.size(w) - (size - 1))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.slice(w, i, size)))
    # The words are bound once; naming them inside the inner function would split the text for every window.
    return F.transform(F.array(words), hashes)[0]


def _both_windows(plain: Column) -> Column:
    """For every place in a text, the hashes of its window with sentence openers as words and as names."""
    return F.zip_with(_windows(_words(_template(plain))), _windows(_words(_template(plain, openers=True))),
                      lambda a, b: F.array_distinct(F.array(a, b)))


def _readings(items: DataFrame) -> DataFrame:
    """Each item's words ``v`` and template words ``t``: as ``reading`` 0, and with sentence openers as names as 1."""
    plain = F.col("plain")
    both = F.array(*(F.struct(F.lit(k).alias("reading"), _words(_template(plain, openers=k == 1)).alias("t")) for k in (0, 1)))
    return items.select("item_id", _words(plain).alias("v"), F.explode(both).alias("both")).select("item_id", "v", "both.*")


def _values(docs: DataFrame) -> DataFrame:
    """Each placeholder of each text: ``doc_id``, its word position ``at`` and the value it replaced as ``found``."""
    both = docs.select("doc_id", F.arrays_zip(_words(_template(F.col("plain"), openers=True)).alias("t"), _words(F.col("plain")).alias("v"))
                       .alias("pairs"))
    return both.select("doc_id", F.posexplode("pairs").alias("at", "pair")).where(
        F.col("pair.t").isin(PLACEHOLDERS)).select("doc_id", "at", F.lower("pair.v").alias("found"))


def _short_items(rows: DataFrame, asked: DataFrame) -> DataFrame | None:
    """Documents that hold an item of fewer than WINDOW words literally; None if there is no such item."""
    short = cut_lineage(asked.select("item_id", _words(F.lower("plain")).alias("w"))
                        .where(F.size("w").between(MIN_WORDS, WINDOW - 1))
                        .select("item_id", F.size("w").alias("size"), F.xxhash64("w").alias("hash")))
    sizes = sorted(r["size"] for r in short.select("size").distinct().collect())
    if not sizes:
        return None
    words = F.array(_words(F.lower(_plain(F.col("raw")))))
    runs = F.transform(words, lambda w: F.array_distinct(F.concat(*(_windows(w, size) for size in sizes))))[0]
    few = short.count() <= BROADCAST_ROWS
    return (rows.select("doc_id", F.explode(runs).alias("hash")).join(F.broadcast(short) if few else short, "hash")
            .select("doc_id", "item_id", F.lit(1).cast("long").alias("matched"), F.lit(1).cast("long").alias("item_windows")).distinct())


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``matched`` and ``item_windows``: how many
    of the item's windows the document has, and all it has. Items of
    four to seven words count as one window and must stand in the text as they are;
    shorter ones, missing and empty texts match nothing. Rows without an id are left
    out; repeated rows count once. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("raw")).where(
        "doc_id IS NOT NULL AND raw IS NOT NULL")
    asked = items.select(F.col(item_col).alias("item_id"), _plain(F.col(item_text_col)).alias("plain")).where(
        "item_id IS NOT NULL AND plain IS NOT NULL")
    read = _readings(asked)
    windows = cut_lineage(read.select("item_id", "reading", "t", F.posexplode(_windows(F.col("t"))).alias("item_at", "hash"))
                          .withColumn("literal", F.size(F.filter(F.slice("t", F.col("item_at") + 1, WINDOW), lambda t: ~t.isin(PLACEHOLDERS))))
                          .drop("t"))
    sizes = windows.groupBy("item_id", "reading").agg(F.count_distinct("hash").alias("item_windows"),
                                                      (F.max("item_at") + WINDOW).alias("item_words"))
    few = windows.count() <= BROADCAST_ROWS
    windows = windows.where((F.col("reading") == 0) | (F.col("literal") >= MIN_LITERAL)).drop("literal")
    # A document's windows meet each distinct item window once; items that share it come back afterwards.
    distinct = windows.select("hash").distinct()
    if few:
        windows, distinct = F.broadcast(windows), F.broadcast(distinct)
    seen = cut_lineage(rows.select("doc_id", F.posexplode(_both_windows(_plain(F.col("raw")))).alias("doc_at", "hashes"))
                       .select("doc_id", "doc_at", F.explode("hashes").alias("hash")).join(distinct, "hash", "left_semi"))
    matched = cut_lineage(seen.select("doc_id", "hash").distinct().join(windows.select("item_id", "reading", "hash").distinct(), "hash")
               .groupBy("doc_id", "item_id", "reading").agg(F.count("*").alias("matched")).join(sizes, ["item_id", "reading"])
               .where(F.col("matched") >= MIN_SHARE * F.col("item_windows")))

    ids, pairs = matched.select("doc_id").distinct(), matched.drop("matched")
    if matched.count() <= BROADCAST_ROWS:
        ids, pairs = F.broadcast(ids), F.broadcast(pairs)
    # Windows of one undisturbed copy all lie equally far from their places in the item.
    pair = ["doc_id", "item_id", "reading"]
    copies = cut_lineage(seen.join(windows, "hash").join(pairs, pair)
                         .groupBy(*pair, "item_windows", "item_words", (F.col("doc_at") - F.col("item_at")).alias("shift"))
                         .agg(F.collect_set("item_at").alias("starts"), F.collect_set("hash").alias("hashes")))
    place = F.col("shift") / F.col("item_words")
    scopes = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), at.cast("long").alias("at")) for k, at in enumerate(
        [F.lit(0), F.floor(place), F.floor(place + 0.5), F.col("shift")])))).alias("scope")
    enough = (copies.select(*pair, "item_windows", "hashes", scopes).groupBy(*pair, "scope", "item_windows")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hashes")))).alias("held"))
              .where(F.col("held") >= MIN_SHARE * F.col("item_windows")))

    # Values at the same place of a matching window must correspond one to one.
    slots = read.select("item_id", "reading", F.explode(F.filter(F.transform("t", lambda t, i: F.struct(
        i.alias("at"), t.alias("t"), F.lower(F.get("v", i)).alias("value"))), lambda s: s["t"].isin(PLACEHOLDERS))).alias("slot"))
    # Written out first, or Spark would split every text to see whether it has words before it joins.
    held = cut_lineage(rows.join(ids, "doc_id", "left_semi"))
    votes = (copies.join(slots, ["item_id", "reading"])
             .withColumn("n", F.size(F.filter("starts", lambda a: (F.col("slot.at") - a).between(0, WINDOW - 1)))).where("n > 0")
             .withColumn("at", F.col("shift") + F.col("slot.at"))
             .join(_values(held.select("doc_id", _plain(F.col("raw")).alias("plain"))), ["doc_id", "at"])
             .select(*pair, scopes, F.col("slot.value").alias("value"), "found", "n"))
    steady = (votes.groupBy(*pair, "scope", "value", "found").agg(F.sum("n").alias("n"))
              .groupBy(*pair, "scope", "value").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
              .groupBy(*pair, "scope").agg((F.sum("most") / F.sum("n")).alias("steady")))
    found = enough.join(steady, [*pair, "scope"], "left").where(F.coalesce("steady", F.lit(1.0)) >= MIN_CONSISTENT)
    found = (matched.join(found, pair, "left_semi").groupBy("doc_id", "item_id")
             .agg(F.max(F.struct("matched", "item_windows")).alias("best")).select("doc_id", "item_id", "best.*"))
    short = _short_items(rows, asked)
    return found if short is None else found.union(short)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns as they are; rows without an id stay."""
    found = find_benchmark_items(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
