"""Benchmark items in training texts, also with their numbers, names and units exchanged.

Texts and items are reduced to templates: numbers, units after a number, and
capitalised names inside a sentence become typed placeholders, and the first
word of a sentence is left open, as it may be a name or not.  Short windows of
the templates, joined by their hashes, say where in a text an item may stand.
There item and text are compared word by word: numbers and units may change
freely, while a name must always have become the same name, and different
names different ones.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.grouping import small_side, stored
from tidewater.sources.tables import read_table

WINDOW = 5           # template words in a window
SHORT = (10, 3)      # items of fewer words have windows of so many
LEAST_WORDS = 5      # shorter items match nothing
LEAST_SHARE = 0.5    # of an item's words that a text must hold
# So many words must agree, or this share of a short item, so that a common phrase is not taken for the item.
LEAST_AGREEING = (8, 0.7)
VERBATIM = 20        # words in a row that count as a leak whatever their share of the item
# Letters of scripts without spaces between words (Thai to Lao, Myanmar, Khmer, kana, Han): each counts as a word.
ALONE = r"\u0E01-\u0EDF\u1000-\u109F\u1780-\u17DD\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# A number with its separators, or a word; with a sentence's end before it, if there is one.
WORD = (r"(?:[.!?:;\n\u3002\uFF01\uFF1F][\s\p{P}]*)?(?:\p{N}+(?:[.,]\p{N}+)*|[\p{L}\p{M}&&[^" + ALONE + r"]]+|"
        r"[\p{L}\p{M}&&[" + ALONE + "]])")
BEFORE = r"^[.!?:;\n\u3002\uFF01\uFF1F][\s\p{P}]*"
# Units that stand for a quantity when they follow a number.
UNITS = """mm cm m km inch inches foot feet ft yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons
ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
month months year years dollar dollars cent cents euro euros percent degrees kmh mph""".split()


def words_of(text: Column) -> Column:
    """The words of a text in order; the first of a sentence keeps the mark before it."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def bare(word: Column) -> Column:
    """The word in lower case, without the mark of a sentence's end before it."""
    return F.lower(F.when(starts_sentence(word), F.regexp_replace(word, BEFORE, "")).otherwise(word))


def starts_sentence(word: Column) -> Column:
    return F.substring(word, 1, 1).rlike(r"[.!?:;\n\u3002\uFF01\uFF1F]")


def is_number(word: Column) -> Column:
    return F.substring(word, -1, 1).rlike(r"\p{N}")


def is_capitalised(word: Column) -> Column:
    """Whether a word without a mark before it has a capital and then a small letter."""
    first, second = F.substring(word, 1, 1), F.substring(word, 2, 1)
    return (F.lower(first) != first) & (F.upper(second) != second)


def template_of(words: Column, names: bool = True, open_starts: bool = True) -> Column:
    """The words in lower case, with placeholders for numbers, units, names and the first words of sentences.

    ``words`` must be a plain column: it is looked up again for every word.
    """

    def placed(word: Column, i: Column) -> Column:
        unit = F.lower(word).isin(UNITS) & (i > 0) & is_number(F.get(words, i - 1))
        name = F.lit(names) & (i > 0) & is_capitalised(word)
        first = F.lit("<first>") if open_starts else bare(word)
        return F.when(is_number(word), "<number>").when(starts_sentence(word), first).when(unit, "<unit>").when(
            name, "<name>").otherwise(F.lower(word))

    return F.transform(words, placed)


def windows_of(template: Column, sizes: list[int]) -> Column:
    """(place, hash) of every window of the given sizes; ``template`` must be a plain column."""

    def of_size(size: int) -> Column:
        places = F.when(F.size(template) >= size, F.sequence(F.lit(0), F.size(template) - size)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.slice(template, i + 1, size)).alias("window")))

    return F.concat(*(of_size(size) for size in sizes))


def described(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from ``start`` on: each in lower case, its kind, and whether it is capitalised in a sentence."""

    def of_word(i: Column) -> Column:
        at = start + i
        word = F.when(at >= 0, F.get(words, at))
        before = F.when(at >= 1, F.get(words, at - 1))
        plain = F.when(starts_sentence(word), F.regexp_replace(word, BEFORE, "")).otherwise(word)
        kind = F.when(is_number(word), "number").when(
            F.lower(plain).isin(UNITS) & F.coalesce(is_number(before), F.lit(False)), "unit").when(
            is_capitalised(plain), "capitalised").otherwise("word")
        inside = (at > 0) & ~starts_sentence(word) & (kind == "capitalised")
        return F.struct(F.lower(plain).alias("word"), kind.alias("kind"), F.coalesce(inside, F.lit(False)).alias("inside"))

    return F.transform(F.sequence(F.lit(0), length - 1), of_word)


def compared(both: DataFrame) -> DataFrame:
    """Add to every alignment: ``agreeing`` places of the item, ``changed`` words, ``verbatim`` run, ``consistent`` names.

    A capitalised word that begins a sentence is a name if it, or what stands
    in its place, is also capitalised inside a sentence.
    """
    names_in = lambda side: F.transform(F.filter(side, lambda w: w["inside"]), lambda w: w["word"])
    both = both.withColumn("a", described(F.col("item_words"), F.lit(0), F.col("length"))).withColumn(
        "b", described(F.col("words"), F.col("start"), F.col("length"))).withColumn(
        "a_names", names_in(F.col("a"))).withColumn("b_names", names_in(F.col("b")))

    def pair(a: Column, b: Column) -> Column:
        same = F.coalesce(a["word"] == b["word"], F.lit(False))
        named = (a["kind"] == "capitalised") & (b["kind"] == "capitalised") & (
            F.array_contains("a_names", a["word"]) | F.coalesce(F.array_contains("b_names", b["word"]), F.lit(False)))
        free = (a["kind"] == b["kind"]) & a["kind"].isin("number", "unit")
        return F.struct(a["word"].alias("a"), b["word"].alias("b"), same.alias("same"), named.alias("named"),
                        (same | named | free).alias("agrees"))

    both = both.withColumn("pairs", F.zip_with("a", "b", pair)).drop("a", "b", "a_names", "b_names")
    agrees = lambda i: F.when(i >= 0, F.get("pairs", i)["agrees"])
    places = F.sequence(F.lit(0), F.col("length") - 1)
    # A word that agrees alone, between others that don't, does so by chance.
    agreeing = F.filter(places, lambda i: agrees(i) & (F.coalesce(agrees(i - 1), F.lit(True)) | F.coalesce(
        agrees(i + 1), F.lit(True))))
    # Names are judged where windows match; what stands beside a quoted part is other text.
    names = F.filter("pairs", lambda p, i: p["named"] & F.exists("places", lambda at: (at <= i) & (
        i < at + F.col("size"))))
    run = F.aggregate("pairs", F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda r, p: F.struct(
        F.when(p["same"], r["now"] + 1).otherwise(0).alias("now"),
        F.greatest(r["most"], F.when(p["same"], r["now"] + 1).otherwise(0)).alias("most")), lambda r: r["most"])
    both = both.withColumns({"agreeing": agreeing, "names": names, "verbatim": run})
    distinct = lambda *sides: F.size(F.array_distinct(F.transform("names", lambda p: F.struct(*(p[s] for s in sides)))))
    return both.withColumn("consistent", (distinct("a") == distinct("a", "b")) & (
        distinct("b") == distinct("a", "b"))).withColumn("changed", F.size(F.filter(
            "agreeing", lambda i: ~F.get("pairs", i)["same"])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per text and benchmark item it contains: ids, ``share`` of the item's words, ``changed_slots``.

    An item counts as contained if at least LEAST_SHARE of its words stand in
    one part of the text, in order and with consistent names, or VERBATIM of
    them in a row; ``changed_slots`` is the number of numbers, units and names
    that differ, 0 for a plain copy.  Null texts and items of fewer than
    LEAST_WORDS words match nothing.  Rows with the same id count as one text;
    equal items each give a row.  Other columns are ignored.
    """
    length = F.size("item_words")
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("item_words")).filter(
        length >= LEAST_WORDS).distinct().withColumn("length", length).withColumn(
        "size", F.when(length < SHORT[0], SHORT[1]).otherwise(WINDOW))
    sizes = [row[0] for row in items.select("size").distinct().collect()] or [WINDOW]
    # A text in capitals shows no names, and one without punctuation no sentences: items are looked for in all forms.
    forms = {f"form{names:d}{starts:d}": template_of(F.col("item_words"), names, starts)
             for names in (True, False) for starts in (True, False)}
    windows = items.withColumns(forms).withColumn("w", F.explode(F.flatten(F.array(*(
        F.when(F.col("size") == size, windows_of(F.col(form), [size])).otherwise(
            F.array().cast("array<struct<place:int,window:bigint>>")) for size in sizes for form in forms)))))
    windows = small_side(windows.select("item", F.col("w.place").alias("item_place"), "w.window").distinct(),
                         "item-windows")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    templates = texts.select("id", words_of(F.col("text")).alias("words")).select(
        "id", template_of(F.col("words")).alias("template"))
    seen = templates.select("id", F.explode(windows_of(F.col("template"), sizes)).alias("w"))
    # An alignment puts an item at one place of a text.
    aligned = seen.select("id", "w.place", "w.window").join(windows, "window").groupBy(
        "id", "item", (F.col("place") - F.col("item_place")).alias("start")).agg(
        F.collect_set("item_place").alias("places"))
    aligned = small_side(aligned, "alignments", 100_000)
    ids = small_side(aligned.select("id").distinct(), "aligned-texts")

    found = texts.join(ids, texts["id"].eqNullSafe(ids["id"]), "left_semi").select(
        "id", words_of(F.col("text")).alias("words")).distinct()
    both = found.join(aligned.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).join(items, "item")
    # Stored before it is filtered: a filter moved ahead of the comparison would repeat it for every word.
    fitting = stored(compared(both).select(
        "id", "item", "length", "start", "agreeing", "changed", "verbatim", "consistent"), "compared-alignments").filter(
        F.col("consistent") | (F.col("verbatim") >= VERBATIM))
    # Words put in or left out shift the rest of an item: alignments close to each other are parts of one copy.
    in_order = Window.partitionBy("id", "item").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_order) > F.col("length") / 2, F.lit(False))
    copies = fitting.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(in_order)).groupBy(
        "id", "item", "length", "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("agreeing")))).alias("n"), F.max("verbatim").alias("verbatim"),
        F.min_by("changed", F.struct(-F.size("agreeing"), "changed")).alias("changed"))
    enough = (F.col("n") >= F.col("length") * LEAST_SHARE) & (
        F.col("n") >= F.least(F.lit(LEAST_AGREEING[0]), F.col("length") * LEAST_AGREEING[1]))
    return copies.filter(enough | (F.col("verbatim") >= VERBATIM)).groupBy("id", "item").agg(
        F.max(F.col("n") / F.col("length")).alias("share"),
        F.min_by("changed", F.struct(-F.col("n"), "changed")).alias("changed_slots")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "changed_slots")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
