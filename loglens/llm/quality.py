"""Quality rules for whole texts, as DataFrame functions only.

Plain rules look at length and repeated phrases. The others compare a text's
distributions with those of its language: how its characters divide into classes,
and how often it uses the language's most common words. The references are the
means over all texts of that language. The measure is the Jensen-Shannon distance,
from 0 (equal) to 1 (nothing in common). Short texts are not judged by it, since
their shares are mostly chance.

Common words are a small part of any text, and chance moves their shares less the
longer it is. So how far a text may lie from its language's use of them follows from
how far that language's texts of similar length usually do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 0.2
#: Texts of fewer words are not compared with their language.
LEAST_COMPARED = 50
MOST_CLASS_DISTANCE = 0.35
#: A text's use of common words may differ so many times as much as is usual.
MOST_WORD_SPREAD = 1.5
#: The spread (distance times the root of the length) of 12 words' shares by chance alone.
CHANCE_SPREAD = 1.47
#: What is usual at a length is learned from so many texts at least.
LEAST_TEXTS = 20

#: Very common words of some languages. Texts in others are compared by character classes only.
COMMON_WORDS = {
    "de": "der die und das ist nicht mit von zu ein auf für",
    "en": "the of and to in is that for it with was on",
    "es": "el los las que y del por con una en la de",
    "fr": "le les des et est dans une pour que la de un",
}


def repeated_words(grams: Column) -> Column:
    """How many words lie in windows whose hash is in `grams` (struct of hash and place) more than once.

    grams is sorted, so equal hashes are neighbours.
    """
    same = lambda g, i: (F.get(grams, i - 1)["hash"] == g["hash"]) | (F.get(grams, i + 1)["hash"] == g["hash"])
    places = F.array_sort(F.transform(F.filter(grams, lambda g, i: F.coalesce(same(g, i), F.lit(False))), lambda g: g["place"]))
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("total"))
    grow = lambda a, p: F.struct((p + WINDOW).alias("stop"), (a["total"] + WINDOW - F.greatest(a["stop"] - p, F.lit(0))).alias("total"))
    return F.aggregate(places, start, grow, lambda a: a["total"]).cast("long")


def measure(docs: DataFrame, text: str = "text", lang: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of docs, the language, and the counts that the rules need."""
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.regexp_replace(whole, f"^{SPACE}+|{SPACE}+$", "")
    common = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v.split())))])
    base = docs.select(
        *keep,
        F.col(lang).alias("lang"),
        whole.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+")).alias("words"),
        F.regexp_replace(whole, r"\p{L}+", "").alias("signs"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.coalesce(common[F.col(lang)], F.array().cast("array<string>")).alias("common"),
    )
    size = F.size("words")
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    counted = base.select(
        *keep,
        "lang",
        size.cast("long").alias("n_words"),
        F.length("text").alias("n_chars"),
        F.length("signs").alias("n_signs"),
        F.length(F.regexp_replace("signs", SPACE, "")).alias("n_marks"),
        F.length(F.regexp_replace("signs", r"\P{N}", "")).alias("n_digits"),
        F.length(F.regexp_replace("signs", r"[^#*$%&|<>]", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_upper"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "common",
        F.filter("words", lambda w: F.array_contains("common", F.lower(w))).alias("found"),
        hashes.alias("hashes"),
    )
    span = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    gram = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    windows = counted.withColumn("grams", F.when(F.size("hashes") >= WINDOW, F.transform(span, gram)).otherwise(F.array().cast("array<long>")))
    several = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.array_sort(F.transform("grams", lambda g, i: F.struct(g.alias("hash"), i.alias("place"))))
    ordered = windows.withColumn("grams", F.when(several, placed))
    letters = F.col("n_chars") - F.col("n_signs")
    classes = (letters - F.col("n_upper"), F.col("n_upper"), F.col("n_digits"), F.col("n_signs") - F.col("n_marks"), F.col("n_marks") - F.col("n_digits"))
    uses = F.transform("common", lambda c: F.size(F.filter("found", lambda w: F.lower(w) == c)))
    return ordered.select(
        *keep,
        "lang",
        "n_words",
        (F.col("n_chars") - F.col("n_signs") + F.col("n_marks")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        F.coalesce(repeated_words(F.col("grams")), F.lit(0)).cast("long").alias("n_repeat_words"),
        shares(F.array(*classes), F.col("n_chars")).alias("classes"),
        shares(F.concat(uses, F.array((F.col("n_words") - F.size("found")).cast("int"))), F.col("n_words")).alias("uses"),
    )


def shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares, with logarithms of base 2."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def references(measured: DataFrame) -> DataFrame:
    """For each language (null is one too) the mean shares of its texts that are long enough."""
    long = measured.where(F.col("n_words") >= LEAST_COMPARED)
    means = lambda c, n: F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(n)])
    most = 1 + max(len(v.split()) for v in COMMON_WORDS.values())
    found = long.groupBy("lang").agg(means("classes", 5).alias("usual_classes"), means("uses", most).alias("usual_uses"))
    return found.select(F.col("lang").alias("usual_lang"), "usual_classes", F.filter("usual_uses", lambda x: x.isNotNull()).alias("usual_uses"))


def usual_spreads(compared: DataFrame) -> DataFrame:
    """For each language and length (doubling from group to group) the median spread of common words.

    A length with few texts takes over the distance that is usual at the next shorter one.
    """
    long = compared.where(F.col("n_words") >= LEAST_COMPARED)
    groups = long.groupBy("lang", "length_group").agg(F.count("*").alias("texts"), F.percentile(F.round("word_spread", 2), F.lit(0.5)).alias("median"))
    scale = F.pow(F.lit(2.0), F.col("length_group") / 2)
    shorter = Window.partitionBy("lang").orderBy("length_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usual = F.last(F.when(F.col("texts") >= LEAST_TEXTS, F.col("median") / scale), ignorenulls=True).over(shorter) * scale
    spread = F.greatest(F.coalesce(usual, "median"), F.lit(CHANCE_SPREAD))
    return groups.select(F.col("lang").alias("spread_lang"), F.col("length_group").alias("spread_group"), spread.alias("usual_spread"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns `keep`, its counts, distances and verdicts.

    base_failed: fewer than 10 words, or over a fifth of them in repeated phrases
    of five words. kept: it passes that, and is short or near its language. Null
    texts count as empty and fail. Repeated rows and ids stay.
    """
    measured = stored(measure(docs, text, lang, keep), "quality")
    usual = stored(references(measured), "quality-references")
    compared = (
        measured.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
        .withColumn("class_distance", distance(F.col("classes"), F.col("usual_classes")))
        .withColumn("word_distance", distance(F.col("uses"), F.col("usual_uses")))
        .withColumn("word_spread", F.col("word_distance") * F.sqrt("n_words"))
        .withColumn("length_group", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))
    )
    spreads = stored(usual_spreads(compared), "quality-spreads")
    same = F.col("lang").eqNullSafe(F.col("spread_lang")) & (F.col("length_group") == F.col("spread_group"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    far = (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_spread") > MOST_WORD_SPREAD * F.col("usual_spread"))
    return (
        compared.join(spreads, same, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ((F.col("n_words") < LEAST_COMPARED) | ~far))
        .select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
    )
