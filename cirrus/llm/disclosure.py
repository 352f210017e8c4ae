"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Co-occurrence over
the whole corpus then tells how much of a value's information the words around it carry: the
pointwise mutual information of word and value, as a share of the value's own information.  A word
that (nearly) always stands beside one value reveals it even when the value itself is masked; it is
removed, or generalised to its kind if it reveals less, wherever it stands in any text.

All of it is DataFrame functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.shared import saved

# A run can only begin where the run before it ends; possessive repeats never go back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
WORD = r"\p{L}+"
AROUND = 40  # code points on either side of a value
LEAST_DOCUMENTS = 2
GENERALISE, REMOVE = 0.7, 0.9
SPAN = "struct<kind:string,start:int,end:int,value:string>"
REVEALING = "array<struct<kind:string,start:int,end:int>>"


def places(text: Column, pattern: str, kind: str, offset: Column | int = 0) -> Column:
    """Matches of a pattern as spans in code points: the lengths of matches and of what lies between add up."""
    state = F.struct(F.lit(offset).cast("int").alias("at") if isinstance(offset, int) else offset.cast("int").alias("at"),
                     F.array().cast(f"array<{SPAN}>").alias("spans"))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def add(done, pair):
        start = done.at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), done.spans).otherwise(F.concat(done.spans, F.array(
            F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"))))).alias("spans"))

    return F.aggregate(pairs, state, add, lambda done: done.spans)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of payment cards."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(kind: str) -> Callable[[Column], Column]:
    """The test that a span of this kind must pass; a span that fails is dropped, not retried."""
    digits = lambda span: F.regexp_replace(span["value"], "[^0-9]", "")
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"),
        "card": lambda span: F.when(F.length(digits(span)).between(13, 19), luhn(digits(span))).otherwise(False),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by kind and then by place; null texts have none."""
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in PATTERNS.items():
        own = F.filter(places(text, pattern, kind), valid(kind))
        found.append(F.when(text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9][ -]?[0-9]"), own).otherwise(none))
    return F.concat(*found)


def words_around(text: Column, spans: Column) -> Column:
    """Words near each span: value, word, and the word's place."""
    def near(span):
        left = F.greatest(span["start"] - AROUND, F.lit(0))
        before = F.substring(text, left + 1, span["start"] - left)
        after = F.substring(text, span["end"] + 1, F.lit(AROUND))
        # Words that the window or the value cuts are left out.
        cut = F.when(left > 0, F.length(F.regexp_extract(before, r"^\p{L}*", 0))).otherwise(0)
        inside = places(F.regexp_replace(before.substr(cut + 1, F.length(before)), r"[\p{L}\p{N}._%+-]+$", ""), WORD, "word", left + cut)
        skipped = F.length(F.regexp_extract(after, r"^[\p{L}\p{N}]*", 0))
        rest = after.substr(skipped + 1, F.length(after))
        beyond = places(F.when(F.length(after) < AROUND, rest).otherwise(F.regexp_replace(rest, r"\p{L}+$", "")), WORD, "word", span["end"] + skipped)
        return F.transform(F.concat(inside, beyond), lambda w: F.struct(
            span["value"].alias("value"), F.lower(w["value"]).alias("word"), w["start"].alias("start"), w["end"].alias("end")))

    return F.flatten(F.transform(spans, near))


def words_of(text: Column) -> Column:
    """All words of a text in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def revealing_places(text: Column, shares: Column, personal: Column, remove: float) -> Column:
    """Every place of the words that ``shares`` has, outside the personal values."""
    pairs = F.arrays_zip(F.split(text, WORD, -1).alias("gap"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(REVEALING).alias("spans"))

    def add(done, pair):
        begin = done.at + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        share = F.try_element_at(shares, F.lower(pair["found"]))
        return F.struct(end.alias("at"), F.when(share.isNull(), done.spans).otherwise(F.concat(done.spans, F.array(F.struct(
            F.when(share >= remove, "remove").otherwise("generalise").alias("kind"), begin.alias("start"), end.alias("end"))))).alias("spans"))

    return F.filter(F.aggregate(pairs, start, add, lambda done: done.spans), lambda w: ~F.exists(
        personal, lambda p: (w["start"] < p["end"]) & (p["start"] < w["end"])))


def find_disclosures(documents: DataFrame, *, text_col: str = "text", least_documents: int = LEAST_DOCUMENTS,
                     generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """Personal data and revealing words of each text.

    Adds ``personal`` (spans of e-mail, ip, card and phone values in code points, end exclusive) and
    ``revealing`` (spans of kind ``generalise`` or ``remove``), both by kind and then by place.  A word
    counts as revealing only if it stands beside the value in ``least_documents`` different texts: seen
    once it proves nothing, but with the value left in one text it gives away a masked one.  Such a word is
    marked at all its places in all texts.  Null and empty texts have no spans; columns with these names
    are replaced, and repeated rows stay.
    """
    text = F.col(f"`{text_col}`")
    none = F.array().cast(f"array<{SPAN}>")
    kept = [f"`{c}`" for c in documents.columns if c not in ("personal", "revealing", text_col)]
    texts = documents.select(text.alias("text"), F.xxhash64(text).alias("digest"))
    beside = saved(texts.withColumn("personal", F.coalesce(personal_data(F.col("text")), none)).filter(F.size("personal") > 0)
                   .select("digest", F.inline(words_around(F.col("text"), F.col("personal")))).select("digest", "value", "word"))
    values = beside.groupBy("value").agg(F.count("*").alias("around"))
    pairs = saved(beside.groupBy("value", "word").agg(F.count("*").alias("both"), F.count_distinct("digest").alias("texts"))
                  .filter(F.col("texts") >= least_documents).withColumn("hash", F.xxhash64("word")))
    # Saved tables have a known size: Spark sends small ones to every task, so that the words of the texts stay where they are.
    words = (texts.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.xxhash64("word").alias("hash"))
             .join(saved(pairs.select("hash").distinct()), "hash", "left_semi").groupBy("hash").agg(F.count("*").alias("everywhere")))
    total = F.broadcast(texts.agg(F.sum(F.regexp_count("text", F.lit(WORD)).cast("bigint")).alias("total")))
    own = -F.log(F.col("around") / F.col("total"))
    mutual = F.log(F.least(F.col("both") / F.col("everywhere"), F.lit(1.0))) + own
    scored = saved(pairs.join(words, "hash").join(values, "value").join(total)
                   .withColumn("share", F.when(own > 0, mutual / own).otherwise(0.0)).filter(F.col("share") >= generalise)
                   .groupBy("hash", "word").agg(F.max("share").alias("share")))
    held = texts.select("digest", F.explode(F.array_distinct(words_of(F.col("text")))).alias("held")).select("digest", F.xxhash64("held").alias("hash"))
    shares = saved(held.join(scored, "hash").groupBy("digest").agg(F.map_from_entries(F.collect_set(F.struct("word", "share"))).alias("__shares")))
    # Shares grow with the corpus, so they meet the texts in a shuffle at any size instead of going to every task.
    found = documents.select(*kept, text.alias("__text"), F.xxhash64(text).alias("digest")).join(shares.hint("merge"), "digest", "left")
    places = F.array_sort(revealing_places(F.col("__text"), F.col("__shares"), F.col("personal"), remove))
    return found.withColumn("personal", F.coalesce(personal_data(F.col("__text")), none)).select(
        *kept, "personal", F.when(F.col("__shares").isNotNull(), places).otherwise(F.array().cast(REVEALING)).alias("revealing"))


def sanitise(text: Column, personal: Column, revealing: Column) -> Column:
    """The text with personal values and generalised words replaced by their kind, and removed words left out."""
    slim = F.transform(personal, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(
        F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("by")))
    words = F.transform(revealing, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
        s["kind"] == "remove", "").otherwise("[WORD]").alias("by")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(F.concat(slim, words)), start, lambda done, s: F.when(s["start"] < done.at, done).otherwise(F.struct(
        s["end"].alias("at"), F.concat(done.out, text.substr(done.at + 1, s["start"] - done.at), s["by"]).alias("out"))),
        lambda done: F.concat(done.out, text.substr(done.at + 1, F.length(text))))
