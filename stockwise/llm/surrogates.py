"""Personal data and secrets replaced by surrogates of the same kind.

A keyed hash picks the surrogate, so one entity gets the same one everywhere,
however it is punctuated or cased.  Letters stay letters of their script,
digits stay digits, and signs stay in place.  Card numbers keep a valid check
digit, addresses stay valid, and names keep their form of address and their
ending, which is what tells their gender.  Surrogates that two entities would
share, or that are somebody's real data in the corpus, are drawn again.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import materialise

#: Forms of address before a name.
TITLE = r"(?:Mrs?|Ms|Miss|Herrn?|Frau|Mme|Mlle|Monsieur|Madame|Señora?|Sra?|г-н|г-жа)\.? "
#: One word of a name; a genitive ending is left out.
NAME = r"\p{Lu}(?:\p{L}|['’-](?!s\b)(?=\p{L}))+"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: What is looked for, by kind; the earliest match counts, and of several at one place the first kind listed.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:password|passwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"']{6,}",
    "key": r"\bAKIA[0-9A-Z]{12,}\b",
    "address": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?![\w]|\.[0-9])",
    "card": r"(?<![\w+-])(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ -]?)?\([0-9]{2,4}\)[ -]?[0-9]{3,4}[ -]?[0-9]{3,5}(?!\w)"
             r"|(?<![\w+])(?:\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?[0-9]|0[1-9])(?:[ .-][0-9]{2}){4}(?![\w-])"
             r"|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?!\w)"
             r"|(?<![\w-])(?<![0-9]\.)[0-9]{3}[ .-][0-9]{3}[.-][0-9]{4}(?![\w-])",
    "number": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"(?<!\w){TITLE}{NAME}(?: {NAME})?",
}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())
#: What stays in front of the part that is replaced.
KEPT = {
    "secret": r"^(?i:\w+(?:-key)?\s*[=:]\s*[\"']?)",
    "key": "^AKIA",
    "card": "^[0-9]",
    "phone": r"^\+[0-9]{1,3}(?=[^0-9])",
    "account": "^[A-Z]{2}",
    "name": f"^{TITLE}",
}
SIGN = r"[\p{L}\p{N}]"
#: Letters that stand in for each other: vowels and consonants of each script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ")
#: First and last letter of the stand-ins for a script's other letters; scripts not listed get Latin ones.
SCRIPTS = {"Cyrillic": "ая", "Greek": "αω", "Armenian": "աֆ", "Hebrew": "את", "Arabic": "اغ", "Devanagari": "अह",
           "Bengali": "কহ", "Tamil": "கஹ", "Thai": "กฮ", "Georgian": "აჰ", "Hiragana": "あん", "Katakana": "アン",
           "Hangul": "가곿", "Han": "一仿"}
#: So many draws keep the length; each further one adds a letter or digit, so there is always room for another.
SAME_LENGTH = 8


def entity_kind(entity: Column) -> Column:
    """The first kind whose pattern matches the whole entity; "plain" for card numbers with a wrong check digit."""
    found = [F.when(entity.rlike(f"^(?:{p})$"), F.when(entity == _with_check_digit(entity), k).otherwise("plain")
                    if k == "card" else F.lit(k)) for k, p in KINDS.items()]
    return F.coalesce(*found, F.when(entity.rlike(f"^{NAME}$"), "name"), F.lit("secret"))


def _with_names(words: Column) -> Column:
    """The pattern of all entities in a text where ``words`` are somebody's names."""
    bare = F.concat(F.lit(r"|(?<![\p{L}\p{N}_])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.concat(F.lit(ENTITY), F.when(F.size(words) > 0, bare).otherwise(""))


def _draw(kind: Column, core: Column, again: Column, key: str) -> Column:
    """What replaces each letter and digit of ``core``, another set for each value of ``again``.

    Signs that make it longer than ``core`` stand before the last.
    """
    seed = F.concat_ws("|", F.lit(key), kind, F.lower(core), again.cast("string"))
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|more")), 256))
    own = F.regexp_extract_all(core, F.lit(f"({SIGN})"), F.lit(1))
    signs = F.concat(own, F.array_repeat(F.get(own, F.size(own) - 1), F.greatest(again - SAME_LENGTH + 1, F.lit(0))))
    hexadecimal = core.rlike("^[0-9a-f]{16,}$")

    def stand_in(sign: Column, place: Column) -> Column:
        value = F.conv(F.substring(stream, (place % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        low = F.lower(sign)
        pools = [F.when(F.lit(pool).contains(low), F.lit(pool)) for pool in LETTERS]
        pools += [F.when(low.rlike(rf"\p{{Is{script}}}"), F.lit("".join(filter(str.isalpha, map(chr, range(
            ord(ends[0]), ord(ends[1]) + 1)))))) for script, ends in SCRIPTS.items()]
        pool = F.when(hexadecimal, F.lit("abcdef")).otherwise(F.coalesce(*pools, F.lit("".join(LETTERS[:2]))))
        letter = F.substring(pool, value % F.length(pool) + 1, F.lit(1))
        last = (kind == "name") & (place == F.size(signs) - 1)
        return (F.when(sign.rlike(r"\p{N}"), (value % 10).cast("string")).when(last, sign)
                .when(sign == low, letter).otherwise(F.upper(letter)))

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.conv(F.substring(stream, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    return F.when(kind == "address", F.array(octets)).otherwise(F.transform(signs, stand_in))


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit is set so that the Luhn sum holds."""
    digits = F.reverse(F.regexp_extract_all(number, F.lit("([0-9])"), F.lit(1)))
    weighed = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(weighed, F.lit(0), lambda a, x: a + x)
    return F.concat(F.left(number, F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _lay_out(shape: Column, signs: Column) -> Column:
    """``signs`` put in the places of the letters and digits of ``shape``; surplus ones stand before the last."""
    gaps = F.split(shape, SIGN, -1)
    places = F.size(gaps) - 1
    gaps = F.concat(F.slice(gaps, 1, places), F.array_repeat(F.lit(""), F.size(signs) - places), F.slice(gaps, -1, 1))
    return F.array_join(F.flatten(F.zip_with(gaps, F.concat(signs, F.array(F.lit(""))), lambda g, s: F.array(g, s))), "")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` for every distinct ``entity``."""
    kept = F.coalesce(*[F.when(F.col("kind") == k, F.regexp_extract("entity", p, 0)) for k, p in KEPT.items()], F.lit(""))
    known = (entities.distinct().withColumn("kind", entity_kind(F.col("entity")))
             .withColumn("kept", kept)
             .withColumn("body", F.expr("substring(entity, length(kept) + 1)")))
    bodies = F.when(F.col("kind") == "name", F.split("body", " ")).otherwise(F.array("body"))
    lead = F.when(F.col("kind").isin("card", "phone", "account"), F.lower(F.regexp_replace("kept", rf"[^\p{{L}}\p{{N}}]", "")))
    parts = materialise(known.select("entity", "kind", "kept", F.coalesce(lead, F.lit("")).alias("lead"),
                                     F.posexplode(bodies).alias("place", "body"))
                        .withColumn("core", F.when(F.col("kind") == "address", F.col("body"))
                                    .otherwise(F.lower(F.regexp_replace("body", rf"[^\p{{L}}\p{{N}}]", "")))))
    cores = materialise(parts.where("core != '' and kind != 'plain'").select("kind", "lead", "core").distinct().withColumn("again", F.lit(0)))
    # Whole surrogates that are somebody's real data, or given away already.
    taken, settled = cores.select("kind", F.concat("lead", "core").alias("drawn")).distinct(), []
    order = Window.partitionBy("kind", "drawn").orderBy("lead", "core")
    while not settled or not cores.isEmpty():
        number = F.concat("lead", F.array_join(_draw(F.col("kind"), F.col("core"), F.col("again"), key), ""))
        drawn = cores.withColumn("drawn", number).withColumn(
            "drawn", F.when(F.col("kind") == "card", _with_check_digit(F.col("drawn"))).otherwise(F.col("drawn")))
        judged = materialise(drawn.join(taken.withColumn("taken", F.lit(True)), ["kind", "drawn"], "left").withColumn(
            "clash", (F.row_number().over(order) > 1) | F.col("taken").isNotNull()))
        settled.append(judged.where("not clash").select("kind", "lead", "core", "again"))
        taken = taken.union(judged.where("not clash").select("kind", "drawn"))
        cores = judged.where("clash").select("kind", "lead", "core", (F.col("again") + 1).alias("again"))
    settled = reduce(DataFrame.union, settled)
    cased = _draw(F.col("kind"), F.regexp_replace("body", rf"[^\p{{L}}\p{{N}}]", ""), F.col("again"), key)
    laid = F.when(F.col("kind") == "address", F.array_join(_draw(F.col("kind"), F.col("core"), F.col("again"), key), "")
                  ).otherwise(_lay_out(F.col("body"), cased))
    whole = (parts.join(settled, ["kind", "lead", "core"], "left")
             .withColumn("new", F.when(F.col("again").isNull(), F.col("body")).otherwise(laid))
             .groupBy("entity", "kind", "kept").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("new")))
    number = F.concat("kept", F.array_join(F.col("new.new"), " "))
    return (whole.withColumn("number", number).select(
        "entity", "kind", F.when(F.col("kind") == "card", _with_check_digit(F.col("number")))
        .when(F.col("kind") == "email", F.concat("number", F.lit(".example"))).otherwise(F.col("number"))
        .alias("surrogate")))


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str | None = "n_entities") -> DataFrame:
    """``docs`` with the entities in ``text`` replaced and their number as ``count``; all other columns stay as they are.

    An earlier column of that name is replaced; without a name the number is left out.

    ``key`` is a secret of the caller: the same key gives the same surrogates.
    Null texts stay null with 0 entities.  Rows with equal texts get equal
    results, so the lists of surrogates are made once per distinct text.  A
    name found behind a form of address is replaced wherever its words stand
    in the same text.
    """
    body, mark, news, names = f"`{text}`", "_text_digest", "_surrogates", "_names"
    titled = F.filter("found", lambda e: e.rlike(f"^{TITLE}"))
    words = F.flatten(F.transform(titled, lambda e: F.split(F.regexp_replace(e, f"^{TITLE}", ""), " ")))
    again = F.regexp_extract_all(F.col(body), _with_names(F.col(names)), F.lit(0))
    found = (docs.select(F.col(body), F.regexp_extract_all(F.col(body), F.lit(ENTITY), F.lit(0)).alias("found"))
             .withColumn(names, F.sort_array(F.array_distinct(words), asc=False))  # longer ones before their beginnings
             .select(F.md5(F.col(body).cast("binary")).alias(mark), names,
                     F.when(F.size(names) > 0, again).otherwise(F.col("found")).alias("found")))
    # Stored before empty lists are dropped, or the filter would search every text again.
    places = materialise(materialise(found.distinct()).select(mark, names, F.posexplode("found").alias("place", "entity")))
    table = surrogate_table(places.select("entity"), key)
    lists = (places.join(table, "entity").groupBy(mark)
             .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias(news),
                  F.first(names).alias(names), F.count_if(F.col("kind") != "plain").cast("int").alias("_n")))
    between = F.split(F.col(body), _with_names(F.col(names)), -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.concat(F.col(news), F.array(F.lit(""))),
                                               lambda a, b: F.array(a, b))), "")
    return (docs.withColumn(mark, F.md5(F.col(body).cast("binary"))).join(lists, mark, "left")
            .select(*[F.when(F.col(news).isNull(), F.col(body)).otherwise(joined).alias(text) if c == text
                      else F.col(f"`{c}`") for c in docs.columns if c != count],
                    *[F.coalesce("_n", F.lit(0)).alias(c) for c in [count] if c]))
