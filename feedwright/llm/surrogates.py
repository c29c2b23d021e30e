"""Personal data replaced by surrogates of the same kind, consistently over a whole corpus.

Mentions of e-mail and network addresses, phone, card and identity numbers,
names after a title, and credentials are found by one pattern. Every different
entity gets one surrogate, derived with a secret key: the same person or number
reads the same everywhere, two never become one, and no surrogate is an entity
that really occurs. Surnames and given names are entities of their own, so a full
name, the surname alone and an initial with the surname still point to one person. Surrogates keep what a text model learns from: punctuation
and length of numbers, valid card digits, gender and script of names.

All steps are DataFrame operations with built-in functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

#: Titles before a name, by gender and script of the names that replace it.
TITLES = {
    ("male", "latin"): ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don"),
    ("female", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña"),
    ("male", "cyrillic"): ("господин", "Господин"),
    ("female", "cyrillic"): ("госпожа", "Госпожа"),
}
#: What follows the first letter of a given name.
GIVEN_ENDINGS = {
    ("male", "latin"): ("adrik", "elmar", "ivan", "ober", "ulian", "enno", "arlo", "odric"),
    ("female", "latin"): ("adia", "elina", "isara", "ola", "unika", "enna", "aria", "orina"),
    ("male", "cyrillic"): ("адим", "елар", "имир", "олан", "устин", "арт", "ерон", "авел"),
    ("female", "cyrillic"): ("адина", "елара", "имира", "олана", "устина", "арта", "ерона", "авела"),
}
#: Letters that initials and given names start with. The key moves each to another one.
INITIALS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"}
SYLLABLES = {
    "latin": ("bar", "den", "fal", "gor", "hel", "kam", "lin", "mar", "nov", "pel", "ros", "sel", "tor", "var", "wen", "zan"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зар", "кам", "лев", "мар", "нов", "пол", "рос", "сав", "тор", "фед", "чер", "шан"),
}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
#: Scripts that put no space between words: what stands beside a mention needn't belong to it.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"\w[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]"
_LABEL = rf"(?:[{_WORD}-]++|[{_UNSPACED}]++)"
_LOCAL = rf"(?:(?<![{_WORD}.+-])[{_WORD}.+-]++|(?<![{_UNSPACED}])[{_UNSPACED}]++)"
#: An initial counts when another part follows; the 's after a name is not part of it.
_INITIAL = r"\p{Lu}(?:\.(?=[ -]?\p{Lu})|(?= \p{Lu}))"
_APOSTROPHE = r"['’](?!(?:[sS]|d|ll)(?!\p{L}))"
_PART = rf"(?:\p{{Lu}}(?:[\p{{L}}\p{{M}}]|{_APOSTROPHE}(?=\p{{L}}))++|{_INITIAL})"
_PARTICLES = r"(?:(?:van|von|der|den|ter|zu|de|del|della|di|da|dos|du|la|le|bin|ibn|al)[ -]|[dl]['’])*+"
_NAME = rf"{_PARTICLES}(?:{_PART}|[\p{{Lu}}&&[^I]](?!\p{{L}}))(?:(?:[ -]|(?<=\.))(?!(?:{_TITLE})(?!\p{{L}})){_PARTICLES}{_PART})*+"
_CREDENTIAL = r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
#: A mention starts only where a word could; the keyword of a credential may also end a longer name.
PATTERN = r"(?:(?<!\w)(?:" + "|".join((
    rf"{_LOCAL}@{_LABEL}(?:\.{_LABEL})++",
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    r"(?<![\d(+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?<!-)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    r"(?<!-)\d{3}-\d{2}-\d{4}(?![\w-])",
    r"AKIA[0-9A-Z]{16}(?!\w)",
    rf"(?<![{_WORD}])(?:{_TITLE})\.? {_NAME}",
)) + ")|" + _CREDENTIAL + r"[^\s\"'=:]{6,})"


def _kind(mention: Column) -> Column:
    """Kind of a mention; the kinds of names carry gender and script."""
    out = F.when(mention.rlike(rf"^{_LOCAL}@"), "email").when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address")
    out = out.when(mention.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$"), "phone").when(mention.rlike(r"^\d{4}[ -]?\d{4}[\d -]+$"), "card")
    out = out.when(mention.rlike(r"^\d{3}-\d{2}-\d{4}$"), "identity")
    for (gender, script), titles in TITLES.items():
        out = out.when(mention.rlike(rf"^({'|'.join(titles)})\.? "), f"{gender} {script}")
    return out.otherwise("secret")


#: The last word of a name with the particles before it.
_SURNAME = r"(?:^|[ .])((?:(?:van|von|der|den|ter|zu|de|del|della|di|da|dos|du|la|le|bin|ibn|al)[ -]|[dl]['’])*+[^ .]+)$"


def _parts(kind: Column, mention: Column) -> Column:
    """``kind, entity`` of each part of a mention: given names, initials and surname of a name, all else as a whole."""
    name = F.regexp_replace(mention, rf"^({_TITLE})\.? ", "")
    surname = F.regexp_extract(name, _SURNAME, 1)
    given = F.array_remove(F.split(F.substr(name, F.lit(1), F.length(name) - F.length(surname)), r" |(?<=\.)(?=\p{Lu}\p{Ll})"), "")
    script = F.substring_index(kind, " ", -1)
    part = lambda kind, entity: F.struct(kind.alias("kind"), entity.alias("entity"))
    is_initial = lambda w: w.contains(".") | (F.length(w) == 1)
    before = F.transform(given, lambda w: F.when(is_initial(w), part(F.concat(F.lit("initial "), script), w)).otherwise(
        part(F.concat(F.lit("given "), kind), F.lower(w))
    ))
    is_name = kind.rlike("^(fe)?male ")
    return F.when(is_name, F.concat(before, F.array(part(F.concat(F.lit("surname "), script), F.lower(surname))))).otherwise(
        F.array(part(kind, _entity(kind, mention)))
    )


def _entity(kind: Column, mention: Column) -> Column:
    """What all spellings of one entity share: digits of numbers, without the country code of a phone, and lower-case e-mail."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin("card", "identity"), digits)
        .when(kind == "email", F.lower(mention))
        .when(kind == "address", mention)
        .otherwise(F.regexp_replace(mention, f"^{_CREDENTIAL}", ""))
    )


def _moved_initials(key: str, script: str) -> str:
    letters = INITIALS[script]
    shift = hashlib.sha256(f"{key}\x1f{script}".encode()).digest()[0] % (len(letters) - 1) + 1
    return letters[shift:] + letters[:shift]


def _luhn(digits: Column) -> Column:
    """Check digit that makes a card number of ``digits`` and itself valid."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(each, F.lit(0), lambda a, b: a + F.when(b > 9, b - 9).otherwise(b))
    return ((10 - total % 10) % 10).cast("string")


def _surrogate(key: str) -> Column:
    """Surrogate of ``kind``, ``entity`` at an ``attempt``, by a keyed SHA-512."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", F.col("attempt").cast("string")), 512)
    byte = lambda i: F.conv(F.substr(stream, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda choices, i: F.substr(F.lit(choices), byte(i) % len(choices) + 1, F.lit(1))
    one_of = lambda choices, i: F.element_at(F.array(*map(F.lit, choices)), byte(i) % len(choices) + 1)
    digit, small, large = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    like = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), pick(digit, i)).when(c.rlike("[a-z]"), pick(small, i)).when(c.rlike("[A-Z]"), pick(large, i))
        .when(c.rlike(r"[\p{L}\p{M}\p{N}]"), pick(small, i)).otherwise(c)
    )), "")
    more = F.when(F.col("attempt") > 0, F.substr(stream, F.lit(100), F.col("attempt") + 3)).otherwise("")
    first = F.substr("entity", F.lit(1), F.lit(1))
    number = F.concat(first, like(F.substr("entity", F.lit(2))))
    octets = F.concat_ws(".", (byte(F.lit(0)) % 223 + 1).cast("string"), *(byte(F.lit(i)).cast("string") for i in (1, 2, 3)))
    out = F.when(F.col("kind") == "email", F.concat(like(F.substring_index("entity", "@", 1)), more, F.lit("@mail.example.org")))
    card = F.substr(number, F.lit(1), F.length("entity") - 1)
    out = out.when(F.col("kind") == "address", octets).when(F.col("kind") == "card", F.concat(card, _luhn(card)))
    out = out.when(F.col("kind").isin("phone", "identity"), number).when(F.col("kind") == "secret", F.concat(like(F.col("entity")), more))
    for script, syllables in SYLLABLES.items():
        parts = F.transform(F.sequence(F.lit(1), F.col("attempt") + 3), lambda i: one_of(syllables, i))
        out = out.when(F.col("kind") == f"surname {script}", F.initcap(F.array_join(parts, "")))
    for (gender, script), endings in GIVEN_ENDINGS.items():
        initial = F.upper(first)
        moved = F.when(F.lit(INITIALS[script]).contains(initial), F.translate(initial, INITIALS[script], _moved_initials(key, script)))
        parts = F.transform(F.sequence(F.lit(1), F.col("attempt") + 1), lambda i: F.when(i == 1, one_of(endings, i)).otherwise(one_of(SYLLABLES[script], i)))
        name = F.concat(F.coalesce(moved, pick(INITIALS[script], F.lit(0))), F.array_join(F.reverse(parts), ""))
        out = out.when(F.col("kind") == f"given {gender} {script}", F.initcap(name))
    return out


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for every different entity among ``kind, entity`` rows.

    Each round derives surrogates for the entities that have none, and gives
    back those that another entity has or that occur as entities themselves.
    Given names are compared over both genders of a script.
    """
    compared = lambda name: (F.regexp_replace("kind", " (fe)?male ", " ").alias("among"), F.lower(name).alias("compared"))
    checkpoint_dir(mentions.sparkSession)
    entities = mentions.select("kind", "entity").distinct().withColumn("attempt", F.lit(0)).checkpoint()
    taken = entities.select(*compared("entity")).distinct().withColumn("real", F.lit(True))
    settled = None
    while True:
        fresh = entities.withColumn("surrogate", _surrogate(key)).withColumn("earlier", F.lit(False))
        tried = fresh if settled is None else fresh.unionByName(settled)
        tried = tried.select("*", *compared("surrogate"))
        order = Window.partitionBy("among", "compared").orderBy(F.desc("earlier"), "entity", "kind")
        tried = tried.withColumn("place", F.row_number().over(order)).join(taken, ["among", "compared"], "left")
        tried = tried.withColumn("good", (F.col("place") == 1) & F.col("real").isNull()).drop("place", "real", "among", "compared").checkpoint()
        settled = tried.where("good").drop("good").withColumn("earlier", F.lit(True))
        entities = tried.where("NOT good").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if entities.isEmpty():
            return settled.select("kind", "entity", "surrogate")


def _render(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own spelling."""
    # A country code, which the surrogate lacks, stays.
    code = F.length(F.regexp_replace(mention, r"\D", "")) - F.length(surrogate)
    place = lambda i: F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), r"\D", "")) - code
    spelled = F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]") & (place(i) > 0), F.substr(surrogate, place(i), F.lit(1))).otherwise(c))
    before = F.regexp_extract(mention, rf"^(?:(?:{_TITLE})\.? |{_CREDENTIAL})", 0)
    return F.when(kind.isin("phone", "card", "identity"), F.array_join(spelled, "")).otherwise(
        F.concat(F.when(kind.isin("email", "address"), "").otherwise(before), surrogate)
    )


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with every mention in ``text`` replaced; columns and rows stay as they are.

    Texts without a mention, empty and NULL texts included, come back unchanged.
    Equal texts stay equal. Only texts with mentions are shuffled, once.
    """
    checkpoint_dir(documents.sparkSession)
    has = F.coalesce(F.col(text).rlike(PATTERN), F.lit(False))
    mention, kind = F.col("mention"), F.col("kind")
    mentions = (
        documents.where(has)
        .select(F.md5(text).alias("in_text"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))).alias("mention"))
        .distinct()
        .withColumn("whole", _kind(mention))
        .select("*", F.posexplode(_parts(F.col("whole"), mention)).alias("nth", "part"))
        .select("in_text", "mention", "whole", "nth", "part.*")
        .checkpoint()
    )
    is_initial = kind.startswith("initial ")
    known = mentions.join(surrogate_table(mentions.where(~is_initial), key), ["kind", "entity"], "left")
    for script, letters in INITIALS.items():
        moved = F.translate("entity", letters, _moved_initials(key, script))
        known = known.withColumn("surrogate", F.when(kind == f"initial {script}", moved).otherwise(F.col("surrogate")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("nth", "surrogate"))), lambda p: p["surrogate"]), " ")
    known = known.groupBy("in_text", "mention", F.col("whole").alias("kind")).agg(joined.alias("surrogate"))
    # Written before the join, so that Spark can split a text that very many documents have.
    replacements = known.groupBy("in_text").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", _render(mention, kind, F.col("surrogate"))))).alias("surrogates")
    ).checkpoint()
    held = documents.where(has).select(F.struct("*").alias("row"), F.md5(text).alias("in_text")).join(replacements, "in_text")
    whole = F.col("row")[text]
    parts = F.zip_with(
        F.split(whole, PATTERN, -1), F.regexp_extract_all(whole, F.lit(PATTERN), F.lit(0)),
        lambda before, found: F.concat(before, F.coalesce(F.element_at("surrogates", found), F.lit(""))),
    )
    changed = held.select(*(F.array_join(parts, "").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns))
    return documents.where(~has).unionByName(changed)
