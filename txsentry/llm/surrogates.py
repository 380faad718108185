"""Replacing personal data by keyed surrogates of the same type.

Detected: e-mail addresses, phone numbers, IPv4 and IPv6 addresses, card numbers with
a valid check digit, bank accounts (IBAN), US social security numbers, secrets (access
keys, values of ``password=`` and the like) and people's names. A name is found behind
a form of address or a title, or where a common given name stands before another
capitalised word; all other mentions of its words in the same text are found with it.
One entity gets one surrogate in the whole corpus, however it is written, so references
stay together; two entities never share one, and no surrogate is a real entity of the
corpus. Names get theirs word by word, so "Mr John Smith", "Dr Smith" and "SMITH" still
agree. Without the key, surrogates can't be traced back. A surrogate keeps the
original's format: separators and letter case, the form of address with its gender, and
the script of a name; of an initial it keeps that it is one letter. Surrogate e-mail and
IP addresses lie in reserved ranges that reach nobody, as long as those have room.

Everything is DataFrame expressions, without Python on the executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Forms of address and titles, by what they say about gender; then those that headings write in capitals.
TITLES = {
    "male": "Mr|Sir|Lord|Herr|Herrn|Monsieur|Señor|Sr|Signor|Господин|Κύριος",
    "female": "Mrs|Ms|Miss|Lady|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Srta|Signora|Госпожа|Κυρία",
    "person": "Dr|Prof|Professor|Doctor|Docteur|Doktor|Доктор",
}
CAPITAL_TITLES = {"male": "MR|HERR|MONSIEUR|SEÑOR", "female": "MRS|FRAU|MADAME|SEÑORA", "person": "DR|PROF"}
# Common given names that are hardly ever anything else in front of a capitalised word.
GIVEN_NAMES = {
    "male": "Alexander|Andreas|Andrew|Anthony|Antonio|Arthur|Benjamin|Brian|Carlos|Charles|Christian|Christopher|Daniel|"
            "David|Donald|Edward|Eric|François|Fernando|Francisco|Friedrich|George|Hans|Heinrich|Henry|Jacques|James|Javier|"
            "Jean|Jeffrey|Johann|John|Jonathan|Jorge|Joseph|José|Juan|Jürgen|Karl|Kenneth|Kevin|Klaus|Laurent|Luis|Manuel|"
            "Matthew|Michael|Michel|Miguel|Nicolas|Olivier|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|"
            "Ronald|Stefan|Stephen|Steven|Thomas|Timothy|Uwe|Werner|William|Wolfgang",
    "female": "Alice|Amanda|Angela|Anna|Anne|Barbara|Brigitte|Carmen|Carol|Caroline|Catherine|Christine|Claudia|Deborah|"
              "Dorothy|Elena|Elizabeth|Emily|Emma|Francesca|Françoise|Gisela|Helen|Isabel|Isabelle|Jennifer|Jessica|Julia|"
              "Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|María|Marie|Martha|Mary|Michelle|Monika|Nancy|Nathalie|Nicole|"
              "Patricia|Petra|Pilar|Rachel|Rebecca|Renate|Ruth|Sabine|Sandra|Sarah|Sophie|Stephanie|Susan|Sylvie|Teresa|"
              "Ursula|Valérie|Victoria",
}
# Names that are ordinary words too: at the start of a sentence, one that stands alone is taken for the word.
ORDINARY_WORDS = ("Art|April|August|Bill|Chance|Chase|Dean|Drew|Faith|Frank|Grace|Grant|Hope|Joy|June|King|Long|Mark|May|"
                  "Page|Price|Rich|Rose|Summer|Will|Young")
PARTICLES = r"(?:(?:von|van|vom|zu|zur|de|den|der|del|della|di|da|dos|du|la|las|le|los|bin|ibn|al|y) ){0,3}+"
EDGE, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
WORD = r"\p{Lu}\p{L}++(?:['’]\p{Lu}\p{L}++)?+|\p{Lu}['’]\p{Lu}\p{L}++"  # Smith, McDonald, D'Angelo, O'Brien
INITIALS = r"(?:\p{Lu}\. ?){0,3}+"
MORE_TITLES = r"(?:(?:Dr|Prof)\.? ){0,3}+"
NAMES = tuple(TITLES)


def name_pattern(kind: str) -> str:
    """Names behind a title, names in capitals behind one in capitals, and given names before another name."""
    found = [rf"(?:{TITLES[kind]})\.? {MORE_TITLES}{INITIALS}{PARTICLES}(?:{WORD})(?:(?: {INITIALS}{PARTICLES}|-)(?:{WORD})){{0,3}}+",
             rf"(?:{CAPITAL_TITLES[kind]})\.? {INITIALS}\p{{Lu}}[\p{{Lu}}'’-]++"]
    if kind in GIVEN_NAMES:
        given = f"(?:{GIVEN_NAMES[kind]})"
        found.append(rf"{given}(?:[ -]{given})?+ {INITIALS}{PARTICLES}(?:{WORD})(?:-(?:{WORD}))?+")
    return rf"(?=\p{{Lu}}){EDGE}(?:{'|'.join(found)}){END}"


# Phone numbers as written in several countries: groups of three or four digits, +49 170 1234567 or 030 12345678,
# 06 12 34 56 78 with or without a country, an international number in one piece, and a national one in one piece.
PHONES = "|".join([
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?[1-9]\d{1,4}|\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3}) ?[ ./-] ?\d{5,8}(?!\w)",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?[1-9]|0[1-9])(?:[ .-]\d\d){4}(?!\w)",
    r"\+\d{1,3}[ .-]?\d{7,12}(?!\w)",
    r"(?<!\d[.,])(?:[2-9]\d\d[2-9]\d{6}|0[1-9]\d{8,9})(?!\w|[.,]\d)",
])
SECRET_LABEL = r"(?:AKIA|gh[opsu]_|(?i:(?:password|passwd|pwd|secret|token|api_?key) ?[=:] ?[\"']?))"
LOCAL = r"A-Za-z0-9._%+\u00C0-\u024F\u0370-\u1FFF-"  # what an address has before the @, accented and other letters too
# Kind and pattern, tried in this order at each place of a text. Repetitions are possessive or
# bounded and begin at a token's start, so the time is linear in the text.
KINDS = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++@[A-Za-z0-9\u00C0-\u024F-]++(?:\.[A-Za-z0-9\u00C0-\u024F-]++){{1,8}}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\bgh[opsu]_[0-9A-Za-z]{36}\b"
              r"|(?i:\b(?:password|passwd|pwd|secret|token|api_?key) ?[=:] ?[\"']?)[A-Za-z0-9_/+.-]{8,}+",
    "iban": r"(?=[A-Z])(?<![\w-])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![\w-])",
    "ipv4": r"(?=\d)(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w])(?!\.\d)",
    "ipv6": r"(?=[0-9A-Fa-f]{1,4}:)(?<![\w:.])(?=[A-Fa-f:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}|(?:[0-9A-Fa-f]{1,4}:){1,7}:)(?![\w:])",
    "ssn": r"(?=\d)(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "card": r"(?=\d)(?<![\w-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])",
    "phone": rf"(?=[+(\d])(?<![\w+])(?:{PHONES})",
} | {kind: name_pattern(kind) for kind in NAMES}
ENTITY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
DIGITS = ("phone", "card", "ssn")
ADDRESS_FORM = "^(?:(?:" + "|".join([*TITLES.values(), *CAPITAL_TITLES.values()]) + r")\.? )++"
# A word that may be part of a name: inside a name that was found, and anywhere else.
NAME_PART = rf"{EDGE}(?:{WORD}|\p{{Lu}}(?=\.)){END}"
MENTION = (rf"(?=\p{{Lu}}){EDGE}(?!(?<=^|[.!?:\n]\s?)(?:{ORDINARY_WORDS}){END}(?! \p{{Lu}}\p{{L}}))"
           rf"(?:{WORD}|\p{{Lu}}(?=\. ?\p{{Lu}})){END}")
MENTIONS = rf"{MENTION}(?:(?:\.? |-){MENTION})*+"
HEX = "0123456789abcdef"
# The vowels and consonants that names are made of, by script.
LETTERS = {"latin": ("aeiouaeiouaeioua", "bdfgklmnprstvbdl"), "cyrillic": ("аеиоуаеиоуаеиоуа", "бвгдклмнпрстбвгд"),
           "greek": ("αειουαειουαειουα", "βγδκλμνπρστβγδκλ")}
ENDINGS = {"male": {"latin": "n", "cyrillic": "н", "greek": "ς"}, "female": {"latin": "a", "cyrillic": "а", "greek": "α"},
           "person": {"latin": "l", "cyrillic": "л", "greek": "ν"}}
RESERVED_DRAWS = 8  # after as many draws without a free reserved IPv4 address, any that the corpus lacks will do


@dataclass(frozen=True)
class SurrogateSettings:
    key: str  # secret; the same key gives the same surrogates in every run
    max_attempts: int = 20


def entities(text: Column) -> Column:
    """All entities of a text in order, as written."""
    return F.filter(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), lambda entity: kind_of(entity).isNotNull())


def kind_of(entity: Column) -> Column:
    """The kind of what :data:`ENTITY` has matched; NULL for a number of a card's length that can't be a card's."""
    kind = F.lit("secret")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return F.when((kind != "card") | F.call_function("luhn_check", F.regexp_replace(entity, r"\D", "")), kind)


def identity_of(kind: Column, entity: Column) -> Column:
    """What makes two ways of writing the same entity: digits of numbers; addresses and names in lower case."""
    return (F.when(kind.isin(*DIGITS), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
            .when(kind.isin("email", "ipv6", *NAMES), F.lower(entity))
            .when(kind == "secret", F.regexp_replace(entity, f"^{SECRET_LABEL}", ""))
            .otherwise(entity))


def surrogate_of(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """A keyed pseudo-random identity of the same kind; that of a name is one word."""
    noise = F.sha2(F.concat_ws("\x00", F.lit(key), kind, attempt.cast("string"), identity), 512)
    digits = F.translate(noise, "abcdef", "273849")
    length = F.length(identity)

    def number(at: int, bits: int) -> Column:
        return (F.conv(F.substring(noise, at, 4), 16, 10).cast("int") % (1 << bits)).cast("string")

    def name(gender: str) -> Column:
        def word(script: str) -> Column:
            vowels, consonants = LETTERS[script]
            letters = [F.translate(F.substring(noise, i + 1, 1), HEX, consonants if i % 2 == 0 else vowels)
                       for i in range(8)]
            return F.concat(*letters, F.lit(ENDINGS[gender][script]))
        return (F.when(identity.rlike(r"\p{IsCyrillic}"), word("cyrillic"))
                .when(identity.rlike(r"\p{IsGreek}"), word("greek")).otherwise(word("latin")))

    def replaced_digits(n: Column) -> Column:
        return F.concat(F.substring(identity, 1, 1), F.substring(digits, F.lit(1), n - 1))

    card = replaced_digits(length - 1)
    check_digit = F.filter(F.split(F.lit("0123456789"), ""), lambda digit: F.call_function("luhn_check", F.concat(card, digit)))[0]
    first_octet = F.when(attempt < RESERVED_DRAWS, F.lit(240) + number(1, 4)).otherwise(number(1, 8)).cast("int")
    stretched = F.substring(F.repeat(noise, F.ceil(length / 128).cast("int")), F.lit(1), length)
    return (F.when(kind == "email", F.concat(F.translate(F.substring(noise, 1, 8), HEX, "bcdfghklmnprstvz"), F.lit("."),
                                             F.substring(digits, 9, 2), F.lit("@"),
                                             F.translate(F.substring(noise, 11, 8), HEX, "bcdfghklmnprstvz"),
                                             F.lit(".example")))
            .when(kind == "ipv4", F.concat(first_octet.cast("string"), F.lit("."), number(5, 8), F.lit("."),
                                           number(9, 8), F.lit("."), number(13, 8)))
            .when(kind == "ipv6", F.concat(F.lit("2001:db8"), *[
                part for at in range(1, 25, 4) for part in (F.lit(":"), F.substring(noise, at, 4))]))
            .when(kind == "iban", F.concat(F.substring(identity, 1, 2), F.substring(digits, F.lit(1), length - 2)))
            .when(kind == "card", F.concat(card, check_digit)).when(kind.isin("phone", "ssn"), replaced_digits(length))
            .when(kind == "male", name("male")).when(kind == "female", name("female")).when(kind == "person", name("person"))
            .when(identity.rlike("^[0-9a-f]+$"), stretched)
            .when(identity.rlike("^[0-9A-Z]+$"), F.translate(stretched, HEX, "A2BC3DEF4GHJ5KLM"))
            .otherwise(F.translate(stretched, HEX, "a2Bc3dEf4gHj5kLm")))


def as_written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the original's format."""
    digits_placed = F.aggregate(
        F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda done, char: F.when(char.rlike("^[0-9A-Z]$"), F.struct(
            F.concat(done["out"], F.substring(surrogate, done["at"], F.lit(1))).alias("out"), (done["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(done["out"], char).alias("out"), done["at"].alias("at"))),
        lambda done: done["out"])
    return (F.when(kind.isin("iban", *DIGITS), digits_placed)
            .when((kind == "email") & (entity == F.upper(entity)), F.upper(surrogate))
            .when(kind == "secret", F.concat(F.regexp_extract(entity, f"^{SECRET_LABEL}", 0), surrogate))
            .otherwise(surrogate))


def name_surrogate(word: Column, *known: Column) -> Column:
    """The surrogate of a word in the first map that has it, also with an s behind it as in "Schmidts"; or NULL."""
    low = F.lower(word)
    found = F.coalesce(*[names[low] for names in known],
                       *[F.concat(names[F.regexp_replace(low, "s$", "")], F.lit("s")) for names in known])
    return (F.when(F.length(word) == 1, F.upper(F.substring(found, 1, 1)))
            .when(word == F.upper(word), F.upper(found)).otherwise(F.initcap(found)))


def rename(text: Column, pattern: str, *known: Column) -> Column:
    """The text with each word that ``pattern`` finds and that is part of a known name replaced."""
    return F.array_join(F.flatten(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda plain, word: F.array(plain, F.coalesce(name_surrogate(word, *known), word, F.lit(""))))), "")


def count_names(text: Column, *known: Column) -> Column:
    """How many runs of capitalised words hold a part of a known name."""
    return F.size(F.filter(F.regexp_extract_all(text, F.lit(MENTIONS), F.lit(0)), lambda words: F.exists(
        F.split(words, r"\.? |-"), lambda word: name_surrogate(word, *known).isNotNull())))


def choose_surrogates(known: DataFrame, folder: str, settings: SurrogateSettings) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``identity`` of ``known``, none of them shared or real.

    Whoever collides draws again, until nobody does. Raises ``ValueError`` if that takes more than
    ``max_attempts`` draws, that is, if the format has too few values for the corpus.
    """
    spark = known.sparkSession
    attempt = known.withColumn("attempt", F.lit(0))
    for draw in range(settings.max_attempts):
        surrogate = surrogate_of(F.col("kind"), F.col("identity"), F.col("attempt"), settings.key)
        drawn = attempt.withColumn("surrogate", surrogate)
        same = Window.partitionBy("kind", "surrogate").orderBy("attempt", "identity")
        real = known.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        (drawn.withColumn("shared", F.row_number().over(same) > 1).join(real, ["kind", "surrogate"], "left")
         .withColumn("again", F.col("shared") | F.col("real").isNotNull()).drop("shared", "real")
         .write.parquet(f"{folder}/draw-{draw}"))
        drawn = spark.read.parquet(f"{folder}/draw-{draw}")
        if drawn.filter("again").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        attempt = drawn.select("kind", "identity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise ValueError(f"no distinct surrogates after {settings.max_attempts} draws")


def find_entities(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a ``row`` number, the ``found`` entities and their kinds, and the text ``between`` them.

    The one search through the corpus; its result is written to ``folder``. Marks that no
    text can hold are put around the entities, and the text is cut there.
    """
    mark = uuid.uuid4().hex
    pieces = F.split(F.regexp_replace("text", f"({ENTITY})", f"{mark}$1{mark}"), mark, -1)
    (docs.withColumn("row", F.monotonically_increasing_id()).withColumn("pieces", pieces)
     .select("doc_id", "row", F.filter("pieces", lambda _, i: i % 2 == 0).alias("between"),
             F.transform(F.filter("pieces", lambda _, i: i % 2 == 1), lambda entity: F.struct(
                 entity.alias("entity"), kind_of(entity).alias("kind"))).alias("found"))
     .write.parquet(f"{folder}/found"))
    return docs.sparkSession.read.parquet(f"{folder}/found")


def replace_personal_data(docs: DataFrame, folder: str, settings: SurrogateSettings, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` with every entity replaced, and ``n_replaced``, for each row of ``docs``.

    Once a name is found, its words are replaced everywhere in that text, given names
    too. Where a man and a woman share a word, it gets his surrogate when it stands alone.
    Texts without entities, empty texts and NULL come back unchanged, and an empty table gives
    an empty result. Rows may repeat an id. Intermediate tables go to the new folder
    ``folder``; it holds the texts with real entities, so protect it as the corpus itself.
    """
    spark = docs.sparkSession
    found = find_entities(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), folder)
    has_entity = F.exists("found", lambda entity: entity["kind"].isNotNull())
    is_name = F.col("kind").isin(*NAMES)
    (found.filter(has_entity).select("row", F.explode(F.array_distinct("found")).alias("one")).select("row", "one.*")
     .filter("kind IS NOT NULL")
     .withColumn("entity", F.explode(F.when(is_name, F.regexp_extract_all(
         F.regexp_replace("entity", ADDRESS_FORM, ""), F.lit(NAME_PART), F.lit(0))).otherwise(F.array("entity"))))
     .withColumn("identity", identity_of(F.col("kind"), F.col("entity")))
     .write.parquet(f"{folder}/mentions"))
    mentions = spark.read.parquet(f"{folder}/mentions")
    chosen = choose_surrogates(mentions.select("kind", "identity").distinct(), folder, settings)

    def surrogates_if(condition: Column, name: str, surrogate: Column) -> Column:
        return F.map_from_entries(F.collect_set(F.when(condition, F.struct(name, surrogate))))

    by_row = mentions.join(chosen, ["kind", "identity"]).groupBy("row").agg(
        surrogates_if(~is_name, "entity", as_written(F.col("kind"), F.col("entity"), F.col("surrogate"))).alias("new"),
        *[surrogates_if(F.col("kind") == kind, "identity", F.col("surrogate")).alias(kind) for kind in NAMES])
    men, women, others = (F.col(kind) for kind in NAMES)
    has_names = F.size(men) + F.size(women) + F.size(others) > 0

    def replaced(one: Column) -> Column:
        entity, kind = one["entity"], one["kind"]
        return (F.when(kind == "female", rename(entity, NAME_PART, women, men, others))
                .when(kind.isin("male", "person"), rename(entity, NAME_PART, men, women, others))
                .otherwise(F.coalesce(F.col("new")[entity], entity, F.lit(""))))

    changed = found.filter(has_entity).join(by_row, "row").select(
        "doc_id", F.array_join(F.flatten(F.zip_with("between", "found", lambda plain, one: F.array(
            F.when(has_names, rename(plain, MENTION, men, women, others)).otherwise(plain), replaced(one)))), "").alias("text"),
        (F.size(F.filter("found", lambda one: one["kind"].isNotNull())) + F.when(has_names, F.aggregate(
            "between", F.lit(0), lambda n, plain: n + count_names(plain, men, women, others))).otherwise(0)).alias("n_replaced"))
    plain = F.array_join(F.flatten(F.zip_with("between", "found", lambda text, one: F.array(
        text, F.coalesce(one["entity"], F.lit(""))))), "")
    unchanged = found.filter(~F.coalesce(has_entity, F.lit(False))).select("doc_id", plain.alias("text"), F.lit(0).alias("n_replaced"))
    return unchanged.unionByName(changed)
