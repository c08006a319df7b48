"""Replace personal data by surrogates of the same kind and format.

Mentions of emails, phone, card, account and social-security numbers, IP
addresses and titled names are found by pattern.  Each distinct value gets one
surrogate from a keyed hash, so a value is replaced alike wherever it occurs
and however it is punctuated.  Numbers keep their length, grouping and leading
characters; names keep title, initials, gender and script.  A name found by its
title is replaced in the whole text, in full or as a surname only, and a surname
has one surrogate with any given name.  Surrogates are checked
against each other and against all values found: of those that clash, all but
one are drawn again until every value has its own.

Built-in functions do all of it.  Only texts with a mention are exchanged.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

# Java's regex engine calls itself for each repeat of a group, so groups repeat a few times only, or possessively.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
# Eight groups, or fewer around a double colon; a digit tells the latter from names in code.
IPV6 = (r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])")
# What may stand between the digits of an international number, and the codes that it starts with.
GAP = r"(?: ?\(|\)[ -]?|[ ./\u00a0\u202f-])?"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = r"(?=[+(\d])(?:%s)" % "|".join((
    # Countries with numbers of one length, so that a number after the phone number is left alone.
    rf"(?<![\w+])(?:\+|00)(?:(?:[17]|44|5[247])(?:{GAP}\(0\))?(?:{GAP}\d){{10}}|(?:3[34]|41|61|5[16]|353)(?:{GAP}\(0\))?(?:{GAP}\d){{9}})(?!\d)",
    rf"(?<![\w+])\+\d(?:{GAP}\d){{7,14}}(?!\d)",
    r"(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # National numbers; not parts of amounts, paths or longer numbers.
    r"(?<![\w+/=#$£€]|\d[.,-])(?:%s)(?!\w|[.,-]\d)" % "|".join((
        r"0[1-9](?:(?:[ \u00a0\u202f]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",  # French, in pairs
        r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d{2,3}(?:[ -]\d\d){2,3})",  # German, British
        r"[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})|[89]\d \d{3} \d\d \d\d",  # Spanish
        r"0[1-9]\d{8,10}|[2-9]\d{9}|[6-9]\d{8}",  # without groups
    )),
))
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
CARD = r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
KINDS = {"email": EMAIL, "account": ACCOUNT, "ip": IP, "ipv6": IPV6, "card": CARD, "social": SOCIAL, "phone": PHONE}
PATTERN = "|".join(KINDS.values())

# Titles before a name, by gender.
TITLES = {
    "f": r"Mrs\.?|Ms\.?|Miss|Lady|Frau|Mme\.?|Mlle\.?|Madame|Mademoiselle|Señora|Señorita|Sra\.?|Srta\.?|Doña|Dra\.?|г-жа|[гГ]оспожа",
    "m": r"Mr\.?|Sir|Herrn?|Hr\.|M\.|Monsieur|Señor|Sr\.|Don|г-н|[гГ]осподин",
    "n": r"Mx\.?|Dr\.?|Doctor|Doktor|Docteur|Prof\.?|Professor|Professeur|Profesora?|Rev\.?",
}
TITLED = r"(?:(?:%s) ){1,6}" % "|".join(TITLES.values())
WORD = r"(?:\p{Lu}\p{L}?['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*+"
# Initials and particles, which stay as they are.
SMALL = r"(?:\p{Lu}\. ?|\p{Lu} ){0,6}(?:(?:von|van|vom|zu|zur|de|der|den|del|della|di|da|dos|la|las|los|le|du) ){0,4}"
# The first letters of all titles come first, as nearly every position fails there.
NAME = rf"(?=[MFSHLDPRгГ])(?<!\p{{L}}){TITLED}{SMALL}{WORD}(?: {SMALL}{WORD}){{0,2}}"

# Given names for surrogates; family names are put together from syllables.
GIVEN = {
    ("n", "latin"): "Alex Chris Dana Eli Jamie Kim Lee Lou Max Nicola Noel Robin Sam Sascha Toni Yael",
    ("n", "cyrillic"): "Валя Васька Витя Вася Женя Лёка Мика Миша Ника Паша Саша Сева Слава Тоша Шура Яша",
    ("f", "latin"): "Anna Clara Diana Elena Emma Irene Julia Laura Lena Lucia Maria Marta Nina Paula Sara Vera",
    ("m", "latin"): "Adam Bruno Carlo Daniel David Emil Felix Hugo Jonas Leon Lucas Martin Oscar Paul Simon Victor",
    ("n", "greek"): "Άλεξ Άρτεμις Βάλια Βίκυ Γαβρίλη Εμμανουέλ Ζαφείρη Κρις Λέο Μαξ Μισέλ Νικόλ Πάτι Σάσα Τζο Φοίβη",
    ("f", "greek"): "Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ζωή Θάλεια Ιωάννα Κατερίνα Λυδία Μαρία Νίκη Όλγα Σοφία Χριστίνα",
    ("m", "greek"): "Ανδρέας Βασίλης Γιώργος Δημήτρης Ηλίας Θωμάς Ιάκωβος Κώστας Λουκάς Μάρκος Νίκος Παύλος Πέτρος Σπύρος Στέφανος Χρήστος",
    ("f", "cyrillic"): "Анна Вера Дарья Елена Зоя Инна Ирина Клара Лидия Мария Нина Ольга Рита София Тамара Юлия",
    ("m", "cyrillic"): "Антон Борис Вадим Виктор Денис Егор Иван Кирилл Лев Марк Никита Олег Павел Роман Семён Юрий",
}
SYLLABLES = {
    "latin": "ba bel cor dan del fer gan hol kar lan mar nor pel ros tam ver",
    "cyrillic": "ба бел вер ган дан дол кар кор лан мар нор пел рос сар там фер",
    "greek": "βα βελ γαν δαν δελ θερ καρ κορ λαν μαρ νορ πελ ροσ σαρ ταμ φερ",
}
HEX = "0123456789abcdef"
LETTERS = "bcdfghkmnprstvwz"
SAME_LENGTH = 4  # attempts to find a number as long as the value
DOMAINS = ("example.com", "example.net", "example.org")  # reserved, so no surrogate reaches anybody


def kind_of(mention: Column) -> Column:
    """Kind of a mention; all patterns are anchored at both ends."""
    kind = F.when(F.contains(mention, F.lit("@")), "email")
    for name, pattern in KINDS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("phone")


def people_in(text: Column) -> Column:
    """Gender and words of each titled name, once however often it occurs."""
    def person(name: Column) -> Column:
        title = F.regexp_extract(name, f"^{TITLED}", 0)
        gender = F.when(title.rlike(rf"(?<!\S)(?:{TITLES['f']}) "), "f").when(title.rlike(rf"(?<!\S)(?:{TITLES['m']}) "), "m")
        words = F.regexp_extract_all(F.substring(name, F.length(title) + 1, F.length(name)), F.lit(WORD), F.lit(0))
        return F.struct(gender.alias("gender"), words.alias("words"))
    return F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(NAME), F.lit(0))), person)


def spellings(names: Column) -> Column:
    """Names as they are, in capitals and with one capital."""
    return F.array_union(names, F.array_union(F.transform(names, F.upper), F.transform(names, F.initcap)))


def surnames_of(people: Column) -> Column:
    """All words of the names but given names, which stand first of several."""
    return spellings(F.flatten(F.transform(people, lambda p: F.slice(
        p["words"], F.when(F.size(p["words"]) > 1, 2).otherwise(1), F.size(p["words"])))))


def given_names_of(people: Column) -> Column:
    return spellings(F.flatten(F.transform(people, lambda p: F.slice(p["words"], 1, F.when(F.size(p["words"]) > 1, 1).otherwise(0)))))


def pattern_of(surnames: Column, given: Column) -> Column:
    """The pattern of all mentions in a text, with or without a title: surnames, and given names before them."""
    family = F.concat(F.lit("(?:"), F.array_join(surnames, "|"), F.lit(r")(?=s?(?!\p{L}|-\p{Lu}))"))
    names = F.concat(F.lit(rf"|(?=\p{{Lu}})(?<!\p{{L}}|\p{{L}}-)(?:(?:"), F.array_join(given, "|"), F.lit(f")(?= {SMALL}"),
                     family, F.lit(")|"), family, F.lit(")"))
    return F.concat(F.lit(PATTERN), F.when(F.size(surnames) > 0, names).otherwise(""))


def value_of(kind: Column, mention: Column) -> Column:
    """The value behind a mention, equal for all its spellings: a phone number has no country code or leading 0."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (F.when(kind.isin("email", "ipv6"), F.lower(mention)).when(kind == "ip", mention)
            .when(kind.isin("surname", "given"), F.initcap(mention))
            .when(kind == "phone", F.when(mention.rlike(r"^(?:\+|00)"), F.regexp_replace(digits, f"^(?:00)?{COUNTRY}0?", ""))
                  .otherwise(F.regexp_replace(digits, "^0", "")))
            .otherwise(F.regexp_replace(mention, r"[^A-Za-z0-9]", "")))


def pick(words: str, digit: Column) -> Column:
    """One of 16 words by a hexadecimal digit."""
    return F.element_at(F.split(F.lit(words), " "), F.instr(F.lit(HEX), digit))


def syllables(script: str, digest: Column, count: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(2), count + 1),
                                    lambda i: pick(SYLLABLES[script], F.substring(digest, i, F.lit(1)))), "")


def draw(kind: Column, value: Column, gender: Column, attempt: Column, digest: Column) -> Column:
    """The surrogate that a keyed hash of the value and the attempt gives it.

    Later attempts are longer, as there may be more values of a short form than
    surrogates: emails grow by a letter each time, names by a syllable, and
    numbers by a digit from attempt ``SAME_LENGTH`` on.
    """
    digits, letters = F.translate(digest, "abcdef", "036925"), F.translate(digest, HEX, LETTERS)

    def refilled(text: Column, kept: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(i < kept, c)
                            .when(c.rlike("[0-9]"), F.substring(digits, i % 128 + 1, F.lit(1)))
                            .when(c.rlike("[A-Z]"), F.upper(F.substring(letters, i % 128 + 1, F.lit(1))))
                            .when(c.rlike("[a-z]"), F.substring(letters, i % 128 + 1, F.lit(1))).otherwise(c)), "")

    at = F.conv(F.substring(digest, 121, 7), 16, 10).cast("int")
    email = F.concat(refilled(F.substring_index(value, "@", 1), F.lit(0)), F.substring(letters, F.lit(81), attempt), F.lit("@"),
                     F.element_at(F.array(*map(F.lit, DOMAINS)), at % len(DOMAINS) + 1))
    ip = F.array_join(F.transform(F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: F.conv(F.substring(digest, i, F.lit(2)), 16, 10)), ".")
    # Digit by digit at first; there are too few short addresses for later attempts, which fill all eight groups.
    ipv6 = F.when(attempt == 0, F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c == ":", c).otherwise(F.substring(digest, i + 1, F.lit(1)))), "")).otherwise(
        F.array_join(F.transform(F.array(*map(F.lit, range(1, 33, 4))), lambda i: F.substring(digest, i, F.lit(4))), ":"))
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    surname = F.initcap(F.coalesce(*[F.when(script == s, syllables(s, digest, attempt + 3)) for s in SYLLABLES]))
    given = F.lit(None).cast("string")
    for (g, letters_of), names in GIVEN.items():
        longer = F.when(attempt > 0, syllables(letters_of, digest, attempt)).otherwise("")
        given = F.when((F.coalesce(gender, F.lit("n")) == g) & (script == letters_of),
                       F.concat(pick(names, F.substring(digest, 1, 1)), longer)).otherwise(given)
    kept = F.when(kind == "account", 2).when(kind == "social", 0).otherwise(1)
    more = F.greatest(attempt - SAME_LENGTH + 1, F.lit(0))
    number = F.concat(refilled(value, kept), F.substring(digits, F.lit(81), more))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "ipv6", ipv6)
            .when(kind == "surname", surname).when(kind == "given", given).otherwise(number))


def assign(values: DataFrame, key: str) -> DataFrame:
    """kind, value and surrogate of distinct values, no surrogate twice nor equal to a value.

    A column ``gender`` (f, m or null) chooses among given names.
    """
    spark = values.sparkSession
    if "gender" not in values.columns:
        values = values.withColumn("gender", F.lit(None).cast("string"))
    folder = new_run_dir(spark, "surrogates")
    drawn = values.withColumn("attempt", F.lit(0))
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", "attempt"), 512)
    surrogate = draw(*map(F.col, ("kind", "value", "gender", "attempt", "digest")))
    known = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
    k = 0
    while True:
        checked = (drawn.withColumn("digest", digest).withColumn("surrogate", surrogate).join(known, ["kind", "surrogate"], "left")
                   .withColumn("clash", F.coalesce("real", F.lit(False)) | (rank > 1)).drop("real", "digest"))
        checked = stage(spark, checked, f"{folder}/draw-{k}")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "value", "surrogate")
        drawn = checked.select("kind", "value", "gender", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
        k += 1


def spelled(kind: Column, mention: Column, value: Column, surrogate: Column) -> Column:
    """A surrogate in the spelling of the mention that it replaces."""
    name = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(surrogate)

    def rest(i: Column) -> Column:  # letters and digits from here on; a country code has no part in the surrogate
        return F.length(F.regexp_replace(F.substring(mention, i + 1, F.length(mention)), "[^A-Za-z0-9]", ""))

    number = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("[A-Za-z0-9]") & (rest(i) <= F.length(value)),
        F.substring(surrogate, F.length(value) - rest(i) + 1, F.lit(1))).otherwise(c)), "")
    number = F.concat(number, F.substring(surrogate, F.length(value) + 1, F.length(surrogate)))
    return F.when(kind.isin("email", "ip", "ipv6"), surrogate).when(kind.isin("surname", "given"), name).otherwise(number)


def new_key() -> str:
    """A random key that is kept nowhere."""
    return secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; ``replaced`` (long) counts the mentions of each row.

    A given name and its surname count as one mention, each further surname as
    another.

    Whoever knows ``key`` can retrace replacements by trial, so keep it secret, or draw
    one with :func:`new_key` where later runs need not give the same surrogates.
    Names are found by a title before them; one that has none anywhere in its text stays.
    Texts without a mention, null and empty ones come back unchanged.  All rows
    are returned, repeated rows and null keys included; a column named
    ``replaced`` is overwritten.
    """
    spark = docs.sparkSession
    docs = docs.drop("replaced")
    columns = docs.columns
    # Most texts have no digit, @ or title, which is much cheaper to see.
    text = F.col("text")
    found = F.coalesce((text.rlike("[0-9@]") & text.rlike(PATTERN)) | text.rlike(NAME), F.lit(False))
    people, surnames, given = F.col("people"), F.col("surnames"), F.col("given")
    # Numbered as they are written, so each row finds its surrogates again whatever its keys.
    named = docs.where(found).select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc"), people_in(text).alias("people"))
    named = named.withColumn("surnames", surnames_of(people)).withColumn("given", F.array_except(given_names_of(people), surnames))
    hits = stage(spark, named.withColumn("mentions", F.regexp_extract_all("doc.text", pattern_of(surnames, given), F.lit(0))),
                 f"{new_run_dir(spark, 'personal-data')}/hits")
    mentions = hits.select("row", "people", "surnames", "given", F.posexplode("mentions").alias("at", "mention"))
    mention = F.col("mention")
    mentions = mentions.withColumn("kind", F.when(F.array_contains(surnames, mention), "surname")
                                   .when(F.array_contains(given, mention), "given").otherwise(kind_of(mention)))
    mentions = mentions.withColumn("value", value_of(F.col("kind"), mention))
    genders = F.when(F.col("kind") == "given", F.transform(F.filter(
        people, lambda p: F.initcap(F.get(p["words"], F.lit(0))) == F.col("value")), lambda p: p["gender"]))
    # A given name of women and men gets one that suits both.
    lowest, highest = F.min(F.array_min("genders")), F.max(F.array_max("genders"))
    values = mentions.withColumn("genders", genders).groupBy("kind", "value").agg(F.when(lowest == highest, lowest).alias("gender"))
    surrogates = assign(values, key)
    spelt = mentions.join(surrogates, ["kind", "value"]).select("row", "kind", F.struct(
        "at", spelled(*map(F.col, ("kind", "mention", "value", "surrogate"))).alias("to")).alias("new"))
    lists = spelt.groupBy("row").agg(
        F.sort_array(F.collect_list("new")).alias("new"), F.count_if(F.col("kind") != "given").alias("count"))
    between = F.split(F.col("doc.text"), pattern_of(surnames, given), -1)
    replaced = F.array_join(F.flatten(F.zip_with(
        between, "new", lambda part, new: F.array(part, F.coalesce(new["to"], F.lit(""))))), "")
    changed = hits.join(lists, "row").select(
        *[(replaced if c == "text" else F.col("doc")[c]).alias(c) for c in columns], F.col("count").alias("replaced"))
    return docs.where(~found).withColumn("replaced", F.lit(0).cast("long")).unionByName(changed)


def documents_without_personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced, and the number of mentions in each; without ``key``, by a new one."""
    return replace_personal_data(read_table(spark, folder, "documents"), key or new_key())
