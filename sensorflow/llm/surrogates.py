"""Replacing personal data with surrogates of the same kind and format.

E-mail addresses, phone and card numbers, IP addresses and names after a title
are found by pattern.  A secret key decides each surrogate, so the same entity
gets the same one in every document and run.  Surrogates keep the format:
separators, length, card check digit, script and gender of names.  Entities
that would share a surrogate, or get another entity's real value, draw again.
Given and family names draw apart, so "Mr John Smith" and a later "Mr Smith"
keep one family name.  All steps use built-in functions.  Texts may be of any
length: patterns and surrogates take time in proportion to it.

Sixteen digits, or digits in the groups printed on cards, count as a card even
if mistyped.  Other long numbers do only if their check digit is right, so times
and order numbers stay.

Not found are names without one of the listed titles, names in lower case or in
initials, what follows the second word of a name, and given names that are
mentioned alone; a single name after a title counts as a family name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorflow.llm.documents import free_name, read_documents, row_key, with_text
from sensorflow.llm.spans import let, running_sums

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![\w.])(?<!(?i:version|release) )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
#: Cards are written unbroken or in the groups printed on them, so a number that follows stays apart.
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w|\.\d)"

#: Digits after the country code, where a country has numbers of one length.
NATIONAL_DIGITS = {"1": 10, "7": 10, "33": 9, "34": 9, "44": 10}
#: What ends a number of unknown length: an address, a card or another phone number.
_NEXT = IP + r"|" + CARD + r"(?![ -]\d{4}(?!\d))|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+(?:"
         + "|".join(rf"{code}(?:[ .-]?\d){{{n}}}" for code, n in NATIONAL_DIGITS.items())
         + r"|\d{1,3}[ .-]\d{2,5}[ .-]\d{6,8}(?:-\d{1,4})?"
         + r"|\d{1,3}(?:[ .-]?\d{2,4}){2}(?:[ .-]?(?!" + _NEXT + r")\d{2,4}){0,3})(?!\w)")

#: Titles that announce a name, by gender.
TITLES = {
    "m": ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Don", "господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Doña", "госпожа"),
}
_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? "
_WORD = r"(?![\w.+-]*@)\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?"
NAME = rf"(?<!\p{{L}}){_TITLE}{_WORD}(?: (?!{_TITLE}\p{{Lu}}){_WORD})?"

#: Names are made of syllables, sixteen by script, and end by script and gender.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "je", "ka", "li", "mo", "ne", "pa", "ro", "sa", "ti", "ve", "wi"),
    "cyrillic": ("ба", "ве", "ги", "до", "жа", "зе", "ка", "ли", "мо", "не", "па", "ро", "са", "ти", "фе", "ха"),
}
GIVEN = {("latin", "m"): "n", ("latin", "f"): "na", ("cyrillic", "m"): "слав", ("cyrillic", "f"): "слава"}
FAMILY = {("latin", "m"): "rt", ("latin", "f"): "rt", ("cyrillic", "m"): "нов", ("cyrillic", "f"): "нова"}
#: Syllables of a first draw; each further draw takes one more, so there are names for any number of people.
NAME_SYLLABLES = 3

#: Replaced in this order: the first pattern that matches at a place decides the kind.
PATTERNS = {"email": EMAIL, "name": NAME, "ip": IP, "card": CARD, "phone": PHONE}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Up to this many documents with entities that drew again are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 10_000


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def kind_of(entity: Column) -> Column:
    """Kind of a string that :data:`ANY` matched, or of a part of it from :func:`parts_of`."""
    return (F.when(entity.contains("@"), "email").when(entity.rlike(r"^\p{L}.* $"), "given").when(entity.rlike(r"^\p{L}"), "name")
            .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(entity.rlike(r"^\d(\D?\d){12}"), "card").otherwise("phone"))


def parts_of(entity: Column) -> Column:
    """What draws a surrogate by itself: title and given name with a space after them, then title and family name; else the whole entity."""
    title, given, family = (F.regexp_extract(entity, r"^(\S+ )(\S+ )(\S+)$", i) for i in (1, 2, 3))
    return F.when((kind_of(entity) == "name") & (family != ""), F.array(F.concat(title, given), F.concat(title, family))).otherwise(F.array(entity))


def _joined(parts: Column) -> Column:
    """The entity that has these parts."""
    return F.when(F.size(parts) == 2, F.concat(parts[0], F.regexp_replace(F.get(parts, F.lit(1)), r"^\S+ ", ""))).otherwise(parts[0])


def _of_woman(entity: Column) -> Column:
    return F.regexp_extract(entity, r"^([^\s.]+)", 1).isin(*TITLES["f"])


def identity(entity: Column) -> Column:
    """What makes two mentions the same: letter case, separators and titles don't matter, but given names go by gender."""
    def by_kind(entity: Column) -> Column:
        name = F.regexp_replace(entity, r"^\S+ ", "")
        return let(kind_of(entity), lambda kind: F.concat_ws(
            ":", kind, F.when(kind == "email", F.lower(entity)).when(kind == "name", name)
            .when(kind == "given", F.concat(F.when(_of_woman(entity), "f").otherwise("m"), F.lit(":"), name))
            .when(kind == "ip", entity).otherwise(_digits(entity))))

    # The entity may itself be a long expression, which should not be repeated.
    return let(entity, by_kind)


def _digest(key: str, what: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), what, attempt), 256)


def _reshaped(text: Column, digest: Column) -> Column:
    """``text`` with letters and digits replaced, each by its place among them, and all else kept."""
    def fill(given: Column) -> Column:
        def new(char: Column, place: Column) -> Column:
            drawn = F.substr(given["digest"], F.pmod(place - 1, F.lit(64)) + 1, F.lit(1))
            letter = F.translate(drawn, "0123456789abcdef", "bcdfghjklmnprstv")
            return (F.when(char.rlike("[0-9]"), F.translate(drawn, "abcdef", "012345")).when(char.rlike("[a-z]"), letter)
                    .when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(char))
        places = running_sums(F.transform(given["chars"], lambda c: c.rlike("[0-9A-Za-z]").cast("int")))
        return F.array_join(F.zip_with(given["chars"], places, new), "")

    return let(F.struct(F.split(text, "").alias("chars"), digest.alias("digest")), fill)


def _email(entity: Column, key: str, attempt: Column) -> Column:
    local, domain = F.substring_index(entity, "@", 1), F.lower(F.substring_index(entity, "@", -1))
    host = F.substr(F.translate(_digest(key, domain, F.lit(0)), "0123456789abcdef", "bcdfghjklmnprstv"), F.lit(1), F.lit(12))
    end = F.regexp_extract(domain, r"\.(com|net|org)$", 1)
    return F.concat(_reshaped(local, _digest(key, F.lower(entity), attempt)), F.lit("@"), host, F.lit(".example."), F.when(end == "", "com").otherwise(end))


def _check_sum(number: Column, doubled: int) -> Column:
    """Sum of a number's digits as card check digits count them; ``doubled`` is 0 if the last digit counts double, else 1."""
    digits = F.transform(F.filter(F.split(F.reverse(number), ""), lambda c: c.rlike("[0-9]")), lambda c: c.cast("int"))
    counted = F.transform(digits, lambda n, i: F.when(i % 2 != doubled, n).when(n > 4, 2 * n - 9).otherwise(2 * n))
    return F.aggregate(counted, F.lit(0), lambda a, n: a + n)


def is_personal(entity: Column) -> Column:
    """False for long numbers that are no cards: neither written like one nor with a right check digit."""
    return ~entity.rlike(r"^(\d{13,15}|\d{17,19})$") | (_check_sum(entity, 1) % 10 == 0)


def _card(entity: Column, key: str, attempt: Column) -> Column:
    """Keeps the first digit, which names the card's network, and ends with a valid check digit."""
    checked = lambda body: F.concat(body, F.pmod(10 - _check_sum(body, 0) % 10, F.lit(10)).cast("string"))
    rest = entity.substr(F.lit(2), F.char_length(entity) - 2)
    return let(F.concat(entity.substr(1, 1), _reshaped(rest, _digest(key, _digits(entity), attempt))), checked)


def _phone(entity: Column, key: str, attempt: Column) -> Column:
    """Keeps a country code that is set apart."""
    code = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    return let(code, lambda code: F.concat(code, _reshaped(
        entity.substr(F.char_length(code) + 1, F.char_length(entity)), _digest(key, _digits(entity), attempt))))


def _ip(entity: Column, key: str, attempt: Column) -> Column:
    return let(_digest(key, entity, attempt), lambda digest: F.concat_ws(".", *(
        (F.conv(digest.substr(4 * i + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4))))


def _name(endings: dict, entity: Column, key: str, attempt: Column) -> Column:
    """Keeps the title and makes a name of syllables, in the script and for the gender of the entity."""
    title, name = F.regexp_extract(entity, r"^\S+ ", 0), F.regexp_replace(entity, r"^\S+ ", "")

    def made(digest: Column) -> Column:
        def of(script: str) -> Column:
            syllables = F.array(*map(F.lit, SYLLABLES[script]))
            chosen = F.transform(F.sequence(F.lit(1), attempt + NAME_SYLLABLES), lambda i: F.get(
                syllables, F.conv(F.substr(digest, F.pmod(i, F.lit(64)) + 1, F.lit(1)), 16, 10).cast("int")))
            return F.concat(F.initcap(F.array_join(chosen, "")), F.when(_of_woman(entity), endings[script, "f"]).otherwise(endings[script, "m"]))
        return F.when(name.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))

    return F.concat(title, let(_digest(key, name, attempt), made), F.when(name.endswith(" "), " ").otherwise(""))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th surrogate, from 0, of an entity's part."""
    makers = {"email": _email, "name": partial(_name, FAMILY), "given": partial(_name, GIVEN), "ip": _ip, "card": _card, "phone": _phone}
    return let(F.struct(kind_of(entity).alias("kind"), attempt.alias("attempt")), lambda known: F.coalesce(*(
        F.when(known["kind"] == kind, make(entity, key, known["attempt"])) for kind, make in makers.items())))


def entities_in(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def redrawn(mentions: DataFrame, key: str) -> DataFrame:
    """``(identity, attempt)`` of those whose first surrogate was taken; ``mentions`` has their parts in a column ``entity``.

    A surrogate is taken if it is another entity's real value or if an entity
    that has drawn less often, or comes first by name, holds it too.
    """
    state = (mentions.groupBy(identity(F.col("entity")).alias("identity")).agg(F.min("entity").alias("entity"))
             .withColumn("attempt", F.lit(0)).checkpoint())
    real = state.select(F.col("identity").alias("drawn"))
    while True:
        drawn = state.withColumn("drawn", identity(surrogate(F.col("entity"), key, F.col("attempt"))))
        holder = drawn.groupBy("drawn").agg(F.min(F.struct("attempt", "identity")).alias("holder"))
        taken = (drawn.join(holder, "drawn").where(F.col("holder.identity") != F.col("identity")).select("identity")
                 .unionByName(drawn.join(real, "drawn", "left_semi").select("identity")).distinct().checkpoint())
        if taken.isEmpty():
            return state.where("attempt > 0").select("identity", "attempt")
        state = (state.join(taken.withColumn("again", F.lit(1)), "identity", "left")
                 .select("identity", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")).checkpoint())


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced; null texts stay null.

    With ``count_col``, the number of replacements is added under that name.
    """
    owner, attempts = free_name("owner", docs), free_name("attempts", docs)
    mentions = docs.select(row_key(id_col, text_col).alias(owner), F.explode(
        F.flatten(F.transform(F.filter(entities_in(F.col(text_col)), is_personal), parts_of))).alias("entity")).checkpoint()
    again = redrawn(mentions, key)
    again = (mentions.withColumn("identity", identity(F.col("entity"))).join(again, "identity")
             .groupBy(owner).agg(F.map_from_entries(F.collect_set(F.struct("identity", "attempt"))).alias(attempts)).checkpoint())
    if again.count() <= BROADCAST_ROWS:
        again = F.broadcast(again)
    found = docs.withColumn(owner, row_key(id_col, text_col)).join(again, owner, "left")
    text = F.col(text_col)

    def rebuilt(entities: Column) -> Column:
        attempt = lambda e: F.coalesce(F.try_element_at(F.col(attempts), identity(e)), F.lit(0))
        replaced = lambda e: let(F.transform(parts_of(e), lambda part: surrogate(part, key, attempt(part))), _joined)
        new = F.transform(entities, lambda e: F.when(is_personal(e), replaced(e)).otherwise(e))
        parts = F.zip_with(F.split(text, ANY, -1), new, lambda between, e: F.concat(between, F.coalesce(e, F.lit(""))))
        return F.when(F.size(entities) == 0, text).otherwise(F.array_join(parts, ""))

    columns = list(docs.columns)
    if count_col:
        found = found.withColumn(count_col, F.coalesce(F.size(F.filter(entities_in(text), is_personal)), F.lit(0)).cast("long"))
        columns.append(count_col)
    return with_text(found, let(entities_in(text), rebuilt), text_col).select(*columns)


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that took."""
    return replace_entities(read_documents(spark, tables_dir), "documents", count_col="n_replaced")
