"""Detecting personal data with built-in functions, and naming the entity behind a mention."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.llm.expressions import switch_case, let

# Common given names, by script and by the gender that they usually go with.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Camille Carmen Claudia Elizabeth Emily Emma Fatima Jennifer
        Jessica Julia Laura Linda Lucía Maria Mary Olivia Patricia Priya Sarah Sophie Susan Ursula
        Yuki""",
    (
        "Latin",
        "male",
    ): """Ahmed Carlos Daniel David François Giovanni Hiroshi James John José Joseph
        Juan Klaus Lukas Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert William""",
    ("Latin", "either"): "Alex Casey Dominique Jamie Morgan Riley Robin Sam",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел
        Сергей""",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values()).split()
# Forms of address, after which a capitalised word is a name.
TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Endings of Russian and Greek family names, which tell the bearer's gender.
NAME_ENDING = "(?<=..)(?:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|ας|η)$"
COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

# Thai, kana, Chinese characters and Hangul, which stand next to a number or address unspaced.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}\x{AC00}-\x{D7AF}"
_ALPHANUMERIC = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
# The look for a plain small letter settles most positions before the costly class is tried.
_START = f"(?<![a-z])(?<!{_ALPHANUMERIC})"
_END = f"(?!{_ALPHANUMERIC})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_MAILBOX = (
    f"(?:{_ALPHANUMERIC}[{_ALPHANUMERIC}._%+-]{{0,63}}+|[{_UNSPACED_SCRIPTS}]{{1,8}}+)"
)
_DOMAIN_LABEL = f"(?:[{_ALPHANUMERIC}-]++|[{_UNSPACED_SCRIPTS}]{{1,8}}+)"
_NAME = r"(?:[OD]['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_EMAIL = rf"{_MAILBOX}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}"
NUMBER_PATTERNS = {
    "card": r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){7,12}"
    ),
}
_NUMBER = rf"(?=[\d+(])(?:{'|'.join(NUMBER_PATTERNS.values())})"
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}"
    rf"|(?=(?:{'|'.join(ALL_GIVEN_NAMES)}) ))({_NAME}(?: (?:\p{{Lu}}\. )?{_NAME}){{0,2}}){_END}"
)


def mention_pattern(text: Column) -> Column:
    """The pattern of all mentions in this text.

    A person is found by a title, or by a known given name before another name. Each part of that
    name is then a mention wherever the text has it, also on its own.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    parts = F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME), 0))
    email = F.when(text.contains("@"), _EMAIL)
    options = F.concat_ws("|", email, F.lit(_NUMBER), F.sort_array(parts, asc=False))
    return F.concat(F.lit(f"{_START}(?:"), options, F.lit(f"){_END}"))


def _classify_mention(mention: Column) -> Column:
    patterns = {"email": _EMAIL, **NUMBER_PATTERNS}
    shaped = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    ]
    named = F.when(mention.isin(ALL_GIVEN_NAMES), "given_name").otherwise("family_name")
    return F.coalesce(*shaped, named)


def resolve_entity(mention: Column) -> Column:
    """The ``kind`` of a mention, and the ``value`` that all ways of writing its entity share."""

    def describe(kind: Column) -> Column:
        digits = F.regexp_replace(mention, rf"{COUNTRY_CODE}|\D", "")
        words = {
            "email": F.lower(mention),
            "ip": mention,
            "given_name": mention,
            "family_name": F.regexp_replace(mention, NAME_ENDING, ""),
        }
        return F.struct(
            kind.alias("kind"),
            F.coalesce(switch_case(kind, words), digits).alias("value"),
        )

    return let(_classify_mention(mention), describe)
