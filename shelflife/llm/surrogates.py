"""Replacing personal data by keyed surrogates of the same type, with built-in functions only.

| Kind | The surrogate keeps |
| --- | --- |
| given name | its script and usual gender |
| family name | its script, and an ending that tells the gender |
| email | its punctuation and top-level domain, and each character's script or being a digit |
| phone, card, ssn | its layout, country code and first digit; a card passes the Luhn check |
| ip | the number of digits in each part |

A surrogate is a function of the key, the entity and an attempt number, so all mentions of an entity
agree across the corpus. An entity whose surrogate equals another's, or any real value, tries again.
Given names are too few for that, and move along a keyed cycle instead, which cannot collide.
"""

import hmac
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.documents import (
    DOC_KEY,
    key_columns,
    materialize_lookup_table,
    select_texts,
)
from shelflife.llm.entities import (
    GIVEN_NAMES,
    NAME_ENDING,
    resolve_entity,
    mention_pattern,
)
from shelflife.llm.expressions import switch_case, let
from shelflife.operators.layout import union_all, unnest
from shelflife.sources.scratch import checkpoint_to_parquet

# The two sets of letters that alternate in a made-up word: consonants and vowels, where a script
# has those. None can form a ``NAME_ENDING``.
ALPHABETS = {
    "Latin": ("bdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бгдзклмпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτ", "αειοω"),
    "Armenian": ("բգդզլկմնսվտր", "աեիոօ"),
    "Arabic": ("بتجحدرزسفكلمن", "اوي"),
    "Hebrew": ("בגדזחלסקרשת", "אהוי"),
    "Devanagari": ("कगचजतदपबवस", "नमयरल"),
    "Thai": ("กคชดทนบพมรส", "อะา"),
    "Hangul": ("강김박서송윤이정최한", "민수연영우은준지현희"),
    "Hiragana": ("あかさたなはまやゆわ", "えおきこしとみりる"),
    "Katakana": ("アカサタナハマヤユワ", "エオキコシトミリル"),
    "Han": ("王李林高田山石江金方", "文明平安春美玉光永成"),
}
# Some layouts have few values, such as 1.2.3.4. After this many attempts the layout is let go.
STRICT_ATTEMPTS = 4
MAX_ATTEMPTS = 64


def _hash_to_index(seed: Column, place: Column, options: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(options)).cast("int")


def _generate_letter(like: Column, seed: Column, place: Column) -> Column:
    """A consonant at even places and a vowel at odd ones, in the script of ``like`` or in Latin."""
    in_script = [
        F.when(like.rlike(rf"\p{{Is{s}}}"), F.lit([*both]))
        for s, both in ALPHABETS.items()
    ]
    return let(
        F.coalesce(*in_script, F.lit([*ALPHABETS["Latin"]]))[place % 2],
        lambda letters: F.substring(
            letters, _hash_to_index(seed, place, F.length(letters)) + 1, 1
        ),
    )


def _generate_number(value: Column, seed: Column) -> Column:
    places = F.sequence(F.lit(2), F.length(value))
    digits = F.transform(
        places, lambda place: _hash_to_index(seed, place, 10).cast("string")
    )
    return F.concat_ws("", F.substring(value, 1, 1), digits)


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit made to pass the Luhn check."""
    body = F.substring(number, 1, F.length(number) - 1)
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    addends = F.transform(
        F.split(F.reverse(body), "").cast("array<int>"),
        lambda digit, place: F.when(place % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.concat(
        body, F.pmod(-F.aggregate(addends, F.lit(0), lambda a, b: a + b), 10)
    )


def _generate_ip_address(value: Column, seed: Column, attempt: Column) -> Column:
    def octet(written: Column, place: Column) -> Column:
        layout = F.when(attempt < STRICT_ATTEMPTS, F.length(written)).otherwise(0)
        least = F.lit([1, 1, 10, 100])[layout]
        options = F.lit([254, 9, 90, 155])[layout]
        return (least + _hash_to_index(seed, place, options)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), octet), ".")


def _generate_email(value: Column, seed: Column, attempt: Column) -> Column:
    def replace(character: Column, place: Column) -> Column:
        return (
            F.when(
                character.rlike(r"\p{N}"),
                _hash_to_index(seed, place, 10).cast("string"),
            )
            .when(character.rlike(r"\p{L}"), _generate_letter(character, seed, place))
            .otherwise(character)
        )

    longer = F.concat(
        F.repeat(F.substring(value, 1, 1), attempt - STRICT_ATTEMPTS + 1), value
    )
    private = F.split(F.regexp_replace(longer, r"[^.]+$", ""), "")
    return F.concat_ws(
        "", F.transform(private, replace), F.substring_index(value, ".", -1)
    )


def _generate_family_name(value: Column, seed: Column, attempt: Column) -> Column:
    """Seven letters, and two more for every second attempt."""
    places = F.sequence(F.lit(0), 6 + attempt - attempt % 2)
    return F.initcap(
        F.array_join(
            F.transform(places, lambda at: _generate_letter(value, seed, at)), ""
        )
    )


def _build_given_name_map(key: str) -> Column:
    """A map from each given name to the next of its script and gender, in a keyed order."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    return F.create_map(*map(F.lit, chain(*pairs)))


def _generate_surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The value that stands in for an entity's value."""
    message = F.concat_ws(":", F.lit(key), entity.kind, entity.value, attempt)
    keyed = F.sha2(F.concat(F.lit(key), F.sha2(message, 256)), 256)

    def make(seed: Column) -> Column:
        by_kind = {
            "given_name": _build_given_name_map(key)[entity.value],
            "family_name": _generate_family_name(entity.value, seed, attempt),
            "email": _generate_email(entity.value, seed, attempt),
            "ip": _generate_ip_address(entity.value, seed, attempt),
            "card": let(_generate_number(entity.value, seed), _with_check_digit),
        }
        return F.coalesce(
            switch_case(entity.kind, by_kind), _generate_number(entity.value, seed)
        )

    return let(keyed, make)


def _format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the layout of one mention. Digits are filled in from the right."""

    def fill(character: Column, place: Column) -> Column:
        to_come = F.regexp_count(
            F.substring(mention, place + 1, F.length(mention)), F.lit(r"\d")
        )
        is_replaced = character.rlike(r"\d") & (to_come <= F.length(surrogate))
        return F.when(is_replaced, F.substring(surrogate, -to_come, 1)).otherwise(
            character
        )

    by_kind = {
        "given_name": surrogate,
        "family_name": F.concat(surrogate, F.regexp_extract(mention, NAME_ENDING, 0)),
        "email": F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
            surrogate
        ),
        "ip": surrogate,
    }
    return F.coalesce(
        switch_case(kind, by_kind),
        F.array_join(F.transform(F.split(mention, ""), fill), ""),
    )


def _resolve_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Each ``entity`` whose first surrogate collides, with the ``attempt`` that does not."""
    pending = checkpoint_to_parquet(
        entities.filter("entity.kind != 'given_name'").distinct()
    )
    taken = [pending.selectExpr("entity.kind", "entity.value AS surrogate")]
    rivals = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("entity")
    )
    for attempt in range(MAX_ATTEMPTS):
        surrogate = _generate_surrogate(F.col("entity"), F.lit(attempt), key).alias(
            "surrogate"
        )
        holders = union_all(taken).select("kind", "surrogate")
        claims = union_all(
            [pending.select("entity", "entity.kind", surrogate), holders]
        )
        judged = claims.withColumn("won", F.row_number().over(rivals) == 1)
        judged = checkpoint_to_parquet(judged.filter("entity IS NOT NULL"))
        taken.append(judged.filter("won").withColumn("attempt", F.lit(attempt)))
        if (pending := judged.filter("NOT won")).isEmpty():
            return (
                union_all(taken[1:]).filter("attempt > 0").select("entity", "attempt")
            )
    raise ValueError(
        "the corpus leaves too few values of some kind unused for distinct surrogates"
    )


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Per row: ``doc_id``, the ``text`` with surrogates, ``n_mentions`` and their ``kinds``.

    Keep ``key`` secret, and with it the query plans, which show it. Distinctness holds within one
    call. A text without mentions is unchanged, and a null text stays null. Ids may be null or
    repeat, and repeated rows get the same text. Other columns are ignored; no rows give no rows.
    """
    if not key:
        raise ValueError("surrogates need a key")
    keyed = docs.select("doc_id", F.col("text").cast("string"), *key_columns())
    found = F.array_distinct(
        F.regexp_extract_all("text", mention_pattern(F.col("text")), 0)
    )
    mentions = unnest(
        select_texts(docs).select("text", *key_columns()), found, "mention"
    )
    uses = checkpoint_to_parquet(
        mentions.select(*DOC_KEY, resolve_entity(F.col("mention")).alias("entity"))
    )
    retried = uses.join(_resolve_collisions(uses.select("entity"), key), "entity")
    attempts = F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias(
        "attempts"
    )
    exceptions = retried.groupBy(DOC_KEY).agg(attempts)
    exceptions = materialize_lookup_table(
        exceptions, 4 * F.octet_length(F.col("attempts").cast("string"))
    )

    def replacement(mention: Column) -> Column:
        def write(entity: Column) -> Column:
            attempt = F.coalesce(F.try_element_at("attempts", entity), F.lit(0))
            surrogate = let(
                attempt, lambda number: _generate_surrogate(entity, number, key)
            )
            return let(
                surrogate,
                lambda value: _format_like_mention(mention, entity.kind, value),
            )

        return let(resolve_entity(mention), write)

    def rewrite(pattern: Column) -> Column:
        def weave(found: Column) -> Column:
            gaps = F.split("text", pattern)
            filled = F.transform(found, replacement)
            woven = F.array_join(
                F.zip_with(gaps, filled, lambda a, b: F.concat_ws("", a, b)), ""
            )
            return F.struct(
                F.when(F.size(found) > 0, woven).otherwise(F.col("text")).alias("text"),
                F.size(found).cast("long").alias("n_mentions"),
                F.transform(found, lambda mention: resolve_entity(mention).kind).alias(
                    "kinds"
                ),
            )

        return let(
            F.coalesce(F.regexp_extract_all("text", pattern, 0), F.array()), weave
        )

    rewritten = F.transform(F.array(mention_pattern(F.col("text"))), rewrite)
    return keyed.join(exceptions, DOC_KEY, "left").select(
        "doc_id", F.inline_outer(rewritten)
    )
