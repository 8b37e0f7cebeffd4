"""Pseudonymise personal data with synthetic values of the same kind, using only built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash. Candidates that collide with a real
entity or another surrogate are regenerated. Two mentions therefore share a surrogate if and only if they refer to the
same entity, both within and across documents, and guesses at the original value cannot be verified without the key.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm import names
from starwright.llm.frames import let
from starwright.operators.joins import skew_join
from starwright.operators.reshape import project, union_all, with_computed
from starwright.scratch import materialize
from starwright.sources.literals import literal_table

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Regex for each entity kind. If several match at the same position, the first one listed takes precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    "ip": rf"{_START}(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}{_END}(?!\.\d)",
    "card": rf"{_START}(?<!\d\.)(?:\d{{15,16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_END}",
    "national_id": rf"{_START}\d{{3}}-\d{{2}}-\d{{4}}{_END}",
    "phone": (
        rf"{_START}(?:(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+\d(?:[ .-]?\d){{7,14}}){_END}"
    ),
}

# After this many collisions, assume the format is running out of values and add one character per retry.
FORMAT_ATTEMPTS = 6
MAX_ATTEMPTS = 64

_ANY_PATTERN = "|".join(PATTERNS.values())
_NUMERIC_KINDS = ("card", "national_id", "phone")
# Lists the one- and two-digit international calling codes. Codes are prefix-free, and all others have three digits.
_COUNTRY_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
_GIVEN_NAMES = [name for pool in names.GIVEN_NAMES.values() for name in pool.split()]
_TITLE = rf"(?:(?:{'|'.join(names.SHORT_TITLES)})\.?|{'|'.join(names.FULL_TITLES)}) "
_NAME_WORD = (
    rf"(?!{_TITLE})(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?{_END}"
)
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}|(?=({'|'.join(_GIVEN_NAMES)}) (?!\1{_END}){_NAME_WORD}))"
    rf"({_NAME_WORD}(?: {_NAME_WORD}){{0,2}})"
)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data throughout ``text`` with surrogates derived from the secret ``key``; add ``n_replaced``.

    Detects the entity kinds in ``PATTERNS`` and person names. A person name is a known given name followed by a
    capitalised word, or capitalised words following a title; each of its words is replaced throughout that document.
    Mentions that differ only in case, or numbers that differ only in separators and country code, are the same entity.

    Surrogates preserve the mention's format, case and script. Given names map to another name of the same gender, and
    family names keep any gendered suffix. Email addresses keep their top-level domain, phone numbers their country
    code, and card numbers their first digit, with a valid check digit. If a format runs out of unused values, the
    surrogate is lengthened to keep it unique.

    Texts without entities, including empty and null texts, pass through unchanged and are not shuffled. Each input
    row produces one output row, and no id column is required. Output is deterministic for a given key and corpus.
    Query plans expose values derived from the key, so protect event logs as carefully as the key itself.
    """
    rows = documents.select(F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    has_pii = F.coalesce(
        (text.rlike(r"[\d@]") & text.rlike(_ANY_PATTERN)) | text.rlike(_PERSON),
        F.lit(False),
    )

    segmented = with_computed(
        rows.filter(has_pii), pattern=_mention_pattern(text)
    ).select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.split(text, F.col("pattern")).alias("between"),
        F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
    )
    segmented = materialize(segmented, "mentions")
    mentions = _classify_mentions(
        segmented.select("row_id", F.posexplode("mentions").alias("place", "mention"))
    )
    replacements = skew_join(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    )
    ordered_surrogates = F.sort_array(
        F.collect_list(F.struct("place", _match_mention_format().alias("text")))
    )["text"]
    rewritten = project(
        segmented.join(
            replacements.groupBy("row_id").agg(ordered_surrogates.alias("surrogates")),
            "row_id",
        ),
        row=F.col("row").withField(
            "text", _interleave(F.col("between"), F.col("surrogates"))
        ),
        n_replaced=F.size("surrogates").cast("bigint"),
    )
    unchanged = project(
        rows.filter(~has_pii),
        row=F.col("row").withField("text", text),
        n_replaced=F.lit(0),
    )
    combined = rewritten.unionByName(unchanged)
    return combined.select(
        F.col("row").withField("n_replaced", F.col("n_replaced")).alias("row")
    ).select("row.*")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for each distinct ``(kind, value)`` in ``entities`` and each known given name.

    Each iteration generates a candidate for every unassigned entity. Candidates already in use are discarded, and
    a candidate shared by several entities goes to the smallest one. Each iteration processes only a small fraction
    of the previous one's entities.
    """
    given_names = literal_table(
        entities.sparkSession,
        dict.fromkeys(("kind", "value", "surrogate"), "string"),
        _given_name_surrogates(key),
    )
    pending = materialize(
        entities.filter(F.col("kind") != "given").select("kind", "value").distinct(),
        "entities",
    )
    original_values = project(pending, surrogate="value")
    assigned = [given_names]
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return union_all(assigned)
        seed = F.sha2(
            F.concat_ws(
                "\n", F.lit(_hmac_digest(key, f"attempt {attempt}")), "kind", "value"
            ),
            256,
        )
        candidate = _generate_surrogate(extra=max(0, attempt + 1 - FORMAT_ATTEMPTS))
        candidates = with_computed(pending, seed=seed, surrogate=candidate)
        used_values = union_all(
            [original_values, *(table.select("surrogate") for table in assigned)]
        )
        accepted = candidates.join(used_values, "surrogate", "left_anti").groupBy(
            "surrogate"
        )
        accepted = accepted.agg(
            F.min(F.struct("kind", "value")).alias("entity")
        ).select("entity.*", "surrogate")
        assigned.append(materialize(accepted, "surrogates"))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti"), "entities"
        )
    raise RuntimeError(f"some entities found no free surrogate in {MAX_ATTEMPTS} draws")


def _hmac_digest(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()


def _given_name_surrogates(key: str) -> list[tuple[str, str, str]]:
    """Build a keyed cyclic permutation of each given-name list, so no name maps to itself or shares a surrogate."""
    pools = (pool.lower().split() for pool in names.GIVEN_NAMES.values())
    cycles = (sorted(pool, key=lambda name: _hmac_digest(key, name)) for pool in pools)
    return [
        ("given", name, cycle[index - 1])
        for cycle in cycles
        for index, name in enumerate(cycle)
    ]


def _mention_pattern(text: Column) -> Column:
    """Build a regex for ``PATTERNS`` and the words of person names in ``text``, trying words before their prefixes."""
    name_words = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(_PERSON), 2),
            lambda person: F.split(person, " "),
        )
    )
    name_alternation = F.array_join(
        F.sort_array(F.array_distinct(name_words), asc=False), "|"
    )

    def build_pattern(alternation: Column) -> Column:
        name_pattern = F.concat(
            F.lit(rf"(?=\p{{Lu}}){_START}(?:"),
            alternation,
            F.lit("|"),
            F.upper(alternation),
            F.lit(f"){_END}"),
        )
        return F.concat_ws(
            "|", F.lit(_ANY_PATTERN), F.when(alternation != "", name_pattern)
        )

    return let(name_alternation, build_pattern)


def _classify_mentions(mentions: DataFrame) -> DataFrame:
    """Add each mention's entity ``kind`` and the normalised ``value`` shared by all variants of that entity."""
    mention = F.col("mention")
    pattern_kinds = [
        F.when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in PATTERNS.items()
    ]
    is_given_name = F.lower(mention).isin([name.lower() for name in _GIVEN_NAMES])
    kind = F.coalesce(
        *pattern_kinds, F.when(is_given_name, "given").otherwise("family")
    )
    digits = F.regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", "")
    value = F.when(F.col("kind").isin(*_NUMERIC_KINDS), digits).otherwise(
        F.lower(mention)
    )
    return with_computed(mentions, kind=kind, value=value)


def _generate_surrogate(extra: int) -> Column:
    """Generate a surrogate from the row's ``seed`` that is ``extra`` characters longer than its ``value``."""
    kind, value = F.col("kind"), F.col("value")
    suffix = (
        F.when(kind == "email", F.regexp_extract(value, r"\.[^.]*$", 0))
        .when(
            kind == "family",
            F.regexp_extract(
                value, rf"(?<=..)(?:{'|'.join(names.GENDERED_ENDINGS)})$", 0
            ),
        )
        .otherwise("")
    )
    stem = F.left(value, F.length(value) - F.length(suffix))
    randomized = _randomize_characters(
        F.concat(F.repeat(F.regexp_extract(stem, r"[\p{L}\p{N}]", 0), extra), stem)
    )
    card_payload = let(
        randomized,
        lambda digits: F.concat(F.left(value, F.lit(1)), F.substr(digits, F.lit(3))),
    )
    return (
        F.when(kind == "ip", _generate_ip_address(value, keep_widths=not extra))
        .when(kind == "card", let(card_payload, _with_check_digit))
        .otherwise(F.concat(randomized, suffix))
    )


def _seeded_random_int(position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", position), num_choices).cast("int")


def _randomize_characters(value: Column) -> Column:
    """Replace digits with random digits, and letters with alternating consonants and vowels from the same script."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet = F.when(character.rlike(r"\p{N}"), "0123456789")
        scripts = [
            (rf"\p{{Is{script}}}", letters) for script, letters in names.LETTERS.items()
        ]
        for script, (consonants, vowels) in [
            *scripts,
            (r"\p{L}", names.LETTERS["Latin"]),
        ]:
            alphabet = alphabet.when(
                character.rlike(script),
                F.when(position % 2 == 0, consonants).otherwise(vowels),
            )
        return let(
            alphabet.otherwise(character),
            lambda chars: F.substr(
                chars, _seeded_random_int(position, F.length(chars)) + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _generate_ip_address(value: Column, keep_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_random_int(position, 256).cast("string")
        min_value, num_choices = (
            F.lit(by_width)[F.length(original) - 1]
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_random_int(position, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _with_check_digit(digits: Column) -> Column:
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda check_digit: F.concat(digits, check_digit.cast("string")),
    )
    return F.filter(candidates, lambda number: F.call_function("luhn_check", number))[0]


def _match_mention_format() -> Column:
    """Format the row's ``surrogate`` like its ``mention``, copying separators for numbers and case otherwise."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    separators = F.split(F.regexp_replace(mention, _COUNTRY_CODE, ""), r"\d")
    formatted_number = F.concat(
        F.regexp_extract(mention, _COUNTRY_CODE, 0),
        _interleave(separators, F.split(surrogate, "")),
    )
    cased_chars = F.zip_with(
        F.split(mention, ""),
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(F.col("kind").isin(*_NUMERIC_KINDS), formatted_number)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(cased_chars, ""))
    )


def _interleave(first: Column, second: Column) -> Column:
    return F.array_join(
        F.zip_with(first, second, lambda left, right: F.concat_ws("", left, right)), ""
    )
