"""All names, addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import re

import pytest

from starwright.llm.names import GIVEN_NAMES
from starwright.llm.surrogates import replace_personal_data
from tests.comparison import assert_rows, executed_plan, collect_tuples
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    with_conflicting_columns,
)

SURROGATE_PATTERNS = {
    "Mail Jo.Doe7@post.example.org.": r"Mail [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org\.",
    "пиши иван@почта.рф": r"пиши [а-я]{4}@[а-я]{5}\.рф",
    "at 10.200.3.44, then": r"at \d\d\.[12]\d\d\.\d\.\d\d, then",
    "card 4111 1111 1111 1111###": r"card 4\d{3}( \d{4}){3}###",
    "id 000-12-3456": r"id \d{3}-\d\d-\d{4}",
    "+1 (017) 555-0113!": r"\+1 \(\d{3}\) \d{3}-\d{4}!",
    "tel +33 1 23 45 67 89": r"tel \+33 \d( \d\d){4}",
    "Maria O'Brien-Keller came": r"[A-Z][a-z]+ [A-Z]'[A-Z][a-z]{4}-[A-Z][a-z]{5} came",
    "это Ольга Смирнова": r"это [А-Я][а-я]+ [А-Я][а-я]{4}ова",
    "ο Νίκος Παπαδόπουλος": r"ο \w+ [Α-Ω][α-ω]{9}ος",
}
COREFERENCE_TEXTS = [
    "Prof. Dr. Anna Keller met John Keller. Ms. Keller left, KELLER stayed, Anna too, Kellerman not",
    "Jo.Doe7@post.example.org JO.DOE7@POST.EXAMPLE.ORG 4111-1111-1111-1111 4111111111111111 017.555.0113",
    "+33123456789 or +35310000000",
]


def pseudonymize_texts(spark, texts, key="test key"):
    rows = collect_tuples(
        replace_personal_data(
            make_documents(spark, list(enumerate(texts))), key
        ).orderBy("doc_id")
    )
    return {old: new for old, (_, new, _) in zip(texts, rows, strict=True)}


@pytest.fixture(scope="module")
def replaced(spark):
    return pseudonymize_texts(spark, [*SURROGATE_PATTERNS, *COREFERENCE_TEXTS])


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_surrogates_preserve_format_and_script(replaced, text):
    assert replaced[text] != text and re.fullmatch(
        SURROGATE_PATTERNS[text], replaced[text]
    )


def test_given_name_surrogates_preserve_gender(replaced):
    assert (
        replaced["Maria O'Brien-Keller came"].split()[0]
        in GIVEN_NAMES["Latin", "female"].split()
    )
    assert (
        replaced["это Ольга Смирнова"].split()[1]
        in GIVEN_NAMES["Cyrillic", "female"].split()
    )
    assert (
        replaced["ο Νίκος Παπαδόπουλος"].split()[1]
        in GIVEN_NAMES["Greek", "male"].split()
    )


def test_mentions_of_same_person_get_consistent_surrogates(replaced):
    pattern = r"Prof\. Dr\. (\w+) (\w+) met (\w+) \2\. Ms\. \2 left, (\w+) stayed, \1 too, Kellerman not"
    anna, keller, john, keller_upper = re.fullmatch(
        pattern, replaced[COREFERENCE_TEXTS[0]]
    ).groups()
    assert (
        keller_upper == keller.upper()
        and len({anna, keller, john, "Anna", "Keller", "John"}) == 6
    )


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    def extract_digits(text):
        return re.sub(r"\D", "", text)

    email, email_upper, dashed_card, card, phone = replaced[
        COREFERENCE_TEXTS[1]
    ].split()
    assert (
        f"Mail {email}." == replaced["Mail Jo.Doe7@post.example.org."]
        and email_upper == email.upper()
    )
    assert (
        extract_digits(dashed_card)
        == card
        == extract_digits(replaced["card 4111 1111 1111 1111###"])
    )
    assert f"1{extract_digits(phone)}" == extract_digits(replaced["+1 (017) 555-0113!"])
    assert (
        sum(
            sum(divmod(int(digit) << (i % 2), 10)) for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )


def test_country_code_is_preserved_without_separator(replaced):
    spaced = replaced["tel +33 1 23 45 67 89"].removeprefix("tel ")
    unspaced, three_digit_code = replaced[COREFERENCE_TEXTS[2]].split(" or ")
    assert unspaced == spaced.replace(" ", "")
    assert (
        re.fullmatch(r"\+353\d{8}", three_digit_code)
        and three_digit_code not in COREFERENCE_TEXTS[2]
    )


def test_surrogates_are_deterministic_and_depend_on_key(spark, replaced):
    assert pseudonymize_texts(spark, list(replaced)[::-1]) == replaced
    assert all(
        new != replaced[old]
        for old, new in pseudonymize_texts(spark, list(replaced), "another key").items()
    )


def test_surrogates_are_unique_and_never_reuse_originals_in_small_value_space(spark):
    originals = [f"{user}@{host}.io" for user in range(10) for host in range(10)]
    originals += [
        f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(10)
    ]
    (text,) = pseudonymize_texts(spark, [" ".join(originals * 2)]).values()
    surrogates = text.split()
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )


def test_edge_case_and_clean_rows_are_unchanged(spark):
    clean_text = "Version 2.0, 1.2.3.4.5 and 999.1.1.1 of 2016-12-31 at 1543622400000; @home; Anna. Paul Paul; New York"
    rows = [*edge_case_documents(), (1, clean_text)]
    input_df = with_conflicting_columns(
        make_documents(spark, [*rows, *[(None, "a@b.io")] * 2])
    )
    result_df = replace_personal_data(input_df, "test key")
    assert result_df.columns == input_df.columns
    assert_rows(result_df.where("n_replaced = 0").select("doc_id", "text"), rows)
    first, second = collect_tuples(
        result_df.where("n_replaced = 1").select("doc_id", "text", "kind")
    )
    assert first == second and first[1] != "a@b.io" and first[2] == "own"
    assert not re.search("Python|Pandas|Arrow", executed_plan(result_df))


def test_empty_table(spark):
    assert replace_personal_data(make_documents(spark, []), "test key").isEmpty()
