"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re

import pyarrow as pa
import pytest

from marketmart.llm import identifiers, pii
from marketmart.llm.person_names import GIVEN_NAMES, SURNAMES
from marketmart.llm.queries import read_table, surrogate_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

SECRET_KEY = b"made up for the test"


def rewrite_and_extract_spans(
    text: str, key: bytes = SECRET_KEY
) -> tuple[str, list[str]]:
    [result] = pii._pseudonymize_texts(pa.array([text]), [None], key).to_pylist()
    return result["text"], [
        result["text"][s["start"] : s["end"]] for s in result["spans"]
    ]


@pytest.mark.parametrize(
    "before, original, shape",
    [
        (
            "",
            "Kim.Lee7@mail.example.org",
            r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@\w{4}\.\w{7}\.org",
        ),
        ("", "иван@пример.рф", r"[Ѐ-ӿ]{4}@[Ѐ-ӿ]{6}\.рф"),
        ("", "+1 (212) 555-0142", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
        ("", "+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("", "٢١٢-٥٥٥-٠١٤٢", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("", "192.0.2.44", r"[12]\d\d\.\d\.\d\.\d\d"),
        ("", "2001:db8::8a2e:7334", r"[23]\d{3}:[a-f]{2}\d::[0-9a-f]{1,4}:\d{1,4}"),
        ("", "900-12-3456", r"\d{3}-\d\d-\d{4}"),
        ("", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ("", "48 Old Quill Road", r"[1-9]\d [A-Z][a-z]{2} [A-Z][a-z]{4} Road"),
        ("", "7, rue de la Plume", r"[1-9], rue de la [A-Z][a-z]{4}"),
        ("", "Calle del Tintero, 12", r"Calle del [A-Z][a-z]{6}, [1-9]\d"),
        ("", "Federstraße 19b", r"[A-Z][a-z]{4}straße [1-9]\d[a-z]"),
        ("token = '", "0a1b2c3d4e5f", r"(\d[a-f]){6}"),
        ("ghp_", "MadeUp0000MadeUp0000", r"([A-Za-z]{6}\d{4}){2}"),
    ],
)
def test_surrogate_preserves_original_format(before, original, shape):
    text = f"🙂 é\nsee {before}{original}, thanks"
    rewritten, [surrogate] = rewrite_and_extract_spans(text)
    assert surrogate != original and re.fullmatch(shape, surrogate)
    assert rewritten == text.replace(original, surrogate)
    assert rewrite_and_extract_spans(text, b"another key")[0] != rewritten


def test_check_digits_stay_valid():
    _, (card, iban) = rewrite_and_extract_spans(
        "378282246310005 and GB82WEST12345698765432"
    )
    assert (
        identifiers.luhn_remainder(card) == 0 and identifiers.iban_remainder(iban) == 1
    )


@pytest.mark.parametrize(
    "account", ["ES91 2100 0418 4502 0005 1332", "GB82WEST12345698765432"]
)
@pytest.mark.parametrize("after", [" BIC MADEUPXX", " 1200 EUR", " MADEUPXX"])
def test_iban_match_excludes_trailing_tokens_resembling_iban_groups(account, after):
    rewritten, [surrogate] = rewrite_and_extract_spans(account + after)
    assert (
        rewritten == surrogate + after
        and surrogate != account
        and len(surrogate) == len(account)
    )
    assert identifiers.iban_remainder(surrogate.replace(" ", "")) == 1


def test_phone_surrogate_adds_extension_when_format_is_exhausted():
    used_numbers = {f"+298{number}" for number in range(20_000, 100_000)}
    candidates = (
        identifiers.generate_surrogate(SECRET_KEY, "phone", "+29855501", n)
        for n in range(pii.MAX_ATTEMPTS)
    )
    surrogate = next(
        candidate for candidate in candidates if candidate not in used_numbers
    )
    assert re.fullmatch(
        r"\+298 \d{3}-\d\d x\d",
        identifiers.format_surrogate(surrogate, "phone", "+298 555-01"),
    )


def test_format_variants_map_to_same_surrogate():
    text = "+1 (212) 555-0142, 212.555.0142, kim@example.org, KIM@EXAMPLE.ORG"
    _, (intl_phone, national_phone, lower_email, upper_email) = (
        rewrite_and_extract_spans(text)
    )
    assert (
        re.sub(r"\D", "", intl_phone) == "1" + re.sub(r"\D", "", national_phone)
        and lower_email.upper() == upper_email
    )


def test_text_without_pii_is_unchanged():
    text = "Version 1.2.3.4.5 of 2024-01-31 at 12:30:45 cost 1,234,567.89. Token: unknown. Paul."
    text += " Wall Street fell 3.5 Percent, the Marktplatz 2024 opened, and my name is not here."
    assert rewrite_and_extract_spans(text) == (text, [])


def test_name_surrogates_preserve_gender_script_and_coreference():
    text = "Mary Quill met Mr. Quill and John Tarn. QUILL left, and Mary too."
    text += " Анна Петрова, Иван Петров"
    _, surrogates = rewrite_and_extract_spans(text)
    (
        mary,
        quill,
        mr_quill,
        john,
        tarn,
        quill_upper,
        mary_repeat,
        anna,
        petrova,
        ivan,
        petrov,
    ) = surrogates
    assert (
        mary == mary_repeat
        and quill == mr_quill != tarn
        and quill_upper == quill.upper()
    )
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        anna in GIVEN_NAMES["Cyrillic", "female"]
        and ivan in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert petrov in SURNAMES["Cyrillic"] and petrova == petrov + "а"
    assert not set(surrogates) & set(re.findall(r"\w+", text))


def test_detects_names_in_self_introductions_without_name_list():
    text = (
        "My name is Tavi Orrin. Call Tavi. Меня зовут Ольга, and my name is Ms Quill."
    )
    _, (tavi, orrin, tavi_repeat, olga, quill) = rewrite_and_extract_spans(text)
    assert tavi == tavi_repeat != "Tavi" and {orrin, quill} <= set(SURNAMES["Latin"])
    assert olga in set(GIVEN_NAMES["Cyrillic", "female"]) - {"Ольга"}


def test_street_surrogate_uses_longer_number_after_repeated_collisions():
    surrogate = identifiers.generate_surrogate(
        SECRET_KEY, "street", "1 oak lane", identifiers.EXACT_ATTEMPTS + 1
    )
    formatted = identifiers.format_surrogate(surrogate, "street", "1 Oak Lane")
    assert re.fullmatch(r"[1-9]\d\d [A-Z][a-z]{2} Lane", formatted)


def test_surrogates_stay_unique_when_name_list_is_exhausted():
    surnames = sorted(
        {word.title() for word in generate_text(1, 200).split()}
        | set(SURNAMES["Latin"])
    )
    _, surrogates = rewrite_and_extract_spans(
        ", ".join(f"Ms {surname}" for surname in surnames)
    )
    assert len(set(surrogates) - set(surnames)) == len(surnames)


def test_surrogate_collisions_are_resolved_across_documents(spark, either_join):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 5)
    ]
    rows = [*enumerate(addresses), (999, " ".join(addresses))]
    result_df = pii.replace_personal_data(make_documents_df(spark, rows), SECRET_KEY)
    *individual_texts, combined_text = (
        text for _, text in collect_sorted_rows(result_df, "doc_id", "text")
    )
    assert len(
        {identifiers.generate_surrogate(SECRET_KEY, "ipv4", a, 0) for a in addresses}
    ) < len(addresses)
    assert len(set(individual_texts) - set(addresses)) == len(addresses)
    assert combined_text.split() == individual_texts


def test_edge_case_inputs_produce_one_output_row_each(spark):
    long_text = f"{generate_text(2, 200_000)} kim@example.org"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    result_df = pii.replace_personal_data(make_documents_df(spark, rows), SECRET_KEY)
    first, second, *others = collect_sorted_rows(result_df, "doc_id", "text")
    assert others == list(enumerate(EDGE_CASE_TEXTS))
    assert (
        first == second and first[1] != long_text and first[1][:-15] == long_text[:-15]
    )
    assert pii.replace_personal_data(make_documents_df(spark, []), SECRET_KEY).isEmpty()


def test_replaces_only_pii_in_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pii_pattern = (
        r"(?i)\w+\.\d+@[\w.]+com|\d{16}|(?:\d+\.){3}\d+|\(\d+\) 555-\d{4}|[0-9a-f]{40}"
    )
    before = dict(collect_sorted_rows(read_table(spark, data_dir), "doc_id", "text"))
    after = dict(
        collect_sorted_rows(surrogate_texts(spark, data_dir), "doc_id", "text")
    )
    assert before.keys() == after.keys() and before != after
    for doc_id, text in before.items():
        matches = re.findall(pii_pattern, text)
        assert bool(matches) == (after[doc_id] != text)
        assert not any(value in after[doc_id] for value in matches)
