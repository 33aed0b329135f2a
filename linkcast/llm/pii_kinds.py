"""PII kinds: their candidate patterns and the labelers that vote on each match.

Patterns use possessive quantifiers and lookbehinds, so a long run of letters or digits is scanned
once and does not grow the regex engine's stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from linkcast.llm.frames import bind_once

Test = Callable[[Column], Column]

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, IBAN country codes,
# access key prefixes, given names and street types.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|it|nl|uk|ca|au|ch|br|in|jp"
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|64[4-9]|65"
_CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-8]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[-_]|pk_|xox[abp]-|eyJ"
_GIVEN_NAMES = (
    "Alice|Ana|Anna|Antonio|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|"
    "Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Lucas|Maria|Marie|"
    "Mary|Michael|Mohammed|Olivia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|"
    "Wei|William"
)
_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place|Way"
# Keywords indicating that the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "version|release|build|order|invoice|isbn|serial|sku|commit|checksum|sha|ticket"
)


@dataclass(frozen=True)
class PiiKind:
    """A PII kind. Three labelers vote 1, -1 or 0 (abstain) on each match of ``pattern``.

    ``well_formed`` is the regex labeler and ``listed`` the gazetteer labeler; either abstains by
    returning null. The context labeler looks for ``cues`` just before the match. A well-formed
    match of a ``base`` kind is always PII, regardless of the other votes.
    """

    name: str
    pattern: str
    well_formed: Test
    listed: Test
    cues: str
    base: bool = False
    needs_digit: bool = True

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the votes of the regex, gazetteer and context labelers as an array."""

        def is_preceded_by(keywords: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W+\w+){{0,2}}\W*\z"
            )

        context = when(is_preceded_by(self.cues), True).when(
            is_preceded_by(_NON_PII_KEYWORDS), False
        )
        labels = (self.well_formed(value), self.listed(value), context)
        return array(*(coalesce(2 * label.cast("int") - 1, lit(0)) for label in labels))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return product - 9 * (product > 9).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), weight_digit)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), is_valid)


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _regex_labeler(yes: str | None = None, no: str | None = None) -> Test:
    """Build a labeler: true if ``yes`` matches, else false if ``no`` does, else null (abstain)."""

    def apply_rules(value: Column) -> Column:
        rules = [(yes, True), (no, False)]
        labels = [
            when(value.rlike(regex), label)
            for regex, label in rules
            if regex is not None
        ]
        return coalesce(*labels, lit(None).cast("boolean"))

    return apply_rules


KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_labeler("@"),
        _regex_labeler(rf"(?i)\.(?:{_TOP_LEVEL_DOMAINS})$"),
        "e-?mail|mail|mailto|contact|write|kontakt|courriel|correo",
        base=True,
        needs_digit=False,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        _regex_labeler(no=r"^(?:0|127|255)\."),
        "ip|ipv4|address|host|server|client|login",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        lambda value: _extract_digits(value).rlike(
            rf"^(?=.{{13,19}}$)(?:{_CARD_ISSUER_PREFIXES})"
        ),
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        lambda value: _extract_digits(value).rlike(
            rf"^(?=.{{8,17}}$)(?:{_CALLING_CODES})"
        ),
        "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
        base=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _regex_labeler(r"(?i)[\[(]dot[\])]"),
        _regex_labeler(rf"(?i)\b(?:{_TOP_LEVEL_DOMAINS})$", no=""),
        "e-?mail|mail|contact|write|kontakt|courriel|correo",
        needs_digit=False,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _regex_labeler(r"^\(|^[0-9]+([.-])[0-9]+\1"),
        _regex_labeler(no=r"^\(?[01]"),
        "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _regex_labeler(r"^.{4}(?!00).{3}(?!0000)", no=""),
        _regex_labeler(no="^(?:000|666|9)"),
        "ssn|social security|taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _passes_iban_check,
        _regex_labeler(f"^(?:{_IBAN_COUNTRIES})", no=""),
        "iban|account|bank|konto|compte|cuenta",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        _regex_labeler(no=r"[A-Za-z]{4}[_-][A-Za-z]{4,}+[_-][A-Za-z]{4}"),
        _regex_labeler(f"^(?:{_KEY_PREFIXES})"),
        "token|key|secret|password|passwd|bearer|apikey",
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET_TYPES})\b",
        _regex_labeler(no="^0"),
        _regex_labeler(r"(?:Street|Avenue|Road|Boulevard|Lane)$"),
        "address|lives?|living|resides?|deliver|ship",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mrs?|Ms|Dr|Prof) \p{Lu}\p{Ll}++(?!\p{L})",
        _regex_labeler(no=r"^\S{2} | \S{2}$"),
        _regex_labeler(f"^(?:{_GIVEN_NAMES}) ", no=""),
        "mr|mrs|ms|dr|prof|dear|named?|signed|herr|frau|madame|monsieur|señora?",
        needs_digit=False,
    ),
)
