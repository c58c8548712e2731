"""PII candidate patterns and the weak labeling functions that vote on each candidate.

Patterns are Java regular expressions. Their look-behinds and possessive quantifiers do not change
what matches; they keep the search linear and avoid stack overflows on very long alphanumeric runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastescope.llm.expressions import let

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "secret",
    "address",
    "name",
)
LABELERS = ("regex", "gazetteer", "context")

# Gazetteers.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena "
    "Elizabeth Emily Emma Fatima Hans Ivan James Jane Jean Jennifer Jessica John José Juan Julia "
    "Klaus Laura Linda Lucía Maria María Marie Mary Michael Mohammed Olga Patricia Paul Peter "
    "Pierre Richard Robert Sarah Sophie Susan Thomas Ursula Wei William"
).split()
NAME_STOPWORDS = (
    "A An And Apache Avenue Company Das De Del Der Die El For General In La Las Le Les License Los "
    "New North Of Public Road Saint San South Street The This To United University"
).split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()
EMAIL_TLDS = "com de edu es fr gov net org ru uk".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
SECRET_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
CARD_ISSUERS = "2[2-7] 3[47] 4 5[1-5] 6011 65".split()
CALLING_CODES = "1 7 33 34 39 44 49 81 86 91".split()
TOLL_FREE_CODES = "800 833 844 855 866 877 888".split()

# Keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "checksum|commit|digest|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|version"
)

EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
OBFUSCATED_AT = r"[(\[]at[)\]]"
OBFUSCATED_DOT = r"(?:\.| ?[(\[]dot[)\]] ?)"
CAPITALISED = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class LabelingFunction:
    """Votes +1 if ``yes`` matches, -1 if ``no`` matches, and 0 (abstain) for both or neither."""

    yes: str | None = None
    no: str | None = None

    def on(self, text: Column) -> Column:
        matches = [
            text.rlike(pattern).cast("int") if pattern else F.lit(0)
            for pattern in (self.yes, self.no)
        ]
        return matches[0] - matches[1]


@dataclass(frozen=True)
class PiiPattern:
    """The candidate pattern and labeling functions for one format of a PII kind.

    Attributes:
        kind: One of ``KINDS``.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        hint: Cheap prefilter regex that matches every text containing a candidate.
        regex: Votes on the candidate's format.
        gazetteer: Votes by looking up parts of the candidate in a list.
        context: Votes on the text preceding the candidate.
        check: Optional validator that determines the label; votes are then used only for training.
    """

    kind: str
    pattern: str
    hint: str
    regex: LabelingFunction
    gazetteer: LabelingFunction
    context: LabelingFunction
    check: Callable[[Column], Column] | None = None


def surface_features(value: Column, before: Column, after: Column) -> Column:
    """Return the binary features the span classifier uses alongside a candidate's kind and votes."""
    inputs = {"value": value, "before": before, "after": after}
    return F.array(
        *(
            inputs[source].rlike(pattern).cast("int")
            for source, pattern in SURFACE_FEATURE_PATTERNS.values()
        )
    )


SURFACE_FEATURE_PATTERNS = {
    "glued to the left": ("before", r"[\p{L}\p{N}/]\z"),
    "glued to the right": ("after", r"\A[\p{L}\p{N}/]"),
    "assigned": ("before", r"""[:=]\s*["']?\z"""),
    "enclosed": ("after", r"""\A["'>)\]]"""),
    "opens a sentence": ("before", r"(?:\A|[.!?] |\n)\z"),
    "monotonous": ("value", r"(.)\1{4}"),
}


def _regex_alternation(alternatives: list[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


def _context_labeler(cues: str, slack: int = 2) -> LabelingFunction:
    """Build a labeler that matches one of ``cues`` with at most ``slack`` intervening words."""
    return LabelingFunction(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W++\w++){{0,{slack}}}\W*+\z",
        rf"(?i)\b(?:{NON_PII_CUES})\W*+\z",
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), compute_luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


_EMAIL_CUES = _context_labeler("contact|correo|courriel|e-?mail|mail|write")
_PHONE_CUES = _context_labeler(
    "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
)
_NAME_CUES = _context_labeler(
    "dear|dr|frau|herr|madame|mr|mrs|ms|name is|prof|señora?|sincerely", slack=0
)

PII_PATTERNS = (
    PiiPattern(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        regex=LabelingFunction(r"\.[A-Za-z]{2,}\z", r"\.[0-9]+\z"),
        gazetteer=LabelingFunction(rf"(?i)\.{_regex_alternation(EMAIL_TLDS)}\z"),
        context=_EMAIL_CUES,
        check=lambda value: F.lit(True),
    ),
    PiiPattern(
        "email",
        rf"(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++ ?{OBFUSCATED_AT} ?[\w-]++(?:{OBFUSCATED_DOT}[\w-]++)++",
        hint=OBFUSCATED_AT,
        regex=LabelingFunction(r"\W[A-Za-z]{2,6}\z", r"[0-9]\z"),
        gazetteer=LabelingFunction(rf"(?i)\W{_regex_alternation(EMAIL_TLDS)}\z"),
        context=_EMAIL_CUES,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        regex=LabelingFunction(r"\A[0-9]{2,3}\.", r"[0-9]{4}"),
        gazetteer=LabelingFunction(r"\A(?:10|172|192)\.", r"\A(?:0|127|255)\."),
        context=_context_labeler("address|client|host|ip|server"),
        check=lambda value: value.rlike(rf"\A(?>{OCTET}\.){{3}}{OCTET}\z"),
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        hint="[0-9]",
        regex=LabelingFunction(r"\A[0-9]{4}(?:[ -]?[0-9]{4}){3}\z"),
        gazetteer=LabelingFunction(
            rf"\A{_regex_alternation(CARD_ISSUERS)}", r"\A97[89]"
        ),
        context=_context_labeler("amex|card|carte|karte|mastercard|tarjeta|visa"),
        check=_is_card_number,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        regex=LabelingFunction(r"[0-9]{3}[ .-]?[0-9]{4}\z"),
        gazetteer=LabelingFunction(
            rf"\A\+{_regex_alternation(CALLING_CODES)}", r"\A\+0"
        ),
        context=_PHONE_CUES,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    PiiPattern(
        "phone",
        r"(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        regex=LabelingFunction(r"\A\(|\A[2-9]..-...-", r"\A\(?[01]"),
        gazetteer=LabelingFunction(no=rf"\A\(?{_regex_alternation(TOLL_FREE_CODES)}"),
        context=_PHONE_CUES,
    ),
    PiiPattern(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        regex=LabelingFunction(
            r"\A(?!000|666|9)...-(?!00)..-(?!0000)", r"\A(?:000|666|9)|-00-|-0000"
        ),
        gazetteer=LabelingFunction(no="111-11-1111|123-45-6789"),
        context=_context_labeler("social security|ssn|tax id"),
    ),
    PiiPattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        hint="[0-9]",
        regex=LabelingFunction(r"(?: ?[0-9]){10}", r"(?: ?[A-Z]){8}"),
        gazetteer=LabelingFunction(
            rf"\A{_regex_alternation(IBAN_COUNTRIES)}",
            rf"\A(?!{_regex_alternation(IBAN_COUNTRIES)})",
        ),
        context=_context_labeler("account|compte|cuenta|iban|konto"),
    ),
    PiiPattern(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        hint="[0-9]",
        regex=LabelingFunction(
            r"\A(?=.*[a-z][A-Z])(?=.*[0-9][a-z])[A-Za-z0-9]{32,64}\z", r"(?:-\w++){3}"
        ),
        gazetteer=LabelingFunction(rf"\A{_regex_alternation(SECRET_PREFIXES)}"),
        context=_context_labeler(
            "api.?key|bearer|credentials?|key|passwd|password|secret|token", slack=1
        ),
    ),
    PiiPattern(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {CAPITALISED}){{2,4}}",
        hint="[0-9]",
        regex=LabelingFunction(no=r"\A(?:0|(?:19|20)[0-9]{2} )"),
        gazetteer=LabelingFunction(rf"\p{{L}} {_regex_alternation(STREET_TYPES)}\z"),
        context=_context_labeler("address|adresse|dirección|lives at|ship to", slack=1),
    ),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:Dear|Frau|Herr|Madame|Señora?) ){CAPITALISED}"
        rf"(?: {CAPITALISED}){{1,2}}(?!\p{{L}})",
        hint=r" \p{Lu}",
        regex=LabelingFunction(no=r"\A(\S++) \1\b"),
        gazetteer=LabelingFunction(
            rf"\b{_regex_alternation(GIVEN_NAMES)} ",
            rf"(?:\A| ){_regex_alternation(NAME_STOPWORDS)}(?: |\z)",
        ),
        context=_NAME_CUES,
    ),
)
