"""Detect personally identifiable information (PII) in text using Spark regular expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.functions.columns import holds, record

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """A writing system's letters, with its common given names and typical name endings keyed by gender."""

    name: str
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    endings: dict[str, str]


LATIN = Script(
    "Latin",
    "bcdfghjklmnprstvz",
    "aeiou",
    {
        FEMALE: """Alice Amanda Ana Anna Anne Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima
            Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie
            Mary Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
        MALE: """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques
            James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed
            Nicolas Pablo Paul Pedro Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    },
    {FEMALE: "na", MALE: "rd", SURNAME: "n"},
)
CYRILLIC = Script(
    "Cyrillic",
    "бвгдзклмнпрст",
    "аеиоу",
    {
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей".split(),
    },
    {FEMALE: "на", MALE: "мир", SURNAME: "н"},
)
GREEK = Script(
    "Greek",
    "βγδκλμνπρτφχ",
    "αειο",
    {
        FEMALE: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
        MALE: "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
    },
    {FEMALE: "νη", MALE: "νος", SURNAME: "λ"},
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Inclusive code point ranges of the common letters in other scripts.
LETTER_RANGES = {
    "Han": (0x4E00, 0x9FA5),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Hangul": (0xAC00, 0xD7A3),
    "Arabic": (0x0627, 0x063A),
    "Hebrew": (0x05D0, 0x05EA),
}

TITLE_PATTERNS_BY_GENDER = {
    FEMALE: r"Mrs\.?|Ms\.?|Miss|Frau|Mme\.?|Mlle\.?|Madame|Sra\.|Señora|[Гг]оспожа|[Κκ]υρία",
    MALE: r"Mr\.?|Herrn?|Monsieur|Sr\.|Señor|[Гг]осподин|[Κκ]ύριος",
    SURNAME: r"Dr\.?|Prof\.?",
}
# Cue phrases indicating that the next two capitalised words are a person's name.
NAME_CUE_PATTERN = "my name is|full name:|author:|signed by|regards,|sincerely,|mein name ist|je m'appelle|me llamo"
# Names that are also common words. On their own, they only match when the context suggests a person.
AMBIGUOUS_NAME_WORDS = """angel april art august baker banks bell best bill bird black brown bush cook dawn day early faith
    field fox frank gold grace grant gray green grey hall hill hope hunter jack joy june king lane little long love
    march mark max may miles page park pat power price ray rich rob rock rose short snow stone strong sue summer west
    white will winter wolf wood young""".split()
REPORTING_VERBS = (
    "said|says|asked|asks|told|tells|wrote|writes|replied|called|added|agreed|met"
)
STREET_TYPES = "Street|Avenue|Road|Lane|Drive|Boulevard|Terrace"
# Gendered suffixes of Slavic and Greek surnames.
SURNAME_ENDING = r"(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)?"

# Exclude Thai, kana, Han and Hangul letters, which can directly adjoin a number or foreign word without being part of it.
WORD_CHAR = r"[\p{L}\p{N}&&[^\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF]]"
WORD_START = f"(?<!{WORD_CHAR})"
WORD_END = f"(?!{WORD_CHAR})"
NUMBER_END = r"(?!\d|\.\d)"
CAPITALISED_WORD = r"(?:Ma?c|[OD]['’])?\p{Lu}\p{Ll}{1,30}"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"[0-9A-Fa-f]{1,4}"
TIMESTAMP = (
    r"(?:19|20)\d\d(?:0[1-9]|1[0-2])[0-3]\d[0-2]\d[0-5]\d[0-5]\d(?:\d{3})?(?!\d)"
)
CARD = (
    rf"(?=\d)(?!{TIMESTAMP})"
    + r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
)
ASSIGNMENT = r"""["']? ?[:=] ?["']?"""
SSN = r"\d{3}-\d{2}-\d{4}"
NATIONAL_PHONE = r"0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{4}"
US_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
# The length varies, so the match must not consume the start of a following number, or the rest of it would be missed.
INTERNATIONAL_PHONE = rf"(?:[ ()-]{{0,2}}\d){{8}}(?:(?! (?:{CARD}|{SSN}|{NATIONAL_PHONE}|{US_PHONE}))[ -]?\d){{0,5}}"


@dataclass(frozen=True)
class EntityFormat:
    """Regexes for an entity type. ``body`` matches the PII; the ``lead`` prefix and ``tail`` suffix are preserved."""

    kind: str
    body: str
    lead: str = ""
    tail: str = ""


EMAIL_FORMAT = EntityFormat(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+'-]{0,63}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}",
    tail=r"\.\p{L}{2,24}",
)
ENTITY_FORMATS = (
    EMAIL_FORMAT,
    # Secrets match to the end of the token, with no length limit. They must contain a digit or symbol, or be longer
    # than a typical word.
    EntityFormat(
        "secret",
        r"(?s:.+?)",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        r"-----END|\z",
    ),
    EntityFormat(
        "secret",
        r"""(?=\p{L}{0,11}[^\s\p{L}"',.;:)]|\p{L}{12})[^\s"']{5,}[^\s"',.;:)]""",
        lead=f"(?i:pass(?:word|wd|phrase)){ASSIGNMENT}",
    ),
    EntityFormat(
        "secret",
        r"(?=[\w+/.-]{0,19}\d|[\w+/-]{20})[\w+/-][\w+/.-]{6,}[\w+/-]",
        lead=f"(?i:(?:(?:api|access|secret)[_-]?key|secret|token){ASSIGNMENT}|bearer )",
    ),
    EntityFormat(
        "secret",
        r"(?=[\w-]{0,31}\d|[\w-]{32})[\w-]{16,}",
        lead=r"AKIA|gh[opsu]_|sk[_-]|xox[abp]-",
    ),
    EntityFormat(
        "iban",
        r"\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3}(?!\d))?",
        lead="[A-Z]{2}",
        tail=WORD_END,
    ),
    EntityFormat("card", CARD, r"(?<!\d\.)", NUMBER_END),
    EntityFormat("ssn", SSN, tail=NUMBER_END),
    EntityFormat("ipv4", rf"{OCTET}(?:\.{OCTET}){{3}}", r"(?<!\d\.)", NUMBER_END),
    EntityFormat(
        "ipv6",
        rf"{HEXTET}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{1,5}}:(?::{HEXTET}){{1,5}})",
        tail=WORD_END,
    ),
    EntityFormat("mac", r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}", tail=WORD_END),
    EntityFormat(
        "street",
        rf"\d{{1,5}}(?: {CAPITALISED_WORD}){{1,3}}?",
        tail=rf" (?:{STREET_TYPES}){WORD_END}",
    ),
    EntityFormat("phone", NATIONAL_PHONE, tail=NUMBER_END),
    EntityFormat("phone", US_PHONE, r"(?:\+1[ .-]?)?", NUMBER_END),
    EntityFormat(
        "phone", INTERNATIONAL_PHONE, r"\+(?:\d{1,3}(?=[ (-])|\d)", NUMBER_END
    ),
)


def _regex_union(patterns) -> str:
    return "(?:" + "|".join(patterns) + ")"


STRUCTURED_ENTITY = _regex_union(
    f"(?:{fmt.lead})(?:{fmt.body})(?:{fmt.tail})" for fmt in ENTITY_FORMATS
)
TITLE = _regex_union(TITLE_PATTERNS_BY_GENDER.values())
GIVEN_NAME = _regex_union(
    name
    for script in SCRIPTS
    for names in script.given_names.values()
    for name in names
)
# Matches a title or a given name (known, or following a cue phrase), optional initials, and one or two capitalised
# words. The lookaheads reject most words before the long alternation of names is tried.
PERSON_NAME = (
    rf"(?=[\p{{Lu}}гκ]){WORD_START}(?=\p{{L}}++\.?[ -]\p{{Lu}})"
    rf"(?:(?:{TITLE} ){{1,3}}(?:{CAPITALISED_WORD} )?|(?:{GIVEN_NAME}[ -]){{1,3}}"
    rf"|(?<=(?i:{NAME_CUE_PATTERN})\s){CAPITALISED_WORD} )"
    rf"(?:\p{{Lu}}\. ){{0,2}}{CAPITALISED_WORD}(?:-{CAPITALISED_WORD})?{WORD_END}"
)
# Captures two adjacent capitalised words in a lookahead, so the second can also start the next pair.
NAME_PAIR = rf"(?=\p{{Lu}}){WORD_START}(?=(\p{{Lu}}[\p{{L}}'’]++ \p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}++))"
# Every entity format contains one of these characters or substrings, which are much cheaper to search for.
PREFILTER_CHAR_PATTERN = "[0-9@:=_-]"
PREFILTER_SUBSTRINGS = ("AKIA", "earer ", "EARER ")


def may_have_entities(text: Column) -> Column:
    """Return whether ``text`` contains PII or a word pair that another text could identify as a name. False for null."""
    passes_prefilter = reduce(
        or_,
        map(text.contains, PREFILTER_SUBSTRINGS),
        text.rlike(PREFILTER_CHAR_PATTERN),
    )
    has_name = text.rlike(rf"(?=[\p{{Lu}}гκ])(?:{NAME_PAIR}|{PERSON_NAME})")
    return holds(
        passes_prefilter & text.rlike(WORD_START + STRUCTURED_ENTITY) | has_name
    )


def extract_full_names(text: Column) -> Column:
    """Extract the distinct person names in ``text``, lowercased and stripped of titles and initials."""

    def normalise_name(name: Column) -> Column:
        without_titles = F.regexp_replace(name, f"^(?:{TITLE} )+", "")
        return F.lower(
            F.array_join(
                F.regexp_extract_all(without_titles, F.lit(CAPITALISED_WORD), 0), " "
            )
        )

    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(PERSON_NAME), 0), normalise_name)
    )


def extract_name_pairs(text: Column) -> Column:
    """Extract the distinct pairs of adjacent capitalised words in ``text``, lowercased."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(NAME_PAIR), 1), F.lower)
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a per-row regex that matches every entity format and capitalised occurrences of the words in ``names``."""
    words = F.array_remove(F.array_distinct(F.split(F.array_join(names, " "), " ")), "")

    def any_of(choices: Column) -> Column:
        return F.concat(
            F.lit("(?iu:"), F.concat_ws("|", choices, F.lit("(?!)")), F.lit(")")
        )

    name_pattern = any_of(words)
    ambiguous_pattern = any_of(
        F.filter(words, lambda word: word.isin(AMBIGUOUS_NAME_WORDS))
    )
    context_pattern = (
        rf"(?!%2$s{WORD_END})"
        rf"|(?<={WORD_START}(?:{TITLE}|%1$s|\p{{Lu}}\.)[ -])"
        rf"|(?=\p{{L}}++(?:[ -](?=\p{{Lu}})(?:\p{{Lu}}\. ){{0,2}}%1$s|['’]s| (?:{REPORTING_VERBS})){WORD_END})"
        r"|(?<=\p{Ll} )(?=\p{L}++[.,;?!])"
    )
    pattern_template = rf"{WORD_START}(?:%3$s|(?=\p{{Lu}})(?=%1$s{WORD_END})(?:{context_pattern})%1$s{WORD_END})"
    return F.format_string(
        pattern_template, name_pattern, ambiguous_pattern, F.lit(STRUCTURED_ENTITY)
    )


def extract_titled_names(text: Column) -> Column:
    """Extract lowercased given names (``word``) with the ``gender`` implied by a title, as in "Mrs Ngozi Okafor"."""

    def extract_for_gender(gender: str) -> Column:
        matches = F.regexp_extract_all(
            text,
            F.lit(
                rf"{WORD_START}(?:{TITLE_PATTERNS_BY_GENDER[gender]}) ({CAPITALISED_WORD}) {CAPITALISED_WORD}"
            ),
            1,
        )
        return F.transform(
            matches, lambda name: record(word=F.lower(name), gender=gender)
        )

    return F.concat(extract_for_gender(FEMALE), extract_for_gender(MALE))


def parse_mention(mention: Column, gender: Column) -> Column:
    """Parse a mention into ``kind``, ``lead``, ``body`` and ``tail``. ``gender`` is the fallback for unlisted names."""

    def build_case(fmt: EntityFormat) -> tuple[Column, Column]:
        pattern = rf"\A({fmt.lead})({fmt.body})({fmt.tail})\z"
        lead, body, tail = (
            F.regexp_extract(mention, pattern, group) for group in (1, 2, 3)
        )
        return mention.rlike(pattern), record(
            kind=fmt.kind, lead=lead, body=body, tail=tail
        )

    def match_given_name(kind: str) -> Column:
        return F.when(
            F.lower(mention).isin(
                [
                    name.lower()
                    for script in SCRIPTS
                    for name in script.given_names[kind]
                ]
            ),
            kind,
        )

    gender = F.coalesce(match_given_name(FEMALE), match_given_name(MALE), gender)
    cases = [
        *map(build_case, ENTITY_FORMATS),
        (gender.isNotNull(), record(kind=gender, lead="", body=mention, tail="")),
    ]
    _, surname = build_case(
        EntityFormat(SURNAME, "..+?", tail=f"(?iu:{SURNAME_ENDING})")
    )
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(surname)
