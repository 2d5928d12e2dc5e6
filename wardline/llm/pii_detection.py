"""Column expressions that detect PII mentions and resolve them to entities."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import pii_patterns as patterns
from wardline.llm.pii_patterns import CAPITAL, CAPITALISED_WORD, EntityKind


def _regex_alternation(choices: Iterable[str]) -> str:
    return f"(?:{'|'.join(choices)})"


FEMALE_NAMES = [
    name for script in patterns.SCRIPTS for name in script.female_names.split()
]
MALE_NAMES = [name for script in patterns.SCRIPTS for name in script.male_names.split()]

NAME_WORD = f"(?!{_regex_alternation(patterns.FUNCTION_WORDS)}{patterns.WORD_END})(?:O'|Ma?c)?{CAPITALISED_WORD}(?:-{CAPITALISED_WORD})?"
TITLES = rf"(?:{_regex_alternation(patterns.FEMALE_TITLES + patterns.MALE_TITLES + patterns.NEUTRAL_TITLES)}\.? ){{1,3}}+"
AFTER_INTRODUCTION = f"(?<=(?iu:{patterns.INTRODUCTIONS}) )"
INITIAL = rf"(?:{CAPITAL}\. )"
NAME = f"{INITIAL}{{0,3}}+{NAME_WORD}"
# The only capture group is the name: one or two capitalised words after a title or an introduction, or one after
# known given names. The first lookahead rejects most words before the long alternations are tried.
PERSON = (
    f"{patterns.WORD_START}(?=[^ ]{{2,12}}+ {CAPITAL})(?:[^ ]++ {AFTER_INTRODUCTION})?"
    f"((?:{TITLES}|{AFTER_INTRODUCTION}){NAME}(?: {NAME})?|(?:{_regex_alternation(FEMALE_NAMES + MALE_NAMES)} ){{1,2}}{NAME})"
    f"{patterns.WORD_END}"
)
NUMBERS = (
    f"(?=[0-9(+]){_regex_alternation(kind.pattern for kind in patterns.NUMBER_KINDS)}"
)
CODES = [kind.pattern for kind in (*patterns.CODE_KINDS, patterns.SECRET)]
# Unlike an ordinary word, structured PII has a digit or one of a few symbols right after its leading letters.
NON_PLAIN_WORD_LOOKAHEAD = rf"(?=AKIA|[{patterns.LETTERS}]*+(?:[0-9@_%+/(-]|[.:][^ ]))"
STRUCTURED_PII = NON_PLAIN_WORD_LOOKAHEAD + _regex_alternation(
    [patterns.EMAIL.pattern, NUMBERS, *CODES]
)
ADDRESS = f"(?=[1-9{patterns.CAPITALS}])(?:{patterns.STREET_ADDRESS.pattern})"


def extract_name_parts(text: Column) -> Column:
    """Return the distinct given and family names in a text as an array of ``word, kind`` structs."""

    def parse_name(person: Column) -> Column:
        words = F.split(F.regexp_replace(person, f"^{TITLES}|{INITIAL}", ""), " ")

        def classify_word(word: Column, position: Column) -> Column:
            kind = (
                F.when(word.isin(FEMALE_NAMES), patterns.FEMALE_NAME.name)
                .when(word.isin(MALE_NAMES), patterns.MALE_NAME.name)
                .when(position == F.size(words) - 1, patterns.FAMILY_NAME.name)
                .when(
                    person.rlike(f"^{_regex_alternation(patterns.FEMALE_TITLES)}[. ]"),
                    patterns.FEMALE_NAME.name,
                )
                .when(
                    person.rlike(f"^{_regex_alternation(patterns.MALE_TITLES)}[. ]"),
                    patterns.MALE_NAME.name,
                )
                .otherwise(patterns.FAMILY_NAME.name)
            )
            return F.struct(word.alias("word"), kind.alias("kind"))

        return F.transform(words, classify_word)

    people = F.array_distinct(F.regexp_extract_all(text, F.lit(PERSON), 1))
    return F.array_distinct(F.flatten(F.transform(people, parse_name)))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for all mentions in a document, including standalone names from ``extract_name_parts``."""
    # Sort descending so that a compound name is tried before its prefix.
    words = F.array_join(F.sort_array(names["word"], asc=False), "|")
    name_pattern = F.when(
        F.size(names) > 0, F.concat(F.lit(f"|(?={CAPITAL})(?:"), words, F.lit(")"))
    )
    base_pattern = F.lit(f"{patterns.WORD_START}(?:{STRUCTURED_PII}|{ADDRESS}")
    return F.concat_ws("", base_pattern, name_pattern, F.lit(f"){patterns.WORD_END}"))


def classify_mention(mention: Column, names: Column) -> Column:
    """Return a mention's kind, defaulting to secret because secrets are detected only by their preceding label."""
    pattern_kinds = [
        F.when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in patterns.PATTERN_DETECTABLE_KINDS
    ]
    name_kind = F.get(
        names["kind"], F.array_position(names["word"], mention).cast("int") - 1
    )
    return F.coalesce(name_kind, *pattern_kinds, F.lit(patterns.SECRET.name))


def lookup_kind_property(getter: Callable[[EntityKind], str]) -> Column:
    """Look up a property of the ``EntityKind`` named in the ``kind`` column."""
    return F.create_map(
        *(F.lit(text) for kind in patterns.KINDS for text in (kind.name, getter(kind)))
    )[F.col("kind")]


def with_entity(mentions: DataFrame) -> DataFrame:
    """Split each ``mention`` into ``head, body, tail`` by its ``kind``, and add the normalised body as ``entity``."""
    split_pattern = lookup_kind_property(
        lambda kind: f"^({kind.head})(.+?)({kind.tail})$"
    )
    groups = {"head": "$1", "body": "$2", "tail": "$3"}
    parts = {
        name: F.regexp_replace("mention", split_pattern, group)
        for name, group in groups.items()
    }
    entity = F.lower(
        F.regexp_replace("body", lookup_kind_property(lambda kind: kind.separators), "")
    )
    entity = F.when(
        F.col("kind") == patterns.IPV6_ADDRESS.name, _expand_ipv6_groups(entity)
    ).otherwise(entity)
    return mentions.withColumns(parts).withColumn("entity", entity)


def _expand_ipv6_groups(body: Column) -> Column:
    """Return the last seven groups of an IPv6 address, with ``::`` expanded and leading zeros stripped."""
    omitted_groups = F.repeat(
        F.lit(":0"), 7 - F.regexp_count(body, F.lit(patterns.HEX_GROUP))
    )
    return F.regexp_replace(
        F.replace(body, F.lit("::"), F.concat(omitted_groups, F.lit(":"))),
        ":0+(?=[^:])",
        ":",
    )
