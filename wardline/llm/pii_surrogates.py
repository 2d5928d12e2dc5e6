"""PII pseudonymisation with keyed, format-preserving surrogates, using only built-in DataFrame functions."""

import hashlib
import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import pii_patterns as patterns
from wardline.llm.documents import unwrap_rows, wrap_rows
from wardline.llm.pii_detection import (
    lookup_kind_property,
    classify_mention,
    build_mention_pattern,
    extract_name_parts,
    with_entity,
)
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import materialize

ATTEMPTS_PER_PASS = 4
# After this many passes a format is treated as exhausted, and its remaining surrogates grow by a character or name part.
PASSES_PER_WIDTH = 3
GIVEN_NAMES = (patterns.FEMALE_NAME.name, patterns.MALE_NAME.name)
PROPER_NAMES = [kind.name for kind in (*patterns.NAME_KINDS, patterns.STREET_ADDRESS)]
ENTITY_KEY = ["kind", "entity"]


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``replacements``, an array of ``kind, surrogate`` in text order.

    Detects names, credentials, street, email, IP and MAC addresses, and phone, card, account and
    social security numbers. Surrogates preserve the mention's kind, script, case and punctuation,
    the gender of names, and the validity of check digits. All mentions of an entity in the corpus
    map to the same surrogate, regardless of case, separators or IPv6 zero compression. If a
    document contains a full name, standalone occurrences of its parts are also replaced.

    Distinct entities get distinct surrogates. A surrogate never equals its own entity and, except
    for given names, never collides with a real entity in the corpus. The result is deterministic
    for a given corpus and ``key``. Anyone with the key or access to the query plans can test
    guessed values against the output.

    All rows and columns are preserved, except that an existing ``replacements`` is overwritten.
    Texts without PII, including null and empty ones, pass through unchanged without a shuffle.
    Long texts are scanned in full, and empty input gives empty output.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    rows = wrap_rows(
        documents, text.alias("text"), extract_name_parts(text).alias("names")
    )
    matches = F.regexp_extract_all("text", build_mention_pattern(F.col("names")), 0)
    rows = rows.select("row", "names", "text", matches.alias("mentions"))
    rows = rows.withColumn("text", F.when(F.size("mentions") > 0, F.col("text")))
    # Materialize to avoid a second regex scan and keep row numbers stable, so input IDs need not be unique.
    rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    pii_rows = rows.filter("text IS NOT NULL")

    def build_mention_struct(mention: Column, position: Column) -> Column:
        kind = classify_mention(mention, F.col("names"))
        return F.struct(
            position.alias("position"), mention.alias("mention"), kind.alias("kind")
        )

    mentions = materialize(
        pii_rows.select(
            "row_no", F.inline(F.transform("mentions", build_mention_struct))
        )
    )
    distinct_mentions = materialize(
        with_entity(mentions.select("kind", "mention").distinct())
    )
    entity_surrogates = assign_surrogates(
        distinct_mentions.select(ENTITY_KEY).distinct(), key
    )
    surrogate_lookup = distinct_mentions.join(entity_surrogates, ENTITY_KEY).withColumn(
        "surrogate", _apply_ipv6_abbreviation()
    )
    surrogate_lookup = surrogate_lookup.withColumn(
        "surrogate", F.concat("head", _apply_original_format(), "tail")
    )
    surrogate_lookup = materialize(
        surrogate_lookup.select(
            "kind", "mention", _with_check_digits().alias("surrogate")
        )
    )
    sorted_replacements = F.sort_array(
        F.collect_list(
            F.struct("position", F.struct("kind", "surrogate").alias("replacement"))
        )
    )
    replacements = (
        join_lookup(
            mentions, surrogate_lookup, ["kind", "mention"], ["row_no"], "inner"
        )
        .groupBy("row_no")
        .agg(sorted_replacements["replacement"].alias("replacements"))
    )

    text_parts = F.split("text", build_mention_pattern(F.col("names")))
    interleaved = F.zip_with(
        text_parts,
        "replacements.surrogate",
        lambda part, surrogate: F.concat_ws("", part, surrogate),
    )
    updated_rows = pii_rows.join(replacements, "row_no")
    updated_rows = unwrap_rows(
        updated_rows,
        documents,
        text=F.array_join(interleaved, ""),
        replacements=F.col("replacements"),
    )
    return updated_rows.union(
        unwrap_rows(rows.filter("text IS NULL"), documents, replacements=F.array())
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Map distinct ``kind, entity`` rows to ``kind, entity, surrogate``, one-to-one within each kind.

    Each pass generates a few candidates for every unassigned entity. A candidate is rejected if it
    is a real entity or already assigned, and duplicate candidates go to the earliest attempt. Nearly
    all entities get their first candidate, which depends only on the key and the entity.
    """
    pending = materialize(entities.select(ENTITY_KEY))
    # There are too few given names to exclude those in the corpus, and a given name alone is not identifying.
    reserved = pending.filter(~F.col("kind").isin(*GIVEN_NAMES)).toDF(
        "kind", "surrogate"
    )
    assigned = None
    for pass_no in itertools.count():
        attempts = F.sequence(
            F.lit(pass_no * ATTEMPTS_PER_PASS),
            F.lit((pass_no + 1) * ATTEMPTS_PER_PASS - 1),
        )
        candidates = (
            pending.withColumn("attempt", F.explode(attempts))
            .withColumn(
                "seed", hmac_sha256(key, F.concat_ws(":", "kind", "attempt", "entity"))
            )
            .withColumn("surrogate", _generate_candidate(pass_no // PASSES_PER_WIDTH))
            .filter("surrogate <> entity")
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "entity")).alias("claim")
        )
        available = deduplicated.join(reserved, ["kind", "surrogate"], "anti")
        first_candidate = F.min_by("surrogate", "claim").alias("surrogate")
        newly_assigned = materialize(
            available.groupBy("kind", "claim.entity").agg(first_candidate)
        )
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        reserved = reserved.union(newly_assigned.select("kind", "surrogate"))
        pending = materialize(pending.join(newly_assigned, ENTITY_KEY, "anti"))
        if pending.isEmpty():
            return assigned


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a string column."""
    key_bytes = key.encode()
    key_bytes = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key_bytes)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _seeded_random_int(upper_bound: Column | int, turn: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, derived from the ``seed`` column and ``turn``."""
    return F.pmod(F.xxhash64("seed", F.lit(turn)), F.lit(upper_bound))


def _seeded_choice(choices: list[str], turn: Column | int) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices).lower()), " "),
        _seeded_random_int(len(choices), turn).cast("int"),
    )


def _generate_candidate(extra_length: int) -> Column:
    """Generate a normalised surrogate for ``entity``, extended by ``extra_length`` characters or name parts."""
    kind, entity = F.col("kind"), F.col("entity")

    def sample_parts(choices: str, separator: str) -> Column:
        part_indices = F.sequence(F.lit(0), F.lit(extra_length))
        return F.array_join(
            F.transform(
                part_indices, lambda turn: _seeded_choice(choices.split(), turn)
            ),
            separator,
        )

    def generate_name(script: patterns.Script) -> Column:
        return (
            F.when(
                kind == patterns.FEMALE_NAME.name,
                sample_parts(script.female_names, "-"),
            )
            .when(kind == patterns.MALE_NAME.name, sample_parts(script.male_names, "-"))
            .otherwise(
                F.concat(
                    sample_parts(script.syllables, ""),
                    _seeded_choice(script.last_syllables.split(), -1),
                )
            )
        )

    latin, *other_scripts = patterns.SCRIPTS
    surrogate_name = F.coalesce(
        *(
            F.when(entity.rlike(script.letters), generate_name(script))
            for script in other_scripts
        ),
        generate_name(latin)
    )
    padded = F.concat(F.lit("0" * extra_length), entity)
    return (
        F.when(kind.isin(PROPER_NAMES), surrogate_name)
        .when(
            kind == patterns.IP_ADDRESS.name,
            F.array_join(F.transform(F.split(padded, r"\."), _surrogate_octet), "."),
        )
        .when(
            kind == patterns.IPV6_ADDRESS.name,
            _surrogate_ipv6_groups(F.concat(entity, F.lit("0" * extra_length))),
        )
        .otherwise(
            F.array_join(F.transform(F.split(padded, ""), _surrogate_character), "")
        )
    )


def _surrogate_octet(octet: Column, turn: Column) -> Column:
    num_digits = F.length(octet)
    lower_bound = F.when(num_digits == 1, 0).otherwise(
        F.pow(10, num_digits - 1).cast("long")
    )
    upper_bound = F.when(num_digits == 3, 256).otherwise(
        F.pow(10, num_digits).cast("long")
    )
    return (lower_bound + _seeded_random_int(upper_bound - lower_bound, turn)).cast(
        "string"
    )


def _surrogate_ipv6_groups(groups: Column) -> Column:
    """Generate IPv6 groups of the same lengths, preserving the zero groups that ``::`` may omit."""

    def replace_digit(digit: Column, turn: Column) -> Column:
        context = F.substr(groups, turn, F.lit(3))
        return (
            F.when((digit == ":") | (context == ":0:"), digit)
            .when(digit.rlike("[a-f]"), _seeded_choice(list("abcdef"), turn))
            .when(
                context.startswith(":"), _seeded_choice(list(string.digits[1:]), turn)
            )
            .otherwise(_seeded_choice(list(string.digits), turn))
        )

    return F.array_join(F.transform(F.split(groups, ""), replace_digit), "")


def _surrogate_character(character: Column, turn: Column) -> Column:
    """Replace a digit with a digit and a letter with one of the same script, keeping hex values valid."""
    replacement = F.when(
        character.rlike("[0-9]"), _seeded_choice(list(string.digits), turn)
    )
    replacement = replacement.when(
        F.col("entity").rlike("^[0-9a-f]+$"), _seeded_choice(list("abcdef"), turn)
    )
    for script in patterns.SCRIPTS:
        replacement = replacement.when(
            character.rlike(script.letters), _seeded_choice(list(script.alphabet), turn)
        )
    return replacement.otherwise(character)


def _apply_ipv6_abbreviation() -> Column:
    """Apply the zero compression and leading zeros of ``body`` to an IPv6 ``surrogate``; leave other kinds unchanged."""
    original_groups = F.split("body", ":")
    surrogate_groups = F.split("surrogate", ":")
    num_leading_groups = F.size(F.split(F.substring_index("body", "::", 1), ":"))

    def format_group(old: Column, position: Column) -> Column:
        new = F.get(
            surrogate_groups,
            position
            + F.when(position < num_leading_groups, 0).otherwise(
                F.size(surrogate_groups) - F.size(original_groups)
            ),
        )
        return F.when(old == "", old).otherwise(
            F.concat(F.repeat(F.lit("0"), F.length(old) - F.length(new)), new)
        )

    abbreviated = F.array_join(F.transform(original_groups, format_group), ":")
    return F.when(F.col("kind") == patterns.IPV6_ADDRESS.name, abbreviated).otherwise(
        F.col("surrogate")
    )


def _apply_original_format() -> Column:
    """Apply the separators and letter case of ``body`` to ``surrogate``, right-aligned."""
    surrogate = F.col("surrogate")
    separators = lookup_kind_property(lambda kind: kind.separators)

    def count_non_separators(text: Column) -> Column:
        return F.length(F.regexp_replace(text, separators, ""))

    def format_character(character: Column, position: Column) -> Column:
        replacement = F.substr(
            surrogate, -count_non_separators(F.substr("body", position + 1)), F.lit(1)
        )
        replacement = F.when(character == F.lower(character), replacement).otherwise(
            F.upper(replacement)
        )
        return F.when(count_non_separators(character) == 0, character).otherwise(
            replacement
        )

    extra_prefix = F.left(
        surrogate, F.length(surrogate) - count_non_separators(F.col("body"))
    )
    formatted = F.concat(
        extra_prefix,
        F.array_join(F.transform(F.split("body", ""), format_character), ""),
    )
    capitalised = F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-")
    return F.when(F.col("kind").isin(PROPER_NAMES), capitalised).otherwise(formatted)


def _with_check_digits() -> Column:
    """Recompute the check digits of a card or IBAN ``surrogate`` so its checksum matches that of ``mention``."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    card_payload = F.left(surrogate, F.length(surrogate) - 1)
    card_check_digit = F.pmod(
        _luhn_sum(mention) - _luhn_sum(F.concat(card_payload, F.lit("0"))), F.lit(10)
    )
    country = F.left(surrogate, F.lit(2))
    account = F.substr(surrogate, F.lit(5))
    remainder_diff = _iban_remainder(mention) - _iban_remainder(
        F.concat(country, F.lit("02"), account)
    )
    iban_check_digits = F.lpad(
        (2 + F.pmod(remainder_diff, F.lit(97))).cast("string"), 2, "0"
    )
    return (
        F.when(
            F.col("kind") == patterns.CARD.name,
            F.concat(card_payload, card_check_digit.cast("string")),
        )
        .when(
            F.col("kind") == patterns.IBAN.name,
            F.concat(country, iban_check_digits, account),
        )
        .otherwise(surrogate)
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, string.digits, "0246813579"))
            .cast("int")
        )

    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    return F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.regexp_replace(iban, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
