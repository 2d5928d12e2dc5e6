"""Regex patterns (Java syntax) and name word lists for PII detection."""

from typing import NamedTuple

# Letters of the Latin, Greek and Cyrillic scripts, as ranges for character classes.
CAPITALS = "A-ZÀ-ÖØ-ÞĆČŁŚŞŠŻŽΆΈ-ΫЀ-Я"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆΈ-ώЀ-џ"
WORD_CHARACTERS = f"0-9{LETTERS}"
WORD_START = f"(?<![{WORD_CHARACTERS}])"
WORD_END = f"(?![{WORD_CHARACTERS}])"
CAPITAL = f"[{CAPITALS}]"
CAPITALISED_WORD = f"{CAPITAL}[{LETTERS}&&[^{CAPITALS}]]{{1,30}}+"


class Script(NamedTuple):
    """A writing system's letters, common given names, and syllables for synthetic family names."""

    letters: str
    alphabet: str
    female_names: str
    male_names: str
    syllables: str
    last_syllables: str


SCRIPTS = (
    Script(
        letters="[a-zß-ɏ]",
        alphabet="abcdefghijklmnopqrstuvwxyz",
        female_names="""
            Alice Amélie Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia Elena Elizabeth Emily Emma
            Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary
            Monika Nathalie Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula
        """,
        male_names="""
            Alejandro Andreas Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques
            James Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis Lukas Manuel Mark Matthew Michael
            Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William
        """,
        syllables="bal ber bren cal dar del fair gar hal ker lan lin mar mel nor pel ros sal tor val wen",
        last_syllables="by den dor field ford land ler ley man mont ner son ton well wood",
    ),
    Script(
        letters="[а-џ]",
        alphabet="абвгдежзиклмнопрстуфхцчшэюя",
        female_names="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        syllables="бе во го да за ко ла ми но ра се та",
        last_syllables="бор вар дан зар кар лен мар нат рез тим",
    ),
    Script(
        letters="[ά-ώ]",
        alphabet="αβγδεζηθικλμνξοπρστυφχψω",
        female_names="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        male_names="Βασίλης Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        syllables="βα γα δη κα λα μα νι πα σα τα",
        last_syllables="βελ δαμ ζαρ καλ λεμ μαρ νικ ραμ",
    ),
)

# Titles that precede a name.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία".split()
MALE_TITLES = (
    "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split()
)
NEUTRAL_TITLES = "Dr Prof".split()
# Self-introduction phrases.
INTRODUCTIONS = "my name is|mein Name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|меня зовут|με λένε"
# Stop words that are capitalised in headlines but must not match as family names.
FUNCTION_WORDS = """
    An And As At By For From In Is It Of On Or That The This To Was With Your Das Der Die Und Et La Le Les El Los
""".split()

# Family name suffixes that are preserved because they indicate gender.
GENDERED_ENDINGS = "ová|ova|ska|ski|ова|ева|ина|ская|ов|ев|ин|ский|ίδου|ίδης|ου|ού|ος|ός|ης|ής|ας|άς|η|ή|ά"


class EntityKind(NamedTuple):
    """A PII entity type and its detection and normalisation patterns.

    ``head`` and ``tail`` match a mention's non-identifying prefix and suffix, which are preserved.
    Mentions that differ only in those, in ``separators`` or in case resolve to the same entity.
    """

    name: str
    pattern: str = ""
    head: str = ""
    tail: str = ""
    separators: str = "(?!)"


OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PHONE_FORMS = (
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"\+[1-9](?:[ .()-]{0,2}[0-9]){7,13}(?!\.[0-9])",
    r"0[1-9](?:[ .][0-9]{2}){4}",
    r"0[1-9][0-9]{1,3}[ /-](?:[0-9]{6,8}|[0-9]{3,4} [0-9]{4})",
)
# Well-known access key prefixes, and labels that mark the long value after them as a credential.
KEY_PREFIXES = "AKIA|gh[opsu]_|[sp]k_(?:live|test)_|sk-|xox[abp]-"
CREDENTIAL_LABEL = r"""(?i:token|secret|password|key)["']? ?[=:] ?["']?|Bearer """
CREDENTIAL = "(?=[A-Za-z_/+-]{0,64}+[0-9])[0-9A-Za-z_/+-]{16,1024}+"

HEX_DIGIT = "[0-9A-Fa-f]"
HEX_GROUP = f":{HEX_DIGIT}{{1,4}}+"

# Street types follow the name (English), are appended to it (German), or precede it (French, Spanish).
ENGLISH_STREETS = "Street|Avenue|Road|Boulevard|Lane|Terrace|Ave|Rd|Blvd"
GERMAN_STREETS = "straße|strasse|gasse|allee"
FRENCH_STREETS = "[Rr]ue|avenue|boulevard|impasse|allée"
SPANISH_STREETS = "Calle|Avenida|Paseo"
ARTICLE = "(?:de la |de l['’]|de los |del |des |de |du )?"
HOUSE_NUMBER = "[1-9][0-9]{0,4}+[a-d]?"
STREET_NAME = f"{CAPITALISED_WORD}(?: {CAPITALISED_WORD}){{0,2}}"
STREET_FORMS = (
    f"{HOUSE_NUMBER} {STREET_NAME} (?:{ENGLISH_STREETS})",
    f"{HOUSE_NUMBER},? (?:{FRENCH_STREETS}) {ARTICLE}{STREET_NAME}",
    f"{CAPITALISED_WORD}(?<={GERMAN_STREETS}) {HOUSE_NUMBER}",
    f"(?:{SPANISH_STREETS}) {ARTICLE}{STREET_NAME},? {HOUSE_NUMBER}",
)

MAILBOX = f"[{WORD_CHARACTERS}][{WORD_CHARACTERS}_.%+-]{{0,63}}+"
DOMAIN = rf"(?:[{WORD_CHARACTERS}-]{{1,63}}+\.){{1,8}}[{LETTERS}]{{2,24}}"

EMAIL = EntityKind("email", f"{MAILBOX}@{DOMAIN}", tail=r"\.[^.]+")
IBAN = EntityKind(
    "iban",
    "[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?[0-9][0-9A-Z]{3}){2,6}(?: ?[0-9]{1,3})?",
    head=".{4}",
    separators=" ",
)
CARD = EntityKind(
    "card",
    r"(?<![0-9]\.)[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    head="3[47]|.",
    tail=".",
    separators="[ -]",
)
SOCIAL_SECURITY = EntityKind(
    "social_security", "[0-9]{3}-[0-9]{2}-[0-9]{4}", separators="-"
)
IP_ADDRESS = EntityKind(
    "ip_address", rf"(?<![0-9]\.){OCTET}(?:\.{OCTET}){{3}}(?!\.[0-9])"
)
# Public and private addresses begin with a full group starting with 2, 3 or f, which rules out times and source code.
IPV6_ADDRESS = EntityKind(
    "ipv6_address",
    f"[23Ff]{HEX_DIGIT}{{3}}(?:(?:{HEX_GROUP}){{7}}|(?:{HEX_GROUP}){{0,5}}:(?:{HEX_GROUP}){{1,6}})",
    head=".{4}",
)
MAC_ADDRESS = EntityKind(
    "mac_address", f"{HEX_DIGIT}{{2}}(?::{HEX_DIGIT}{{2}}){{5}}", separators=":"
)
# The last nine digits are the same in a number's national and international formats.
PHONE = EntityKind(
    "phone",
    "|".join(PHONE_FORMS),
    head=r"(?:\+[0-9]{1,3}[ .(-])?.*?(?=(?:[^0-9]*[0-9]){1,9}$)",
    separators="[^0-9]",
)
ACCESS_KEY = EntityKind(
    "access_key",
    f"AKIA[0-9A-Z]{{16}}|(?:{KEY_PREFIXES}){CREDENTIAL}",
    head=KEY_PREFIXES,
)
SECRET = EntityKind("secret", f"(?={CREDENTIAL})(?<={CREDENTIAL_LABEL}){CREDENTIAL}")
# The entity is the street name. A house number alone is not identifying, and keeping it preserves address proximity.
STREET_ADDRESS = EntityKind(
    "street_address",
    "|".join(STREET_FORMS),
    head=f"(?:{HOUSE_NUMBER},? )?(?:(?:{FRENCH_STREETS}|{SPANISH_STREETS}) {ARTICLE})?",
    tail=f" (?:{ENGLISH_STREETS})|(?:{GERMAN_STREETS}|,)? {HOUSE_NUMBER}|",
)
FEMALE_NAME = EntityKind("female_name")
MALE_NAME = EntityKind("male_name")
FAMILY_NAME = EntityKind("family_name", tail=f"(?<=...)(?:{GENDERED_ENDINGS})|")

# Kinds that can be detected without surrounding context, in match priority order.
NUMBER_KINDS = (CARD, SOCIAL_SECURITY, IP_ADDRESS, PHONE)
CODE_KINDS = (IBAN, IPV6_ADDRESS, MAC_ADDRESS, ACCESS_KEY)
PATTERN_DETECTABLE_KINDS = (EMAIL, *NUMBER_KINDS, *CODE_KINDS, STREET_ADDRESS)
NAME_KINDS = (FEMALE_NAME, MALE_NAME, FAMILY_NAME)
KINDS = (*PATTERN_DETECTABLE_KINDS, SECRET, *NAME_KINDS)
