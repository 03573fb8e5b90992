"""Lowercase word lists used by the gazetteer labelers in ``span_kinds``."""

# Common given names in English, German, French, Spanish and Portuguese.
GIVEN_NAMES = frozenset("""
    james john robert michael william david richard joseph thomas charles daniel matthew paul peter george edward
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma olivia alice jane laura
    hans klaus jürgen stefan wolfgang andreas lukas ursula monika petra sabine anna julia
    jean pierre michel philippe jacques louis nicolas marie nathalie isabelle sophie catherine camille
    josé juan antonio manuel francisco carlos luis miguel javier maría maria carmen isabel lucía elena
    joão pedro paulo marcos rafael fernanda juliana beatriz
    """.split())

# Common family names in the same languages.
FAMILY_NAMES = frozenset("""
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson harris clark
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann
    martin bernard dubois durand leroy moreau lefebvre laurent fournier girard
    garcía garcia rodríguez rodriguez gonzález fernández lópez martínez sánchez pérez gómez hernández
    silva santos oliveira souza pereira ferreira costa almeida
    """.split())

# Street name suffixes and their abbreviations.
STREET_TYPES = frozenset(
    "street st avenue ave road rd boulevard blvd lane ln drive dr court ct way place".split()
)

# Generic top-level domains, followed by the country-code domains of large countries.
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov io info us uk ca au de fr es it nl ch pt br mx in cn jp ru".split()
)

# File extensions that can be mistaken for a top-level domain, as in icon@2x.png.
FILE_SUFFIXES = frozenset("png jpg jpeg gif svg webp css js json html pdf".split())

# Card number prefixes for Diners Club, American Express, JCB, Visa, Mastercard, Discover and UnionPay.
CARD_PREFIXES = (
    "30",
    "34",
    "35",
    "36",
    "37",
    "38",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# International dialling codes of large countries.
DIALLING_CODES = tuple(
    "+1 +7 +31 +33 +34 +39 +41 +44 +49 +52 +55 +61 +81 +86 +91 +351".split()
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "at": 20,
    "be": 16,
    "br": 29,
    "ch": 21,
    "de": 22,
    "es": 24,
    "fr": 27,
    "gb": 22,
    "it": 27,
    "nl": 18,
}

# Access token prefixes of widely used services.
TOKEN_PREFIXES = ("akia", "aiza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Placeholder values used instead of real secrets in documentation and code.
PLACEHOLDERS = frozenset(
    "password secret changeme example required optional redacted string undefined".split()
)
