"""Patterns that match candidate credentials, and model features that separate real secrets from false positives."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    left,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_replace,
    right,
    substring_index,
)

CONTEXT_CHARS = 48

# Prefixes of JSON Web Tokens and of credentials issued by widely used services.
ISSUER_PREFIX = (
    r"AKIA|ASIA|AIza|gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|eyJ"
)

# Words commonly found in identifiers, placeholders and default passwords.
DICTIONARY = tuple("""
    access account admin api application auth base bucket build cache change class client code config connection
    content context controller create data default demo dummy element env error event example factory fake field file
    format function get goes handler header here host http image index input insert instance item key list load local
    login manager message method model module name node none null number object options output page pass password path
    placeholder private production project provider public query read redacted replace report request required resource
    response result sample secret server service session set settings size source state storage store string system
    table test text the this time token type update user value version view with word write your
    """.split())

# Context keywords that indicate a credential, and those that indicate a benign random-looking string.
SECRET_WORDS = (
    r"secret|token|passw(?:or)?d|passphrase|pwd|credential|bearer|auth(?!or\b)|key"
)
BENIGN_WORDS = r"commit|sha\d|md5|checksum|digest|hash|integrity|uuid|etag|revision|version|public|(?<![a-z])id\b"

# Path patterns for files with sample values, and for files with live configuration.
SAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|readme|\.md$"
CONFIG_PATHS = r"\.env|config|settings|credential|deploy|\.ya?ml$|\.ini$|\.properties$"

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[\s\S]{1,16000}?-----END [A-Z ]{0,30}PRIVATE KEY-----"
_QUOTED_VALUE = r"""(?<=[:=] ?["'])[^\s"']{8,}+(?=["'])"""
_LONG_TOKEN = rf"(?=[\w+/-]{{20}})(?={ISSUER_PREFIX}|[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{{16,}}+){{0,2}}={{0,2}}"
_BARE_VALUE = r"""(?<=[:=] ?)[^\s"'`,;@&=()<>\[\]]{8,}+"""

CANDIDATE = rf"(?<![\w+/-])(?=\S{{8}})(?!(?<=:)//)(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_LONG_TOKEN}|{_BARE_VALUE})"


def candidate_features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str] = DICTIONARY,
) -> Column:
    """Build a feature vector (array of doubles) from a candidate, its surrounding text and its document's path."""
    length = F.length(candidate)
    path = lower(nvl(path, lit("")))
    before = lower(
        substring_index(right(nvl(before, lit("")), lit(CONTEXT_CHARS)), "\n", -1)
    )
    after = lower(
        substring_index(left(nvl(after, lit("")), lit(CONTEXT_CHARS)), "\n", 1)
    )
    dictionary_pattern = "|".join(
        rf"\Q{word.lower()}\E" for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = {
        "length": length,
        "class_transitions": match_ratio(r"[a-z]++|[A-Z]++|\d++|[^A-Za-z\d]++"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio(r"\d"),
        "separators": match_ratio(r"[-_./]"),
        "issuer_prefix": candidate.rlike(f"^(?:{ISSUER_PREFIX}|-----BEGIN)"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(candidate), dictionary_pattern, "")) / length,
        "sample_path": path.rlike(SAMPLE_PATHS),
        "settings_path": path.rlike(CONFIG_PATHS),
        "named_as_secret": before.rlike(
            rf"(?:{SECRET_WORDS})\w*\W*(?:is )?$|://[^\s:/]+:$"
        ),
        "named_as_harmless": before.rlike(rf"(?:{BENIGN_WORDS})\w*\W*$"),
        "secret_word_near": concat_ws(" ", before, after).rlike(SECRET_WORDS),
        "assigned": before.rlike(r"""[:=] ?["']?$"""),
    }
    return array([feature.cast("double") for feature in features.values()])
