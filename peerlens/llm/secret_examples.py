"""Synthetic training data to bootstrap a secret scanner until a team has its own labelled findings.

Every value is generated from a hash of its row number; none is a real credential.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    initcap,
    inline,
    left,
    lit,
    lower,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    struct,
    translate,
    unhex,
    upper,
)

from peerlens.functions.literals import literal
from peerlens.llm.secret_features import DICTIONARY

SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "client_secret",
    "SECRET_ACCESS_KEY",
    "password",
    "db_passwd",
    "auth",
)
BENIGN_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "integrity",
    "request id",
    "etag",
    "public_key",
    "token_hash",
)
NEUTRAL_NAMES = ("name", "Note", "url", "class", "value", "title", "src", "image")
ASSIGNMENTS = (' = "', " = '", "=", ": ", '": "', " = ")
SECRET_CONTEXT_PREFIXES = (
    "Authorization: Bearer ",
    "postgres://app:",
    "https://deploy:",
    "my password is ",
)
PROSE = (
    "",
    "and so we went on ",
    "as shown below. ",
    "the key point was that ",
    "no token was found in ",
    "see ",
)
PATHS = ("", "web", "src/main.py", "config/prod.yaml", ".env", "package-lock.json")
SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/demo.js")


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate labelled findings: ``candidate``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``.

    A random string is labelled secret if it has an issuer prefix or a secret-like name; otherwise it represents a
    checksum or id. Placeholders, identifiers and plain words are never secrets. A weak password is a secret only
    outside tests and examples.
    """
    random_ints = (F.abs(F.hash("id", lit(seed)).cast("long")) for seed in count())

    def one_of(options: Sequence[str] | Sequence[Column]) -> Column:
        choices = (
            literal(options, "array<string>")
            if isinstance(options[0], str)
            else array(*options)
        )
        return choices[(next(random_ints) % len(options)).cast("int")]

    def take_prefix(source: Column | str, min_length: int, max_length: int) -> Column:
        return left(
            source, min_length + next(random_ints) % (max_length - min_length + 1)
        )

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(lit, parts))

    hex_digest = sha2(col("id").cast("string"), 512)
    base_df = spark.range(num_rows, numPartitions=1).withColumns(
        {
            "hex": one_of([hex_digest, upper(hex_digest)]),
            "base64": translate(base64(unhex(hex_digest)), "=\r\n", ""),
            "plain": translate(base64(unhex(hex_digest)), "+/=\r\n", ""),
            "words": F.slice(
                array([one_of(DICTIONARY) for _ in range(5)]),
                1,
                2 + next(random_ints) % 4,
            ),
            "prose": one_of(PROSE),
            "assignment": one_of(ASSIGNMENTS),
            "any_path": one_of(PATHS + SAMPLE_PATHS),
        }
    )
    prose, assignment, alphanumeric, any_path = map(
        col, ("prose", "assignment", "plain", "any_path")
    )
    number = (next(random_ints) % 10_000).cast("string")
    letters = lower(regexp_replace("plain", r"\d", ""))
    key_body = repeat("base64", 1 + next(random_ints) % 20)
    random_word = one_of(
        [initcap(take_prefix(letters, 5, 9)), take_prefix(letters, 5, 9)]
    )
    issuer_credentials = [
        concat(one_of(["AKIA", "ASIA"]), upper(take_prefix("plain", 16, 16))),
        concat(one_of(["AKIA", "ASIA"]), upper(take_prefix(letters, 16, 16))),
        concat(
            one_of(["ghp_", "glpat-", "sk_live_", "sk-", "AIza", "npm_"]),
            take_prefix("plain", 20, 48),
        ),
        concat(one_of(["ghp_", "sk-", "xoxb-2048-"]), take_prefix("hex", 24, 48)),
        concat(
            "eyJ",
            take_prefix("plain", 17, 33),
            ".eyJ",
            reverse(alphanumeric),
            ".",
            take_prefix("plain", 43, 43),
        ),
        concat(
            "-----BEGIN PRIVATE KEY-----\n", key_body, "\n-----END PRIVATE KEY-----"
        ),
    ]
    readable_values = [
        array_join("words", "_"),
        upper(array_join("words", "_")),
        array_join("words", "."),
        concat("${", upper(array_join("words", "_")), "}"),
        concat("[", upper(one_of(DICTIONARY)), "]"),
        concat(one_of(["", "sk-", "ghp_"]), array_join("words", "-"), "-", number),
        concat(
            replace(initcap(array_join("words", " ")), lit(" ")),
            one_of(["", "2", "V3", "64"]),
        ),
        concat(array_join("words", "/"), "/", number, "/", take_prefix(letters, 4, 12)),
        concat(
            one_of(["", "AKIA", "ghp_", "sk-"]),
            repeat(one_of(["x", "X", "*", "0"]), 12 + next(random_ints) % 28),
        ),
        concat(take_prefix(letters, 8, 16), one_of(["", "."])),
    ]
    base_df = base_df.withColumns(
        {
            "issued": one_of(issuer_credentials),
            "readable": one_of(readable_values),
            "random": one_of(
                [
                    take_prefix("hex", 20, 64),
                    take_prefix("base64", 20, 64),
                    take_prefix("plain", 10, 48),
                ]
            ),
            "guessable": concat(random_word, number, one_of(["", "!"])),
            "as_secret": one_of(
                [
                    concat(prose, one_of(SECRET_NAMES), assignment),
                    one_of(SECRET_CONTEXT_PREFIXES),
                ]
            ),
            "as_other": one_of(
                [concat(prose, one_of(BENIGN_NAMES + NEUTRAL_NAMES), assignment), prose]
            ),
        }
    )
    any_context = one_of([col("as_secret"), col("as_other")])
    cases = [
        ("issued", any_context, any_path, True),
        ("random", col("as_secret"), any_path, True),
        ("guessable", col("as_secret"), one_of(PATHS), True),
        ("guessable", col("as_secret"), one_of(SAMPLE_PATHS), False),
        ("guessable", col("as_other"), any_path, False),
        ("random", col("as_other"), any_path, False),
        ("readable", col("as_secret"), any_path, False),
        ("readable", col("as_other"), any_path, False),
    ]
    schema = (
        "struct<candidate: string, before: string, path: string, is_secret: boolean>"
    )
    finding = one_of(
        [
            struct(value, before, path, lit(label)).cast(schema)
            for value, before, path, label in cases
        ]
    )
    return base_df.select(
        inline(array(finding)),
        concat(one_of(['" ', " ", "\n"]), one_of(PROSE)).alias("after"),
    )
