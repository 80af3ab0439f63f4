"""Synthetic labelled findings to bootstrap the secret classifier until users have reviewed findings of their own.

Real credentials cannot be shipped, so all values are generated: passwords, random strings in issuers' token formats,
and common false positives such as commit hashes, identifiers, placeholders and prose, each in a typical context. Many
prefixes and names are also randomized, so that the forest generalizes instead of memorizing a list.
"""

import itertools
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions.sql import string_literal
from lumenfold.llm.secret_scan import DICTIONARY

HEX_DIGITS = "0123456789abcdef"
BASE_36 = string.ascii_uppercase + string.digits
BASE_62 = string.ascii_letters + string.digits

TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
)
PASSWORD_NAMES = ("password", "DB_PASSWORD", "passwd", "pwd", "passphrase")
SECRET_NAMES = (
    *PASSWORD_NAMES,
    "secret",
    "client_secret",
    "token",
    "api_key",
    "SECRET_KEY",
)
CONFIG_VALUES = (
    "true",
    "false",
    "null",
    "None",
    "yes",
    "no",
    "0",
    "1",
    "3600",
    "str",
    "string",
    "required",
    "...",
)
NON_SECRET_NAMES = (
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "public_key",
)
NEUTRAL_NAMES = (
    "name",
    "title",
    "color",
    "class",
    "Note",
    "path",
    "mode",
    "user",
    "date",
    "handler",
    "count",
)
PLACEHOLDERS = (
    "${API_TOKEN}",
    "$PASSWORD",
    "{{secret}}",
    "your_password",
    "********",
    "[SECRET]",
    "os.environ[",
)
ASSIGNMENTS = ("=", "=", " = ", "\t=\t", ": ", ":  ", " ", " => ")
QUOTED_ASSIGNMENTS = ('="', ' = "', '": "', ": '", "' => '", ">")
VALUE_TERMINATORS = (" ", " ", "\n", ";", ", ")
PATHS = (
    "src/app.py",
    "config/prod.yaml",
    ".env",
    "tests/test_login.py",
    "docs/setup.md",
    "crawl",
    "forum",
    "",
)
SYLLABLES = "al an ber ble ch con de ea en er ex for gen ing ion ja lo ment nd ou qui re sch st th ver wa zu".split()


class _RandomSqlBuilder:
    """Builds SQL for pseudorandom choices. Each hashes the row ID with a unique salt, so rows are deterministic."""

    def __init__(self):
        self._numbers = itertools.count()

    def number(self, low: int, high: int, index: str = "0") -> str:
        return f"int({low} + pmod(xxhash64(id, {next(self._numbers)}, {index}), {high - low + 1}))"

    def either(self, *choices: str) -> str:
        return f"elt({self.number(1, len(choices))}, {', '.join(choices)})"

    def word(self, words: Sequence[str], index: str = "0") -> str:
        # A single delimited literal keeps the statement short, and the split is constant-folded at planning time.
        words_array = f"split({string_literal('|'.join(words))}, '[|]')"
        return f"{words_array}[{self.number(0, len(words) - 1, index)}]"

    def chain(
        self,
        parts: Sequence[str],
        min_parts: int,
        max_parts: int,
        separator: str = "''",
    ) -> str:
        return f"array_join(transform(sequence(1, {self.number(min_parts, max_parts)}), i -> {self.word(parts, 'i')}), {separator})"


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 9_000) -> DataFrame:
    """Generate ``value, before, after, path, is_secret`` rows, evenly distributed across the finding templates."""
    rng = _RandomSqlBuilder()

    def random_prose() -> str:
        return rng.either(
            rng.chain(DICTIONARY, 1, 6, "' '"), rng.chain(SYLLABLES, 1, 9, "' '")
        )

    def assignment_to(
        names: Sequence[str],
        operators: Sequence[str] = ASSIGNMENTS + QUOTED_ASSIGNMENTS,
    ) -> str:
        return f"concat({rng.word(names)}, {rng.word(operators)})"

    bare_context = rng.word(("", "a ", "(", '"'))
    non_secret_context = assignment_to(NON_SECRET_NAMES)
    secret_context = rng.either(
        *[assignment_to(SECRET_NAMES)] * 4,
        f"concat('--', {rng.word(SECRET_NAMES)}, ' ')",
    )
    key_context = f"concat({rng.chain(SYLLABLES, 1, 3)}, {assignment_to(('Key', '_key', '_KEY'))})"
    benign_context = rng.either(
        bare_context, bare_context, non_secret_context, assignment_to(NEUTRAL_NAMES)
    )
    any_context = rng.either(bare_context, secret_context, benign_context)
    url_context = f"concat('https://example.org/', {rng.word(DICTIONARY)}, {rng.word(('?v=', '?q=1&ref=', '?page='))})"
    token_context = rng.either(
        bare_context, bare_context, secret_context, assignment_to(NEUTRAL_NAMES)
    )

    hex_value = rng.either(
        rng.chain(HEX_DIGITS, 8, 24),
        *(rng.chain(HEX_DIGITS, size, size) for size in (32, 40, 64)),
    )
    base64_value = rng.chain(BASE_62 + "+/", 16, 64)
    uuid = f"concat_ws('-', {', '.join(rng.chain(HEX_DIGITS, size, size) for size in (8, 4, 4, 4, 12))})"
    long_word = rng.chain(SYLLABLES, 3, 11)
    identifier = rng.chain(DICTIONARY, 2, 6, rng.word(("_", "-", "/", ".", "")))
    camel_case = rng.chain([word.title() for word in DICTIONARY], 2, 6)
    key_body = rng.chain(BASE_62 + "+/\n", 100, 400)
    stem = rng.chain(string.ascii_lowercase, 2, 6)
    separator = rng.word(("_", "_", "-", ".", "_v2_", "-api-"))
    prefix = f"concat({rng.either(stem, stem, _ascii_upper_sql(stem))}, {separator})"
    token_body = rng.either(
        *(
            rng.chain(alphabet, 20, 64)
            for alphabet in (BASE_62, BASE_62 + "-_", string.ascii_letters)
        )
    )
    phrase = rng.chain(DICTIONARY + SYLLABLES, 3, 6, "' '")
    templates = [
        (True, token_context, f"concat({prefix}, {token_body})"),
        (True, token_context, f"concat({prefix}, {token_body})"),
        (
            True,
            token_context,
            f"concat({prefix}, {rng.chain(BASE_62 + '-_', 16, 30)}, '.', {token_body})",
        ),
        (True, token_context, f"concat({prefix}, {rng.chain(HEX_DIGITS, 32, 64)})"),
        (
            True,
            key_context,
            f"concat({rng.chain(BASE_62 + '+/', 24, 90)}, {rng.word(('', '=', '=='))})",
        ),
        (True, secret_context, rng.chain(BASE_62 + "!#$%&*+?@^_", 4, 16)),
        (
            True,
            assignment_to(PASSWORD_NAMES, QUOTED_ASSIGNMENTS),
            rng.either(phrase, f"concat({phrase}, ' ', {long_word})"),
        ),
        (
            True,
            assignment_to(PASSWORD_NAMES, ("=", *QUOTED_ASSIGNMENTS)),
            rng.chain(SYLLABLES, 3, 6),
        ),
        (True, assignment_to(PASSWORD_NAMES), rng.chain(string.digits, 5, 12)),
        (
            True,
            any_context,
            f"concat({rng.word(('AKIA', 'ASIA'))}, {rng.chain(BASE_36, 16, 16)})",
        ),
        (
            True,
            any_context,
            f"concat('AKIA', {rng.chain(string.ascii_uppercase + '234567', 16, 16)})",
        ),
        (
            True,
            any_context,
            f"concat({rng.word(TOKEN_PREFIXES)}, {rng.chain(BASE_62, 20, 48)})",
        ),
        (
            True,
            any_context,
            f"concat_ws('.', concat('eyJ', {base64_value}), {rng.chain(BASE_62, 40, 90)}, {base64_value})",
        ),
        (
            True,
            any_context,
            f"concat('-----BEGIN PRIVATE KEY-----', {key_body}, '-----END PRIVATE KEY-----')",
        ),
        (True, secret_context, hex_value),
        (True, secret_context, rng.either(hex_value, uuid)),
        (True, rng.either(secret_context, "'Authorization: Bearer '"), base64_value),
        (
            True,
            rng.either(secret_context, "'postgres://admin:'"),
            rng.chain(BASE_62 + "!#^_", 8, 20),
        ),
        (
            True,
            secret_context,
            f"concat({rng.chain(SYLLABLES, 2, 4)}, {rng.chain(string.digits + '!', 1, 4)})",
        ),
        (
            False,
            assignment_to(SECRET_NAMES, (": ", " ")),
            rng.either(rng.word(DICTIONARY), rng.chain(SYLLABLES, 1, 5)),
        ),
        (
            False,
            assignment_to(("secret", "token", "pass"), (": ",)),
            f"initcap({rng.chain(SYLLABLES, 1, 5)})",
        ),
        (False, assignment_to(("secret", "token"), QUOTED_ASSIGNMENTS), phrase),
        (
            False,
            secret_context,
            rng.either(rng.word(CONFIG_VALUES), rng.word(DICTIONARY)),
        ),
        (
            False,
            bare_context,
            f"concat({rng.word(('com', 'example.org'))}, '/', {rng.word(DICTIONARY)}, '/', {base64_value})",
        ),
        (False, url_context, rng.chain(BASE_62 + "-_", 6, 24)),
        (
            False,
            token_context,
            f"concat({prefix}, {rng.either(identifier, camel_case, long_word)})",
        ),
        (
            False,
            benign_context,
            f"concat({prefix}, {rng.either(uuid, rng.chain(string.digits, 16, 24))})",
        ),
        (False, benign_context, hex_value),
        (False, benign_context, rng.either(hex_value, uuid)),
        (
            False,
            rng.either(non_secret_context, "'data:image/png;base64,'"),
            base64_value,
        ),
        (
            False,
            benign_context,
            rng.either(
                rng.chain(string.digits, 6, 20), rng.chain(string.digits + "-.", 6, 20)
            ),
        ),
        (
            False,
            any_context,
            rng.either(identifier, camel_case, _ascii_upper_sql(identifier)),
        ),
        (
            False,
            benign_context,
            f"concat({rng.either(identifier, camel_case, long_word)}, {rng.number(0, 2030)})",
        ),
        (
            False,
            benign_context,
            rng.either(
                long_word, f"concat({long_word}, '-', {rng.chain(SYLLABLES, 2, 5)})"
            ),
        ),
        (False, benign_context, _ascii_upper_sql(long_word)),
        (
            False,
            secret_context,
            rng.either(rng.word(PLACEHOLDERS), f"concat({identifier}, '()')"),
        ),
        (
            False,
            any_context,
            f"concat({rng.word(('', '', *TOKEN_PREFIXES))}, repeat({rng.word('xX0')}, {rng.number(8, 40)}))",
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {template_id} THEN named_struct('value', {value}, 'lead', {context}, 'is_secret', {is_secret})"
        for template_id, (is_secret, context, value) in enumerate(templates)
    )
    finding_expr = f"inline(transform(array(id % {len(templates)}), kind -> CASE kind {when_clauses} END))"
    findings_df = spark.range(n_rows).selectExpr("id", finding_expr)
    closing_delimiter = (
        """decode(right(lead, 1), '"', '"', "'", "'", '>', '</a>', '')"""
    )
    trailing_text = rng.either(
        "''", *[f"concat({rng.word(VALUE_TERMINATORS)}, {random_prose()})"] * 4
    )
    return findings_df.selectExpr(
        "value",
        f"concat({random_prose()}, '. ', lead) AS before",
        f"concat({closing_delimiter}, {trailing_text}) AS after",
        f"{rng.word(PATHS)} AS path",
        "is_secret",
    )


def _ascii_upper_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
