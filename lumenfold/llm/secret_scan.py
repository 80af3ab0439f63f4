"""Detect and redact credentials, using a random forest to filter out false positives.

A single high-recall regex extracts the candidates: private keys, any value assigned to a name such as ``password``,
other assigned values of at least 6 characters, and opaque tokens of at least 16. The forest scores each candidate on
its length, character transitions, dictionary coverage, document path and surrounding words. It is trained on labelled
findings and then compiled into one SQL expression, so the whole scan uses only built-in functions and needs no
shuffle.
"""

import itertools
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, xxhash64

from lumenfold.functions.sql import string_literal
from lumenfold.llm.staging import ScratchSpace

SCORE_THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40
SEGMENTS_PER_SUBTOTAL = 256
REDACTION_MASK = "[SECRET]"
FINDING_COLUMNS = ("value", "before", "after", "path")

# Token prefixes of well-known issuers.
ISSUER_PREFIXES = "A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|npm_"
# Keywords that indicate a credential, and keywords that indicate a harmless random-looking value.
PASSWORD_WORDS = "pass(?:word|wd|phrase)?|pwd"
SECRET_WORDS = f"{PASSWORD_WORDS}|secret|token|credentials?|auth(?:orization)?|bearer|(?:api|access|private).?key"
NON_SECRET_WORDS = "commit|revision|sha[0-9]*|md5|checksum|digest|hash|etag|uuid|id|order|card|version|integrity|public"
# Matches a variable reference, a template placeholder or a function call.
CODE_EXPRESSION_PATTERN = (
    r"^(?:[$%]\{?[A-Za-z_]++[}%]?|[{<\[*].*[}>\]*]|[a-zA-Z_.]++[(\[](?:.*[)\]])?)\z"
)
# Words that are common in prose, source code and placeholders.
DICTIONARY = """
access account admin and api app application auth base build cache change class client code com config content count
data database date default demo dev docs dummy element enter env environ error event example factory fake false file
for form from get handler here home host http image index input insert instance item key lib list load local log main
manager max message method model name new node none not null number object option page param pass password path
placeholder read redacted replace request required resource response result sample secret server service session set
settings share size source src start state static string system table temp test text the this time todo token true
type undefined update url user usr util value var view with word write your
""".split()

# Possessive quantifiers keep matching linear regardless of token length.
PEM_LABEL_PATTERN = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A truncated key ends at its last header or base64 line.
PEM_BODY_PATTERN = (
    r"(?:(?:\s|\\n)++(?:[\w-]++: [^\n\\]*+|[\w+/=]{16,}+|[\w+/=]++(?=\r?\n|\z)))*+"
)
PRIVATE_KEY_PATTERN = rf"-----BEGIN {PEM_LABEL_PATTERN}(?:(?:[^-]++|-(?!----))*+-----END {PEM_LABEL_PATTERN}|{PEM_BODY_PATTERN})"
VALUE_CHAR_PATTERN = r"""[^\s"'<>,;&@=:]"""
# An @ is part of the value unless it is followed by a hostname.
HOST_PATTERN = r"[\w-]++[.:/]"
ASSIGNED_VALUE_PATTERN = rf"""(?<=[=:] ?["']?)(?!/){VALUE_CHAR_PATTERN}{{6,}}+(?:@(?!{HOST_PATTERN}){VALUE_CHAR_PATTERN}*+)?+"""
OPAQUE_TOKEN_PATTERN = r"(?:\w{2,8}+\.)?+(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{6,}+){0,2}+"
SECRET_NAME_SUFFIX_PATTERN = rf"""(?i:{SECRET_WORDS}|secret.?key)["'\]]{{0,2}}"""
# Separators between a secret's name and value: an operator, the end of a tag, or the whitespace after a CLI flag.
ASSIGNMENT_OP_PATTERN = rf"(?<![ \t])(?=[ \t]*+[=:>])(?<={SECRET_NAME_SUFFIX_PATTERN})[ \t]*+(?:=>|:?=(?!=)|:(?![:/])|>(?=[^<\n]++</))"
CLI_FLAG_PATTERN = (
    rf"-(?<![\w-]-)[\w-]++(?<={SECRET_NAME_SUFFIX_PATTERN})[ \t]++(?![-=:])"
)
VALUE_PREFIX_PATTERN = rf"""(?:{ASSIGNMENT_OP_PATTERN}|{CLI_FLAG_PATTERN})[ \t]*+["']?+(?:(?:Bearer|Basic) )?+"""
# A named value ends at its closing quote or tag, or otherwise at whitespace, a URL host or the next setting.
ENCLOSED_VALUE_PATTERN = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')|(?<=\w>)[^<\n]++(?=</)"""
URL_PASSWORD_PATTERN = rf"""(?<=:)[^\s"'<>@/]++(?=@{HOST_PATTERN})"""
NAMED_VALUE_PATTERN = rf"""{ENCLOSED_VALUE_PATTERN}|{URL_PASSWORD_PATTERN}|(?:[^\s"'<>,;&]++|[,;&](?![\w.-]*+=|[\s"']|\z))++"""
UNNAMED_VALUE_PATTERN = rf"(?:{PRIVATE_KEY_PATTERN}|{ASSIGNED_VALUE_PATTERN}|{OPAQUE_TOKEN_PATTERN})(?:(?==)(?<!{SECRET_NAME_SUFFIX_PATTERN})==?+)?+"
# The only capture group is the value prefix, which is not part of the candidate.
CANDIDATE_PATTERN = rf"({VALUE_PREFIX_PATTERN})(?:{PRIVATE_KEY_PATTERN}|{NAMED_VALUE_PATTERN})|(?<![\w+/\-\x{{C0}}-\x{{1FFF}}]){UNNAMED_VALUE_PATTERN}"


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL over a feature struct ``f``, with the dictionary used to extract the features."""

    expression: str
    dictionary: Sequence[str]

    def score(self, value: str, before: str, after: str, path: str) -> str:
        """Return SQL for the probability that a candidate is a secret, given SQL for its value and context."""
        fields = ", ".join(
            f"{sql} AS {name}"
            for name, sql in features(value, before, after, path, self.dictionary)
        )
        return _let("f", f"struct({fields})", self.expression)


def features(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> list[tuple[str, str]]:
    """Return a ``(name, SQL expression)`` pair for each feature of a candidate."""
    before = f"right({before}, {CONTEXT_CHARACTERS})"
    after = f"left({after}, {CONTEXT_CHARACTERS})"

    def match_ratio(pattern: str) -> str:
        return f"regexp_count({value}, {string_literal(pattern)}) / length({value})"

    def matches(text: str, pattern: str) -> str:
        return f"coalesce({text} RLIKE {string_literal(pattern)}, false)"

    dictionary_pattern = string_literal(
        "(?i)" + "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    sequential_pairs = itertools.chain(
        itertools.pairwise(string.ascii_lowercase), itertools.pairwise(string.digits)
    )
    separator = r"""(?: is)?[\s"'\]=:>]*+(?:Basic )?\z"""
    run_lengths = f"transform(split({value}, '[^a-zA-Z0-9]++'), run -> length(run))"
    expressions = {
        "length": f"length({value})",
        "longest_run": f"array_max({run_lengths})",
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio(r"[-_./\\]"),
        "blanks": match_ratio(" "),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "class_changes": match_ratio("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        "letter_digit_changes": match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "rare_transitions": match_ratio(
            "(?i)[jqxzvkw](?=[b-df-gj-np-tv-xz])|[b-df-hj-np-tv-xz](?=[jqxzv])"
        ),
        "dull_transitions": match_ratio(
            r"(?i)(.)(?=\1)|"
            + "|".join(f"{first}(?={second})" for first, second in sequential_pairs)
        ),
        "dictionary_coverage": f"1 - length(regexp_replace({value}, {dictionary_pattern}, '')) / length({value})",
        "is_hexadecimal": matches(value, r"^[0-9a-fA-F]++\z"),
        "is_word": matches(value, r"^\p{L}\p{Ll}*+[.!?)]?\z"),
        "is_expression": matches(value, CODE_EXPRESSION_PATTERN),
        "short_prefix": matches(
            value, r"^[a-zA-Z][a-zA-Z0-9]{1,7}+(?:[-_.][a-z0-9]{1,5}+)?[-_.][\w-]{16}"
        ),
        "issuer_prefix": matches(value, f"^({ISSUER_PREFIXES}|-----BEGIN)"),
        "named_secret": matches(
            before, f"(?i)(?:{SECRET_WORDS})(?:[ _-]?key)?{separator}|://[^\\s/:]++:\\z"
        ),
        "named_password": matches(before, f"(?i)(?:{PASSWORD_WORDS}){separator}"),
        "named_key": matches(before, f"(?i)key{separator}"),
        "named_harmless": matches(
            before, f"(?i)(?<![a-z])(?:{NON_SECRET_WORDS})(?:[ _-]?key)?{separator}"
        ),
        "secret_word_near": matches(
            f"concat_ws(' ', {before}, {after})", f"(?i){SECRET_WORDS}"
        ),
        "assigned": matches(before, r"""(?:[=:>]|(?<!\w)-[\w-]++ )\s*+["']?\z"""),
        "after_colon": matches(before, r": \z"),
        "enclosed": matches(
            f"concat(right({before}, 1), left({after}, 1))", r"""^(?:(["'])\1|><)"""
        ),
        "prose_follows": matches(after, r"^,? \p{Ll}"),
        "sample_path": matches(path, "(?i)test|example|sample|fixture|docs?/|readme"),
        "settings_path": matches(
            path,
            r"(?i)config|settings|secret|credential|\.(env|ya?ml|ini|properties|tf)\b",
        ),
    }
    return [(name, f"double({sql})") for name, sql in expressions.items()]


def fit_forest(
    findings: DataFrame,
    *,
    n_trees: int = 24,
    max_depth: int = 12,
    max_findings: int = 100_000,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 42,
) -> SecretForest:
    """Train a forest on labelled findings with columns ``value, before, after, path`` and ``is_secret``.

    Up to ``max_findings`` distinct rows are sampled by hash. Rows without a value or a label are ignored.
    """
    valid_df = findings.selectExpr(
        *FINDING_COLUMNS, "double(boolean(is_secret)) AS label"
    ).filter("label >= 0 AND value != ''")
    sample_df = (
        valid_df.distinct()
        .orderBy(xxhash64(*FINDING_COLUMNS), "label")
        .limit(max_findings)
    )
    feature_exprs = features(*FINDING_COLUMNS, dictionary)
    feature_names = [name for name, _ in feature_exprs]
    with ScratchSpace(findings.sparkSession, "secret-forest") as scratch:
        train_df = scratch.stage(
            sample_df.selectExpr(
                "label", *(f"{sql} AS {name}" for name, sql in feature_exprs)
            )
        )
        if train_df.select("label").distinct().count() < 2:
            raise ValueError(
                "training needs both secrets and false positives among the findings"
            )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
        )
        model = classifier.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                train_df
            )
        )
    return SecretForest(
        compile_forest(findings.sparkSession, model, feature_names), dictionary
    )


def compile_forest(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    feature_names: Sequence[str],
) -> str:
    """Compile the model to SQL for the probability of class 1, over a struct ``f`` of the named features."""
    with ScratchSpace(spark, "secret-trees") as scratch:
        model.save(location := scratch.new_location())
        node_rows = spark.read.parquet(f"{location}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    trees = ", ".join(
        _tree_sql(nodes, tree_id, 0, feature_names)
        for tree_id in range(model.getNumTrees)
    )
    return f"aggregate(array({trees}), 0D, (total, vote) -> total + vote) / {model.getNumTrees}"


def find_secrets(
    documents: DataFrame, forest: SecretForest, path_column: str | None = None
) -> DataFrame:
    """Scan ``doc_id, text`` rows and return one row per candidate secret.

    The output has ``doc_id, start, length, score, is_secret``, plus the ``value, before, after, path`` columns that
    ``fit_forest`` takes after review. ``start`` is a zero-based character offset. Texts are never truncated. A null
    text has no candidates, and duplicate rows produce duplicate findings.
    """
    segments = _let(
        "pieces", _segments_sql(), f"arrays_zip(pieces, {_value_offsets_sql('pieces')})"
    )
    segments_df = documents.selectExpr(
        "doc_id",
        f"{_path(path_column)} AS path",
        f"inline({segments}) AS (piece, start)",
    )
    candidates_df = segments_df.filter("piece.value IS NOT NULL").select(
        "doc_id", "path", "start", "piece.*"
    )
    score = f"{forest.score(*FINDING_COLUMNS)} AS score"
    scored_df = candidates_df.selectExpr(
        "doc_id", "start", "bigint(length(value)) AS length", score, *FINDING_COLUMNS
    )
    return scored_df.withColumn("is_secret", scored_df.score >= SCORE_THRESHOLD)


def redact_secrets(
    documents: DataFrame, forest: SecretForest, path_column: str | None = None
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``. Nulls and all other content are preserved."""
    is_secret = f"{forest.score('c.value', 'c.before', 'c.after', _path(path_column))} >= {SCORE_THRESHOLD}"
    replacement = f"CASE WHEN c.value IS NULL THEN '' WHEN {is_secret} THEN {string_literal(REDACTION_MASK)} ELSE c.value END"
    redacted = f"array_join(transform({_segments_sql()}, c -> concat(c.gap, {replacement})), '')"
    return documents.withColumn("text", expr(f"coalesce({redacted}, text)"))


def _segments_sql() -> str:
    """Return SQL that splits ``text`` into an array of segment structs.

    Each holds a ``gap`` of non-candidate text, the candidate ``value`` that follows it, and the ``before`` and
    ``after`` context. The last struct has only a gap. The result is null if the text has no candidates.
    """
    pattern = string_literal(CANDIDATE_PATTERN)
    # Collapse runs of spaces and tabs to two spaces so that padding cannot push a name out of the context window.
    context = rf"right(regexp_replace(concat(v, gap), r'[ \t]{{2,}}+', '  '), {CONTEXT_CHARACTERS})"
    left_contexts = f"zip_with(array_prepend(found, ''), gaps, (v, gap) -> {context})"
    right_contexts = (
        f"transform(slice(gaps, 2, size(gaps)), gap -> left(gap, {CONTEXT_CHARACTERS}))"
    )
    data_type = (
        "array<struct<gap: string, value: string, before: string, after: string>>"
    )
    segments = f"CAST(arrays_zip(gaps, found, {left_contexts}, {right_contexts}) AS {data_type})"
    segments = _let(
        "gaps",
        f"zip_with(split(text, {pattern}), leads, (gap, lead) -> concat_ws('', gap, lead))",
        segments,
    )
    segments = _let(
        "found",
        "zip_with(matches, leads, (whole, lead) -> substring(whole, length(lead) + 1))",
        segments,
    )
    segments = _let("leads", f"regexp_extract_all(text, {pattern}, 1)", segments)
    return _let(
        "matches",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"if(size(matches) > 0, {segments}, NULL)",
    )


def _value_offsets_sql(segments: str) -> str:
    """Return SQL for the start offset of each segment's value. Block subtotals keep this cheap for many segments."""

    def sum_slice(values: str, offset: str, length: str | int) -> str:
        return f"aggregate(slice({values}, int({offset}) + 1, int({length})), 0L, (total, n) -> total + n)"

    step = SEGMENTS_PER_SUBTOTAL
    subtotals = f"transform(sequence(0, size(sizes), {step}), i -> {sum_slice('sizes', 'i', step)})"
    prefix_sum = f"{sum_slice('subtotals', '0', f'i div {step}')} + {sum_slice('sizes', f'i - i % {step}', f'i % {step}')}"
    starts = _let(
        "subtotals",
        subtotals,
        f"transform({segments}, (p, i) -> {prefix_sum} + length(p.gap))",
    )
    sizes = f"coalesce(transform({segments}, p -> length(concat_ws('', p.gap, p.value))), array())"
    return _let("sizes", sizes, starts)


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name``, evaluating it once however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _path(column: str | None) -> str:
    return f"string(`{column}`)" if column else "string(NULL)"


def _tree_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_names: Sequence[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)}D"
    left, right = (
        _tree_sql(nodes, tree_id, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if(f.{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D, {left}, {right})"
